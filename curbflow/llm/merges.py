"""Apply byte-pair encoding (BPE) merge rules to words and compute their lookahead bound."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from curbflow.llm.arrays import RaggedArray, group_indices

# Words of up to _SHORT_BYTES use the vectorized path, which packs a merge rank and a byte position into one integer.
_PLACE_BITS = 6
_SHORT_BYTES = 1 << _PLACE_BITS
_WORDS_PER_STEP = 16_384
_SLOT_BITS = 19
# 2^64 divided by the golden ratio, a common odd multiplier (Fibonacci hashing).
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class MergeRules:
    """BPE merge rules in priority order. The initial token for a word's last byte has the suffix ``word_end``."""

    def __init__(
        self, ids: Mapping[str, int], pairs: Sequence[Sequence[str]], word_end: str = ""
    ):
        alphabet = byte_alphabet()
        self._inner = np.array([ids[symbol] for symbol in alphabet])
        self._final = np.array([ids[symbol + word_end] for symbol in alphabet])
        self._base = max(ids.values()) + 1
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]

        lengths = dict.fromkeys([*self._inner.tolist(), *self._final.tolist()], 1)
        for left, right, merged in rules:
            if left not in lengths or right not in lengths or merged in lengths:
                raise ValueError(
                    "Every merge must make a new token from tokens that earlier merges have made."
                )
            lengths[merged] = lengths[left] + lengths[right]
        self.lengths = np.array([lengths.get(token, 0) for token in range(self._base)])
        self.lookahead = _compute_lookahead_bound(rules, lengths)

        self._no_rank = len(rules)
        self._merged = np.array([merged for *_, merged in rules], np.int64)
        self._pairs = np.array(
            [*(left * self._base + right for left, right, _ in rules), self._base**2]
        )
        self._in_order = np.argsort(self._pairs)
        # Each hash slot stores the rank of its pair, or -1 on a collision.
        slots = _slots(self._pairs)
        self._rank_in_slot = np.full(1 << _SLOT_BITS, self._no_rank, np.int32)
        self._rank_in_slot[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(slots))
        )

    @cached_property
    def _rules(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._pairs.tolist(), enumerate(self._merged.tolist())))

    def merge_word(self, word: bytes, complete: bool = True) -> np.ndarray:
        """Tokenize a word of any length, or a word prefix if ``complete`` is false."""
        tokens = self._inner[np.frombuffer(word, np.uint8)].tolist()
        if complete and word:
            tokens[-1] = int(self._final[word[-1]])
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < len(word)
                and (rule := self._rules.get(tokens[left] * self._base + tokens[right]))
            ):
                heapq.heappush(heap, (*rule, left, right, tokens[left], tokens[right]))

        for position in range(1, len(word)):
            push_candidate(position - 1, position)
        while heap:
            _, merged, left, right, left_token, right_token = heapq.heappop(heap)
            if tokens[left] == left_token and tokens[right] == right_token:
                tokens[left], tokens[right] = merged, None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return np.array([token for token in tokens if token is not None], np.int64)

    def merge_words(self, words: RaggedArray) -> RaggedArray:
        """Tokenize a batch of complete words, given as bytes."""
        starts, sizes = words.offsets[:-1], words.sizes
        tokens = np.append(self._inner[words.values], 0)
        is_token_start = np.ones(len(words.values), bool)
        last_bytes = words.offsets[1:][sizes > 0] - 1
        tokens[last_bytes] = self._final[words.values[last_bytes]]

        ranks = self._ranks(tokens[:-1], tokens[1:])
        short_words = np.flatnonzero((sizes > 1) & (sizes <= _SHORT_BYTES))
        for length_bucket in group_indices(sizes[short_words] // 4).rows():
            length_bucket = short_words[np.sort(length_bucket)]
            for batch in np.split(
                length_bucket,
                range(_WORDS_PER_STEP, len(length_bucket), _WORDS_PER_STEP),
            ):
                self._merge_side_by_side(
                    tokens, is_token_start, ranks, starts[batch], sizes[batch]
                )
        for index in np.flatnonzero(sizes > _SHORT_BYTES):
            merged = self.merge_word(words.row(index).tobytes())
            positions = (
                starts[index] + np.cumsum(self.lengths[merged]) - self.lengths[merged]
            )
            is_token_start[starts[index] : starts[index] + sizes[index]] = False
            tokens[positions], is_token_start[positions] = merged, True
        return words.with_values(tokens).where(is_token_start)

    def _merge_side_by_side(
        self,
        tokens: np.ndarray,
        is_token_start: np.ndarray,
        ranks: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Merge a batch of words in place, applying each word's highest-priority merge on every iteration.

        A token id is stored at both its first and last byte so either neighbour can look it up. ``is_token_start``
        marks the first byte.
        """
        positions = np.arange(sizes.max(), dtype=np.int32)[:, None]
        queue = np.where(
            positions < sizes - 1,
            ranks.take(starts + positions, mode="clip"),
            self._no_rank,
        )
        queue = queue << _PLACE_BITS | positions
        no_merge = self._no_rank << _PLACE_BITS
        while len(
            active_words := np.flatnonzero((best := queue.min(axis=0)) < no_merge)
        ):
            best = best[active_words]
            word_start = starts[active_words]
            merged = self._merged[best >> _PLACE_BITS]
            position = best & (_SHORT_BYTES - 1)
            left_start = word_start + position
            right_start = left_start + self.lengths[tokens[left_start]]
            end = left_start + self.lengths[merged]
            tokens[left_start] = tokens[end - 1] = merged
            is_token_start[right_start] = False
            queue[right_start - word_start, active_words] = no_merge
            right_candidate = self._ranks(merged, tokens[end]) << _PLACE_BITS | position
            queue[position, active_words] = np.where(
                end - word_start < sizes[active_words], right_candidate, no_merge
            )
            non_initial = np.flatnonzero(position)
            prev_token = tokens[left_start[non_initial] - 1]
            position = position[non_initial] - self.lengths[prev_token]
            queue[position, active_words[non_initial]] = (
                self._ranks(prev_token, merged[non_initial]) << _PLACE_BITS | position
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self._base + right
        ranks = self._rank_in_slot[_slots(pairs)]
        collisions = np.flatnonzero(ranks < 0)
        ranks[collisions] = self._in_order[
            np.searchsorted(self._pairs, pairs[collisions], sorter=self._in_order)
        ]
        return np.where(self._pairs.take(ranks) == pairs, ranks, self._no_rank)


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(
        np.int64
    )


def _compute_lookahead_bound(
    rules: Sequence[tuple[int, int, int]], lengths: Mapping[int, int]
) -> int:
    """Return the lookahead in bytes beyond which input cannot change a token (Berglund and van der Merwe, 2023).

    Apply the rules in order to both a word and a prefix of it. The tokenizations agree to the left of a boundary that
    starts at the end of the prefix. A rule that merges across the boundary in only one of them moves it left by the
    length of the rule's left token. ``max_shift`` holds, for each token, how far the boundary can have moved while
    that token is immediately to its right.
    """
    max_shift = dict.fromkeys(lengths, 0)
    for left, right, merged in rules:
        max_shift[merged] = max_shift[left] = max(
            max_shift[left], lengths[left] + max_shift[right]
        )
    return max(max_shift.values())
