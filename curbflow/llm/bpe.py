"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length.

The encoder accepts arbitrarily split chunks and emits each token once further input cannot change it: when its
word has ended, or when it is outside the merge list's lookahead. The decoder converts ids to text incrementally.
"""

import codecs
import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray
from curbflow.llm.tasks import annotate, share
from curbflow.llm.vocabulary import Vocabulary

CHUNK_CHARS = 8192
CHUNK_TOKENS = 8192

# Size limit for a batch of texts encoded together. Their words take many times more memory as Python strings.
_SLAB_BYTES = 3 << 19
# Maximum number of characters a pre-tokenization pattern reads past a word to find its end.
_PATTERN_LOOKAHEAD = 4
# Matches the last character that cannot compose with a preceding one: not a mark, Hangul vowel or final consonant.
_LAST_STARTER = regex.compile(
    r"(?r)[^\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]"
)

# Either token ids or complete words that have not been merged yet.
_EncoderOutput = np.ndarray | list[str]


class Encoder:
    """Streaming encoder for a single text.

    Between chunks it buffers a few characters, plus the lookahead and one token of an incomplete word. Only
    sequences of combining marks are buffered in full, since normalization may reorder them.
    """

    def __init__(self, vocabulary: Vocabulary):
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.vocabulary = vocabulary
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_chars = max(map(len, special_tokens), default=0)
        self._unnormalized = ""
        self._unsplit = ""
        self._unstable: bytes | None = None

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes awaiting more input."""
        return len(self._unnormalized) + len(self._unsplit) + len(self._unstable or b"")

    def feed(self, chunk: str, last: bool = False) -> np.ndarray:
        """Encode a chunk and return the newly finalized ids. Flush all remaining ids if ``last`` is set."""
        return _merge_outputs(self.vocabulary, [self.advance(chunk, last)])[0]

    def advance(self, chunk: str, last: bool) -> list[_EncoderOutput]:
        """Like ``feed``, but leave complete words unmerged so that merging can be batched across texts."""
        *parts, tail = self._specials.split(self._unnormalized + chunk)
        outputs = []
        for segment, special_token in zip(parts[::2], parts[1::2]):
            outputs += [
                *self._split(segment, closed=True),
                np.array([self.vocabulary.special_ids[special_token]]),
            ]
        split_pos = len(tail)
        if not last:
            starter = _LAST_STARTER.search(
                tail, 0, max(split_pos - self._special_chars, 0)
            )
            split_pos = starter.start() if starter else 0
        self._unnormalized = tail[split_pos:]
        return [*outputs, *self._split(tail[:split_pos], closed=last)]

    def _split(self, segment: str, closed: bool) -> Iterator[_EncoderOutput]:
        text = self._unsplit + self.vocabulary.normalize(segment)
        words = self.vocabulary.find_words(text)
        stable_end = len(text)
        while words and not closed:
            start = text.rindex(words[-1], 0, stable_end)
            if start + len(words[-1]) <= len(text) - _PATTERN_LOOKAHEAD:
                break
            stable_end = start
            words.pop()

        if words and self._unstable is not None:
            yield self.vocabulary.merges.merge_word(
                self._unstable + words.pop(0).encode()
            )
            self._unstable = None
        yield words
        # Buffer enough of an incomplete word for the pattern to match its remainder as a single word.
        resume_pos = max(stable_end, len(text) - 2 * _PATTERN_LOOKAHEAD)
        self._unsplit = text[resume_pos:]
        if resume_pos > stable_end:
            yield self._extend_word(text[stable_end:resume_pos].encode())

    def _extend_word(self, new_bytes: bytes) -> np.ndarray:
        merges = self.vocabulary.merges
        window = (self._unstable or b"") + new_bytes
        if len(window) <= merges.lookahead:
            stable_ids = np.empty(0, np.int64)
        else:
            tokens = merges.merge_word(window, complete=False)
            stable_ids = tokens[
                np.cumsum(merges.lengths[tokens]) <= len(window) - merges.lookahead
            ]
        self._unstable = window[merges.lengths[stable_ids].sum() :]
        return stable_ids


def _merge_outputs(
    vocabulary: Vocabulary, text_outputs: Sequence[list[_EncoderOutput]]
) -> list[np.ndarray]:
    """Return the token ids of each text, applying BPE merges once per distinct word."""
    word_lists = [
        output
        for outputs in text_outputs
        for output in outputs
        if isinstance(output, list)
    ]
    words = pa.array(
        list(chain.from_iterable(word_lists)), pa.string()
    ).dictionary_encode()
    tokens = vocabulary.merges.merge_words(RaggedArray.of_bytes(words.dictionary)).take(
        words.indices.to_numpy()
    )
    merged = iter(
        RaggedArray(
            tokens.values, tokens.offsets[np.cumsum([0, *map(len, word_lists)])]
        ).rows()
    )
    return [
        np.concatenate(
            [next(merged) if isinstance(part, list) else part for part in outputs]
        )
        for outputs in text_outputs
    ]


class Decoder:
    """Streaming decoder for a single sequence of token ids.

    It tracks whether the first token has been decoded and buffers up to three bytes of an incomplete UTF-8
    character. Invalid bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self._leading_bytes = len(vocabulary.separator)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """Decode the next ids and return the characters they complete."""
        ids = np.asarray(ids, np.int64)
        token_bytes = RaggedArray.of_bytes(
            self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        ).values
        if len(token_bytes):
            token_bytes, self._leading_bytes = token_bytes[self._leading_bytes :], 0
        return self._characters.decode(token_bytes.tobytes(), last)


def stream_token_ids(
    vocabulary: Vocabulary, texts: Sequence[str], chunk_chars: int
) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Encode a batch of texts chunk by chunk, yielding (text index, next token ids, is last chunk) tuples."""
    encoders = {index: Encoder(vocabulary) for index in range(len(texts))}
    for start in count(0, chunk_chars):
        if not encoders:
            return
        end = start + chunk_chars
        outputs = [
            encoder.advance(texts[i][start:end], len(texts[i]) <= end)
            for i, encoder in encoders.items()
        ]
        for index, ids in zip(encoders, _merge_outputs(vocabulary, outputs)):
            yield index, ids, len(texts[index]) <= end
        encoders = {
            index: encoder
            for index, encoder in encoders.items()
            if len(texts[index]) > end
        }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize ``text`` without truncation and add ``token_ids`` and ``n_tokens``. No special tokens are inserted.

    Null or empty text produces no tokens, and a special token's literal text is encoded as that token. Identical
    pairs merge leftmost first. Duplicate rows get the same result, existing output columns are overwritten, and
    empty input produces empty output.
    """
    broadcast_vocab = share(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        id_chunks = [[] for _ in range(len(texts))]
        for index, ids, _ in stream_token_ids(
            broadcast_vocab.value, texts.to_pylist(), chunk_chars
        ):
            id_chunks[index].append(ids)
        id_lists = _to_id_list_array(id_chunks)
        return id_lists, id_lists.value_lengths().to_numpy()

    return annotate(
        docs, encode_batch, "token_ids ARRAY<INT>, n_tokens BIGINT", "text", _SLAB_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting it if it exists.

    A null list decodes to an empty string, and null or unknown ids are skipped.
    """
    broadcast_vocab = share(df.sparkSession, vocabulary)

    def decode_ids(ids: np.ndarray) -> str:
        decoder = Decoder(broadcast_vocab.value)
        parts = [
            decoder.feed(ids[start : start + CHUNK_TOKENS])
            for start in range(0, len(ids), CHUNK_TOKENS)
        ]
        return "".join(parts) + decoder.feed([], last=True)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [decode_ids(ids) for ids in RaggedArray.of_lists(id_lists).rows()],
            pa.string(),
        )

    return df.withColumn(
        "decoded", decode_batch(F.array_compact(F.coalesce("token_ids", F.array())))
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_ids: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode and decode every row, and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The checksums cover the ids as little-endian 32-bit integers and the decoded text as UTF-8, so a consumer can
    verify that it reads the tokens the same way. They are computed incrementally. The full id list is retained, as
    ``token_ids``, only if ``keep_ids`` is set. Edge cases are handled as in ``encode``.
    """
    broadcast_vocab = share(docs.sparkSession, vocabulary)

    def round_trip_batch(texts: pa.Array) -> list:
        counts = [0] * len(texts)
        decoders = [Decoder(broadcast_vocab.value) for _ in range(len(texts))]
        id_hashers, text_hashers = (
            [hashlib.sha256() for _ in decoders] for _ in range(2)
        )
        id_chunks = [[] for _ in decoders]
        for index, ids, last in stream_token_ids(
            broadcast_vocab.value, texts.to_pylist(), chunk_chars
        ):
            counts[index] += len(ids)
            id_hashers[index].update(ids.astype("<u4"))
            text_hashers[index].update(decoders[index].feed(ids, last).encode())
            if keep_ids:
                id_chunks[index].append(ids)
        columns = [
            counts,
            *(
                [hasher.hexdigest() for hasher in hashers]
                for hashers in (id_hashers, text_hashers)
            ),
        ]
        return [*columns, _to_id_list_array(id_chunks)] if keep_ids else columns

    schema = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return annotate(
        docs,
        round_trip_batch,
        f"{schema}, token_ids ARRAY<INT>" if keep_ids else schema,
        "text",
        _SLAB_BYTES,
    )


def _to_id_list_array(id_chunks: list[list[np.ndarray]]) -> pa.ListArray:
    return RaggedArray.of_rows(
        [np.concatenate(chunks, dtype=np.int32) for chunks in id_chunks], np.int32
    ).to_arrow()
