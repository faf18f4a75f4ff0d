"""Word tokenization and 64-bit hashing of word and character shingles (n-grams)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from curbflow.llm.arrays import RaggedArray, mix64

# 2^64 divided by the golden ratio, a common odd multiplier.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded words. Expensive operations run once per distinct word and are mapped back via ``indexes``."""

    distinct: pa.Array
    indexes: RaggedArray

    def hashes(self) -> RaggedArray:
        """Return the word hashes of each text, in order."""
        return self.indexes.with_values(
            hash_strings(self.distinct)[self.indexes.values]
        )


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = RaggedArray.of_bytes(words).sizes > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        offsets = np.searchsorted(np.flatnonzero(non_empty), offsets)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def characters(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text, offset by one because ``shingles`` uses zero for padding."""
    code_points = np.frombuffer(
        str(RaggedArray.of_bytes(texts).values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return RaggedArray.of_sizes(
        np.add(code_points, 1, dtype=np.uint64), pc.utf8_length(texts).to_numpy()
    )


def shingles(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` tokens, in order. Shorter rows yield one shingle; empty rows yield none."""
    non_empty = tokens.sizes > 0
    pad_sizes = np.maximum(width - tokens.sizes, 0) * non_empty
    if pad_sizes.any():
        padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], pad_sizes), 0)
        tokens = RaggedArray.of_sizes(padded, tokens.sizes + pad_sizes)
    hashes, hashed_width = tokens.values, 1
    while step := min(hashed_width, width - hashed_width):
        hashes = (
            hashes[:-step] * pow(_HASH_MULTIPLIER, hashed_width, 1 << 64)
            + hashes[step:]
        )
        hashed_width += step
    within_row = np.ones(len(tokens.values), bool)
    within_row[tokens.offsets[1:][non_empty, None] - np.arange(1, width)] = False
    return RaggedArray.of_sizes(
        mix64(hashes[within_row[: len(hashes)]]), (tokens.sizes - width + 1) * non_empty
    )
