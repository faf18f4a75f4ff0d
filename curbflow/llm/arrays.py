"""Ragged arrays backed by flat numpy arrays, so a task can process many texts in one vectorized operation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> Self:
        return cls.of_sizes(
            np.concatenate([np.empty(0, dtype), *rows]), [len(row) for row in rows]
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Create a zero-copy view of the UTF-8 bytes in an Arrow string array, with one row per string."""
        if not len(texts):
            return cls.of_rows([], np.uint8)
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def with_values(self, values: np.ndarray) -> Self:
        return type(self)(values, self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at ``indices``."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return self.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, dtype: type = np.float64) -> np.ndarray:
        """Reduce each row to a scalar with ``ufunc``. Empty rows yield 0."""
        result = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def pieces(self, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Split rows into chunks and return each chunk's row index and start offset. Final chunks may be shorter."""
        counts = -(-self.sizes // chunk_size)
        row_indices = np.repeat(np.arange(len(self)), counts)
        return row_indices, self.offsets[row_indices] + chunk_size * concat_ranges(
            np.zeros_like(counts), counts
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def group_indices(keys: np.ndarray) -> RaggedArray:
    """Group indices by key, returning one row per distinct key in sorted key order."""
    order = np.argsort(keys)
    return RaggedArray(
        order, np.append(np.flatnonzero(run_start_mask(keys[order])), len(keys))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_odd_multipliers(count: int, dtype: type, seed: int) -> np.ndarray:
    """Generate random odd integers. Multiplying by any of them permutes the unsigned integers of that dtype."""
    return (
        np.random.default_rng(seed).integers(
            np.iinfo(dtype).max, size=count, dtype=dtype
        )
        | 1
    )
