"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so plain MinHash would miss it.
As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size. For each partition, a document is split into
windows the size of the partition's largest item. A contained item is then similar to the windows collectively,
regardless of document length or where its parts occur, and the partition's sizes determine the signature length.
An item that matches any window in a signature coordinate is a candidate, which is verified by exact containment.

A long verbatim n-gram also counts as a leak, however small a fraction of the item it covers: a document may quote
only part of an item, or may have lost lines to deduplication. Signatures sensitive enough to detect this would grow
with the item, so n-grams are looked up by hash instead, with no false negatives.

Texts are represented as sets of word shingles. Words are case-insensitive sequences of letters and digits. An item
shorter than a shingle is matched as a whole, and an item with no words never matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import (
    RaggedArray,
    distinct,
    group_indices,
    random_odd_multipliers,
)
from curbflow.llm.frames import (
    digest,
    with_lookup_column,
    shard_count,
    temp_column_name,
    stored,
    sanitize_text,
)
from curbflow.llm.shingles import shingles, split_words
from curbflow.llm.tasks import map_partitions, share, iter_text_chunks

# Amount of item text indexed and broadcast at a time. Larger benchmarks require one pass per block.
BLOCK_BYTES = 8 << 20

# Index overhead per item, excluding its text.
_ITEM_BYTES = 256
_FILTER_BITS = 24


@dataclass(frozen=True)
class ContaminationRule:
    """A document leaks an item if it contains ``percent`` of its shingles or ``run_words`` consecutive words of it.

    The false negative probability is at most ``miss_chance``, and zero for leaks with such an n-gram match.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-9
    run_words: int = 13


def _words(texts: pa.Array) -> RaggedArray:
    casefolded = pa.array([text.casefold() for text in texts.to_pylist()], texts.type)
    return split_words(
        pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN \n]+", " ")
    ).hashes()


def _build_hash_filter(values: np.ndarray) -> np.ndarray:
    """Build a bitmap keyed by the values' low bits to reject most non-matching hashes without a search."""
    bitmap = np.zeros(1 << min(len(values).bit_length() + 5, _FILTER_BITS), bool)
    bitmap[values & (len(bitmap) - 1)] = True
    return bitmap


class _InvertedIndex:
    """Mapping from each key to the items that contain it."""

    def __init__(self, keys: np.ndarray, items: np.ndarray):
        by_key = group_indices(keys)
        self._keys = keys[by_key.values[by_key.offsets[:-1]]]
        self._items_by_key = by_key.with_values(items[by_key.values].astype(np.int32))

    def matches(
        self, keys: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, matching items) for each text with at least one key in the index."""
        positions = np.searchsorted(self._keys, keys)
        is_match = self._keys.take(positions, mode="clip") == keys
        text_indices = text_indices[is_match]
        positions = positions[is_match]
        for hits in group_indices(text_indices).rows():
            yield int(text_indices[hits[0]]), distinct(
                self._items_by_key.take(distinct(positions[hits])).values
            )


class _NgramIndex:
    """Index of all n-grams of ``length`` words in the items."""

    def __init__(self, words: RaggedArray, length: int):
        items = np.flatnonzero(words.sizes >= length)
        ngrams = shingles(words.take(items), length)
        self._length = length
        self._occurs = _build_hash_filter(ngrams.values)
        self._postings = _InvertedIndex(ngrams.values, items[ngrams.owners()])

    def quoted(self, words: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, matching items) for each text that shares an n-gram with an item."""
        ngrams = shingles(words, self._length)
        ngrams = ngrams.where(self._occurs[ngrams.values & (len(self._occurs) - 1)])
        return self._postings.matches(ngrams.values, ngrams.owners())


class _SignaturePartition:
    """MinHash signatures of the items with more than ``window / 2`` and at most ``window`` shingles."""

    def __init__(
        self,
        items: np.ndarray,
        shingle_sets: RaggedArray,
        window: int,
        rule: ContaminationRule,
    ):
        # A coordinate matches if a shared shingle has the minimum hash over the item and the window it falls in.
        match_prob = (
            np.ceil(shingle_sets.sizes * rule.percent / 100)
            / (shingle_sets.sizes + window - 1)
        ).min()
        num_hashes = (
            math.ceil(math.log(rule.miss_chance) / math.log(1 - match_prob))
            if match_prob < 1
            else 1
        )
        self._window = window
        self._multipliers = random_odd_multipliers(num_hashes, np.uint32, seed=window)

        minhashes = np.array(
            list(self._signatures(shingle_sets.values, shingle_sets.offsets[:-1]))
        )
        keys = (np.arange(num_hashes)[:, None] << 32 | minhashes).ravel()
        self._postings = _InvertedIndex(keys, np.tile(items, num_hashes))
        self.values = minhashes.ravel()

    def _signatures(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        hashes32 = hashes.astype(np.uint32)
        return (
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in self._multipliers
        )

    def candidates(
        self, text_shingles: RaggedArray, hash_filter: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate items) for each text with a window that matches an item in any coordinate."""
        window_to_text, starts = text_shingles.pieces(self._window)
        text_indices, keys = [], []
        for coordinate, minhashes in enumerate(
            self._signatures(text_shingles.values, starts)
        ):
            windows = np.flatnonzero(
                hash_filter.take(minhashes & (len(hash_filter) - 1))
            )
            text_indices.append(window_to_text[windows])
            keys.append(coordinate << 32 | minhashes[windows].astype(np.int64))
        return self._postings.matches(
            np.concatenate(keys), np.concatenate(text_indices)
        )


class BenchmarkIndex:
    """Index over one block of benchmark items, partitioned by shingle width and power-of-two size range."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self.ids = items["item_id"].combine_chunks()
        self._percent = rule.percent
        words = _words(items["text"].combine_chunks())
        widths = np.minimum(words.sizes, rule.shingle_words)
        shingle_sets = [np.empty(0, np.uint64)] * len(words)
        self._partitions: dict[int, list[_SignaturePartition]] = {}
        for width in distinct(widths[widths > 0]).tolist():
            members = np.flatnonzero(widths == width)
            member_sets = RaggedArray.of_rows(
                [distinct(row) for row in shingles(words.take(members), width).rows()],
                np.uint64,
            )
            window_sizes = 1 << np.ceil(np.log2(member_sets.sizes)).astype(int)
            self._partitions[width] = [
                _SignaturePartition(
                    members[indices],
                    member_sets.take(indices),
                    int(window_sizes[indices[0]]),
                    rule,
                )
                for indices in group_indices(window_sizes).rows()
            ]
            for member, row in zip(members, member_sets.rows()):
                shingle_sets[member] = row
        self._sets = RaggedArray.of_rows(shingle_sets, np.uint64)
        self._widths = widths
        self._runs = _NgramIndex(words, rule.run_words)

        values = [
            partition.values
            for partitions in self._partitions.values()
            for partition in partitions
        ]
        self._occurs = _build_hash_filter(RaggedArray.of_rows(values, np.uint32).values)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, containment) for each leak."""
        words = _words(texts)
        ngram_hits = dict(self._runs.quoted(words))
        for width, partitions in self._partitions.items():
            text_shingles = shingles(words, width)
            candidates = {
                text_idx: items[self._widths[items] == width]
                for text_idx, items in ngram_hits.items()
            }
            for text_idx, items in (
                match
                for part in partitions
                for match in part.candidates(text_shingles, self._occurs)
            ):
                candidates[text_idx] = (
                    np.union1d(candidates[text_idx], items)
                    if text_idx in candidates
                    else items
                )
            for text_idx, items in candidates.items():
                text_hashes = np.sort(text_shingles.row(text_idx))
                item_sets = self._sets.take(items)
                is_match = (
                    text_hashes.take(
                        np.searchsorted(text_hashes, item_sets.values), mode="clip"
                    )
                    == item_sets.values
                )
                overlap = item_sets.with_values(is_match).reduce(np.add)
                is_leak = (100 * overlap >= self._percent * item_sets.sizes) | np.isin(
                    items, ngram_hits.get(text_idx, ())
                )
                for index in np.flatnonzero(is_leak):
                    yield text_idx, int(items[index]), overlap[index] / item_sets.sizes[
                        index
                    ]


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return a row of ``doc_id``, ``item_id`` and ``containment`` for each item that a document leaks.

    ``docs`` must have ``doc_id`` and ``text``, and ``items`` must have ``item_id`` and ``text``. Other columns are
    ignored. Texts are not truncated, and null text is treated as empty. Null ids are preserved, and duplicate rows in
    either input are reported once. If either input is empty, so is the result. ``containment`` is the fraction of the
    item's shingles found in the document, and may be low for leaks detected by a verbatim n-gram.
    """
    return (
        _match_items(docs, items, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the highest-containment leak.

    Ties are broken by the smallest item id. Clean rows get a null item id and containment 0. Rows are matched by
    text rather than id, and existing output columns are overwritten. See ``find_leaks`` for other edge cases.
    """
    leak_col = temp_column_name()
    leak = F.col(leak_col)
    columns = {
        "contaminated": leak.isNotNull(),
        "n_items": F.zeroifnull(leak["n_items"]),
        "item_id": leak["item_id"],
        "containment": F.zeroifnull(leak["containment"]),
    }
    return (
        _with_top_leak(docs, items, rule, leak_col).withColumns(columns).drop(leak_col)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, unchanged. Rows with null text are kept."""
    leak_col = temp_column_name()
    return (
        _with_top_leak(docs, items, rule, leak_col)
        .where(F.isnull(leak_col))
        .drop(leak_col)
    )


def _with_top_leak(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule, name: str
) -> DataFrame:
    leaks = (
        _match_items(docs, items, rule)
        .groupBy("digest", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
    top_item = F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
        "item_id"
    )
    summary = F.struct(
        F.count("*").alias("n_items"),
        top_item,
        F.max("containment").alias("containment"),
    )
    lookup = leaks.groupBy(F.col("digest").alias("key")).agg(summary.alias("value"))
    return with_lookup_column(docs, digest("text"), lookup, name)


def _match_items(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = items.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    num_blocks = shard_count(
        items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0], BLOCK_BYTES
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        digest("text").alias("digest"),
        sanitize_text("text").alias("text"),
    )
    schema = "doc_id BIGINT, digest STRUCT<high: BIGINT, low: BIGINT>, item_id BIGINT, containment DOUBLE"
    match_dfs = []
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).distinct()
        index = share(docs.sparkSession, BenchmarkIndex(block_items.toArrow(), rule))
        match_dfs.append(stored(map_partitions(texts, partial(_search, index), schema)))
        index.unpersist()
    return reduce(DataFrame.union, match_dfs)


def _search(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("text")
        for chunk in iter_text_chunks(batch["text"]):
            if leaks := list(index.value.search(chunk)):
                text_indices, item_indices, containments = map(pa.array, zip(*leaks))
                pairs = metadata.take(text_indices).append_column(
                    "item_id", index.value.ids.take(item_indices)
                )
                yield pairs.append_column("containment", containments)
            metadata = metadata.slice(len(chunk))
