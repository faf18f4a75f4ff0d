"""Near-duplicate document detection using circulant MinHash (Li and Li, "C-MinHash", 2021).

Each document is represented as a set of word shingles. Text is split on ASCII whitespace and A-Z is lowercased; a
text shorter than the shingle size yields a single shingle. LSH banding of the signatures generates candidates, each
match is verified on the full shingle sets, and matching documents are grouped into connected components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray
from curbflow.llm.banding import Banding, find_candidate_groups
from curbflow.llm.frames import (
    digest,
    with_lookup_column,
    temp_column_name,
    stored,
    sanitize_text,
)
from curbflow.llm.linking import JaccardSimilarity, assign_clusters
from curbflow.llm.shingles import shingles, split_words
from curbflow.llm.tasks import annotate, share
from curbflow.operators.joins import LookupTable

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class DocumentDedupRule:
    """Near-duplicate criteria. The default banding misses about 1 in 8 million pairs at 80% Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80
    banding: Banding = Banding(bands=40, rows=5)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return shingles(split_words(texts).hashes(), self.shingle_words)


class CirculantMinHash:
    """Computes MinHash signatures from just two permutations of ``slots`` positions (16 MB by default).

    The first permutation maps set elements to positions. Coordinate k is the minimum of the second permutation at
    those positions after a circular shift by k. All shifts of one element are therefore contiguous in memory and
    can be read as a single slice.
    """

    def __init__(self, coordinates: int, slots: int = 1 << 21, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.coordinates = coordinates
        self.scatter, permutation = (
            rng.permutation(slots).astype(np.uint32) for _ in range(2)
        )
        self.circle = np.concatenate([permutation[-coordinates:], permutation])

    def signatures(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return a matrix with one signature row per set of hashes."""
        shifts = sliding_window_view(self.circle, self.coordinates)
        min_hashes = np.full(
            (len(hash_sets), self.coordinates), len(self.scatter), np.uint32
        )
        for row, hashes in zip(min_hashes, hash_sets):
            positions = self.scatter[hashes % len(self.scatter)]
            for start in range(0, len(positions), _SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    shifts[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=row,
                )
        return min_hashes[:, ::-1]


def near_duplicate_components(
    docs: DataFrame, rule: DocumentDedupRule = DocumentDedupRule()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Expects ``doc_id`` and ``text``, and returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the component, and that document is marked as kept. A text that is null or
    has no words has no shingles and forms its own component. Texts are never truncated. Duplicate rows get the same
    result. ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty
    input produces empty output.
    """
    clustered = _cluster_documents(docs, rule)
    cluster_stats = (
        clustered.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    joined = LookupTable(cluster_stats.where("n > 1"), ["class"]).joined_to(
        clustered, "left"
    )
    component_id = F.coalesce("first", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: DocumentDedupRule = DocumentDedupRule()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, preserving all columns.

    Ties on id are broken by text hash, and duplicate rows are kept once. Null ids sort last.
    Texts with no words never match anything, so they are all retained.
    """
    doc_counts = (
        _cluster_documents(docs, rule)
        .where("n_shingles > 0")
        .groupBy("class", "doc_id", "digest")
        .count()
    )
    doc_counts = stored(
        doc_counts.withColumn(
            "place", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        )
    )
    cluster_stats = doc_counts.groupBy("class").agg(
        F.min("place").alias("first"), F.sum("count").alias("n")
    )
    duplicates = doc_counts.join(stored(cluster_stats.where("n > 1")), "class").where(
        "place != first OR count > 1"
    )
    keep_flags = duplicates.select(
        digest("doc_id", "digest").alias("key"), F.expr("place = first").alias("value")
    )

    key_col = temp_column_name()
    keep_col = temp_column_name()
    keyed = docs.withColumn(key_col, digest("doc_id", digest(sanitize_text("text"))))
    flagged = with_lookup_column(keyed, F.col(key_col), keep_flags, keep_col)
    deduplicated = flagged.where(F.isnull(keep_col)).union(
        flagged.where(F.col(keep_col)).dropDuplicates([key_col])
    )
    return deduplicated.drop(key_col, keep_col)


def _cluster_documents(docs: DataFrame, rule: DocumentDedupRule) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_shingles`` and the cluster id (``class``) for every row."""
    banding = rule.banding
    similarity = JaccardSimilarity(rule.shingles, rule.percent)
    hasher = share(docs.sparkSession, CirculantMinHash(banding.coordinates))

    def compute_buckets(chunk: pa.Array) -> tuple[list[int], list[bytes]]:
        sets = similarity.sets(chunk)
        return [len(row) for row in sets], [
            row.tobytes() for row in banding.buckets(hasher.value.signatures(sets))
        ]

    def unpack_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return (
            RaggedArray.of_bytes(batch["buckets"])
            .values.view(np.int64)
            .reshape(-1, banding.bands)
        )

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    hashed = annotate(
        texts.withColumn("digest", digest("text")),
        compute_buckets,
        "n_shingles BIGINT, buckets BINARY",
        "text",
    )
    hashed = stored(hashed.drop("text"))
    members = hashed.where("n_shingles > 0").selectExpr(
        "digest.high AS member", "buckets"
    )
    candidate_groups = find_candidate_groups(
        members, unpack_buckets, members.count() * banding.bands
    )
    return assign_clusters(hashed.drop("buckets"), candidate_groups, texts, similarity)
