"""Synthetic documents and brute-force reference implementations for testing the corpus operators."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.workspace import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "key value count digest class member leader node component place first n row rank score size weight draw word "
    "host path labels label logits bucket buckets asks cohort cohorts identity document number shard item_id "
    "containment contaminated kept n_lines n_removed n_tokens n_shingles component_id lang_pred secrets token_ids "
    "query_id held_out n_chars"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def words(seed: int, count: int) -> list[str]:
    """Generate random six-letter words. Duplicates are possible but unlikely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(seed + 10**6, num_edits),
    ):
        tokens[index] = word
    return " ".join(tokens)


def get_ngrams(tokens: Sequence, n: int) -> frozenset:
    """Return the set of n-grams. A non-empty sequence shorter than ``n`` counts as a single n-gram."""
    return frozenset(
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n, 0) + bool(tokens))
    )


def build_component_lookup(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> Callable[[Hashable], Hashable]:
    """Return a union-find lookup that maps each node to the root of its connected component."""
    parents = {}

    def find(node: Hashable) -> Hashable:
        while node in parents:
            node = parents[node]
        return node

    for left, right in edges:
        if find(left) != find(right):
            parents[find(left)] = find(right)
    return find


def cluster_similar_sets(
    sets: Iterable[frozenset], threshold_pct: int = 80
) -> Callable[[frozenset], frozenset]:
    """Cluster sets by all-pairs Jaccard similarity and return a connected-component lookup."""
    pairs = combinations(set(sets) - {frozenset()}, 2)
    return build_component_lookup(
        (left, right)
        for left, right in pairs
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    )
