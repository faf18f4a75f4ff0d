"""Tests that connected components of near-duplicate documents match a brute-force pairwise comparison."""

import re

import duckdb
import numpy as np
import pytest

from curbflow.llm import banding, jobs, jobs_sql, linking
from curbflow.llm.near_duplicates import (
    CirculantMinHash,
    DocumentDedupRule,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    get_ngrams,
    cluster_similar_sets,
    to_sorted_tuples,
    with_clashing_columns,
    words,
)

TEXT, LONG = prose(1, 60), prose(2, 120_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, TEXT),
    (4, TEXT),
    (5, TEXT.upper().replace(" ", "\n ")),
    (None, TEXT),
    (None, "alone without an id"),
    (6, "two words"),
    (7, "Two  words"),
    (8, "two words more"),
    (9, "ÉCOLE"),
    (10, "école"),
    (11, LONG),
    (12, LONG[: len(LONG) // 2] + " " + prose(3, 60_000)),
    (13, prose(4, 500) + " " + LONG),
]


def find_near_duplicates_brute_force(rows):
    shingle_sets = [
        get_ngrams(re.findall(rb"\S+", (text or "").encode().lower()), 5)
        for _, text in rows
    ]
    find_cluster = cluster_similar_sets(shingle_sets)
    clusters = [
        find_cluster(shingles) if shingles else index
        for index, shingles in enumerate(shingle_sets)
    ]
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        member_ids = [
            other_id
            for (other_id, _), other_cluster in zip(rows, clusters)
            if other_cluster == cluster and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def test_minhash_coordinates_use_successive_shifts_of_one_permutation():
    hasher = CirculantMinHash(coordinates=12, slots=64)
    permutation = hasher.circle[12:]
    hashes = np.array([3, 70, 63, 1234567], np.uint64)
    assert sorted(permutation) == sorted(hasher.scatter) == list(range(64))
    expected = [
        np.roll(permutation, shift)[hasher.scatter[hashes % 64]].min()
        for shift in range(1, 13)
    ]
    assert hasher.signatures([hashes])[0].tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**63, size=5000).astype(np.uint64)
    left_signature, right_signature = CirculantMinHash(coordinates=2000).signatures(
        [hashes[:4500], hashes[500:]]
    )
    assert (left_signature == right_signature).mean() == pytest.approx(0.8, abs=0.03)
    assert DocumentDedupRule().banding.miss_chance(0.8) < 1.3e-7


def test_job_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    expected = connection.sql(jobs_sql.DOCUMENT_COMPONENTS_SQL).fetchall()
    assert to_sorted_tuples(
        jobs.document_components(spark, small_dir)
    ) == to_sorted_tuples(expected)
    assert not all(is_retained for *_, is_retained in expected)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_words = words(5, 200)
    base_words = words(6, 104)
    rows = EDGE_CASE_ROWS + [
        (30 - step, " ".join(chain_words[8 * step : 8 * step + 100]))
        for step in range(10)
    ]
    rows += [
        (40, " ".join(base_words)),
        (41, " ".join(base_words[:84])),
        (42, " ".join(base_words[21:])),
    ]
    actual = to_sorted_tuples(
        near_duplicate_components(with_clashing_columns(documents(spark, rows)))
    )
    assert actual == to_sorted_tuples(find_near_duplicates_brute_force(rows))
    components = {doc_id: component for doc_id, _, component, _ in actual}
    assert [components[doc_id] for doc_id in (30, 41, 42, 12, 13, 10)] == [
        21,
        40,
        42,
        12,
        11,
        10,
    ]


def test_skewed_groups_are_split_into_small_tiles_without_losing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(banding, "ENTRIES_PER_SHARD", 2000)
    max_tile_sizes = []
    original_compare = linking._compare

    def spy_on_compare(tiles_df, *args):
        max_tile_sizes.append(
            max(size for _, size in tiles_df.groupBy("tile").count().collect())
        )
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(linking, "_compare", spy_on_compare)
    base_text, passage = prose(7, 150), prose(8, 70)
    texts = [base_text] * 150 + [
        replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(150)
    ]
    texts += [
        replace_random_words(text, seed + 500, 2)
        for seed, text in enumerate(texts[150:220])
    ]
    texts += [
        f"{passage} {prose(100 + seed % 70, 30)} end{seed}" for seed in range(100)
    ]
    rows = list(enumerate(texts))
    assert to_sorted_tuples(
        near_duplicate_components(documents(spark, rows))
    ) == to_sorted_tuples(find_near_duplicates_brute_force(rows))
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 45


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(doc_id, "extra") for doc_id in (1, 2, 3, 4, None, 6, 8, 9, 10, 11, 12)]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "key")
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
