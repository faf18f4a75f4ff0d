"""Tests that cross-polytope LSH search meets recall targets against brute force and returns exact cosine scores."""

import numpy as np
import pytest

from curbflow.llm import jobs, neighbours
from curbflow.llm.neighbours import SearchConfig, nearest_neighbours
from curbflow.llm.polytopes import CrossPolytopeLSH, hadamard_transform
from tests.llm.corpus import documents, read_table_rows, with_clashing_columns

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def recall(results: list, matrix: np.ndarray, query_ids: range) -> float:
    """Return recall@5 against brute-force search. IDs are row indices into ``matrix``.

    Also assert that each query has five neighbours, ranked in order and with exact scores.
    """
    hits = 0
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T
    np.fill_diagonal(cosines, -2)
    assert len(results) == 5 * len(query_ids)
    for query_id in query_ids:
        query_rows = sorted(row for row in results if row.query_id == query_id)
        assert [row["rank"] for row in query_rows] == [1, 2, 3, 4, 5]
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [cosines[query_id, row.vec_id] for row in query_rows], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-cosines[query_id].round(12), kind="stable")[:5])
        )
    return hits / len(results)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


def test_probe_sequence_has_stable_order_and_covers_all_buckets():
    lsh = CrossPolytopeLSH(20, tables=2, buckets=1000)
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(30, 20)))
    all_probes = lsh.probes(vectors, lsh.buckets)
    assert (
        lsh.buckets == 1024
        and (np.sort(all_probes.reshape(30, -1)) == np.arange(2048)).all()
    )
    assert all(
        (lsh.probes(vectors, count) == all_probes[:, :, :count]).all()
        for count in (1, 7, 100)
    )


def test_nearer_vectors_collide_more_often():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeLSH(64, tables=4, buckets=1)
    vectors, noise = rng.normal(size=(2, 500, 64))
    base_buckets, *noisy_buckets = (
        lsh.probes(normalize_rows(vectors + scale * noise), 1)
        for scale in (0, 0.2, 1, 100)
    )
    near_rate, mid_rate, far_rate = (
        (base_buckets == buckets).mean() for buckets in noisy_buckets
    )
    assert near_rate > 0.6 > mid_rate > 0.1 and far_rate < 0.02


def test_job_meets_recall_target(spark, large_dir):
    rows = sorted(
        read_table_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = jobs.embedding_neighbours(spark, large_dir).collect()
    assert (
        recall(
            actual,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
        )
        >= 0.9
    )


def test_recall_with_skewed_buckets_and_queries_outside_tuning_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_SIDE", 64)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 100))[rng.integers(30, size=1500)] + rng.normal(
        0, 0.5, (1500, 100)
    )
    matrix[:500], matrix[500:1000] = matrix[0], matrix[500] + rng.normal(
        0, 0.01, (500, 100)
    )
    vectors_df = documents(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 3 = 0"),
        SearchConfig(rows_per_bucket=2, tuning_queries=60),
    )
    assert recall(result_df.collect(), matrix, range(0, 1500, 3)) >= 0.95


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1e300]),
        (4, [-1e-300, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = with_clashing_columns(
        documents(
            spark,
            [*valid_rows, *enumerate(invalid_embeddings, 5), (None, [1.0, 0.0])],
            VECTOR_SCHEMA,
        )
    )
    actual = sorted(
        map(
            tuple,
            nearest_neighbours(
                vectors_df, vectors_df, SearchConfig(recall=0.1)
            ).collect(),
        )
    )
    assert actual[:6] == [
        (1, 1, 2, 0),
        (1, 2, 3, 0),
        (1, 3, 4, -1),
        (2, 1, 3, 1),
        (2, 2, 1, 0),
        (2, 3, 4, 0),
    ]
    assert len(actual) == 12


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
