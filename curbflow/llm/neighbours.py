"""Approximate nearest neighbour search by cosine similarity, using multi-probe cross-polytope LSH and exact reranking.

Each vector is indexed in one bucket per hash table, and each query probes its most likely buckets in each table. Exact
similarities are computed within each bucket, and a task emits only the top matches per query. The bucket count scales
with the row count, and the probe count is tuned by measuring recall against brute force on a bounded query sample.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray, run_start_mask
from curbflow.llm.frames import sample, shard_count, stored
from curbflow.llm.polytopes import CrossPolytopeLSH
from curbflow.llm.tasks import map_groups, map_partitions
from curbflow.operators.joins import LookupTable

# Skewed buckets are split into cells of roughly this many vectors and this many queries.
CELL_SIDE = 2048

_QUERIES_PER_PRODUCT = 256
_PAIRS_PER_STEP = 8192
_PROBES_PER_STEP = 1 << 18
_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. The probe count is tuned to reach ``recall`` on up to ``tuning_queries`` distinct queries."""

    k: int = 5
    tables: int = 8
    rows_per_bucket: int = 256
    recall: float = 0.97
    tuning_queries: int = 256


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate ``k`` nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision cosine similarity, and ties are
    broken by smallest id. A query never matches its own id, and gets ``k`` neighbours whenever that many others exist.

    A row is excluded if its id is null, or if its vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension in ``vectors``. Rows sharing an id are treated as one, keeping the
    highest score. Other columns are ignored, and empty input produces empty output.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimensions = (
        vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    vectors, queries = (
        df.where(F.size("embedding") == dimensions).distinct()
        for df in (vectors, queries)
    )
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = stored(
        vectors.withColumn("place", row_number)
        .where(F.col("place") <= config.k + 1)
        .drop("place")
    )
    queries = stored(queries)

    lsh = CrossPolytopeLSH(
        dimensions, config.tables, shard_count(vectors.count(), config.rows_per_bucket)
    )
    indexed = stored(vectors.withColumn("buckets", _lsh_buckets(lsh, 1)))
    sample_ids = [
        vec_id
        for (vec_id,) in vectors.select("vec_id")
        .distinct()
        .limit(config.k + 1)
        .collect()
    ]
    n_expected = F.least(
        F.lit(config.k),
        len(sample_ids) - F.col("query_id").isin(sample_ids).cast("int"),
    )

    def search_with_retry(pending: DataFrame, n_probes: int) -> DataFrame:
        """Find the top matches, retrying with more probes for queries that return too few."""
        query_probes = stored(
            pending.withColumn("buckets", _lsh_buckets(lsh, n_probes))
        )
        matches = stored(
            _top_k_matches(_meet(indexed, query_probes, config.k), config.k)
        )
        complete = matches.where(F.col("rank") == n_expected).select("query_id")
        incomplete = (
            pending.withColumn("query_id", F.col("vec_id"))
            .where(n_expected > 0)
            .join(complete, "query_id", "left_anti")
        )
        if n_probes >= lsh.buckets or incomplete.isEmpty():
            return matches
        retry_matches = search_with_retry(
            stored(incomplete.drop("query_id")), 8 * n_probes
        )
        return matches.join(complete, "query_id", "left_semi").unionByName(
            retry_matches
        )

    n_probes = _tune_probe_count(vectors, queries, lsh, config)
    return search_with_retry(queries, n_probes).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("bigint"), "embedding")
    if dict(rows.dtypes)["embedding"] != "array<float>":
        rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return rows.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squaring."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / _l2_norms(matrix)[:, None]


def _lsh_buckets(lsh: CrossPolytopeLSH, n_probes: int) -> Column:
    step = max(1, min(1024, _PROBES_PER_STEP // n_probes))

    @F.arrow_udf("array<bigint>")
    def buckets(vectors: pa.Array) -> pa.Array:
        chunks = [
            lsh.probes(_normalize_vectors(vectors[start : start + step]), n_probes)
            for start in range(0, len(vectors), step)
        ]
        return RaggedArray.of_rows(
            [row.ravel() for chunk in chunks for row in chunk], np.int64
        ).to_arrow()

    return buckets("embedding")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _meet(indexed: DataFrame, query_probes: DataFrame, k: int) -> DataFrame:
    """Return each query's top matches in every bucket it probes. Skewed buckets are salted into a grid of cells."""
    combined = indexed.withColumn("asks", F.lit(False)).unionByName(
        query_probes.withColumn("asks", F.lit(True))
    )
    entries = combined.withColumn("bucket", F.explode("buckets")).drop("buckets")
    is_query = F.col("asks")
    grid_dims = (
        F.ceil(F.count_if(side) / CELL_SIDE).alias(name)
        for name, side in (("across", is_query), ("down", ~is_query))
    )
    skewed_buckets = (
        entries.groupBy("bucket").agg(*grid_dims).where("greatest(across, down) > 1")
    )
    entries = (
        LookupTable(skewed_buckets, ["bucket"])
        .joined_to(entries, "left")
        .fillna(1, ["across", "down"])
    )

    salt = F.pmod(
        F.xxhash64("vec_id", "embedding"),
        F.when(is_query, F.col("across")).otherwise(F.col("down")),
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_query, F.col("down")).otherwise(F.col("across")) - 1
    )
    salted = (
        entries.where("least(across, down) > 0")
        .withColumn("own", salt)
        .withColumn("other", F.explode(other_salts))
    )
    cell_id = F.when(is_query, F.xxhash64("bucket", "own", "other")).otherwise(
        F.xxhash64("bucket", "other", "own")
    )
    cells = salted.select(cell_id.alias("cell"), "asks", "vec_id", "embedding")
    return map_groups(cells, "cell", partial(_search_cell, k), _MATCH_SCHEMA)


def _search_cell(k: int, cell: pa.Table) -> pa.Table:
    is_query = cell["asks"].to_numpy()
    ids = cell["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(cell["embedding"])
    query_idx, row_idx, scores = _find_nearest(
        ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query], k
    )
    return pa.table(
        {
            "query_id": ids[is_query][query_idx],
            "vec_id": ids[~is_query][row_idx],
            "score": scores,
        }
    )


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and similarities for enough top matches per query to cover k distinct ids.

    Candidates are selected by matrix multiplication. Its rounding error depends on row position, so the final cosine
    similarities are recomputed pairwise. This makes identical vectors tie exactly, whichever task scores them.
    """
    k = min(k + len(row_ids) - len(np.unique(row_ids)), len(rows))
    query_norms = _l2_norms(queries)
    row_norms = _l2_norms(rows)
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start in range(0, len(queries) if k else 0, _QUERIES_PER_PRODUCT):
        chunk = slice(start, start + _QUERIES_PER_PRODUCT)
        approx_scores = queries[chunk] @ rows.T / (query_norms[chunk, None] * row_norms)
        approx_scores[query_ids[chunk, None] == row_ids] = -np.inf
        query_idx, row_idx = np.nonzero(
            approx_scores > np.partition(approx_scores, -k, axis=1)[:, [-k]] - 1e-9
        )
        query_idx += start
        scores = np.empty(len(query_idx))
        for pair_start in range(0, len(query_idx), _PAIRS_PER_STEP):
            pairs = slice(pair_start, pair_start + _PAIRS_PER_STEP)
            scores[pairs] = (queries[query_idx[pairs]] * rows[row_idx[pairs]]).sum(
                axis=1
            )
        scores /= query_norms[query_idx] * row_norms[row_idx]
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        positions = np.arange(len(order))
        top_k = order[
            positions - np.maximum.accumulate(positions * run_start_mask(query_idx)) < k
        ]
        results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _tune_probe_count(
    vectors: DataFrame, queries: DataFrame, lsh: CrossPolytopeLSH, config: SearchConfig
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of the queries."""
    distinct_queries = stored(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    sampled = sample(distinct_queries, config.tuning_queries, "embedding").toArrow()
    if not len(sampled):
        return 1
    ids = sampled["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(sampled["embedding"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, row_idx, scores = _find_nearest(
                ids,
                matrix,
                batch["vec_id"].to_numpy(),
                _to_scaled_matrix(batch["embedding"]),
                config.k,
            )
            yield batch.take(row_idx).append_column(
                "query", pa.array(query_idx)
            ).append_column("score", pa.array(scores))

    schema = f"{vectors.schema.toDDL()}, query BIGINT, score DOUBLE"
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ground_truth = (
        map_partitions(vectors, search_brute_force, schema)
        .withColumn("rank", rank)
        .where(F.col("rank") <= config.k)
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    unit_queries = _normalize_vectors(sampled["embedding"])
    true_buckets = lsh.probes(_normalize_vectors(ground_truth["embedding"]), 1)
    query_indices = ground_truth["query"].to_numpy()
    min_probes = np.full(len(ground_truth), np.inf)
    probe_limit = 4
    while np.isfinite(min_probes).mean() < config.recall:
        probe_limit *= 4
        missed = np.flatnonzero(np.isinf(min_probes))
        step = max(1, _PROBES_PER_STEP // probe_limit)
        for chunk in np.split(missed, range(step, len(missed), step)):
            hits = (
                lsh.probes(unit_queries[query_indices[chunk]], probe_limit)
                == true_buckets[chunk]
            ).any(axis=1)
            min_probes[chunk] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    n_probes = int(np.quantile(min_probes, config.recall, method="inverted_cdf"))
    recall = (min_probes <= n_probes).mean()
    log.info(
        "%d probes of %d buckets a table reach recall %.3f on %d queries",
        n_probes,
        lsh.buckets,
        recall,
        len(ids),
    )
    return n_probes
