"""Connected components by distributed union-find."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import mix64
from curbflow.llm.frames import shard_count, stored
from curbflow.llm.tasks import map_groups
from curbflow.operators.joins import LookupTable

LINKS_PER_SHARD = 1_000_000


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``size - 1`` to the smallest node in its connected component."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def connected_components(links: DataFrame, level: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the (``left``, ``right``) edges.

    A component is identified by one of its nodes. Edges are hash-partitioned into shards of bounded size, so
    high-degree nodes do not cause skew, and each shard runs union-find. Each node then takes its minimum-rank root
    across all shards as its parent, and nodes with the same parent are contracted into one node for the next level.
    Ranks are randomized at each level, which shrinks the graph by a constant fraction, so even a long chain needs
    only a logarithmic number of levels.
    """
    links = stored(links)
    num_shards = shard_count(links.count(), LINKS_PER_SHARD)
    sharded = links.withColumn(
        "shard", F.pmod(F.xxhash64("left", "right"), F.lit(num_shards))
    )
    forest = stored(
        map_groups(
            sharded,
            "shard",
            partial(_find_local_roots, level),
            "node BIGINT, root BIGINT, rank BIGINT",
        )
    )
    if num_shards == 1:
        return forest.selectExpr("node", "root AS component")

    parents = stored(
        forest.groupBy("node").agg(F.min_by("root", "rank").alias("parent"))
    )
    edges = forest.join(parents.withColumnRenamed("parent", "left"), "node")
    edges = LookupTable(
        parents.selectExpr("node AS root", "parent AS right"), ["root"]
    ).joined_to(edges)
    contracted = edges.where("left != right").selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    components = connected_components(
        contracted.distinct(), level + 1
    ).withColumnRenamed("node", "parent")
    assignments = LookupTable(components, ["parent"]).joined_to(parents, "left")
    return stored(
        assignments.select("node", F.coalesce("component", "parent").alias("component"))
    )


def _find_local_roots(level: int, links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + level).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = union_find(len(ranks), *inverse.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
