"""Cluster groups of candidate texts into near-duplicates using exact Jaccard similarity.

Texts are compared in tiles of bounded size, and each tile returns a spanning forest rather than all matching pairs.
A group that fits in one block is a single tile. Larger groups take two passes:

1. Compare the texts in each block with each other and with the group's leader. This connects a cluster of
   near-duplicates in linear time.
2. If the group still spans multiple components, prune texts that overlap too little with other components to match,
   such as texts that only share a passage. Compare the remaining texts outside the largest component with all
   the others, block by block, so no match is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.arrays import RaggedArray, distinct, group_indices
from curbflow.llm.components import connected_components, union_find
from curbflow.llm.frames import digest, shard_count, stored
from curbflow.llm.tasks import map_groups, map_texts, iter_text_chunks
from curbflow.operators.joins import LookupTable

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 512
SHARD_BYTES = 4 << 20

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match two texts if the intersection of their ``shingles`` is at least ``percent`` percent of the union."""

    shingles: Callable[[pa.Array], RaggedArray]
    percent: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            distinct(row)
            for chunk in iter_text_chunks(texts, BLOCK_BYTES)
            for row in self.shingles(chunk).rows()
        ]

    def links(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def assign_clusters(
    rows: DataFrame, groups: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Add a cluster ID, ``class``, by text ``digest``. Exact duplicates and transitively matching texts share an ID.

    ``groups`` holds the candidate groups, with members identified by the high half of their digest. ``texts`` holds
    every ``text`` and may contain duplicates; only one copy of each candidate is shuffled.
    """
    candidate_lookup = LookupTable(groups.select("member").distinct(), ["member"])
    candidates = candidate_lookup.joined_to(
        texts.select("text", digest("text")["high"].alias("member")), "left_semi"
    ).distinct()
    weight = F.greatest(F.octet_length("text"), F.lit(BLOCK_BYTES // BLOCK_TEXTS))
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "digest": digest("text"),
        "weight": weight,
    }
    nodes = stored(candidates.withColumns(node_columns))

    members = stored(groups.join(nodes.select("member", "node", "weight"), "member"))
    block_counts = stored(
        members.groupBy("leader").agg(
            _block_count(F.sum("weight"), F.count("*")).alias("blocks")
        )
    )
    components = connected_components(
        _compare(
            _within_block_tiles(members.join(block_counts, "leader")), nodes, similarity
        )
    )

    large_groups = block_counts.where("blocks > 1")
    if not large_groups.isEmpty():
        large_group_members = members.join(large_groups, "leader", "left_semi").join(
            components, "node", "left"
        )
        large_group_members = stored(
            large_group_members.withColumn("component", F.coalesce("component", "node"))
        )
        cross_block_edges = _compare(
            _cross_block_tiles(
                _find_unresolved_members(large_group_members, nodes, similarity)
            ),
            nodes,
            similarity,
        )
        components = connected_components(cross_block_edges.union(components))

    cluster_id = F.struct(
        F.col("component").alias("high"), F.lit(0).cast("bigint").alias("low")
    )
    clusters = nodes.join(components, "node").select(
        "digest", cluster_id.alias("class")
    )
    return (
        LookupTable(clusters, ["digest"])
        .joined_to(rows, "left")
        .withColumn("class", F.coalesce("class", "digest"))
    )


def _block_count(weight: Column, text_count: Column) -> Column:
    """Return the number of blocks needed, allowing at least two texts per block regardless of their length."""
    return F.least(F.ceil(weight / BLOCK_BYTES), F.ceil(text_count / 2))


def _within_block_tiles(members: DataFrame) -> DataFrame:
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    member_block = F.array(F.pmod("member", "blocks"))
    blocks = F.when(F.col("member") == F.col("leader"), all_blocks).otherwise(
        member_block
    )
    assignments = members.withColumn("block", F.explode(blocks))
    return assignments.select(
        "node", "weight", F.xxhash64("leader", "block").alias("tile")
    )


def _find_multi_component_keys(rows: DataFrame, key: str) -> LookupTable:
    """Return the values of ``key`` that occur in more than one component."""
    flagged_keys = rows.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    return LookupTable(flagged_keys.where("divided").select(key), [key])


def _find_unresolved_members(
    members: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return members of multi-component groups that could still match a text in another component.

    The fraction of a text's shingles found in any other component is an upper bound on its similarity to those texts.
    """
    members = _find_multi_component_keys(members, "leader").joined_to(
        members, "left_semi"
    )
    texts = stored(
        nodes.select("node", "text").join(
            members.select("node", "component").distinct(), "node"
        )
    )

    def compute_shingle_sets(chunk: pa.Array) -> list[pa.Array]:
        return [
            RaggedArray.of_rows(
                [row.view(np.int64) for row in similarity.sets(chunk)], np.int64
            ).to_arrow()
        ]

    shingles = texts.withColumn(
        "set", map_texts(compute_shingle_sets, "set ARRAY<BIGINT>", "text")["set"]
    )
    shingles = (
        shingles.withColumn("size", F.size("set"))
        .withColumn("shingle", F.explode("set"))
        .drop("text", "set")
    )
    shared_counts = (
        _find_multi_component_keys(shingles, "shingle")
        .joined_to(shingles, "left_semi")
        .groupBy("node", "size")
        .count()
    )
    candidates = shared_counts.where(
        100 * F.col("count") >= similarity.percent * F.col("size").cast("bigint")
    )
    return stored(members.join(candidates, "node", "left_semi"))


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both belong to its largest component.

    The largest component's blocks are numbered last.
    """
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("texts")
    )
    largest = F.max(F.struct("weight", "texts", "component"))
    layouts = component_sizes.groupBy("leader").agg(
        largest["component"].alias("largest"),
        _block_count(largest["weight"], largest["texts"]).alias("inside"),
        _block_count(
            F.sum("weight") - largest["weight"], F.sum("texts") - largest["texts"]
        ).alias("outside"),
    )
    blocks_inside = F.col("inside")
    blocks_outside = F.col("outside")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(
        in_largest, blocks_outside + F.pmod("member", blocks_inside)
    ).otherwise(F.pmod("member", blocks_outside))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, blocks_outside).otherwise(blocks_outside + blocks_inside)
        - 1,
    )
    assignments = members.join(
        stored(layouts.where(blocks_outside > 0)), "leader"
    ).withColumn("partner", F.explode(paired_blocks))
    tile = F.xxhash64("leader", F.least(block, "partner"), F.greatest(block, "partner"))
    return assignments.select("node", "weight", tile.alias("tile"))


def _compare(
    tiles: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connectivity as all matching pairs within the tiles."""
    num_shards = shard_count(tiles.agg(F.sum("weight")).first()[0], SHARD_BYTES)
    tile_texts = tiles.select("tile", "node").join(nodes.select("node", "text"), "node")
    sharded = tile_texts.withColumn("shard", F.pmod("tile", F.lit(num_shards)))
    return map_groups(
        sharded, "shard", partial(_link_tiles, similarity), "left BIGINT, right BIGINT"
    )


def _link_tiles(similarity: JaccardSimilarity, shard: pa.Table) -> pa.Table:
    shingle_sets = similarity.sets(shard["text"].combine_chunks())
    roots = np.arange(len(shingle_sets))
    for tile in group_indices(shard["tile"].to_numpy()).rows():
        roots[tile] = tile[
            _tile_roots([shingle_sets[index] for index in tile], similarity)
        ]
    nodes = shard["node"].to_numpy()
    is_non_root = nodes != nodes[roots]
    return pa.table({"left": nodes[is_non_root], "right": nodes[roots[is_non_root]]})


def _tile_roots(
    shingle_sets: list[np.ndarray], similarity: JaccardSimilarity
) -> np.ndarray:
    """Return, for each shingle set, the index of the first set in its connected component."""
    if len(shingle_sets) == 2:
        intersection_size = len(np.intersect1d(*shingle_sets, assume_unique=True))
        return np.array(
            [
                0,
                (
                    0
                    if similarity.links(
                        intersection_size, len(shingle_sets[0]) + len(shingle_sets[1])
                    )
                    else 1
                ),
            ]
        )
    rows = RaggedArray.of_rows(shingle_sets, np.uint64)
    adjacency = similarity.links(
        _intersection_sizes(rows), rows.sizes[:, None] + rows.sizes
    )
    return union_find(len(shingle_sets), *np.nonzero(adjacency))


def _intersection_sizes(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from the shingle-set incidence matrix, skipping shingles unique to one set."""
    inverted_index = group_indices(shingle_sets.values)
    inverted_index = inverted_index.with_values(
        shingle_sets.owners()[inverted_index.values]
    )
    shared_shingles = np.flatnonzero(inverted_index.sizes > 1)
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        batch = inverted_index.take(
            shared_shingles[start : start + _SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros((len(batch), len(shingle_sets)), np.float32)
        incidence[batch.owners(), batch.values] = 1
        intersection_sizes += incidence.T @ incidence
    return intersection_sizes
