"""Test that union-find and LSH banding results are independent of sharding."""

import random
from collections import defaultdict

import numpy as np
import pytest

from curbflow.llm import banding, components
from curbflow.llm.components import connected_components, union_find
from tests.llm.corpus import build_component_lookup, documents

EDGE_SCHEMA = "left BIGINT, right BIGINT"


def partition(labeled_nodes) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labeled_nodes:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("seed", range(5))
def test_local_union_find_labels_components_by_min_node(seed):
    left, right = np.random.default_rng(seed).integers(300, size=(2, 200))
    find = build_component_lookup(zip(left, right))
    roots = union_find(300, left, right)
    assert partition(enumerate(roots)) == partition(
        (node, find(node)) for node in range(300)
    )
    assert (roots <= np.arange(300)).all()


@pytest.mark.parametrize("links_per_shard", [60, 10**6])
def test_chain_star_and_random_graphs_converge_with_bounded_recursion(
    spark, monkeypatch, links_per_shard
):
    rng, recursive_calls = random.Random(1), []
    edges = [(node, node + 1) for node in range(400)] + [
        (1000, 1000 + node) for node in range(300)
    ]
    edges += [(-rng.randrange(1, 200), -rng.randrange(1, 200)) for _ in range(80)] * 2
    monkeypatch.setattr(components, "LINKS_PER_SHARD", links_per_shard)
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda *args: recursive_calls.append(1) or connected_components(*args),
    )

    actual = connected_components(documents(spark, edges, EDGE_SCHEMA)).collect()
    find = build_component_lookup(edges)
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert partition(actual) == partition((node, find(node)) for node in nodes)
    assert (
        bool(recursive_calls) == (links_per_shard < len(edges))
        and len(recursive_calls) <= 8
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(documents(spark, [], EDGE_SCHEMA)).collect() == []


def test_groups_items_by_shared_bucket_under_skew(spark, monkeypatch):
    monkeypatch.setattr(banding, "ENTRIES_PER_SHARD", 100)
    items = [
        (item, 7 if item % 3 == 0 else 1000 + item, -(item % 250) - 1)
        for item in range(300)
    ] * 2
    items_df = documents(spark, items, "member BIGINT, one BIGINT, other BIGINT")

    groups_df = banding.find_candidate_groups(
        items_df, lambda batch: np.column_stack([batch["one"], batch["other"]]), 1200
    )
    expected = {(0, item) for item in range(0, 300, 3)} | {
        (item, item + offset) for item in range(50) for offset in (0, 250)
    }
    assert sorted(map(tuple, groups_df.collect())) == sorted(expected)
