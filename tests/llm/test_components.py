"""Tests for single-task and multi-level connected components."""

import random

import numpy as np
import pytest

from termshift.llm.components import connected_components, union_find
from termshift.llm.frames import create_local_df
from tests.llm.support import brute_force_components
from tests.support import index_by_key


@pytest.mark.parametrize("seed", range(20))
def test_union_find_matches_brute_force(seed):
    left, right = np.random.default_rng(seed).integers(0, 60, (2, 3 * seed))
    assert dict(enumerate(union_find(left, right, 60))) == brute_force_components(
        range(60), zip(left, right)
    )


@pytest.mark.parametrize("links_per_task", [90, 10_000])
def test_handles_chains_stars_cycles_and_duplicate_edges(spark, links_per_task):
    chain = [(n, n + 1) for n in range(150)]
    star = [(999, n) for n in range(200, 320)]
    edges = [
        *chain,
        *star,
        (400, 401),
        (401, 402),
        (402, 400),
        (400, 401),
        (500, 500),
        (-7, 75),
    ]
    random.Random(0).shuffle(edges)
    edges_df = create_local_df(spark, edges, "left long, right long")
    result = connected_components(edges_df, links_per_task)
    nodes = {node for edge in edges for node in edge}
    assert index_by_key(result, "node", "component") == brute_force_components(
        nodes, edges
    )


@pytest.mark.parametrize("links", [[], [("é", "b"), ("b", "a"), ("y", "x")]])
def test_supports_string_node_ids(spark, links):
    result = connected_components(
        create_local_df(spark, links, "left string, right string"), 2
    )
    assert index_by_key(result, "node", "component") == brute_force_components(
        set().union(*links), links
    )
