"""Tests that distributed edge contraction finds the same connected components as the reference implementation."""

import numpy as np

from shelfline.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    compute_spanning_edges,
)
from tests.llm.graphs import reference_connected_components
from tests.support import make_df, settings, values
from tests.test_lost_executors import MANY_TASKS_SETTINGS


def get_non_root_labels(edges):
    return {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }


def test_spanning_edges_point_to_smallest_node_in_component():
    left, right = np.random.default_rng(0).integers(-300, 300, (2, 400))
    assert dict(zip(*compute_spanning_edges(left, right))) == get_non_root_labels(
        zip(left, right)
    )


def test_matches_reference_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(1)
    chain = rng.permutation(1000).tolist()
    edges = [*zip(chain, chain[1:]), *((node, node + 1) for node in range(-500, -2))]
    edges += [
        *((3000, leaf) for leaf in range(2000, 4000)),
        *rng.integers(5000, 6000, (600, 2)).tolist(),
    ]
    with settings(spark, MANY_TASKS_SETTINGS):
        assert values(
            find_connected_components(make_df(spark, EDGE_SCHEMA, edges))
        ) == sorted(get_non_root_labels(edges).items())
