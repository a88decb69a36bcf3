"""Check graph algorithms against brute force and verify that they converge in few iterations on long chains."""

import random
from unittest.mock import patch

import pytest

from tamiz.operators import graphs
from tamiz.operators.orphans import cascade_orphans
from tests.building import as_dict, make_df, make_source_schema

NODE_COUNT = 120
CHAIN_LENGTH = 1000


def create_edges_df(spark, edges):
    return make_df(spark, "node bigint, parent bigint", list(edges))


def iterate_until_converged(values, update):
    """Apply `update` to every node until nothing changes."""
    while (updated := {node: update(node, values) for node in values}) != values:
        values = updated
    return values


@pytest.fixture(params=[1, 2])
def tangle(request):
    """Return random edges, mostly to slightly lower node IDs, with a few to higher IDs to create cycles."""
    rng = random.Random(request.param)
    edges = {
        (node, node + rng.choice([-1, -1, -2, -3, -5] * 5 + [2]))
        for node in rng.choices(range(NODE_COUNT), k=170)
    }
    return sorted(edge for edge in edges if edge[1] in range(NODE_COUNT))


@pytest.fixture
def passes():
    with patch.object(
        graphs, "materialize_counting", wraps=graphs.materialize_counting
    ) as spy:
        yield spy


@pytest.fixture
def chain():
    return random.Random(0).sample(range(CHAIN_LENGTH), CHAIN_LENGTH)


def test_connected_components_match_brute_force(spark, tangle):
    def get_min_neighbor_root(node, roots):
        return min(
            roots[endpoint] for edge in tangle if node in edge for endpoint in edge
        )

    expected = iterate_until_converged(
        {node: node for edge in tangle for node in edge}, get_min_neighbor_root
    )
    assert (
        as_dict(
            graphs.connected_components(create_edges_df(spark, tangle)), "node", "root"
        )
        == expected
    )


def test_longest_path_lengths_match_brute_force(spark, tangle):
    def compute_depth(node, depths):
        parent_depths = [depths[parent] for child, parent in tangle if child == node]
        return None if None in parent_depths else max(parent_depths, default=-1) + 1

    expected = {
        node: depth
        for node, depth in iterate_until_converged(
            dict.fromkeys(range(NODE_COUNT)), compute_depth
        ).items()
        if depth != 0
    }
    assert (
        as_dict(
            graphs.longest_path_lengths(create_edges_df(spark, tangle)), "node", "steps"
        )
        == expected
    )


def test_nearest_sources_with_and_nodes_match_brute_force(spark, tangle):
    sources = range(0, NODE_COUNT, 7)
    and_nodes = set(range(3, NODE_COUNT, 7))

    def get_nearest_source(node, results):
        parent_results = [results[parent] for child, parent in tangle if child == node]
        if node in and_nodes:
            return (
                max(parent_results)
                if parent_results and None not in parent_results
                else None
            )
        candidates = [
            (distance + 1, origin) for distance, origin in filter(None, parent_results)
        ]
        return (0, node) if node in sources else min(candidates, default=None)

    expected = iterate_until_converged(
        dict.fromkeys(range(NODE_COUNT)), get_nearest_source
    )
    edges = [edge for edge in tangle if edge[0] not in and_nodes] + [
        (source, None) for source in sources
    ]
    nearest_df = graphs.find_nearest_sources(
        create_edges_df(spark, edges),
        create_edges_df(spark, [edge for edge in tangle if edge[0] in and_nodes]),
    )
    assert {row.node: (row.steps, row.origin) for row in nearest_df.collect()} == {
        node: result for node, result in expected.items() if result
    }


def test_connected_components_converge_quickly_on_long_chain(spark, chain, passes):
    roots = as_dict(
        graphs.connected_components(create_edges_df(spark, zip(chain[1:], chain))),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(chain, 0)
    assert passes.call_count < 15


def test_longest_path_lengths_converge_quickly_on_long_chain(spark, chain, passes):
    path_lengths = as_dict(
        graphs.longest_path_lengths(create_edges_df(spark, zip(chain[1:], chain))),
        "node",
        "steps",
    )
    assert path_lengths == {node: depth for depth, node in enumerate(chain) if depth}
    assert passes.call_count < 15


def test_orphans_cascade_through_long_chain_but_not_cycle(spark, passes):
    chain_rows = [[str(i), str(i - 1)] for i in range(CHAIN_LENGTH)]
    # Key 500 has a duplicate that is orphaned immediately; key 900 has one that is never orphaned.
    extra_rows = [["500", "gone"], ["900", None], ["a", "b"], ["b", "a"]]
    schema = make_source_schema(
        spark,
        {"T": ("ID UP", chain_rows + extra_rows)},
        {"T": "ID"},
        [("T", "UP", "T")],
    )
    expected = {i + 1: i for i in range(901)} | {CHAIN_LENGTH + 1: 0}
    assert as_dict(cascade_orphans(schema), "row_id", "ronda") == expected
    assert passes.call_count < 20
