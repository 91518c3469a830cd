"""Strongly connected components (SCCs) match the results of a brute-force reachability search."""

import random
from itertools import pairwise

import pytest

from branchwork.operators.rings import (
    EDGES_PER_TASK,
    find_strongly_connected_components,
)
from tests.support import assert_same_rows, create_int_df


def build_test_graphs():
    rng = random.Random(5)
    long_cycle = list(range(100, 160))
    return {
        1: [
            *pairwise([*long_cycle, long_cycle[0]]),
            (130, 1),
            (1, 2),
            (2, 3),
            (3, 2),
            (3, 2),
            (4, 4),
        ],
        2: [(rng.randrange(40), rng.randrange(40)) for _ in range(55)],
        3: [
            edge
            for node in range(0, 24, 2)
            for edge in [(node, node + 1), (node + 1, node), (node + 1, node + 2)]
        ],
        4: list(pairwise(range(10))),
    }


def brute_force_sccs(edges):
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in reachable:
        for src, dst in edges:
            reachable[src] |= reachable[dst]
    sccs = {
        node: [other for other in targets if node in reachable[other]]
        for node, targets in reachable.items()
    }
    return [(node, min(scc), len(scc)) for node, scc in sccs.items() if len(scc) > 1]


@pytest.mark.parametrize("arrows_per_task", [EDGES_PER_TASK, 15, 0])
def test_sccs_match_brute_force_regardless_of_edges_per_task(spark, arrows_per_task):
    rows = [
        (graph, *edge) for graph, edges in build_test_graphs().items() for edge in edges
    ]
    expected = [
        (graph, *row)
        for graph, edges in build_test_graphs().items()
        for row in brute_force_sccs(edges)
    ]
    assert_same_rows(
        find_strongly_connected_components(
            create_int_df(spark, rows, "graph tail head"), arrows_per_task
        ),
        expected,
    )
