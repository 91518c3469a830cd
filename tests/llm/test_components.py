"""Tests for connected components using distributed union-find."""

import random

import pytest

from branchwork.llm.components import connected_components
from tests.support import assert_same_rows, create_int_df


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_labels_long_path_and_skewed_star_regardless_of_task_count(
    spark, links_per_task
):
    path = random.Random(1).sample(range(-50, 150), 200)
    star = [(9_999, leaf) for leaf in range(1_000, 1_200)]
    edges_df = create_int_df(
        spark,
        [
            *zip(path, path[1:]),
            *star,
            *star[:9],
            (500, 501),
            (501, 500),
            (7_000, 7_000),
        ],
        "a b",
    )
    expected = [
        *((node, -50) for node in range(-49, 150)),
        *((node, 1_000) for node in [*range(1_001, 1_200), 9_999]),
    ]
    assert_same_rows(
        connected_components(edges_df.repartition(3), links_per_task),
        [*expected, (501, 500)],
    )
