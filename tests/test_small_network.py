"""Test jobs against hand-calculated results for the 15-member network."""

from decimal import Decimal

import pytest
from branchwork.operators.ledger import generation_pairs
from branchwork.plans import rebuild, steps
from branchwork.reports import activity, placement
from branchwork.sources.catalog import read_table
from branchwork.sources.tables import LEDGER
from tests.support import assert_same_rows

CHILDREN_BY_OWNER = {
    placement.subtree_pairs: {
        **{
            2: [3, 4, 5, 6, 7, 8, 10],
            3: [4, 5, 6],
            4: [5, 6],
            5: [6],
            7: [8],
            11: [12],
        },
        **{13: [14, 15], 14: [13, 15], 15: [13, 14]},
    },
    placement.breakaway_heads: {2: [7], 3: [4], 14: [13, 15], 15: [13, 14]},
    placement.breakaway_members: {
        2: [7, 8],
        3: [4, 5, 6],
        14: [13, 14, 15],
        15: [13, 14, 15],
    },
    placement.current_leader_descendants: {
        2: [3, 4, 5, 6, 7, 8, 10],
        4: [5, 6],
        7: [8],
    },
    steps.family_pairs: {
        2: [3, 4, 5, 6, 10],
        4: [5, 6],
        5: [6],
        7: [8],
        11: [12],
        13: [14, 15],
    },
    steps.leader_descendants: {
        2: [3, 4, 5, 6, 7, 8, 10],
        3: [4, 5, 6],
        4: [5, 6],
        7: [8],
        13: [14, 15],
    },
    steps.latest_period_groups: {2: [2, 3, 9], 7: [8]},
    steps.sponsor_edges: {
        1: [2],
        2: [3, 4, 7],
        3: [13, 14],
        4: [5, 6],
        7: [8, 15],
        9: [10],
        11: [12],
    },
    steps.unplaced_recruits: {3: [13, 14]},
    steps.period_members: {2: [3, 13, 14]},
}


def group_children_by_owner(pairs_df):
    children = {}
    for owner, child in sorted(row[:2] for row in pairs_df.collect()):
        children.setdefault(owner, []).append(child)
    return children


@pytest.mark.parametrize("job", CHILDREN_BY_OWNER)
def test_job_returns_expected_owner_child_pairs(spark, small, job):
    assert group_children_by_owner(job(spark, small)) == CHILDREN_BY_OWNER[job]


def test_unplaced_members_and_demoted_leaders_can_be_excluded(spark, small):
    assert set(
        group_children_by_owner(
            steps.family_pairs(spark, small, include_unplaced=False)
        )
    ) == {2, 4, 5, 7, 11}
    assert set(
        group_children_by_owner(
            steps.leader_descendants(spark, small, include_unplaced=False)
        )
    ) == {2, 3, 4, 7}
    assert set(
        group_children_by_owner(
            steps.leader_descendants(spark, small, live_rank_only=True)
        )
    ) == {2, 4, 7, 13}


def test_qualified_leader_counts_cover_three_levels(spark, small):
    assert dict(steps.qualified_leader_counts(spark, small).collect()) == {
        2: 4,
        3: 2,
        4: 2,
        5: 1,
    }


def test_generation_codes_are_configurable(spark, small):
    assert_same_rows(
        generation_pairs(read_table(spark, small, LEDGER), 202206, codes={"otro": 9}),
        [(2, 7, 9)],
    )


def test_returns_count_as_activity_and_missing_sales_do_not(spark, small):
    assert_same_rows(
        activity.active_recruit_metrics(spark, small),
        [
            (0, 1, 5, False),
            (1, 1, 100, False),
            (2, 2, 30, True),
            (3, 1, 15, True),
            (4, 2, 0, True),
            (9, 1, 10, False),
            (11, 1, Decimal("25.50"), True),
        ],
    )


def test_rebuild_performance_maps_values_to_correct_columns(spark, small):
    rebuilt_df = rebuild.rebuild_performance(spark, small).filter(
        "clave = 2 AND registro_activo = 1"
    )
    assert_same_rows(
        rebuilt_df,
        [(2, 1, 1, 102, 110, 102, 1, 3, 3, 4, 100, 6, 8, 10, 2, 12, 14, 1, 4, 2, 30)],
    )


def test_rebuild_descendants_uses_max_generation_without_adding_ledger_pairs(
    spark, small
):
    descendants_df = rebuild.rebuild_descendants(spark, small)
    assert descendants_df.count() == 15
    assert_same_rows(
        descendants_df.filter("acd_generation > 0"),
        [(2, 3, 1, 1), (2, 4, 2, 1), (2, 5, 3, 1)],
    )


def test_generation_labels_use_requested_period(spark, small):
    descendants_df = rebuild.rebuild_descendants(spark, small, closed_period=202205)
    assert_same_rows(descendants_df.filter("acd_generation > 0"), [(2, 6, 1, 1)])
