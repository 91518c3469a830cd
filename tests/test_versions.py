"""Test the status transitions for each step of the version lifecycle."""

import pytest

from branchwork.operators import versions

DELETED = "gone"
STATUSES = [-1, 0, 1, 2, 3, None]

EXPECTED_STATUSES = {
    versions.purge_previous: [-1, 0, 1, DELETED, 3, None],
    versions.purge_expired: [-1, 0, 1, DELETED, DELETED, None],
    versions.promote_staged: [-1, 1, 2, 2, 3, None],
    versions.age_versions: [1, 1, 2, 3, 4, 1],
    versions.roll_back: [-1, 0, DELETED, 1, 2, None],
}


@pytest.fixture
def bridge(spark):
    return spark.createDataFrame(
        [(7, *row) for row in enumerate(STATUSES)], "owner long, child long, status int"
    )


def collect_statuses(bridge_df):
    status_by_child = dict(bridge_df.select("child", "status").collect())
    return [status_by_child.get(child, DELETED) for child in range(len(STATUSES))]


@pytest.mark.parametrize("step", EXPECTED_STATUSES)
def test_lifecycle_step_produces_expected_statuses(bridge, step):
    assert collect_statuses(step(bridge)) == EXPECTED_STATUSES[step]


def test_empty_rebuild_retires_live_version_and_drops_stale_staged_rows(bridge):
    empty_pairs_df = bridge.filter("false").drop("status")
    assert collect_statuses(versions.replace_live(bridge, empty_pairs_df)) == [
        1,
        DELETED,
        2,
        DELETED,
        DELETED,
        1,
    ]


def test_rollback_is_noop_without_previous_version(bridge):
    assert collect_statuses(versions.roll_back(versions.purge_previous(bridge))) == [
        -1,
        0,
        1,
        DELETED,
        3,
        None,
    ]
