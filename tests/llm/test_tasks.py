"""Tests for size-based broadcast joins and for restoring the session config after overlapping writes."""

import pytest

from branchwork.llm import tasks
from branchwork.llm.tasks import join_annotations
from tests.support import physical_plan


@pytest.mark.parametrize("count, is_broadcast", [(1_000, True), (4_000_000, False)])
def test_annotation_broadcast_uses_measured_size_regardless_of_compression(
    spark, count, is_broadcast
):
    joined_df = join_annotations(
        spark.range(10**10), spark.range(count), "id", "left_anti"
    )
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_overlapping_writes_restore_config_after_both_finish(spark):
    first_override, second_override = (
        tasks.session_setting(spark, tasks._SHUFFLE_CLEANUP_CONF, "true")
        for _ in range(2)
    )
    original_value = spark.conf.get(tasks._SHUFFLE_CLEANUP_CONF)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(tasks._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(tasks._SHUFFLE_CLEANUP_CONF) == original_value == "false"
