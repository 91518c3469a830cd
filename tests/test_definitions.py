"""Tests that every job with an exact result matches the schema and rows of its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from branchwork.definitions import load_sql_definition, has_sql_definition
from branchwork.jobs import JOBS
from branchwork.plans.run import Run
from branchwork.sources.tables import GROUPS
from tests.support import assert_matches_sql, physical_plan, get_sample_dir

EXACT_JOBS = [name for name in JOBS if has_sql_definition(name)]
SCENARIOS = ("sample", "unruly", "unruly without broadcasts", "empty")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df):
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, folder, name):
    folder = folder or get_sample_dir("sf0.01")
    result_df = JOBS[name](spark, folder)
    assert_scalable(result_df)
    assert_matches_sql(result_df, folder, load_sql_definition(name))


@pytest.fixture(scope="module")
def guarded_writes(shuffling_spark):
    """Check the plan of every release and intermediate result written by the session that simulates large tables."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        if writer._df.sparkSession is shuffling_spark:
            assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield


@pytest.fixture(scope="module")
def checks(request, spark, shuffling_spark, unruly, empty, guarded_writes):
    """Run the selected checks concurrently, since on tables this small each one mostly waits for Spark."""
    scenarios = dict(
        zip(
            SCENARIOS,
            [(spark, None), (spark, unruly), (shuffling_spark, unruly), (spark, empty)],
        )
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["setup"], case["name"]): pool.submit(
            check, *scenarios[case["setup"]], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_plan_check_detects_cross_join_in_rebuild(
    shuffling_spark, unruly, guarded_writes
):
    with pytest.raises(AssertionError, match="CartesianProduct"):
        run = Run.start(shuffling_spark, "test", unruly)
        run.publish(GROUPS, run.read(GROUPS).join(shuffling_spark.range(2)))


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("setup", SCENARIOS)
def test_job_matches_sql_definition(checks, setup, name):
    checks[setup, name].result()
