"""Physical plan properties that affect performance on large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from branchwork.jobs import JOBS
from branchwork.operators.frames import is_broadcastable
from branchwork.operators.members import period_members
from branchwork.operators.versions import missing_from_live
from branchwork.sources.catalog import read_table
from branchwork.sources.tables import MEMBERS, TABLES
from tests.support import physical_plan


def get_scanned_columns(job, *args):
    """Return the source columns that a job scans for its result or for any intermediate write."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        dfs = [job(*args), *(call.args[0]._df for call in write_spy.call_args_list)]
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(map(physical_plan, dfs)))
    return set(re.findall(r"(\w+)#", ",".join(scans))) & {
        column for table in TABLES for column in table.columns
    }


@pytest.mark.parametrize(
    "job, columns",
    [
        ("generation_pairs", "destino fuente periodo codigo"),
        (
            "family_pairs",
            "clave armadoini armadofin armadonum armadodeep nivel_ant registro_activo",
        ),
        (
            "downline_totals",
            "clave armadoini armadofin armadonum armadodeep nivel vta_personal registro_activo",
        ),
        ("late_postings", "periodo registrado puntos importe"),
    ],
)
def test_scans_prune_unused_columns(either_spark, small, job, columns):
    assert get_scanned_columns(JOBS[job], either_spark, small) == set(columns.split())


def test_period_filter_is_pushed_down(spark, small):
    assert "EqualTo(periodo,202206)" in physical_plan(
        JOBS["generation_pairs"](spark, small)
    )


def test_refresh_with_few_candidates_filters_a_large_bridge_before_any_shuffle(
    spark, small
):
    bridge = spark.range(10**9).selectExpr("id AS owner", "id AS child", "1 AS status")
    plan = physical_plan(
        missing_from_live(
            bridge, period_members(read_table(spark, small, MEMBERS), 202207)
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi.*Range",
        plan,
        re.DOTALL,
    )


def test_few_candidates_from_a_large_master_do_not_shuffle_the_bridge(spark):
    bridge = spark.range(10**9).selectExpr("id AS owner", "id AS child", "1 AS status")
    master = spark.range(3_000_000).selectExpr("id div 7 AS owner", "id AS child")
    assert not is_broadcastable(candidates := master.filter("child % 30000 = 0"))
    plan = physical_plan(missing_from_live(bridge, candidates))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi.*Range",
        plan,
        re.DOTALL,
    )
