"""Ledger jobs return the same rows on the large-table code paths, which bound task size and minimize shuffles."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from branchwork.definitions import load_sql_definition
from branchwork.jobs import JOBS
from branchwork.models import anomalies
from branchwork.operators import netting, skew
from branchwork.plans import intake
from branchwork.plans.run import Run
from branchwork.sources.catalog import read_table, stream_table
from branchwork.sources.folders import materialize
from branchwork.sources.products import SALES_COMMISSIONS, SALES_COMMISSIONS_JOURNAL
from branchwork.sources.tables import HISTORY, LEDGER
from branchwork.streaming import batches
from branchwork.streaming import sales as sales_streams
from tests.networks import make_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    physical_plan,
    count_rows_per_partition,
    count_stored_rows,
    write_rows,
    write_tables,
)

ROWS_PER_TASK = 400
START = datetime(2022, 5, 2)


def payment(number):
    """Build a payment row. Most are unique, but every fifth repeats with a null seller and every seventh has seller 3."""
    posted_at = START + timedelta(minutes=7 * number)
    if number % 5 == 0:
        return 2, None, 202206, "FONDO", Decimal(9), posted_at, None
    seller = 3 if number % 7 == 0 else 3 + number // 2
    return (
        2 + number % 40,
        seller,
        202205 + number % 2,
        f"POUT{1 + number % 3}",
        Decimal(number % 90),
        posted_at,
        None,
    )


def make_reversal(earner, seller, period, code, amount, posted_at, _):
    posted_at = posted_at if posted_at and posted_at.minute else None
    return earner, seller, period, code and code.lower(), -amount, posted_at, "returned"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    payments = [
        *map(payment, range(5000)),
        (2, 4, None, None, Decimal(1), None, None),
        (2, None, 202206),
    ]
    reversals = [
        make_reversal(*row) for row in (*map(payment, range(0, 5400, 9)), payments[-2])
    ]
    sales = [
        (2, 3 + number // 2, 202204 + number % 3, Decimal(1 + number % 70), START)
        for number in range(3000)
    ]
    tables = {
        LEDGER: make_rows(
            LEDGER, *payments, *reversals, *payments[::50], *reversals[::50]
        ),
        HISTORY: make_rows(HISTORY, *sales, *sales[::50], (2, 4, None, Decimal(500))),
    }
    return write_tables(tmp_path_factory.mktemp("ledger"), tables)


@pytest.fixture
def large_spark(shuffling_spark):
    """Yield a session in which the small test tables need more tasks than there are shuffle partitions."""
    with mock.patch.object(skew, "ROWS_PER_TASK", ROWS_PER_TASK, create=True):
        yield shuffling_spark


@contextmanager
def written_plans():
    """Yield a list that is populated on exit with the physical plan of every Parquet write in the block."""
    plans = []
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        yield plans
    plans.extend(physical_plan(call.args[0]._df) for call in write_spy.call_args_list)


@contextmanager
def reads_of(spark, owner, name):
    """Patch the named function and yield an accumulator that counts rows read from the DataFrames it returns."""
    read_counter = spark.sparkContext.accumulator(0)
    original = getattr(owner, name)
    with mock.patch.object(
        owner, name, lambda *args: with_read_counter(original(*args), read_counter)
    ):
        yield read_counter


def assert_groups_in_bounded_tasks(plan):
    """Assert that the first shuffle precedes any aggregation and has more partitions than the session's eight."""
    first_shuffle = plan.rpartition("Exchange")[2]
    assert "Aggregate" not in first_shuffle
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", first_shuffle)[1]) > 8


def get_file_row_counts(output, table):
    return [
        pq.read_metadata(file).num_rows
        for file in Path(output, table.name).rglob("*.parquet")
    ]


def test_partition_size_stays_bounded_as_row_count_grows(large_spark):
    for row_count in (5_000, 20_000):
        sizes = count_rows_per_partition(
            skew.repartition_by_row_count(large_spark.range(row_count, numPartitions=1))
        )
        assert sum(sizes) == row_count and max(sizes) < 1.2 * ROWS_PER_TASK


@pytest.mark.parametrize("most_hot_keys", [1, 1_000], ids=["even", "crowded"])
def test_netting_flags_candidates_in_one_shuffle(
    large_spark, source, output, monkeypatch, most_hot_keys
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", most_hot_keys)
    with written_plans() as plans:
        reversals = JOBS["net_ledger"](large_spark, source, output)
    assert_matches_sql(reversals, source, load_sql_definition("net_ledger"))
    netted = read_table(large_spark, output, LEDGER)
    distinct = read_table(large_spark, source, LEDGER).distinct()
    cancelled = distinct.exceptAll(netted).selectExpr("count(*)", "sum(importe)")
    assert_same_rows(cancelled, [(2 * reversals.filter("matched").count(), 0)])
    assert netted.exceptAll(distinct).isEmpty()
    assert plans[0].count("Exchange") == plans[0].count("FileScan")
    assert not any("Join" in plan for plan in (plans[0], *plans[-2:]))


def test_netting_scans_ledger_twice_and_reads_reversals_only_from_pairs(
    large_spark, source, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 1)
    with written_plans() as plans, reads_of(large_spark, Run, "read") as ledger_reads:
        JOBS["net_ledger"](large_spark, source)
    assert ledger_reads.value == 2 * read_table(large_spark, source, LEDGER).count()
    assert plans[-2].count("FileScan") == 1


def test_netting_candidates_are_clustered_within_files(
    large_spark, source, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 1)
    materialized = materialize(
        netting._deduplicate_and_flag_candidates(
            read_table(large_spark, source, LEDGER)
        )
    )
    file_flags = [
        pq.read_table(urlparse(file).path)["is_contested"].to_pylist()
        for file in materialized.inputFiles()
    ]
    assert any(map(any, file_flags)) and all(
        flags == sorted(flags) for flags in file_flags
    )


@pytest.mark.parametrize("most_hot_keys", [1, 1_000], ids=["even", "crowded"])
def test_netting_deduplication_is_null_safe(
    large_spark, tmp_path, output, monkeypatch, most_hot_keys
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", most_hot_keys)
    amounts = [None, *map(Decimal, (-5, 0, 5))]
    rows = list(
        product(
            [None, 2],
            [None, 3],
            [None, 202206],
            [None, "a", "A"],
            amounts,
            [None, START],
            [None, ""],
        )
    )
    unmatched = (2, 3, 202206, "b", Decimal(-5), None, None)
    source = write_tables(
        tmp_path / "source",
        {LEDGER: make_rows(LEDGER, *rows * 3, unmatched, unmatched)},
    )
    assert_matches_sql(
        JOBS["net_ledger"](large_spark, source, output),
        source,
        load_sql_definition("net_ledger"),
    )
    assert_same_rows(
        read_table(large_spark, output, LEDGER),
        [unmatched, *(row for row in rows if not row[4])],
    )


def test_netting_handles_empty_ledger(large_spark, empty, output):
    assert JOBS["net_ledger"](large_spark, empty, output).isEmpty()
    assert read_table(large_spark, output, LEDGER).isEmpty()


def test_payments_join_sales_with_one_ledger_shuffle(large_spark, source):
    history = read_table(large_spark, source, HISTORY).distinct()
    sales = history.selectExpr("clave", "periodo", "double(puntos) AS points")
    with written_plans() as plans:
        scored = anomalies._score_payments(
            read_table(large_spark, source, LEDGER), sales
        )
    expected_sql = f"""
        WITH sales AS (SELECT DISTINCT clave AS fuente, periodo, puntos::DOUBLE AS points FROM {HISTORY.name})
        SELECT destino, periodo, fuente, upper(codigo) AS code, importe, count(*) AS copies, points, usual_points
        FROM (SELECT DISTINCT * FROM {LEDGER.name})
        LEFT JOIN sales USING (fuente, periodo)
        LEFT JOIN (SELECT fuente, avg(points) AS usual_points FROM sales GROUP BY ALL) USING (fuente)
        GROUP BY ALL"""
    columns = "destino periodo fuente code importe copies points usual_points".split()
    assert_matches_sql(scored.select(columns), source, expected_sql)
    non_skewed_plan = plans[0].partition("FileScan")[0]
    assert len(re.findall(r"\bExchange", non_skewed_plan)) == 1


def test_duplicates_are_counted_in_bounded_tasks(large_spark, source, output):
    with written_plans() as plans:
        duplicates = JOBS["repeated_payments"](large_spark, source, output)
    assert_matches_sql(duplicates, source, load_sql_definition("repeated_payments"))
    assert_matches_sql(
        read_table(large_spark, output, LEDGER),
        source,
        f"SELECT DISTINCT * FROM {LEDGER.name}",
    )
    assert_groups_in_bounded_tasks(plans[0])


def test_large_batch_is_deduplicated_in_bounded_tasks(large_spark, source):
    with written_plans() as plans:
        weeks = JOBS["stream_earner_weeks"](large_spark, source)
    assert_matches_sql(weeks, source, load_sql_definition("stream_earner_weeks"))
    assert_groups_in_bounded_tasks(plans[0])


def test_large_batch_from_two_streams_is_deduplicated_in_bounded_tasks(
    large_spark, source
):
    with written_plans() as plans:
        outcomes = JOBS["stream_sales_commissions"](large_spark, source)
    assert_matches_sql(
        outcomes, source, load_sql_definition("stream_sales_commissions")
    )
    assert_groups_in_bounded_tasks(plans[0])


@pytest.mark.parametrize(
    "files_per_batch", [None, 1], ids=["at once", "with repeats in a later batch"]
)
def test_large_batches_are_summed_and_written_in_bounded_tasks(
    large_spark, source, tmp_path, output, files_per_batch
):
    input_dir = tmp_path / "inbox"
    for table in (HISTORY, LEDGER):
        rows = pq.read_table(f"{source}/{table.name}.parquet").to_pylist()
        for index, part in enumerate([rows[:2000], rows[1000:]]):
            write_rows(
                input_dir / f"{table.name}.parquet" / f"part-{index}.parquet",
                table,
                part,
            )
    with written_plans() as plans:
        outcomes = JOBS["stream_sales_commissions"](
            large_spark, str(input_dir), output, files_per_batch
        )
    assert_matches_sql(
        outcomes, source, load_sql_definition("stream_sales_commissions")
    )
    for table in (SALES_COMMISSIONS_JOURNAL, SALES_COMMISSIONS):
        assert max(get_file_row_counts(output, table)) < 1.5 * ROWS_PER_TASK
    assert_groups_in_bounded_tasks(plans[-1].partition("FileScan")[0])


def test_large_batch_and_its_journal_are_each_read_twice(
    large_spark, source, output, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 1)
    with (
        reads_of(large_spark, sales_streams, "stream_table") as batch_reads,
        reads_of(large_spark, Run, "written") as journal_reads,
    ):
        JOBS["stream_sales_commissions"](large_spark, source, output)
    input_count = sum(
        read_table(large_spark, source, table).count() for table in (HISTORY, LEDGER)
    )
    assert (batch_reads.value, journal_reads.value) == (
        2 * input_count,
        2 * count_stored_rows(output, SALES_COMMISSIONS_JOURNAL),
    )


def test_large_batches_with_duplicates_and_nulls_count_each_row_once(
    large_spark, tmp_path, output
):
    members = range(1, 600)
    sales = make_rows(
        HISTORY,
        *((None, member, 202206, None) for member in members),
        (2, 0, 202206, 5),
        (2, 3, None, 5),
    )
    payments = make_rows(
        LEDGER,
        *((None, member, 202206, None, 2) for member in members),
        (2, None, 202206, "FONDO", 9),
    )
    for index, (history, ledger) in enumerate(
        [(sales * 2, payments * 2), (sales, payments), ([], [])]
    ):
        write_rows(
            tmp_path / "inbox" / f"{HISTORY.name}.parquet" / f"part-{index}.parquet",
            HISTORY,
            history,
        )
        write_rows(
            tmp_path / "inbox" / f"{LEDGER.name}.parquet" / f"part-{index}.parquet",
            LEDGER,
            ledger,
        )
        outcomes = JOBS["stream_sales_commissions"](
            large_spark, str(tmp_path / "inbox"), output
        )
        assert_same_rows(
            outcomes, [(member, 202206, 0, 2, "unbacked") for member in members]
        )


@pytest.mark.parametrize("split_by", ["period", None])
def test_null_keys_are_grouped_for_writing_in_one_shuffle(large_spark, split_by):
    df = large_spark.range(6000).selectExpr(
        "nullif(id % 3, 0) AS period", "nullif(id % 1000, 0) AS member"
    )
    grouped = skew.grouped_for_writing(df, split_by, df.columns, ["count(*) AS copies"])
    assert physical_plan(grouped).count("Exchange") == 1
    assert_groups_in_bounded_tasks(physical_plan(grouped))
    assert_same_rows(grouped, df.groupBy(*df.columns).count())


def test_hot_key_is_preaggregated_before_shuffle(large_spark, source, output):
    columns = (
        "if(id % 2 = 0, 0, id) AS clave",
        "202206 AS periodo",
        "1 AS points",
        "2 AS commission",
    )
    run = Run.start(large_spark, "sums", source, output)
    with mock.patch.object(
        batches, "grouped_for_writing", wraps=skew.grouped_for_writing
    ) as group_spy:
        batches.append_batch(
            run, SALES_COMMISSIONS, large_spark.range(6000).selectExpr(*columns)
        )
    expected = [
        (0, 202206, 3000, 6000, "ok"),
        *((member, 202206, 1, 2, "ok") for member in range(1, 6000, 2)),
    ]
    assert_same_rows(run.published(SALES_COMMISSIONS), expected)
    assert group_spy.call_args.args[0].count() == 3000


def test_stream_reads_small_splits_and_restores_session_config(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_SPLIT_BYTES", 10_000, raising=False)
    original_max_bytes = spark._jconf.filesMaxPartitionBytes()
    split_counts = []
    run = Run.start(spark, "splits", source, output)
    ledger = stream_table(spark, source, LEDGER)
    batches.process_stream(
        run,
        [LEDGER],
        ledger,
        lambda _, df: split_counts.append(df.rdd.getNumPartitions()),
    )
    assert (
        sum(split_counts)
        >= Path(source, f"{LEDGER.name}.parquet").stat().st_size / 10_000
        > 1
    )
    assert spark._jconf.filesMaxPartitionBytes() == original_max_bytes


def test_audit_sample_is_drawn_in_bounded_tasks(large_spark, source):
    with written_plans() as plans:
        sample = JOBS["ledger_audit_sample"](large_spark, source)
    assert_matches_sql(sample, source, load_sql_definition("ledger_audit_sample"))
    assert_groups_in_bounded_tasks(plans[0])


@pytest.mark.parametrize("job", ["sync_changed_periods", "land_source_tables"])
def test_table_copies_are_written_in_bounded_tasks(large_spark, source, output, job):
    JOBS[job](large_spark, source, output)
    for table in (HISTORY, LEDGER):
        target_df = read_table(large_spark, output, table)
        assert_matches_sql(target_df, source, f"SELECT * FROM {table.name}")
        file_row_counts = (
            target_df.selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
            .collect()
        )
        assert max(count for _, count in file_row_counts) < 1.5 * ROWS_PER_TASK


def test_changed_rows_are_counted_in_bounded_tasks(large_spark, source):
    changes = JOBS["sync_changed_periods"](large_spark, source)
    assert_groups_in_bounded_tasks(physical_plan(changes).rpartition("FileScan")[0])
    assert all(
        row.rows_added == row.row_count and row.rows_removed == 0
        for row in changes.collect()
    )


def test_sync_scans_source_only_to_compare_and_copy(large_spark, source):
    with (
        reads_of(large_spark, intake, "read_table") as source_reads,
        reads_of(large_spark, Run, "written") as target_reads,
    ):
        changes = JOBS["sync_changed_periods"](large_spark, source).collect()
    total_rows = sum(row.row_count for row in changes)
    assert (source_reads.value, target_reads.value) == (2 * total_rows, total_rows)


def test_large_sync_counts_duplicates_and_rows_in_null_or_deleted_periods(
    large_spark, tmp_path, output
):
    def sync(name, rows):
        source_dir = write_tables(tmp_path / name, {LEDGER: make_rows(LEDGER, *rows)})
        changes = JOBS["sync_changed_periods"](large_spark, source_dir, output)
        assert_matches_sql(
            read_table(large_spark, output, LEDGER),
            source_dir,
            f"SELECT * FROM {LEDGER.name}",
        )
        return changes.select("periodo", "rows_added", "rows_removed", "row_count")

    without_period = [(2, seller, None) for seller in range(900)]
    with_period = [(None, None, 202206)] * 500
    assert_same_rows(
        sync("first", without_period + with_period),
        [(None, 900, 0, 900), (202206, 500, 0, 500)],
    )
    assert_same_rows(
        sync("second", without_period[1:] * 2),
        [(None, 899, 1, 1798), (202206, 0, 500, 0)],
    )
    assert_same_rows(sync("empty", []), [(None, 0, 1798, 0)])


@pytest.mark.parametrize(
    "period",
    [
        "nullif(id % 3, 0)",
        "CAST(NULL AS int)",
        "if(id % 5 = 0, 0, id % 40)",
        "date_from_unix_date(int(id % 2))",
    ],
    ids=["some null", "all null", "one large", "dates"],
)
def test_repartition_for_write_builds_bounded_single_period_tasks_in_two_scans(
    large_spark, output, period
):
    columns = f"{period} AS period", "if(id % 7 = 0, NULL, id) AS member"
    large_spark.range(6000).selectExpr(*columns).write.parquet(output)
    df = large_spark.read.parquet(output)
    read_counter = large_spark.sparkContext.accumulator(0)
    rows = (
        skew.repartition_for_write(with_read_counter(df, read_counter), "period")
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert read_counter.value == 2 * 6000
    assert_same_rows([row[:2] for row in rows], df)
    sizes = Counter(task for _, _, task in rows)
    assert max(sizes.values()) < 1.5 * ROWS_PER_TASK and len(
        {(value, task) for value, _, task in rows}
    ) == len(sizes)


def test_repartition_for_write_colocates_adjacent_rows(
    large_spark, output, monkeypatch
):
    monkeypatch.setattr(skew, "RUNS_PER_TASK", ROWS_PER_TASK // 10)
    large_spark.range(3000, numPartitions=1).selectExpr(
        "id", "0 AS period"
    ).write.parquet(output)
    repartitioned = skew.repartition_for_write(
        large_spark.read.parquet(output), "period"
    )
    assert len(count_rows_per_partition(repartitioned)) > 5
    assert (
        repartitioned.selectExpr("id div 10", "spark_partition_id()").distinct().count()
        == 300
    )


def test_repartition_for_write_preserves_rows_when_partition_counts_are_stale(
    large_spark,
):
    df = large_spark.range(3000).selectExpr("id", "id % 3 AS period")
    assert_same_rows(skew.repartition_for_write(df, "period", {0: 1000, 1: 0}), df)
