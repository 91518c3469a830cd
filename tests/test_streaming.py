"""Test that streaming jobs match their SQL definitions regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from branchwork.definitions import load_sql_definition
from branchwork.jobs import JOBS
from branchwork.plans.maintenance import compact_table
from branchwork.sources.catalog import read_table
from branchwork.sources.products import GENERATION_LABELS, LATEST_GROUPS, get_table
from branchwork.sources.tables import HISTORY, LEDGER, MEMBERS, SchemaError, Table
from branchwork.streaming import batches
from branchwork.streaming.ledger import stream_earner_weeks, stream_generation_labels
from branchwork.streaming.members import (
    stream_refresh_period_members,
    stream_refresh_recruits,
)
from branchwork.streaming.sales import stream_latest_groups, stream_sales_commissions
from tests.networks import make_rows, generate_edge_case_network
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_stored_rows,
    inject_publish_failure,
    write_rows,
)

NETWORK = generate_edge_case_network(seed=1)
STREAMED_TABLES = (MEMBERS, HISTORY, LEDGER)

LAST_BATCH_TABLE_BY_JOB = {
    "stream_refresh_recruits": "app_cli_incorporadas",
    "stream_refresh_period_members": "app_cli_desc",
    "stream_generation_labels": "generation_labels",
    "stream_earner_weeks": "earner_weeks",
    "stream_latest_groups": "latest_groups",
    "stream_downline_sales": "downline_sales",
    "stream_sales_commissions": "sales_commissions",
}


@pytest.fixture
def inbox(tmp_path):
    """Create a source directory with the static tables and an empty folder for each streamed table."""
    for table, rows in NETWORK.items():
        path = tmp_path / "inbox" / f"{table.name}.parquet"
        if table in STREAMED_TABLES:
            path.mkdir(parents=True)
        else:
            write_rows(path, table, rows)
    return str(tmp_path / "inbox")


def write_file_atomically(source_dir, table, rows):
    """Write a hidden file and rename it, since streaming sources require files to appear atomically."""
    table_dir = Path(source_dir) / f"{table.name}.parquet"
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    write_rows(table_dir / f".{filename}", table, rows)
    return (table_dir / f".{filename}").rename(table_dir / filename)


@pytest.mark.parametrize("job", LAST_BATCH_TABLE_BY_JOB)
def test_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, unruly, inbox, output, job
):
    def write_input_chunk(chunk_index):
        for table in STREAMED_TABLES:
            write_file_atomically(inbox, table, NETWORK[table][chunk_index::3])

    write_input_chunk(0)
    write_input_chunk(1)
    with inject_publish_failure(LAST_BATCH_TABLE_BY_JOB[job], "batch-1"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        JOBS[job](spark, inbox, output, files_per_batch=1)
    write_input_chunk(2)
    assert_matches_sql(
        JOBS[job](spark, inbox, output), unruly, load_sql_definition(job)
    )


def test_stream_without_input_files_returns_empty_table(spark, inbox, output):
    assert stream_latest_groups(spark, inbox, output).collect() == []


def test_newer_period_replaces_groups_and_older_period_is_ignored(spark, inbox, output):
    for input_rows, expected in [
        ([(2, 3, 202205), (2, 4, 202205)], [(2, 3, 202205, 1), (2, 4, 202205, 1)]),
        ([(7, 3, 202206), (2, 5, 202205)], [(7, 3, 202206, 1)]),
        ([(7, 3, 202206), (2, 6, 202204), (2, 8, None)], [(7, 3, 202206, 2)]),
    ]:
        write_file_atomically(inbox, HISTORY, make_rows(HISTORY, *input_rows))
        assert_same_rows(stream_latest_groups(spark, inbox, output), expected)


def test_late_commission_updates_outcome_despite_old_file_mtime(spark, inbox, output):
    write_file_atomically(inbox, HISTORY, make_rows(HISTORY, (2, 3, 202206, 100)))
    assert_same_rows(
        stream_sales_commissions(spark, inbox, output), [(3, 202206, 100, 0, "unpaid")]
    )
    os.utime(
        write_file_atomically(
            inbox, LEDGER, make_rows(LEDGER, (2, 3, 202206, "GRUPO", 5))
        ),
        (1e9, 1e9),
    )
    assert_same_rows(
        stream_sales_commissions(spark, inbox, output), [(3, 202206, 100, 5, "ok")]
    )


def test_stream_resumes_after_table_compaction(spark, inbox, output):
    first_sale, second_sale = make_rows(HISTORY, (2, 3, 202205, 100), (2, 3, 202206, 7))
    for sale in (first_sale, second_sale):
        write_file_atomically(inbox, HISTORY, [sale])
    stream_sales_commissions(spark, inbox, output, files_per_batch=1)
    for table in ("sales_commissions", "sales_commissions_journal"):
        compact_table(spark, inbox, table, output)
        files = read_table(spark, output, get_table(table)).inputFiles()
        assert len(files) == 2 and all(".compact_table." in file for file in files)
    write_file_atomically(inbox, HISTORY, [first_sale, {**second_sale, "puntos": 1}])
    expected = [(3, 202205, 100, 0, "unpaid"), (3, 202206, 8, 0, "unpaid")]
    assert_same_rows(stream_sales_commissions(spark, inbox, output), expected)


def test_micro_batch_writes_only_incremental_rows(spark, inbox, output):
    write_file_atomically(
        inbox,
        LEDGER,
        make_rows(LEDGER, *((2, child, 202206, "POUT1") for child in range(3, 103))),
    )
    write_file_atomically(
        inbox,
        HISTORY,
        make_rows(HISTORY, *((2, child, 202206) for child in range(3, 103))),
    )
    for stream in (stream_generation_labels, stream_latest_groups):
        stream(spark, inbox, output)
    write_file_atomically(inbox, LEDGER, make_rows(LEDGER, (2, 3, 202206, "POUT2")))
    write_file_atomically(inbox, HISTORY, make_rows(HISTORY, (2, 3, 202205)))
    labels_df = stream_generation_labels(spark, inbox, output)
    assert labels_df.selectExpr("count(*)", "sum(generation)").first() == (100, 101)
    assert stream_latest_groups(spark, inbox, output).count() == 100
    assert (
        count_stored_rows(output, GENERATION_LABELS),
        count_stored_rows(output, LATEST_GROUPS),
    ) == (101, 100)


def test_stream_auto_compacts_partitions_across_restart(
    spark, unruly, inbox, output, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_PARTS_PER_SLICE", 1)
    for chunk_index in range(3):
        write_file_atomically(inbox, LEDGER, NETWORK[LEDGER][chunk_index::3])
    with inject_publish_failure("earner_weeks", "weeks.batch-2"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream_earner_weeks(spark, inbox, output, files_per_batch=1)
    weeks_df = stream_earner_weeks(spark, inbox, output)
    assert_matches_sql(weeks_df, unruly, load_sql_definition("stream_earner_weeks"))
    assert any(".compact." in file for file in weeks_df.inputFiles())


def test_running_stream_fails_on_new_file_with_missing_column(spark, inbox, output):
    write_file_atomically(inbox, LEDGER, make_rows(LEDGER, (2, 3, 202206, "POUT1")))
    invalid_table = Table(
        LEDGER.name,
        {name: dtype for name, dtype in LEDGER.columns.items() if name != "importe"},
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_generation_labels, spark, inbox, output, every="100 milliseconds"
        )
        while not (
            Path(output, GENERATION_LABELS.name, "_releases").exists() or future.done()
        ):
            time.sleep(0.1)
        write_file_atomically(
            inbox, invalid_table, make_rows(invalid_table, (2, 4, 202206, "POUT1"))
        )
        try:
            with pytest.raises(SchemaError, match="importe is missing"):
                future.result(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(read_table(spark, output, GENERATION_LABELS), [(202206, 2, 3, 1)])


def test_running_stream_picks_up_new_files(spark, inbox, output):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_groups, spark, inbox, output, every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for period in (202205, 202206):
                write_file_atomically(
                    inbox, HISTORY, make_rows(HISTORY, (2, 3, period))
                )
                # Wait twice: the first call may return after a poll that started before the file existed.
                query.processAllAvailable()
                query.processAllAvailable()
                assert_same_rows(
                    read_table(spark, output, LATEST_GROUPS), [(2, 3, period, 1)]
                )
        finally:
            query.stop()
    assert future.result().count() == 1
