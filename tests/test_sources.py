"""Test schema-validated file and database reads, the period calendar and scratch storage."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from branchwork.plans.intake import land_source_tables
from branchwork.plans.rebuild import rebuild_network, rebuild_recruits
from branchwork.sources.calendar import Calendar
from branchwork.sources.catalog import read_table, stream_table
from branchwork.sources.database import Database
from branchwork.sources.folders import discard, materialize, new_scratch_path
from branchwork.sources.tables import HISTORY, LEDGER, MEMBERS, SchemaError, Table
from tests.networks import make_rows
from tests.support import (
    Stopped,
    assert_same_rows,
    create_int_df,
    count_rows_per_partition,
    write_rows,
)


def write_history(spark, folder, *select_exprs):
    spark.sql(f"SELECT {', '.join(select_exprs)}").write.parquet(
        f"{folder}/{HISTORY.name}.parquet"
    )


def test_read_table_normalizes_column_case_and_order_and_widens_types(spark, tmp_path):
    posted_at_expr = "TIMESTAMP_NTZ '2022-06-01 00:00:00' AS Registrado"
    other_exprs = (
        "3 AS CLAVE",
        "2 AS Grupo",
        "202206 AS periodo",
        "1.5 AS puntos",
        "0 AS spare",
    )
    write_history(spark, tmp_path, posted_at_expr, *other_exprs)
    history_df = read_table(spark, tmp_path, HISTORY)
    assert history_df.dtypes == list(HISTORY.columns.items())
    assert history_df.first()[:4] == (2, 3, 202206, 1.5)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path, read):
    write_history(
        spark,
        tmp_path,
        "2 AS grupo",
        "'3' AS clave",
        "202206 AS periodo",
        "1.5 AS puntos",
    )
    with pytest.raises(
        SchemaError, match="clave is string, not bigint; column registrado is missing"
    ):
        read(spark, tmp_path, HISTORY)


@pytest.mark.parametrize("job", [land_source_tables, rebuild_network])
def test_nothing_is_published_if_any_input_schema_is_invalid(
    spark, small, tmp_path, output, job
):
    write_history(spark, tmp_path, "2 AS grupo")
    with pytest.raises(SchemaError):
        job(spark, [tmp_path, small], output)
    assert not Path(output).exists()


def write_ledger_files(folder, mismatched_index, columns):
    """Write three ledger files, using `columns` as the schema of the file at `mismatched_index`, if any."""
    for index in range(3):
        table = Table(LEDGER.name, columns) if index == mismatched_index else LEDGER
        write_rows(
            f"{folder}/{LEDGER.name}.parquet/part {index}.parquet",
            table,
            [{"fuente": 3, "periodo": 202206}],
        )


@pytest.mark.parametrize(
    "odd_one, column",
    [
        (0, "destino"),
        (1, "destino"),
        (1, "importe"),
        (2, "registrado"),
        (2, "concepto"),
    ],
)
def test_ingestion_fails_if_any_file_is_missing_a_column(
    spark, small, tmp_path, output, odd_one, column
):
    write_ledger_files(
        tmp_path,
        odd_one,
        {name: dtype for name, dtype in LEDGER.columns.items() if name != column},
    )
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        land_source_tables(spark, [tmp_path, small], output)
    assert not Path(output).exists()


def test_rejects_conflicting_column_types_across_files(spark, tmp_path):
    write_ledger_files(tmp_path, 2, {**LEDGER.columns, "destino": "string"})
    with pytest.raises(SchemaError, match="different types"):
        read_table(spark, tmp_path, LEDGER)


def test_extreme_values_are_not_mistaken_for_missing_columns(spark, tmp_path):
    write_ledger_files(tmp_path, None, None)
    extreme_rows = make_rows(LEDGER, (-9223372036854775783, None, -2147483629, "\x01"))
    write_rows(
        tmp_path / f"{LEDGER.name}.parquet" / "part 3.parquet", LEDGER, extreme_rows
    )
    assert read_table(spark, tmp_path, LEDGER).filter("fuente IS NULL").count() == 1


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=LEDGER.name):
        read_table(spark, tmp_path, LEDGER)


def inject_duplicate_writes(fail_after_write):
    """Patch `Database.append` to write a duplicate row, simulating a task retried after its commit."""
    original_append = Database.append

    def append_with_duplicate(database, df, table_name):
        original_append(database, df.union(df.limit(1)), table_name)
        if fail_after_write:
            raise Stopped(table_name)

    return mock.patch.object(Database, "append", append_with_duplicate)


def test_database_read_balances_sparse_ids_across_partitions_and_ignores_column_case(
    spark, database
):
    ids = [(value,) for value in [*range(400), 2**62, None]]
    database.write(create_int_df(spark, ids, "MEMBER_ID"), "sparse")
    df = database.read(
        spark, Table("sparse", {"member_id": "bigint"}, scan_key="member_id")
    )
    assert df.columns == ["member_id"]
    assert_same_rows(df, ids)
    assert max(count_rows_per_partition(df)) <= 105


def test_calendar_returns_open_and_closed_periods_for_date(spark, small):
    calendar = Calendar.read(spark, small)
    last_day = date(2021, 12, 26)
    first_day = date(2021, 12, 27)
    assert (calendar.open_period(last_day), calendar.closed_period(last_day)) == (
        202112,
        202111,
    )
    assert (calendar.open_period(first_day), calendar.closed_period(first_day)) == (
        202201,
        202112,
    )
    with pytest.raises(LookupError):
        calendar.open_period(date(2030, 1, 1))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_discard_deletes_only_intermediate_results(spark, small):
    source_df = read_table(spark, small, MEMBERS)
    materialized_df = materialize(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (source_df, materialized_df)
    ]
    discard(source_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "test")
