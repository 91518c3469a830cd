"""Helpers to build small tables and to compare Spark results with DuckDB's."""

import math
import os
from collections import Counter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from branchwork.operators.tree import Tree
from branchwork.sources.releases import PublishedTable
from branchwork.sources.tables import TABLES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(28,2)": pa.decimal128(28, 2),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "integer[]": "array<int>",
    "bigint[]": "array<bigint>",
    "varchar[]": "array<string>",
}


def get_sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path, table, rows):
    """Write dicts to a Parquet file with the table's schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(source_dir, rows_by_table):
    """Write all source tables to a directory. Tables missing from ``rows_by_table`` are written empty."""
    for table in TABLES:
        write_rows(
            Path(source_dir) / f"{table.name}.parquet",
            table,
            rows_by_table.get(table, []),
        )
    return str(source_dir)


def run_sql(source_dir, sql):
    """Run a DuckDB query over a source directory and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{source_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(result.columns, (SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
            ),
            result.fetchall(),
        )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual, expected = to_multiset(actual), to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual - expected, expected - actual)
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra rows, such as {extra[:5]}; {len(missing)} missing, such as {missing[:5]}"


def assert_matches_sql(actual_df, source_dir, sql):
    expected_dtypes, expected_rows = run_sql(source_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)


def _rows_approx_equal(left, right):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def create_int_df(spark, rows, columns):
    """Create a bigint DataFrame from tuples and space-separated column names."""
    names = columns.split()
    schema = pa.schema([(name, pa.int64()) for name in names])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)
    )


def create_tree_df(spark, size, low, high, position, rank):
    """Create a Tree of members 1 to ``size``, with numbering and rank given as SQL expressions over ``id``."""
    columns = {"armadoini": low, "armadofin": high, "armadonum": position}
    return Tree(
        spark.range(1, size + 1).selectExpr(
            "id AS clave",
            *(f"bigint({expr}) AS {name}" for name, expr in columns.items()),
            "int(id) AS armadodeep",
            f"int({rank}) AS nivel_ant",
            "0 AS nivel",
            "CAST(1 AS decimal(18,2)) AS vta_personal",
        )
    )


def count_rows_per_partition(rows):
    return [
        count
        for _, count in rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def with_read_counter(rows, accumulator):
    """Return the same rows, incrementing ``accumulator`` each time Spark evaluates one."""

    def count_read():
        accumulator.add(1)
        return True

    return rows.filter(udf(count_read, "boolean").asNondeterministic()())


def count_stored_rows(output_dir, table):
    """Count the rows in all of a table's files, including rows no longer visible in any release."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(output_dir, table.name).rglob("*.parquet")
    )


def get_scanned_files(rows):
    """Return the number of files Spark scans after partition pruning."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    listings = [
        scan.selectedPartitions()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(listing.totalNumberOfFiles() for listing in listings)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_publish_failure(table_name, step_suffix=""):
    """Return a patch that makes publishing the table fail in steps ending with ``step_suffix`` (all by default)."""
    original_publish = PublishedTable.publish

    def publish_or_fail(self, rows, current_step, *mode):
        if self.table.name == table_name and current_step.name.endswith(step_suffix):
            raise Stopped(table_name)
        return original_publish(self, rows, current_step, *mode)

    return mock.patch.object(PublishedTable, "publish", publish_or_fail)
