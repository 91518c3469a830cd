"""Parallel reads from and writes to a relational database over JDBC."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import TypeVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, percentile_approx

from branchwork.sources.releases import ConflictError, RunIdError, Step
from branchwork.sources.tables import Table

JDBC_BATCH_SIZE = 10_000
RUN_LOG_TABLE = "branchwork_runs"

# Maximum attempts for a transaction that conflicts with a concurrent one. Conflicts are detected by SQLSTATE class:
# a constraint violation (23) on a key that the other transaction just inserted, or a rollback by the database (40).
MAX_ATTEMPTS = 8
_CONFLICT_SQLSTATE_CLASSES = ("23", "40")

# Executes a statement within a transaction and returns the number of affected rows.
Execute = Callable[[str], int]
Result = TypeVar("Result")


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` is the maximum number of concurrent connections per read or write.

    ``options`` are passed to Spark's JDBC source, for example ``user`` and ``password``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(cls, url_or_database: "str | Database") -> "Database":
        return (
            cls(url_or_database)
            if isinstance(url_or_database, str)
            else url_or_database
        )

    def read(
        self, spark: SparkSession, table: Table, table_name: str | None = None
    ) -> DataFrame:
        """Read a table with its declared schema, matching column names case-insensitively.

        Each connection reads one range of the table's scan key. Filters and projections are pushed down.
        """
        table_name = table_name or table.name
        df = self._reader(spark).jdbc(self.url, table_name)
        table.check(df.schema)
        if table.scan_key and self.connections > 1:
            key = next(
                column for column in df.columns if column.lower() == table.scan_key
            )
            if predicates := self._key_ranges(spark, table_name, key):
                df = self._reader(spark).jdbc(
                    self.url, table_name, predicates=predicates
                )
        return table.conform(df)

    def write(self, rows: DataFrame, table_name: str) -> None:
        """Create a table and load it in parallel. If the table already exists, fail without modifying it."""
        self._send(rows, table_name, "errorifexists")

    def append(self, rows: DataFrame, table_name: str) -> None:
        """Append rows in parallel. Each connection commits independently, so a retried task may write duplicates."""
        self._send(rows, table_name, "append")

    def insert_missing(self, rows: DataFrame, table: Table, keys: Sequence[str]) -> int:
        """Atomically insert one row for each value of ``keys`` not yet in the table, and return the inserted count.

        The rows are loaded into a temporary staging table; existing rows are never read into Spark. A single statement
        finds and inserts the missing rows under the table's writer lock, so no unique constraint is needed.
        Key comparison is null-safe, except for the table's scan key, which must be one of ``keys`` and never null.
        """
        spark = rows.sparkSession
        staging_table = f"branchwork_{uuid.uuid4().hex[:16]}"
        self.write(rows.limit(0), staging_table)
        try:
            self.append(rows, staging_table)
            target_cols, staging_cols = (
                self.quoted_columns(spark, table, name)
                for name in (table.name, staging_table)
            )
            self.execute(
                spark,
                f"CREATE INDEX {staging_table}_i ON {staging_table} ({staging_cols[table.scan_key]})",
            )
            return self.execute_in_turn(
                spark,
                table.name,
                _build_insert_missing_sql(
                    table, staging_table, keys, target_cols, staging_cols
                ),
            )
        finally:
            self.execute(spark, f"DROP TABLE {staging_table}")

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction(spark) as run:
            for statement in statements:
                run(statement)

    def execute_in_turn(
        self, spark: SparkSession, table_name: str, *statements: str
    ) -> int:
        """Execute the statements under the writer lock (see :meth:`in_turn`) and return the number of affected rows."""
        return self.in_turn(spark, table_name, lambda run: sum(map(run, statements)))

    def in_turn(
        self, spark: SparkSession, table_name: str, work: Callable[[Execute], Result]
    ) -> Result:
        """Run ``work`` in one transaction, serialized with other such calls on the table. Roll back if it raises.

        A writer acquires the lock by updating the table's row in the run log. The lock is released when the transaction
        ends, even if the job crashes. This works in any transactional database and doesn't block readers of the table.
        """
        self.create_run_log(spark)
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            try:
                with self._transaction(spark) as run:
                    WriterLock(table_name, "turn").take(run)
                    return work(run)
            except Py4JJavaError as error:
                if not attempts_left or not _get_sql_state(spark, error).startswith(
                    _CONFLICT_SQLSTATE_CLASSES
                ):
                    raise

    def create_run_log(self, spark: SparkSession) -> None:
        """Create the run log table if it doesn't exist, tolerating concurrent creation by another job."""
        if not self.has_table(spark, RUN_LOG_TABLE):
            columns = "run_key VARCHAR(250) NOT NULL PRIMARY KEY, called_with VARCHAR(1000) NOT NULL"
            try:
                self.execute(spark, f"CREATE TABLE {RUN_LOG_TABLE} ({columns})")
            except Py4JJavaError:
                if not self.has_table(spark, RUN_LOG_TABLE):
                    raise

    def has_table(self, spark: SparkSession, table_name: str) -> bool:
        with self._connection(spark, table_name) as (connection, options):
            return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.tableExists(
                connection, options
            )

    def quoted_columns(
        self, spark: SparkSession, table: Table, table_name: str | None = None
    ) -> dict[str, str]:
        """Map each declared column to its quoted SQL identifier, using the database's casing."""
        db_columns = {
            column.lower(): column
            for column in self._reader(spark)
            .jdbc(self.url, table_name or table.name)
            .columns
        }
        return {
            column: self._dialect(spark).quoteIdentifier(db_columns[column])
            for column in table.columns
        }

    def select(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader(spark).jdbc(self.url, f"({query}) answer")

    def count(self, spark: SparkSession, table_name: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.select(spark, f"SELECT COUNT(*) AS n FROM {table_name}").first()[0]

    def _send(self, rows: DataFrame, table_name: str, mode: str) -> None:
        writer = rows.repartition(self.connections).write
        writer.options(**{"batchsize": JDBC_BATCH_SIZE, **self.options}).jdbc(
            self.url, table_name, mode=mode
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Execute]:
        """Yield a function that executes statements in one transaction. Commit on success and roll back on error."""
        with self._connection(spark) as (connection, _):
            connection.setAutoCommit(False)
            try:
                yield lambda statement: connection.createStatement().executeUpdate(
                    statement
                )
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(
        self, spark: SparkSession, table_name: str = RUN_LOG_TABLE
    ) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Yield a connection from Spark's own JDBC connection factory, along with its options."""
        settings = spark._jvm.PythonUtils.toScalaMap(
            {key: str(value) for key, value in self.options.items()}
        )
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(self.url, table_name, settings)
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        try:
            yield connection, options
        finally:
            connection.close()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(
            **{"fetchsize": JDBC_BATCH_SIZE, "preferTimestampNTZ": True, **self.options}
        )

    def _key_ranges(self, spark: SparkSession, table_name: str, key: str) -> list[str]:
        """Return range predicates that assign each row to exactly one of several roughly equal-sized partitions.

        IDs are sparse, so equal-width ranges could skew nearly all rows onto one connection. They are used only for
        an initial scan of the key column, whose quantiles become the final partition boundaries.
        """
        quoted_key = self._dialect(spark).quoteIdentifier(key)
        bounds_query = f"SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {table_name}"
        min_key, max_key = self.select(spark, bounds_query).first()
        if min_key == max_key:
            return []
        keys_df = self._reader(spark).jdbc(
            self.url, table_name, key, int(min_key), int(max_key), self.connections
        )
        percentiles = [i / self.connections for i in range(1, self.connections)]
        boundaries = sorted(
            set(
                keys_df.agg(
                    percentile_approx(col(key).cast("bigint"), percentiles)
                ).first()[0]
            )
        )
        return [
            f"({quoted_key} <= {boundaries[0]} OR {quoted_key} IS NULL)",
            *(
                f"({quoted_key} > {start} AND {quoted_key} <= {end})"
                for start, end in pairwise(boundaries)
            ),
            f"({quoted_key} > {boundaries[-1]})",
        ]


class WriterLock:
    """An advisory lock for one table and purpose, stored as a run log row that identifies the holder.

    A later writer takes over the lock unconditionally, so a crashed writer never blocks others.
    """

    def __init__(self, table: str, purpose: str):
        self._name = f"{table.lower()}:{purpose}"
        self._key = _sql_literal(self._name)
        self._holder = _sql_literal(uuid.uuid4().hex)

    def take(self, run: Execute) -> None:
        if not run(
            f"UPDATE {RUN_LOG_TABLE} SET called_with = {self._holder} WHERE run_key = {self._key}"
        ):
            run(f"INSERT INTO {RUN_LOG_TABLE} VALUES ({self._key}, {self._holder})")

    def redeem(self, run: Execute) -> None:
        """Release the lock, or raise :class:`ConflictError` if another writer has taken it over."""
        if not run(
            f"DELETE FROM {RUN_LOG_TABLE} WHERE run_key = {self._key} AND called_with = {self._holder}"
        ):
            raise ConflictError(
                f"Another writer has taken over {self._name} meanwhile."
            )


class RunLog:
    """Tracks, in the database itself, whether a job run has completed its step on a target table."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        job: str,
        run_id: str | None,
        target: str,
        **parameters: object,
    ):
        self._spark, self._database = spark, database
        self._step = Step(
            job, run_id or uuid.uuid4().hex, json.dumps(parameters, sort_keys=True)
        )
        self._key = _sql_literal(f"{target.lower()}:{self._step.name}")
        database.create_run_log(spark)

    def is_done(self) -> bool:
        query = f"SELECT called_with FROM {RUN_LOG_TABLE} WHERE run_key = {self._key}"
        record = self._database.select(self._spark, query).first()
        if record and record[0] != self._step.parameters:
            raise RunIdError(
                f"{self._step.name} ran with {record[0]}, not {self._step.parameters}; use a new run id."
            )
        return record is not None

    @property
    def entry(self) -> str:
        """The INSERT statement that records the step. If already recorded, it fails and aborts the transaction."""
        return f"INSERT INTO {RUN_LOG_TABLE} VALUES ({self._key}, {_sql_literal(self._step.parameters)})"

    def statements(self) -> list[str]:
        """Return the statements that record a rerunnable step, or an empty list if it is already recorded."""
        return [] if self.is_done() else [self.entry]


def _build_insert_missing_sql(
    table: Table,
    work: str,
    keys: Sequence[str],
    target_cols: Mapping[str, str],
    staging_cols: Mapping[str, str],
) -> str:
    """Build a statement that inserts the rows of staging table ``work`` whose keys are missing from ``table``.

    ``target_cols`` and ``staging_cols`` map column names to quoted identifiers. The statement groups staged rows with
    the existing rows that share their scan key. Unlike NOT EXISTS, this is null-safe and scans an unindexed table once.
    """
    aliases = {column: f"c{i}" for i, column in enumerate(table.columns)}
    values = ", ".join(
        alias if column in keys else f"MAX({alias})"
        for column, alias in aliases.items()
    )
    staging_projection = ", ".join(
        f"{staging_cols[column]} AS {alias}" for column, alias in aliases.items()
    )
    target_projection = ", ".join(
        f"s.{target_cols[column]} AS {alias}" for column, alias in aliases.items()
    )
    return f"""
        INSERT INTO {table.name} ({", ".join(target_cols.values())})
        SELECT {values}
        FROM (
            SELECT {staging_projection}, 0 AS is_stored FROM {work}
            UNION ALL
            SELECT {target_projection}, 1 AS is_stored
            FROM {table.name} s JOIN {work} w ON s.{target_cols[table.scan_key]} = w.{staging_cols[table.scan_key]}
        ) both_sides
        GROUP BY {", ".join(aliases[key] for key in keys)}
        HAVING MAX(is_stored) = 0"""


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str:
    is_sql_exception = spark._jvm.Class.forName("java.sql.SQLException").isInstance(
        error.java_exception
    )
    return (is_sql_exception and error.java_exception.getSQLState()) or ""


def _sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("'", "''"))
