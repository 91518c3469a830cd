"""Table lookup by name across a job's source locations."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from branchwork.sources.database import Database
from branchwork.sources.folders import StoragePath
from branchwork.sources.releases import PublishedTable
from branchwork.sources.schema_checks import validate_file_schemas
from branchwork.sources.tables import Table

Location = str | PathLike | Database
Source = Location | Sequence[Location]


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table with its declared schema from the first location in ``source`` that contains it.

    A location is a directory containing ``<table>.parquet`` (a file or a directory), the output directory of earlier
    jobs, or a database, given as a JDBC URL or a :class:`Database`. A database is assumed to contain every table, so
    list it last. A missing or mistyped column in any file raises an error, where Spark alone would read it as nulls.
    """
    for location in _parse_locations(source):
        if isinstance(location, Database):
            return location.read(spark, table)
        if (published := PublishedTable(spark, location, table).read()) is not None:
            return published
        path = f"{location}/{table.name}.parquet"
        if (schema := _read_validated_schema(spark, path, table)) is not None:
            if StoragePath(spark, path).is_folder():
                validate_file_schemas(spark, path, schema, table)
            if _matches_declared_schema(schema, table):
                return spark.read.schema(table.ddl).parquet(path)
            return table.conform(spark.read.schema(schema).parquet(path))
    raise FileNotFoundError(f"No table {table.name} in {source}.")


def as_stored(spark: SparkSession, source: Source, table: Table) -> Table:
    """Return the table definition, including all published columns if it resolves to a job's output directory."""
    for location in _parse_locations(source):
        if isinstance(location, Database):
            break
        if (published := PublishedTable(spark, location, table)).exists():
            return published.as_stored
        if StoragePath(spark, f"{location}/{table.name}.parquet").exists():
            break
    return table


def stream_table(
    spark: SparkSession,
    source: Source,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in ``<table>.parquet`` as a stream with the declared schema.

    New files may have different schemas, so run a validator from :func:`make_new_file_validator` before each batch.
    """
    location, path, schema = _resolve_stream_source(spark, source, table)
    # By default, Spark skips late-arriving files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    stream_path = (
        path
        if StoragePath(spark, path).is_folder()
        else f"{location}/{{{table.name}.parquet}}"
    )
    return table.conform(reader.parquet(stream_path))


def make_new_file_validator(
    spark: SparkSession, source: Source, table: Table
) -> Callable[[], None]:
    """Return a function that validates the schemas of files added to a streamed table since its previous call."""
    _, path, schema = _resolve_stream_source(spark, source, table)
    seen_files = set()

    def validate_new_files() -> None:
        if not StoragePath(spark, path).is_folder():
            return
        if (
            new_files := set(spark.read.schema(schema).parquet(path).inputFiles())
            - seen_files
        ):
            validate_file_schemas(
                spark,
                path,
                schema,
                table,
                sorted(map(unquote, new_files)) if seen_files else None,
            )
            seen_files.update(new_files)

    return validate_new_files


def source_names(source: Source) -> list[str]:
    """Return source location names that are safe to log. JDBC URLs are redacted, as they may contain passwords."""
    return [
        "database" if isinstance(location, Database) else location
        for location in _parse_locations(source)
    ]


def _resolve_stream_source(
    spark: SparkSession, source: Source, table: Table
) -> tuple[str, str, StructType]:
    """Return the location, input path and read schema for streaming a table."""
    for location in _parse_locations(source):
        path = f"{location}/{table.name}.parquet"
        if (
            not isinstance(location, Database)
            and (table_path := StoragePath(spark, path)).exists()
        ):
            schema = (
                _read_validated_schema(spark, path, table)
                if table_path.names()
                else StructType.fromDDL(table.ddl)
            )
            return location, path, schema
    raise FileNotFoundError(f"No files of table {table.name} to stream from.")


def _parse_locations(source: Source) -> list[str | Database]:
    locations = [source] if isinstance(source, Location) else source
    return [
        location if isinstance(location, Database) else _parse_location(str(location))
        for location in locations
    ]


def _parse_location(location: str) -> str | Database:
    return Database(location) if location.startswith("jdbc:") else location.rstrip("/")


def _read_validated_schema(
    spark: SparkSession, path: str, table: Table
) -> StructType | None:
    table_path = StoragePath(spark, path)
    if not table_path.exists():
        return None
    schema = _read_stored_schema(spark, path, table_path.modified_at())
    table.check(schema)
    return schema


@lru_cache(maxsize=256)
def _read_stored_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Read the Parquet schema, cached until the path is modified because reading a footer triggers a Spark job."""
    return spark.read.parquet(path).schema


def _matches_declared_schema(schema: StructType, table: Table) -> bool:
    return [(field.name, field.dataType.simpleString()) for field in schema] == list(
        table.columns.items()
    )
