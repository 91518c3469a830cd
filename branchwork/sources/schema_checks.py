"""Distributed validation of every Parquet file in a directory against a table's declared schema.

Spark infers a directory's schema from one file and reads columns missing from other files as nulls. Schema merging
would also hide missing columns. Instead, each column gets a sentinel default, which Spark fills in when a file lacks
the column, and the files are scanned for these sentinels. Parquet statistics let Spark skip nearly all rows of a valid
file. Only files that yield a sentinel have their own schema checked, so real data can't cause a false positive.
"""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from branchwork.operators.frames import union_all
from branchwork.sources.tables import SchemaError, Table

# SQL literals for sentinel values at the low end of each type's range.
_SENTINEL_LITERALS = {
    ByteType: "-127Y",
    ShortType: "-32749S",
    IntegerType: "-2147483629",
    LongType: "-9223372036854775783L",
    FloatType: "-3.1E38F",
    DoubleType: "-1.7E308D",
    StringType: r"'\u0001'",
    DateType: "DATE '1600-02-29'",
    TimestampType: "TIMESTAMP '1901-02-03 04:05:06.070809'",
    TimestampNTZType: "TIMESTAMP_NTZ '1901-02-03 04:05:06.070809'",
}

# Parquet data skipping doesn't work for these types, so each such column is scanned alone to avoid reading the others.
_TYPES_WITHOUT_STATISTICS = (TimestampType, TimestampNTZType)


def validate_file_schemas(
    spark: SparkSession,
    folder: str,
    stored_schema: StructType,
    table: Table,
    files: list[str] | None = None,
) -> None:
    """Raise :class:`SchemaError` unless each of ``files`` (default: all files) has the ``stored_schema`` columns."""
    fields = [
        field
        for field in stored_schema
        if field.name.lower() in table.columns and _get_sentinel_literal(field.dataType)
    ]
    sentinel_fields = [
        StructField(
            f.name,
            f.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel_literal(f.dataType)},
        )
        for f in fields
    ]
    df = (
        spark.read.schema(StructType(sentinel_fields))
        .option("basePath", folder)
        .parquet(*(files or [folder]))
    )
    predicates_by_scan = {}
    for field in fields:
        scan_group = (
            field.name
            if isinstance(field.dataType, _TYPES_WITHOUT_STATISTICS)
            else None
        )
        predicates_by_scan.setdefault(scan_group, []).append(
            f"{field.name} = {_get_sentinel_literal(field.dataType)}"
        )
    candidates_df = union_all(
        df.filter(" OR ".join(predicates)).select("_metadata.file_path")
        for predicates in predicates_by_scan.values()
    )
    try:
        candidate_files = candidates_df.distinct().collect()
    except (PySparkException, Py4JJavaError) as error:
        if "PARQUET_COLUMN_DATA_TYPE_MISMATCH" not in str(error):
            raise
        raise SchemaError(
            f"{table.name}: the files of {folder} hold a column in different types"
        ) from error
    for (file,) in sorted(candidate_files):
        try:
            table.check(
                spark.read.option("basePath", folder).parquet(unquote(file)).schema
            )
        except SchemaError as error:
            raise SchemaError(f"{error} in {file}") from None


def _get_sentinel_literal(dtype: DataType) -> str | None:
    if isinstance(dtype, DecimalType):
        return f"-{'9' * (dtype.precision - dtype.scale)}.{'7' * dtype.scale}BD"
    return _SENTINEL_LITERALS.get(type(dtype))
