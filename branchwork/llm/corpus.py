"""Helpers for reading corpus tables and normalising documents for downstream operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from branchwork.operators.ranking import top_n_per_group


def read_corpus_table(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null IDs always match."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text(), *extra_columns
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents and therefore need a unique key.

    Rows with a null ID are dropped. Among rows that share an ID, the one whose text sorts last is kept.
    Duplicates are detected from the ID column alone, and only rows with a duplicate ID are ranked.
    """
    valid_rows = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        valid_rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_rows = valid_rows.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    sort_order = [desc("row.text"), xxhash64(col("row").cast("string"))]
    deduplicated = top_n_per_group(duplicate_rows, ["doc_id"], sort_order, 1).select(
        "row.*"
    )
    return (
        valid_rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select(*all_columns(documents))
    )


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
