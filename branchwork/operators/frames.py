"""Helpers for DataFrame unions, filtering and size estimation."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_isin(col_name: str, values: Collection) -> Column:
    """Check whether a column is in ``values``, where None matches null. The result is never null."""
    column = col(col_name)
    is_in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_in_values
        if None in values
        else column.isNotNull() & is_in_values
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that may be far larger than Spark's estimate from its source file sizes."""
    return df.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    return df.sparkSession._jconf.numShufflePartitions()


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the size of ``df``, estimated from its source files, is within the broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= get_broadcast_threshold(df)
    )
