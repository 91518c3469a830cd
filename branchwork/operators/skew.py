"""Skew-resistant joins, aggregations and writes for large tables."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    floor,
    get,
    lit,
    pmod,
    spark_partition_id,
)

from branchwork.operators.frames import is_broadcastable, get_shuffle_partitions
from branchwork.sources.folders import is_materialized, materialize

# A key is hot if it holds more than 1 / MOST_HOT_KEYS of the rows, so this also bounds the number of hot keys.
MOST_HOT_KEYS = 1_000

# A hash table or sort of this many ledger rows takes less than 100 MB.
ROWS_PER_TASK = 500_000

# With this many randomly assigned row chunks, a task ends up within a few percent of its target size.
RUNS_PER_TASK = 2_000

# Row count per value of a table's partition column. Sizes affect only how rows are distributed, never the result.
PartitionSizes = Mapping[object, int]


class KeyCounts(NamedTuple):
    """The ``total`` row count and the estimated row count of each ``hot`` key, indexed by key hash."""

    total: int
    hot: dict[int, int]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per join key.

    Uses a plain join if either side is broadcastable, since skew is then harmless, and :func:`salted_join` otherwise.
    """
    if is_broadcastable(table):
        return rows.join(table, list(on), how)
    if is_broadcastable(rows):
        # Spark can broadcast the left side only in an inner join, so otherwise filter the table before the shuffle.
        lookup = (
            table
            if how == "inner"
            else table.join(rows.select(*on), list(on), "left_semi")
        )
        return rows.join(lookup, list(on), how)
    return salted_join(rows, table, on, how, hot_in)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
    salt: str = "spark_partition_id()",
) -> DataFrame:
    """Shuffle-join with the hot keys of ``rows`` salted across all tasks, replicating only their matches in ``table``.

    Detecting hot keys takes one pass without a shuffle. If ``rows`` is expensive to compute, pass its source scan as
    ``hot_in`` to detect them there instead. The default salt is the partition id, which also separates exact
    duplicates and, unlike a random number, is stable across task retries.
    """
    key = _key_hash(on)
    hot_keys = _find_hot_values(rows if hot_in is None else hot_in, key).hot
    if not hot_keys:
        return rows.join(table, list(on), how)
    is_hot = f"{key} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)})"
    num_salts = get_shuffle_partitions(rows)
    salted = rows.selectExpr("*", f"if({is_hot}, pmod({salt}, {num_salts}), 0) AS lane")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS lane"
    )
    return salted.join(replicated, [*on, "lane"], how).drop("lane")


def with_size_statistics(small: DataFrame, large: DataFrame) -> DataFrame:
    """Give Spark accurate size statistics for a DataFrame expected to be ``small`` before it is joined to ``large``.

    Spark estimates a filtered DataFrame's size from its source files and would shuffle both sides, so ``small`` is
    materialized unless either side is already broadcastable.
    """
    return (
        small
        if is_materialized(small) or is_broadcastable(large) or is_broadcastable(small)
        else materialize(small)
    )


def rebalance_for_write(rows: DataFrame, split_by: str | None) -> DataFrame:
    """Rebalance rows so that a small table partition is written as one file and a large one by many tasks."""
    return rows.hint("rebalance", split_by) if split_by else rows.hint("rebalance")


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str] = (), count: int | None = None
) -> DataFrame:
    """Repartition a large input by ``keys`` (default: all columns) into tasks of up to about ``ROWS_PER_TASK`` rows.

    Spark partially aggregates each file split first. With few duplicates, that holds the whole split in memory for no
    benefit. After this shuffle, aggregations and windows that include the keys need no further shuffle and hold only
    their own task's rows. Equal keys are co-located, and exact duplicates take the memory of a single row.

    Pass the row ``count``, if known, to avoid a scan.
    """
    tasks = _required_task_count(rows, count)
    return (
        rows.repartition(
            max(tasks, get_shuffle_partitions(rows)), *(keys or rows.columns)
        )
        if tasks > 1
        else rows
    )


def repartition_for_write(
    rows: DataFrame, split_by: str | None, sizes: PartitionSizes | None = None
) -> DataFrame:
    """Repartition a large scan so that each task writes up to about ``ROWS_PER_TASK`` rows to one table partition.

    :func:`rebalance_for_write` never splits up the rows that one task read for a table partition, which can be a whole
    file split. Pass the partition ``sizes``, if known, to avoid a scan.
    """
    if not split_by or is_broadcastable(rows):
        return rows
    sizes = count_rows_per_partition(rows, split_by) if sizes is None else sizes
    if sum(sizes.values()) <= ROWS_PER_TASK:
        return rows
    return _repartition_by_size(rows, split_by, sizes, _row_chunk_hash(rows)).drop(
        "task"
    )


def grouped_for_writing(
    rows: DataFrame,
    split_by: str | None,
    keys: Sequence[str],
    aggregates: Sequence[str] = (),
    sizes: PartitionSizes | None = None,
) -> DataFrame:
    """Group by ``keys``, which include ``split_by``, and compute the SQL ``aggregates``, partitioned for writing.

    A large input is shuffled once, so that each task aggregates up to about ``ROWS_PER_TASK`` rows of one table
    partition. Tasks that Spark sizes by compressed bytes would hold millions. All rows of a key go to the same task.
    Pass the partition ``sizes`` or upper bounds on them, if known, to avoid a scan.
    """

    def aggregate(df: DataFrame, *by: str) -> DataFrame:
        return (
            df.groupBy(*by).agg(*map(expr, aggregates))
            if aggregates
            else df.select(*by).distinct()
        )

    sizes = count_rows_per_partition(rows, split_by) if sizes is None else sizes
    if _required_task_count(rows, sum(sizes.values())) <= 1:
        return rebalance_for_write(aggregate(rows, *keys), split_by)
    return aggregate(
        _repartition_by_size(rows, split_by, sizes, F.hash(*keys)), *keys, "task"
    ).drop("task")


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], counts: KeyCounts | None = None
) -> Column:
    """Return a predicate for values of ``keys``, including null, that are hot in ``rows``. Small tables have none.

    Pass precomputed key ``counts`` to avoid a scan.
    """
    counts = compute_key_counts(rows, keys) if counts is None else counts
    return expr(_key_hash(keys)).isin(list(counts.hot))


def compute_key_counts(rows: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Count the rows and find their hot keys in one scan. A small table needs no counts and is not scanned."""
    return (
        KeyCounts(0, {})
        if is_broadcastable(rows)
        else _find_hot_values(rows, _key_hash(keys))
    )


def count_rows_per_partition(rows: DataFrame, split_by: str | None) -> PartitionSizes:
    """Count the rows per partition value, including null. A small table needs no sizes and is not scanned."""
    return (
        {}
        if is_broadcastable(rows)
        else dict(rows.groupBy(_partition_column(split_by)).count().collect())
    )


def _partition_column(split_by: str | None) -> Column:
    """Return the partition column, or a null literal for an unpartitioned table."""
    return col(split_by) if split_by else lit(None).cast("int")


def _required_task_count(rows: DataFrame, count: int | None = None) -> int:
    """Derive the task count from the row count, since file sizes depend on compression."""
    return (
        1
        if is_broadcastable(rows)
        else math.ceil((rows.count() if count is None else count) / ROWS_PER_TASK)
    )


def _repartition_by_size(
    rows: DataFrame, split_by: str | None, sizes: PartitionSizes, row_hash: Column
) -> DataFrame:
    """Allocate tasks to each table partition by size, and shuffle each row to the ``task`` chosen by ``row_hash``.

    Range partitioning would recompute all rows just to sample the boundaries. Rows of a partition missing from
    ``sizes`` share the tasks of the null partition, which comes first.
    """
    values = [value for value in sizes if value is not None]
    task_counts = [
        max(1, math.ceil(sizes.get(value, 0) / ROWS_PER_TASK))
        for value in (None, *values)
    ]
    task_offsets = list(accumulate(task_counts[:-1], initial=0))
    partition_index = coalesce(
        array_position(lit(values), _partition_column(split_by)), lit(0)
    )
    task = get(lit(task_offsets), partition_index) + pmod(
        row_hash, get(lit(task_counts), partition_index)
    )
    return rows.withColumn("task", task).repartitionById(sum(task_counts), "task")


def _row_chunk_hash(rows: DataFrame) -> Column:
    """Return a hash shared by each small chunk of consecutive rows in a file, since adjacent rows compress well.

    Rows without file metadata may arrive in a different order on a task retry, so they are hashed by value.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.hash(*rows.columns, spark_partition_id())
    return F.hash(
        metadata["file_path"],
        floor(metadata["row_index"] / math.ceil(ROWS_PER_TASK / RUNS_PER_TASK)),
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _find_hot_values(rows: DataFrame, key: str) -> KeyCounts:
    """Find the hot values of a non-null expression using top-k sketches, accurate to a fraction of the threshold.

    A large scan produces too many sketches for one task, so they are merged in groups. Each group's row count is
    stored under a null item.
    """
    per_group = (
        rows.selectExpr(
            f"{key} AS key",
            f"spark_partition_id() % {get_shuffle_partitions(rows)} AS merged_in",
        )
        .groupBy("merged_in")
        .agg(
            expr(f"approx_top_k(key, {MOST_HOT_KEYS}, {5 * MOST_HOT_KEYS}) AS top"),
            expr("count(*) AS total"),
        )
        .selectExpr(
            "inline(array_append(top, struct(CAST(NULL AS bigint) AS item, total AS count)))"
        )
    )
    summed = per_group.groupBy("item").agg(expr("sum(count) AS count"))
    counts = dict(summed.orderBy(desc("count")).head(MOST_HOT_KEYS + 1))
    total = counts.pop(None, 0)
    return KeyCounts(
        total,
        {
            value: count
            for value, count in counts.items()
            if count * MOST_HOT_KEYS > total
        },
    )
