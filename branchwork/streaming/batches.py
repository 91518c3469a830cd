"""Exactly-once micro-batch writes to published tables.

Rows can arrive weeks late and must never be dropped, so no watermark can be used to evict state. State is therefore
kept in time-partitioned Parquet tables rather than Spark's state store, which would have to hold the full history on
the executors. Each batch appends only its own partial aggregates, which are merged with earlier ones on read. Once a
partition has accumulated many parts, the stream compacts the small ones.

Each batch is a :class:`~branchwork.plans.run.Run` identified by the batch ID. On restart, Spark replays the unfinished
batch with the same ID and rows, and any tables it already published are skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from branchwork.operators.frames import is_broadcastable, union_all
from branchwork.operators.skew import (
    PartitionSizes,
    grouped_for_writing,
    has_hot_key,
    rebalance_for_write,
)
from branchwork.plans.run import Run
from branchwork.sources.catalog import make_new_file_validator
from branchwork.sources.folders import discard, materialize
from branchwork.sources.tables import MergedTable, SchemaError, Table

MOST_PARTS_PER_SLICE = 16

# Above this many partitions per batch, skip partition pruning and scan the whole journal. The result is the same.
MAX_LISTED_PARTITIONS = 1_000

# A task that shuffles to hundreds of partitions sorts its whole input split, which expands to 20x its size on disk.
MOST_SPLIT_BYTES = 16 * 2**20
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def process_stream(
    run: Run,
    source_tables: Sequence[Table],
    stream_df: DataFrame,
    process_batch: Callable[[Run, DataFrame], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch until caught up, or indefinitely at the trigger interval ``every``.

    If a new file in ``source_tables`` is missing a column, the stream fails before any of its rows are processed. The
    checkpoint is stored in the output directory, alongside the stream's tables. While the stream runs, its session
    limits input splits to ``MOST_SPLIT_BYTES``.
    """
    validators = [
        make_new_file_validator(run.spark, run.source, table) for table in source_tables
    ]
    errors = []

    def validate_and_process_batch(rows: DataFrame, batch_id: int) -> None:
        try:
            for validate in validators:
                validate()
        except SchemaError as error:
            errors.append(error)
            raise
        process_batch(run.batch(rows.sparkSession, batch_id), rows)

    writer = stream_df.writeStream.foreachBatch(validate_and_process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_small_splits(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{run.output}/_streams/{run.step.job}")
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()


def deduplicate_batch(
    run: Run, journal: Table, rows: DataFrame, sizes: PartitionSizes | None = None
) -> DataFrame:
    """Return the distinct rows not seen in any earlier batch, and append them to the stream's journal.

    The batch's partition sizes are computed unless ``sizes`` is provided.
    """
    compact_small_files(run, journal)
    new_df = distinct_df = grouped_for_writing(
        rows, journal.split_by, rows.columns, sizes=sizes
    )
    if (seen_df := run.previous(journal)) is not None:
        distinct_df = materialize(distinct_df)
        partitions = [
            value
            for (value,) in distinct_df.select(journal.split_by)
            .distinct()
            .head(MAX_LISTED_PARTITIONS + 1)
        ]
        if len(partitions) <= MAX_LISTED_PARTITIONS:
            seen_df = seen_df.filter(col(journal.split_by).isin(partitions))
        new_df = _filter_unseen_rows(distinct_df, seen_df, journal.split_by)
    run.append(journal, new_df)
    discard(distinct_df)
    return run.written(journal)


def append_batch(
    run: Run, table: MergedTable, rows: DataFrame, sizes: PartitionSizes | None = None
) -> None:
    """Append a batch to a table. The cost scales with the size of the batch, not the table.

    The few hot keys are aggregated map-side to avoid task skew. A large batch is scanned several times, so materialize
    ``rows`` first if it is expensive to compute. Passing upper bounds on the partition sizes as ``sizes`` saves one
    scan.
    """
    compact_small_files(run, table)
    is_hot_key = has_hot_key(rows, table.keys)
    unskewed_df = grouped_for_writing(
        rows.filter(~is_hot_key), table.split_by, table.keys, table.merges, sizes
    )
    run.append(
        table,
        union_all([table.conform(unskewed_df), table.merge(rows.filter(is_hot_key))]),
    )


def compact_small_files(run: Run, table: Table) -> None:
    """Compact the small files written by earlier batches. Call this before the batch first accesses the table."""
    compaction = run.phase("compact")
    if not compaction.releases(table).has_step(run.step):
        compaction.releases(table).merge_small_parts(
            compaction.step, MOST_PARTS_PER_SLICE
        )


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size. File streams only read this setting from the session config."""
    original_split_bytes = spark._jconf.filesMaxPartitionBytes()
    with ExitStack() as stack:
        if original_split_bytes > MOST_SPLIT_BYTES:
            spark.conf.set(_SPLIT_SIZE_SETTING, MOST_SPLIT_BYTES)
            stack.callback(spark.conf.set, _SPLIT_SIZE_SETTING, original_split_bytes)
        yield


def _filter_unseen_rows(
    rows: DataFrame, seen_df: DataFrame, split_by: str
) -> DataFrame:
    """Return the ``rows`` that are not in ``seen_df``, partitioned for writing.

    ``rows`` must be distinct. If it is small enough to broadcast, ``seen_df`` is scanned without a shuffle.
    """
    if is_broadcastable(rows):
        join_condition = expr(
            " AND ".join(f"new.{column} <=> seen.{column}" for column in rows.columns)
        )
        duplicates_df = seen_df.alias("seen").join(
            rows.alias("new"), join_condition, "left_semi"
        )
        return rebalance_for_write(
            rows.alias("new").join(duplicates_df, join_condition, "left_anti"), split_by
        )
    combined_df = union_all(
        [rows.withColumn("is_new", lit(True)), seen_df.withColumn("is_new", lit(False))]
    )
    flagged_df = grouped_for_writing(
        combined_df, split_by, rows.columns, ["bool_and(is_new) AS is_new"]
    )
    return flagged_df.filter("is_new").drop("is_new")
