"""Run NumPy functions on bounded batches in Spark tasks, and materialize intermediate results to shared storage."""

import ctypes
import pickle
import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from branchwork.llm.arrays import pack, run_offsets
from branchwork.operators.frames import get_broadcast_threshold, disable_broadcast
from branchwork.operators.skew import salted_join
from branchwork.sources.folders import materialize, materialize_with_metrics

Columns = Mapping[str, pa.Array | np.ndarray | list]
Key = str | list[str]

# Small enough that the arrays derived from a batch fit in the CPU cache.
BATCH_BYTES = 2**17
_BYTES_PER_ROW = 64

MAX_BROADCAST_BYTES = 2**24

# Downstream jobs read only the materialized result, so its shuffle files can be deleted as soon as it is written.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps (session, config key) to the number of active overrides and the original value.
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_CONF_LOCK = threading.Lock()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session-only Spark config. If overrides overlap, the last to exit restores it."""
    with _CONF_LOCK:
        ref_count, original_value = _ACTIVE_CONF_OVERRIDES.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        _ACTIVE_CONF_OVERRIDES[spark, name] = (ref_count + 1, original_value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            if (ref_count := _ACTIVE_CONF_OVERRIDES.pop((spark, name))[0]) > 1:
                _ACTIVE_CONF_OVERRIDES[spark, name] = (ref_count - 1, original_value)
            else:
                spark.conf.set(name, original_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage, so it survives executor loss, and read it back."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, "zstd")


def stored_with(rows: DataFrame, /, **totals: Column) -> tuple[DataFrame, dict]:
    """Like :func:`stored`, but also return the ``rows`` count and the named aggregates, which are 0 for empty input."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        materialized, metrics = materialize_with_metrics(
            rows, "zstd", rows=count("*"), **totals
        )
    return materialized, {name: value or 0 for name, value in metrics.items()}


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its ``size`` in bytes, estimated by casting its rows to strings."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        table, metrics = stored_with(
            rows, size=F.sum(octet_length(struct("*").cast("string")) + _BYTES_PER_ROW)
        )
        return cls(table, metrics["size"])

    def join(
        self, rows: DataFrame, on: str, how: str, may_be_hot: bool = False
    ) -> DataFrame:
        """Join ``rows`` with the lookup table, which is broadcast only if it fits within ``MAX_BROADCAST_BYTES``.

        Spark's own estimate uses the compressed file size, which can be a hundred times smaller. Set ``may_be_hot``
        if the join key may be skewed in ``rows``, so that a shuffle join salts it across all tasks.
        """
        if self.size <= MAX_BROADCAST_BYTES and get_broadcast_threshold(rows) > 0:
            return rows.join(broadcast(self.table), on, how)
        table = disable_broadcast(self.table)
        return (
            salted_join(rows, table, [on], how)
            if may_be_hot
            else rows.join(table, on, how)
        )


def join_annotations(
    documents: DataFrame, annotations: DataFrame, on: str, how: str
) -> DataFrame:
    """Join documents with at most one annotation each. Small tables are broadcast to avoid shuffling the texts."""
    return Lookup.of(annotations).join(documents, on, how)


def map_batches(
    rows: DataFrame,
    work: Callable[..., Columns],
    schema: str,
    *,
    model: object = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` to each batch of about ``batch_bytes``, or each larger row, producing the columns of ``schema``.

    If given, ``model`` is broadcast, so the caller must bound its size. Each task passes its own copy to ``work``.
    """
    fields = _arrow_schema(schema)
    load_model_args = _shared(rows.sparkSession, model)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model_args = load_model_args()
        for batch in batches:
            for sub_batch in split(batch, batch_bytes):
                yield from _apply(work, fields, sub_batch, *model_args).to_batches()
        del model_args
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, key: Key, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each group, producing the columns of ``schema``. The caller must bound the group size."""
    fields = _arrow_schema(schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: _apply(work, fields, group), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: Key,
    work: Callable[..., Columns],
    schema: str,
    *,
    model: object = None,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``, with an optional broadcast ``model``."""
    fields = _arrow_schema(schema)
    load_model_args = _shared(left.sparkSession, model)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _apply(work, fields, lhs, rhs, *load_model_args()), schema
    )


def split(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into evenly sized slices, estimating row sizes from the string and binary columns."""
    row_sizes = np.full(len(batch), _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    total_bytes = max(int(row_sizes.sum()), 1)
    slice_ids = (
        (np.cumsum(row_sizes) - row_sizes)
        * -(-total_bytes // batch_bytes)
        // total_bytes
    )
    for start, end in pairwise(run_offsets(slice_ids)):
        yield batch.slice(start, end - start)


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort entries by shard, which is the order used by :func:`pack_by_shard`."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack entries into one row per destination ``shard``.

    Entries are only a few bytes each, so shuffling them as individual rows would cost many times their size.
    """
    order = argsort_by_shard(shards)
    shards = shards[order]
    offsets = run_offsets(shards)
    packed = {name: pack(values[order], offsets) for name, values in columns.items()}
    return {"shard": shards[offsets[:-1]].astype(np.int64), **packed}


def _shared(spark: SparkSession, model: object) -> Callable[[], tuple]:
    """Broadcast a model and return a loader for a task-local copy, as an argument tuple (empty without a model)."""
    if model is None:
        return tuple
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: (pickle.loads(broadcast_model.value),)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _apply(
    work: Callable[..., Columns], fields: pa.Schema, *inputs: object
) -> pa.Table:
    # Freeing a block this large raises malloc's mmap threshold, so it reuses memory instead of mapping each new array.
    np.empty(24 * 2**20, np.uint8)
    return pa.Table.from_pydict(dict(work(*inputs)), schema=fields)
