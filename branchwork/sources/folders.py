"""Paths on any Hadoop-compatible file system, and scratch space in the cluster's shared directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CREATION_LOCK = threading.Lock()


class StoragePath:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Atomically create this file with the given text, unless it exists. Return whether it was created.

        Across applications this relies on a rename that never overwrites, as Spark's own streaming checkpoints do.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _CREATION_LOCK:
            created = not self.exists() and self._files.rename(temp_path, self._path)
        if not created:
            self._files.delete(temp_path, False)
        return created

    def delete(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


# The scratch directory backing each DataFrame returned by ``materialize``. Only these are ever discarded.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()

# The subset of those directories created within this thread's innermost ``scratch_scope``.
_SCOPED_PATHS: ContextVar[set[StoragePath]] = ContextVar("scoped")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, which all executors can access and which survives executor loss."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="branchwork-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/branchwork-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write an intermediate result to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    The scratch directory is deleted by :func:`discard`, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_dir, compression=compression)
    path = StoragePath(spark, scratch_dir)
    path.delete_on_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _MATERIALIZED_PATHS[materialized_df] = path
    _SCOPED_PATHS.get(set()).add(path)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, compression: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the named aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, compression), observation.get


def is_materialized(rows: DataFrame) -> bool:
    return rows in _MATERIALIZED_PATHS


def discard(*dfs: DataFrame) -> None:
    """Delete the scratch data of :func:`materialize` results that are no longer read. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            _SCOPED_PATHS.get(set()).discard(path)
            path.delete()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete what this thread materialized in the scope, except results passed to :func:`detach_from_scope`.

    An operator can't delete intermediate data that its lazy result still depends on. The caller can clean it up by
    running the operator and writing its result within one scope.
    """
    scoped_paths = set()
    token = _SCOPED_PATHS.set(scoped_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in scoped_paths:
            path.delete()


def detach_from_scope(df: DataFrame) -> DataFrame:
    """Exclude a :func:`materialize` result from the current scratch scope's cleanup."""
    _SCOPED_PATHS.get(set()).discard(_MATERIALIZED_PATHS.get(df))
    return df
