"""Spark session configuration for the jobs, and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Each task writes to only a few output partitions, so keep their writers open to avoid sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Iterative jobs rerun the same generated code, so reuse it from the codegen cache to avoid recompiling.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "branchwork", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default settings affect only performance, not results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run callables that submit Spark jobs concurrently, so one job's stragglers overlap with another job's work."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
