"""Streaming refresh jobs that process incoming member rows instead of polling the full member table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from branchwork.functions.members import IS_NEWCOMER
from branchwork.operators.bridges import stack_bridges
from branchwork.operators.versions import PAIR_KEYS, select_version
from branchwork.plans.refresh import top_up
from branchwork.plans.run import Output, Run
from branchwork.session import run_in_parallel
from branchwork.sources.calendar import OPEN_PERIOD
from branchwork.sources.catalog import Source, stream_table
from branchwork.sources.tables import DESCENDANTS, GROUPS, MEMBERS, RECRUITS
from branchwork.streaming.batches import compact_small_files, process_stream


def stream_refresh_recruits(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Add unplaced recruits to the live version of the recruits bridge as they arrive."""

    def process_batch(batch: Run, members_df: DataFrame) -> None:
        compact_small_files(batch, RECRUITS)
        top_up(batch, RECRUITS, members_df)

    run = Run.start(spark, "stream_refresh_recruits", source, output)
    process_stream(
        run,
        [MEMBERS],
        stream_table(spark, source, MEMBERS, files_per_batch).filter(IS_NEWCOMER),
        process_batch,
        every,
    )
    return run.published(RECRUITS)


def stream_refresh_period_members(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    open_period: int = OPEN_PERIOD,
) -> DataFrame:
    """Stream the open period's new members into the live groups and descendants versions, and return both.

    Each period has its own checkpoint, so rows that arrive before their period opens are not lost.
    """
    bridges = (GROUPS, DESCENDANTS)

    def process_batch(batch: Run, members_df: DataFrame) -> None:
        for bridge in bridges:
            compact_small_files(batch, bridge)
        run_in_parallel(
            batch.spark,
            *(
                partial(top_up, batch, bridge, members_df, open_period)
                for bridge in bridges
            ),
        )

    run = Run.start(spark, f"stream_refresh_{open_period:d}", source, output)
    members_df = stream_table(spark, source, MEMBERS, files_per_batch)
    process_stream(
        run,
        [MEMBERS],
        members_df.filter(f"periodo = {open_period:d}"),
        process_batch,
        every,
    )
    live_df = select_version(
        stack_bridges({bridge: run.published(bridge) for bridge in bridges})
    )
    return live_df.select("bridge", *PAIR_KEYS, "generation")
