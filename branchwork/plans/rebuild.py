"""Full rebuilds of the five versioned tables.

A rebuild purges superseded and leftover staged rows, stages the new version and promotes it to live. This is one atomic
release, so readers never see a staged or partially labelled version. The old live version becomes the previous version
and keeps its existing files, so rebuilding a published table writes only the new version.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from branchwork.operators import rebuilds
from branchwork.operators.bridges import stack_bridges
from branchwork.operators.family import family_pairs
from branchwork.operators.ledger import generation_pairs
from branchwork.operators.members import latest_period_groups, sponsor_edges
from branchwork.operators.tree import Tree
from branchwork.operators.versions import Change, retire_live
from branchwork.plans.run import Output, Run
from branchwork.session import run_in_parallel
from branchwork.sources.calendar import CLOSED_PERIOD
from branchwork.sources.catalog import Source
from branchwork.sources.tables import (
    BRIDGES,
    DESCENDANTS,
    FAMILY,
    GROUPS,
    HISTORY,
    LEDGER,
    MEMBERS,
    PERFORMANCE,
    RECRUITS,
    Bridge,
    Table,
)


@dataclass
class VersionBuilder:
    """Builds the pairs and payload columns of a new bridge version from the inputs supplied by ``read``.

    Family and descendants share one tree, even when they are built concurrently.
    """

    read: Callable[[Table], DataFrame]
    closed_period: int = CLOSED_PERIOD
    include_unplaced: bool = True
    live_rank_only: bool = False
    _planting: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def of(self, bridge: Bridge) -> DataFrame:
        if bridge is GROUPS:
            return latest_period_groups(self.read(HISTORY))
        if bridge is RECRUITS:
            return sponsor_edges(rebuilds.live_members(self.read(PERFORMANCE)))
        with self._planting:
            tree = self._tree
        if bridge is FAMILY:
            return family_pairs(tree)
        descendants_df = rebuilds.leader_descendants(
            self.read(PERFORMANCE), tree, self.live_rank_only
        )
        return rebuilds.label_descendants(
            descendants_df, generation_pairs(self.read(LEDGER), self.closed_period)
        )

    @cached_property
    def _tree(self) -> Tree:
        return Tree(
            rebuilds.live_members(self.read(PERFORMANCE), self.include_unplaced)
        )


def rebuild_performance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish a new snapshot of the current members, with their qualified leader and active recruit metrics."""
    return publish_performance(
        Run.start(spark, "rebuild_performance", source, output, run_id)
    )


def rebuild_family(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    include_unplaced: bool = True,
) -> DataFrame:
    """Publish each member's family: their downline, excluding branches headed by an equal or higher paid rank."""
    run = Run.start(
        spark,
        "rebuild_family",
        source,
        output,
        run_id,
        include_unplaced=include_unplaced,
    )
    return publish_bridge(
        run, FAMILY, VersionBuilder(run.read, include_unplaced=include_unplaced)
    )


def rebuild_groups(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the group memberships for the latest period of the sales history."""
    return publish_bridge(
        Run.start(spark, "rebuild_groups", source, output, run_id), GROUPS
    )


def rebuild_recruits(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish each member's direct recruits, with the recruit's paid rank and upline."""
    return publish_bridge(
        Run.start(spark, "rebuild_recruits", source, output, run_id), RECRUITS
    )


def rebuild_descendants(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    closed_period: int = CLOSED_PERIOD,
    include_unplaced: bool = True,
    live_rank_only: bool = False,
) -> DataFrame:
    """Publish every leader's full downline, labelling each pair with the generation paid in the closed period."""
    options = {
        "closed_period": closed_period,
        "include_unplaced": include_unplaced,
        "live_rank_only": live_rank_only,
    }
    run = Run.start(spark, "rebuild_descendants", source, output, run_id, **options)
    return publish_bridge(run, DESCENDANTS, VersionBuilder(run.read, **options))


def rebuild_network(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    closed_period: int = CLOSED_PERIOD,
) -> DataFrame:
    """Rebuild performance, then the four bridges in parallel, so that all five tables are consistent.

    The bridges' inputs are opened first, so that an invalid one fails the run before anything is published. Unplaced
    members get no family or descendant pairs. Returns the rows of all four bridges.
    """
    run = Run.start(
        spark, "rebuild_network", source, output, run_id, closed_period=closed_period
    )
    for table in (HISTORY, LEDGER, *BRIDGES):
        run.read(table)
    publish_performance(run)
    versions = VersionBuilder(run.read, closed_period, include_unplaced=False)
    bridge_dfs = run_in_parallel(
        spark, *(partial(publish_bridge, run, bridge, versions) for bridge in BRIDGES)
    )
    return stack_bridges(dict(zip(BRIDGES, bridge_dfs)))


def publish_performance(run: Run) -> DataFrame:
    members_df = run.read(MEMBERS)
    return run.change(
        PERFORMANCE, lambda _: rebuilds.build_performance_change(members_df)
    )


def publish_bridge(
    run: Run, bridge: Bridge, versions: VersionBuilder | None = None
) -> DataFrame:
    """Rebuild and return one bridge. Uses the run's inputs and default options if ``versions`` is omitted."""
    versions = versions or VersionBuilder(run.read)
    return publish_version(
        run, bridge, partial(versions.of, bridge), versions.closed_period
    )


def publish_version(
    run: Run,
    bridge: Bridge,
    build_pairs: Callable[[], DataFrame],
    closed_period: int,
    note: dict | None = None,
) -> DataFrame:
    """Publish a new live version and return the bridge. Skips ``build_pairs`` if this run already published it."""

    def plan_change(stored_df: DataFrame) -> Change:
        if bridge is not DESCENDANTS:
            return Change(retire_live, build_pairs())
        paid_pairs_df = generation_pairs(run.read(LEDGER), closed_period)
        return rebuilds.build_descendants_change(
            build_pairs(),
            paid_pairs_df,
            stored_df,
            are_copied=not run.releases(bridge).exists(),
        )

    return run.change(bridge, plan_change, note)
