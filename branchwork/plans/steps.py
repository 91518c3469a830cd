"""Dry runs of individual rebuild and refresh steps.

Each function applies one step to the stored tables and returns the result without writing anything. Use them to trace
an unexpected published row back to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession

from branchwork.operators import ledger, members, metrics, rebuilds, versions
from branchwork.operators.tree import Tree
from branchwork.sources.calendar import CLOSED_PERIOD, OPEN_PERIOD
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import (
    DESCENDANTS,
    HISTORY,
    LEDGER,
    MEMBERS,
    PERFORMANCE,
    RECRUITS,
)


def table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the member master as the jobs do, validated against its declared schema."""
    return read_table(spark, source, MEMBERS)


def member_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the members that a performance rebuild would stage, before metrics are added."""
    return members.member_snapshot(read_table(spark, source, MEMBERS))


def qualified_leader_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the leaders within three levels below each snapshot member, omitting members with none."""
    return metrics.qualified_leader_counts(member_snapshot(spark, source))


def attach_leader_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the snapshot with each member's qualified leader count."""
    snapshot_df = member_snapshot(spark, source)
    return metrics.attach_leader_counts(
        snapshot_df, metrics.qualified_leader_counts(snapshot_df)
    )


def attach_recruit_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the snapshot with the count and sales of each member's active recruits."""
    snapshot_df = member_snapshot(spark, source)
    return metrics.attach_recruit_metrics(
        snapshot_df, metrics.recruit_metrics(snapshot_df)
    )


def select_version(
    spark: SparkSession, source: Source, version: int = versions.LIVE
) -> DataFrame:
    """Return one version of the performance table, by default the live one that the bridges are built from."""
    return versions.select_version(
        read_table(spark, source, PERFORMANCE), version, PERFORMANCE.status
    )


def purge_previous(spark: SparkSession, source: Source) -> DataFrame:
    """Return the performance table without its previous version."""
    return versions.purge_previous(
        read_table(spark, source, PERFORMANCE), PERFORMANCE.status
    )


def swap_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the performance table with its live rows marked previous and its staged rows marked live."""
    return versions.promote_staged(
        read_table(spark, source, PERFORMANCE), PERFORMANCE.status
    )


def family_pairs(
    spark: SparkSession, source: Source, include_unplaced: bool = True
) -> DataFrame:
    """Return the pairs that a family rebuild would stage."""
    return rebuilds.live_family(
        read_table(spark, source, PERFORMANCE), include_unplaced
    )


def latest_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest period of the sales history, which a groups rebuild would use."""
    return members.latest_period(read_table(spark, source, HISTORY))


def latest_period_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs that a groups rebuild would stage."""
    return members.latest_period_groups(read_table(spark, source, HISTORY))


def period_members(
    spark: SparkSession, source: Source, open_period: int = OPEN_PERIOD
) -> DataFrame:
    """Return the candidate pairs for the groups and descendants refreshes."""
    return members.period_members(read_table(spark, source, MEMBERS), open_period)


def sponsor_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs that a recruits rebuild would stage."""
    return members.sponsor_edges(select_version(spark, source))


def stage_version(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recruits bridge with the current sponsor edges staged alongside its stored rows."""
    return versions.stage_version(
        RECRUITS.to_plain(read_table(spark, source, RECRUITS)),
        sponsor_edges(spark, source),
    )


def unplaced_recruits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the candidate pairs for a recruits refresh."""
    return members.unplaced_recruits(read_table(spark, source, MEMBERS))


def upsert_live(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recruits bridge with the unplaced recruits upserted into its live version."""
    stored_df = RECRUITS.to_plain(read_table(spark, source, RECRUITS))
    return versions.upsert_live(stored_df, unplaced_recruits(spark, source))


def leader_descendants(
    spark: SparkSession,
    source: Source,
    include_unplaced: bool = True,
    live_rank_only: bool = False,
) -> DataFrame:
    """Return the pairs that a descendants rebuild would stage, before they are labelled."""
    performance_df = read_table(spark, source, PERFORMANCE)
    tree = Tree(rebuilds.live_members(performance_df, include_unplaced))
    return rebuilds.leader_descendants(performance_df, tree, live_rank_only)


def generation_pairs(
    spark: SparkSession, source: Source, closed_period: int = CLOSED_PERIOD
) -> DataFrame:
    """Return the earner, seller and generation of each payment in a period, from which the labels are derived."""
    return ledger.generation_pairs(read_table(spark, source, LEDGER), closed_period)


def purge_expired(spark: SparkSession, source: Source) -> DataFrame:
    """Return the descendants bridge without its superseded versions."""
    return versions.purge_expired(
        DESCENDANTS.to_plain(read_table(spark, source, DESCENDANTS))
    )


def age_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the descendants bridge with every published version aged by one and all other rows marked live."""
    return versions.age_versions(
        DESCENDANTS.to_plain(read_table(spark, source, DESCENDANTS))
    )
