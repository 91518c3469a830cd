"""Repair and maintenance jobs for the versioned tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.operators import versions
from branchwork.operators.bridges import stack_bridges
from branchwork.operators.frames import union_all
from branchwork.operators.ledger import generation_pairs, label_live_descendants
from branchwork.operators.rebuilds import live_family, performance_resumption
from branchwork.operators.skew import rebalance_for_write, lookup_join
from branchwork.operators.versions import Change
from branchwork.plans.run import Output, Run
from branchwork.session import run_in_parallel
from branchwork.sources.calendar import CLOSED_PERIOD
from branchwork.sources.catalog import Source, as_stored, read_table
from branchwork.sources.folders import StoragePath, discard, materialize
from branchwork.sources.products import FAMILY_DELTA, RETIRED_PAIRS, get_table
from branchwork.sources.tables import (
    BRIDGES,
    DESCENDANTS,
    FAMILY,
    LEDGER,
    MEMBERS,
    PERFORMANCE,
    RECRUITS,
    Bridge,
    VersionedTable,
)


def resume_performance(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Resume a performance rebuild interrupted after staging: compute the staged rows' metrics and promote them."""
    return Run.start(spark, "resume_performance", source, output, run_id).change(
        PERFORMANCE, performance_resumption
    )


def label_generations(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    closed_period: int = CLOSED_PERIOD,
) -> DataFrame:
    """Label the live descendant pairs from a period's ledger without rebuilding them, e.g. after late payments."""
    run = Run.start(
        spark, "label_generations", source, output, run_id, closed_period=closed_period
    )
    return relabel(run, closed_period)


def relabel(run: Run, closed_period: int) -> DataFrame:
    """Update the live descendant pairs with the period's generation labels, leaving other versions unchanged."""
    paid_pairs_df = generation_pairs(run.read(LEDGER), closed_period)
    return run.change(
        DESCENDANTS,
        lambda df: Change(
            versions.drop_live,
            label_live_descendants(versions.select_version(df), paid_pairs_df),
        ),
    )


def family_delta(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    include_unplaced: bool = True,
) -> DataFrame:
    """Merge changes into the live family version instead of rebuilding it, and return the inserted and deleted pairs.

    The delta is also published as a separate table for consumers that replicate the family table.
    """
    run = Run.start(
        spark, "family_delta", source, output, run_id, include_unplaced=include_unplaced
    )
    stored_df = FAMILY.to_plain(run.previous(FAMILY))
    delta_df = run.publish(
        FAMILY_DELTA,
        versions.compute_live_delta(
            stored_df, live_family(run.read(PERFORMANCE), include_unplaced)
        ),
    )
    run.change(
        FAMILY,
        lambda _: Change(versions.drop_live, versions.merge_delta(stored_df, delta_df)),
    )
    return delta_df


def retire_members(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Delete terminated members from the live family, recruits and descendants, and return the deleted pairs.

    Refreshes never delete rows, so these would otherwise remain until the next rebuild. A terminated sponsor keeps
    their other recruits, as in a rebuild. The deleted pairs are also published, each with its ``reason``.
    """
    run = Run.start(spark, "retire_members", source, output, run_id)
    terminated_df = materialize(
        run.read(MEMBERS).filter("baja <> 0").selectExpr("clave", "true AS is_gone")
    )

    def add_deletion_reason(bridge: Bridge) -> DataFrame:
        flagged_df = live_df = versions.select_version(
            bridge.to_plain(run.previous(bridge))
        )
        roles = ["child"] if bridge is RECRUITS else ["child", "owner"]
        for role in roles:
            flagged_df = lookup_join(
                flagged_df,
                terminated_df.toDF(role, f"{role}_is_gone"),
                [role],
                "left",
                hot_in=live_df,
            )
        when_clauses = " ".join(
            f"WHEN {role}_is_gone THEN '{role}_terminated'" for role in roles
        )
        return flagged_df.selectExpr(
            "*", f"'{bridge.label}' AS bridge", f"CASE {when_clauses} END AS reason"
        )

    def delete_flagged_pairs(bridge: Bridge) -> None:
        remaining_df = (
            flagged_dfs[bridge].filter("reason IS NULL").select(*bridge.plain_columns)
        )
        run.change(bridge, lambda _: Change(versions.drop_live, remaining_df))

    flagged_dfs = {
        bridge: add_deletion_reason(bridge)
        for bridge in (FAMILY, RECRUITS, DESCENDANTS)
    }
    deleted_df = union_all(
        df.select(*RETIRED_PAIRS.columns) for df in flagged_dfs.values()
    ).filter("reason IS NOT NULL")
    retired_df = run.publish(RETIRED_PAIRS, deleted_df.distinct())
    run_in_parallel(
        spark, *(partial(delete_flagged_pairs, bridge) for bridge in flagged_dfs)
    )
    discard(terminated_df)
    return retired_df


def purge_versions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Purge superseded versions from all five tables, and return row counts by status before and after."""
    run = Run.start(spark, "purge_versions", source, output, run_id)

    def purge_and_compare(table: VersionedTable) -> DataFrame:
        after_df = purge(run, table)
        before_df = run.previous(table)
        label_exprs = (f"'{table.name}' AS table_name", f"{table.status} AS status")
        return before_df.selectExpr(*label_exprs, "false AS is_after").union(
            after_df.selectExpr(*label_exprs, "true AS is_after")
        )

    statuses_df = union_all(
        run_in_parallel(
            spark,
            *(partial(purge_and_compare, table) for table in (PERFORMANCE, *BRIDGES)),
        )
    )
    return statuses_df.groupBy("table_name", "status").agg(
        expr("count_if(NOT is_after) AS rows_before"),
        expr("count_if(is_after) AS rows_after"),
    )


def purge(run: Run, table: VersionedTable) -> DataFrame:
    """Publish one table without its superseded versions. Metadata-only if the table is already in the output."""
    purge_fn = (
        versions.purge_previous if table is PERFORMANCE else versions.purge_expired
    )
    return run.change(table, lambda _: Change(purge_fn))


def rollback_bridges(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Roll back a bad rebuild by restoring each bridge's previous version. Returns the rows of all four bridges.

    For a bridge that is already in the output, this writes only a manifest.
    """
    run = Run.start(spark, "rollback_bridges", source, output, run_id)
    rollbacks = (
        partial(run.change, bridge, lambda _: Change(versions.roll_back))
        for bridge in BRIDGES
    )
    return stack_bridges(dict(zip(BRIDGES, run_in_parallel(spark, *rollbacks))))


def compact_table(
    spark: SparkSession,
    source: Source,
    table: str,
    output: Output,
    run_id: str | None = None,
) -> DataFrame:
    """Compact the small releases left by refreshes or streaming into one, without changing the table's rows.

    All published columns are preserved. The table is read from the source if it is not in the output. Fails if another
    job writes to the table concurrently.
    """
    run = Run.start(spark, "compact_table", source, output, run_id)
    table_def = get_table(table)
    releases = run.releases(table_def)
    stored_table = (
        releases.as_stored if releases.exists() else as_stored(spark, source, table_def)
    )
    if run.has_published(stored_table):
        return run.result(stored_table)
    stored_df = run.previous(stored_table)
    df = read_table(spark, source, stored_table) if stored_df is None else stored_df
    return run.publish(stored_table, rebalance_for_write(df, stored_table.split_by))


def expire_releases(
    spark: SparkSession, source: Source, table: str, output: Output, keep: int = 2
) -> DataFrame:
    """Expire all but a table's latest releases, and list each ``folder`` that no retained release references.

    Expired releases can no longer be read. The listed folders, including those of interrupted writes, are safe to
    delete to reclaim their ``bytes``. Jobs never delete folders created by earlier runs, so use your storage tooling
    for that. An interrupted run needs the release before its own to restart, so keep at least two.
    """
    unreferenced_folders = Run.start(spark, "expire_releases", source, output).expire(
        get_table(table), keep
    )
    folder_sizes = [
        (folder, StoragePath(spark, folder).size()) for folder in unreferenced_folders
    ]
    return spark.createDataFrame(folder_sizes, "folder string, bytes bigint")
