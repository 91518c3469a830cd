"""Reports on versioned tables: summary statistics, diffs between versions and drift from the member master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import HAS_SPONSOR, IS_CURRENT, is_listed
from branchwork.operators.bridges import PAYLOADS, stack_bridges
from branchwork.operators.skew import lookup_join
from branchwork.operators.versions import LIVE, PAIR_KEYS, PREVIOUS, select_version
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import BRIDGES, MEMBERS, PERFORMANCE, RECRUITS

TRACKED_COLUMNS = ("upline", "brk_sponsor", "nivel", "nivel_ant", "grupo", "region")


def version_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each bridge and status: row and distinct pair counts, largest owner and rows with a non-current child."""
    bridge_rows = _read_all_bridges(spark, source)
    pair_counts = bridge_rows.groupBy("bridge", "status", *PAIR_KEYS).count()
    members = (
        read_table(spark, source, MEMBERS)
        .filter(IS_CURRENT)
        .selectExpr("clave AS child", "true AS is_current")
    )
    owner_stats = (
        lookup_join(pair_counts, members, ["child"], "left", hot_in=bridge_rows)
        .groupBy("bridge", "status", "owner")
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS pairs"),
            expr("sum(if(is_current, 0, count)) AS stale_rows"),
        )
    )
    return owner_stats.groupBy("bridge", "status").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(pairs) AS pairs"),
        expr("count(owner) AS owners"),
        expr("sum(if(owner IS NULL, row_count, 0)) AS ownerless_rows"),
        expr("max(if(owner IS NULL, 0, row_count)) AS largest_owner_rows"),
        expr("sum(stale_rows) AS stale_rows"),
    )


def bridge_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs added, removed or changed in each bridge's live version, for consumers that sync incrementally."""

    def value_at(version: int, column: str) -> str:
        return f"max(if(status = {version}, {column}, NULL))"

    same_payload = " AND ".join(
        f"{value_at(LIVE, column)} <=> {value_at(PREVIOUS, column)}"
        for column in PAYLOADS
    )
    change = f"""CASE WHEN max(status) = {LIVE} THEN 'added'
                      WHEN min(status) = {PREVIOUS} THEN 'removed'
                      WHEN NOT ({same_payload}) THEN 'changed' END AS change_type"""
    bridge_rows = _read_all_bridges(spark, source).filter(
        f"status IN ({LIVE}, {PREVIOUS})"
    )
    return (
        bridge_rows.groupBy("bridge", *PAIR_KEYS)
        .agg(expr(change))
        .filter("change_type IS NOT NULL")
    )


def performance_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return members who joined, left, changed rank or moved between the previous and live performance versions."""
    performance = read_table(spark, source, PERFORMANCE)
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    old = select_version(performance, PREVIOUS, PERFORMANCE.status).selectExpr(
        "clave", f"{tracked_struct} AS old"
    )
    new = select_version(performance, LIVE, PERFORMANCE.status).selectExpr(
        "clave", f"{tracked_struct} AS new"
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in TRACKED_COLUMNS
    )
    return (
        old.join(new, "clave", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "clave",
            "CASE WHEN old IS NULL THEN 'joined' WHEN new IS NULL THEN 'left' ELSE 'changed' END AS change_type",
            f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diff_exprs}))) AS changed_columns",
            "old.nivel_ant AS old_rank",
            "new.nivel_ant AS new_rank",
        )
    )


def recruits_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find drift between the live recruits and the member master, which arises because refreshes are insert-only."""
    live_recruits = select_version(
        RECRUITS.to_plain(read_table(spark, source, RECRUITS))
    )
    members = (
        read_table(spark, source, MEMBERS)
        .filter(IS_CURRENT)
        .selectExpr(
            "clave AS child",
            f"if({is_listed()} AND {HAS_SPONSOR}, brk_sponsor, NULL) AS sponsor",
            "upline AS master_upline",
            "true AS is_current",
        )
    )
    drift = """CASE WHEN is_current IS NULL THEN 'child_gone'
                    WHEN NOT owner <=> sponsor THEN 'sponsor_changed'
                    WHEN NOT upline <=> master_upline THEN 'upline_changed' END AS drift"""
    with_drift = lookup_join(live_recruits, members, ["child"], "left").selectExpr(
        *PAIR_KEYS, drift
    )
    expected = members.filter("sponsor IS NOT NULL").selectExpr(
        "sponsor AS owner", "child", "'missing' AS drift"
    )
    return with_drift.filter("drift IS NOT NULL").unionByName(
        expected.join(live_recruits, PAIR_KEYS, "left_anti")
    )


def _read_all_bridges(spark: SparkSession, source: Source) -> DataFrame:
    return stack_bridges(
        {bridge: read_table(spark, source, bridge) for bridge in BRIDGES}
    )
