"""Reports that traverse upline and sponsor links in the member master to any depth, ignoring nested-set numbering."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from branchwork.functions.members import (
    IS_CURRENT,
    IS_NEWCOMER,
    is_active,
    is_leader,
    is_listed,
)
from branchwork.operators.forest import Forest
from branchwork.operators.frames import union_all
from branchwork.operators.members import member_links
from branchwork.operators.skew import lookup_join
from branchwork.session import run_in_parallel
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import MEMBERS, TOTAL_TYPE

LINK_TYPES = {"upline": "upline", "sponsor": "brk_sponsor"}


def sponsor_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transitive closure of sponsor links, with the path length for each pair."""
    return Forest(
        member_links(read_table(spark, source, MEMBERS), "brk_sponsor")
    ).ancestors()


def sponsor_line_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each member's direct and indirect recruits: total, current and active counts, sales and depth."""
    members = read_table(spark, source, MEMBERS)
    member_metrics = members.selectExpr(
        "clave AS node",
        "1L AS size",
        f"if({IS_CURRENT}, 1L, 0L) AS current",
        f"if({IS_CURRENT} AND {is_active('p_puntos')}, 1L, 0L) AS active",
        f"if({IS_CURRENT}, coalesce(p_puntos, 0), 0) AS sales",
    )
    subtree_totals = Forest(member_links(members, "brk_sponsor")).line_sums(
        member_metrics
    )
    return subtree_totals.join(
        member_metrics.selectExpr("node", "struct(*) AS own"), "node"
    ).selectExpr(
        "node AS clave",
        "size - own.size AS line_size",
        "current - own.current AS current_members",
        "active - own.active AS active_members",
        f"CAST(sales - own.sales AS {TOTAL_TYPE}) AS line_sales",
        "CAST(height AS int) AS line_depth",
    )


def link_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find members in a cycle of upline or sponsor links, with the number of other members below each cycle."""
    members = read_table(spark, source, MEMBERS)

    def find_cycles(link_type: str) -> DataFrame:
        forest = Forest(member_links(members, LINK_TYPES[link_type]))
        return forest.cycles().selectExpr(
            f"'{link_type}' AS link_type",
            "node AS clave",
            "cycle_id",
            "CAST(cycle_length AS int)",
            "trapped AS trapped_members",
        )

    return union_all(
        run_in_parallel(
            spark, *(partial(find_cycles, link_type) for link_type in LINK_TYPES)
        )
    )


def compress_uplines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current member's nearest current upline and the number of terminated members ``skipped``.

    Only terminated members' links are traversed. Each chain is traversed once, however many descendants it has.
    """
    members = read_table(spark, source, MEMBERS)
    current_links = member_links(members.filter(IS_CURRENT), "upline")
    terminated_forest = Forest(
        member_links(members.filter(f"({IS_CURRENT}) IS NOT TRUE"), "upline")
    )
    compressed_paths = terminated_forest.walks.filter("cycle_id IS NULL").selectExpr(
        "node AS parent", "ahead", "length"
    )
    resolved_links = lookup_join(
        current_links, compressed_paths, ["parent"], "left"
    ).selectExpr(
        "node",
        "nullif(if(length IS NULL, parent, ahead), node) AS arrival",
        "coalesce(length, 0) AS passed",
    )
    uplines = current_links.selectExpr("node AS arrival", "node AS active_upline")
    return lookup_join(resolved_links, uplines, ["arrival"], "left").selectExpr(
        "node AS clave",
        "active_upline",
        "CAST(if(active_upline IS NULL, NULL, passed) AS int) AS skipped",
    )


def provisional_descendants(spark: SparkSession, source: Source) -> DataFrame:
    """Pair unplaced new members with all their upline leaders. The refresh adds them only under their group leader."""
    members = read_table(spark, source, MEMBERS)
    newcomers = members.filter(IS_NEWCOMER).selectExpr("clave AS node")
    leaders = members.filter(
        f"{is_listed()} AND {is_leader('plan_nivpag1')}"
    ).selectExpr("clave AS owner")
    ancestors = Forest(member_links(members, "upline")).ancestors(newcomers)
    return lookup_join(ancestors, leaders, ["owner"], "left_semi")
