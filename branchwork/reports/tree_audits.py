"""Audits of the member master's nested-set numbering, which every hierarchy job assumes is correct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import HAS_SPONSOR, IS_CURRENT
from branchwork.operators.frames import union_all
from branchwork.operators.intervals import TILE_KEYS
from branchwork.operators.ranking import max_before
from branchwork.operators.skew import lookup_join
from branchwork.operators.tree import DEPTH_GAP, Tree, find_nearest_ancestor_candidates
from branchwork.reports.inputs import master_tree
from branchwork.sources.catalog import Source
from branchwork.sources.folders import materialize


def audit_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Find placed members with a missing, inverted or partially overlapping interval, or an invalid position.

    A position is invalid if it is outside the member's own interval or shared with another member.
    ``other_rows`` is the number of other members involved in the problem.
    """
    tree = master_tree(spark, source)
    problem_sql = """CASE WHEN low IS NULL OR high IS NULL THEN 'no_interval'
                          WHEN low > high THEN 'inverted'
                          WHEN owner_position NOT BETWEEN low AND high THEN 'outside_own' END AS problem"""
    malformed = tree.owners.selectExpr("owner", problem_sql, "0L AS other_rows").filter(
        "problem IS NOT NULL"
    )
    duplicates = (
        tree.owners.groupBy("owner_position")
        .agg(expr("count(*) - 1 AS other_rows"))
        .filter("other_rows > 0")
    )
    with_duplicate_position = lookup_join(tree.owners, duplicates, ["owner_position"])
    with_partial_overlap = lookup_join(
        tree.owners, _count_partial_overlaps(tree), ["low", "high"]
    )
    return union_all(
        [
            malformed,
            with_duplicate_position.selectExpr(
                "owner", "'shared_position' AS problem", "other_rows"
            ),
            with_partial_overlap.selectExpr(
                "owner", "'crossing' AS problem", "other_rows"
            ),
        ]
    ).withColumnRenamed("owner", "clave")


def audit_placement(spark: SparkSession, source: Source) -> DataFrame:
    """Find placed members whose upline or depth conflicts with the innermost enclosing interval, e.g. after a move."""
    tree = master_tree(spark, source)
    is_wrong_depth = "CAST(depth AS bigint) - owner_depth <> 1"
    return (
        union_all(
            [
                find_nearest_ancestor_candidates(tree),
                tree.members.selectExpr("clave AS child", "upline"),
            ]
        )
        .groupBy(expr("child AS clave"))
        .agg(
            expr("max(upline) AS upline"),
            expr("coalesce(min_by(owner, nearness), 0) AS interval_parent"),
            expr(f"coalesce(min_by({is_wrong_depth}, nearness), false) AS wrong_depth"),
        )
        .selectExpr(
            "* EXCEPT (wrong_depth)",
            "coalesce(upline, 0) <> interval_parent AS wrong_upline",
            "wrong_depth",
        )
        .filter("wrong_upline OR wrong_depth")
    )


def crossline_recruits(spark: SparkSession, source: Source) -> DataFrame:
    """Find current members placed outside their sponsor's downline, with the lowest common ancestor of the two."""
    tree = master_tree(spark, source)
    recruits = tree.members.filter(
        f"{IS_CURRENT} AND {HAS_SPONSOR} AND brk_sponsor <> clave"
    ).selectExpr("clave", "brk_sponsor", "armadonum AS position", "armadodeep AS depth")
    sponsors = tree.owners.selectExpr(
        "owner AS brk_sponsor", "low", "high", "owner_position AS sponsor_position"
    )
    crossline_members = (
        lookup_join(recruits, sponsors, ["brk_sponsor"])
        .filter("(position BETWEEN low AND high) IS NOT TRUE")
        .drop("low", "high")
    )
    # A common ancestor's interval contains the smaller of the two positions and extends at least to the larger.
    position_ranges = crossline_members.selectExpr(
        *("clave", "brk_sponsor", "depth"),
        "least(position, sponsor_position) AS position",
        "~greatest(position, sponsor_position) AS key",
    )
    ancestor_struct = (
        "struct(low, ~high AS not_high, ~owner AS not_owner, owner_depth) AS cover"
    )
    ancestor_intervals = tree.owners.selectExpr(
        "low", "high", "~high AS key", ancestor_struct
    )
    return (
        tree.grid.covers_up_to(
            ancestor_intervals,
            materialize(position_ranges),
            "clave",
            max_before,
            "cover",
        )
        .groupBy("clave", "brk_sponsor", "depth")
        .agg(expr("max(covered) AS cover"))
        .select("*", "cover.*")
        .selectExpr(
            "clave",
            "brk_sponsor",
            "~not_owner AS common_ancestor",
            f"{DEPTH_GAP} AS levels_up",
        )
    )


def _count_partial_overlaps(tree: Tree) -> DataFrame:
    """For each distinct interval, count the members whose interval overlaps it without either containing the other.

    Only intervals known to partially overlap are joined, so depth adds no cost for a valid tree.
    Identical intervals are deduplicated before comparison.
    """
    intervals = materialize(
        tree.owners.filter("low < high").groupBy("low", "high").count()
    )
    endpoints = intervals.selectExpr(
        "stack(2, low, NULL, high, high, low, NULL) AS (position, comes_from, goes_to)"
    )
    bound_aggs = (
        expr("min(comes_from) AS comes_from"),
        expr("max(goes_to) AS goes_to"),
    )
    bounds_per_tile = (
        tree.grid.point_tiles(endpoints).groupBy(*TILE_KEYS).agg(*bound_aggs)
    )
    trimmed_intervals = intervals.selectExpr(
        "struct(*) AS whole",
        "stack(2, true, low + 1, high, false, low, high - 1) AS (is_earlier, low, high)",
    )
    overlaps = materialize(
        tree.grid.gather(trimmed_intervals, bounds_per_tile)
        .filter("if(is_earlier, goes_to > whole.high, comes_from < whole.low)")
        .select("whole.*", "is_earlier")
        .distinct()
    )
    starts = overlaps.filter("NOT is_earlier").selectExpr(
        "high AS other_high", "low AS position", "count AS other_count"
    )
    unpivot_expr = "stack(2, low, high, other_count, position, other_high, count) AS (low, high, others)"
    return (
        tree.grid.pairs(overlaps.filter("is_earlier"), starts, "position, other_high")
        .filter("low < position AND high < other_high")
        .selectExpr(unpivot_expr)
        .groupBy("low", "high")
        .agg(expr("sum(others) AS other_rows"))
    )
