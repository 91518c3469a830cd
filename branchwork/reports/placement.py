"""Ancestor and descendant reports for the placement tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import is_leader
from branchwork.operators import family
from branchwork.operators.frames import union_all
from branchwork.operators.tree import DEPTH_GAP, find_nearest_ancestor_candidates
from branchwork.reports.inputs import live_tree, placed_tree
from branchwork.sources.catalog import Source


def subtree_pairs(
    spark: SparkSession, source: Source, include_unplaced: bool = True
) -> DataFrame:
    """Pair each live member with all their descendants, including the number of levels between them."""
    return (
        live_tree(spark, source, include_unplaced)
        .pairs()
        .selectExpr("owner", "child", f"{DEPTH_GAP} AS depth_gap")
    )


def breakaway_heads(
    spark: SparkSession, source: Source, include_unplaced: bool = True
) -> DataFrame:
    """Pair each live member with their breakaway heads: descendants whose paid rank is equal or higher."""
    heads = family.breakaway_heads(live_tree(spark, source, include_unplaced))
    return heads.selectExpr("owner", "child AS head", "owner_rank", "rank AS head_rank")


def breakaway_members(
    spark: SparkSession, source: Source, include_unplaced: bool = True
) -> DataFrame:
    """Pair each live member with the descendants excluded from their family by a breakaway."""
    return family.breakaway_members(live_tree(spark, source, include_unplaced))


def current_leader_descendants(spark: SparkSession, source: Source) -> DataFrame:
    """Return current leaders' downlines, omitting those of demoted leaders and spurious pairs of unplaced members."""
    tree = placed_tree(spark, source)
    return tree.pairs(tree.leaders).select("owner", "child")


def nearest_leader(spark: SparkSession, source: Source) -> DataFrame:
    """Return each placed member's nearest ``leader`` ancestor and nearest higher-ranked ancestor (``superior``)."""
    tree = placed_tree(spark, source)
    leader_sort_key = f"if({is_leader('owner_rank')}, nearness, NULL)"
    return (
        union_all(
            [find_nearest_ancestor_candidates(tree, per=["owner_rank"]), tree.children]
        )
        .groupBy(expr("child AS clave"))
        .agg(
            expr(f"min_by(owner, {leader_sort_key}) AS leader"),
            expr(f"min_by({DEPTH_GAP}, {leader_sort_key}) AS levels_up"),
            expr("min_by(owner, if(owner_rank > rank, nearness, NULL)) AS superior"),
        )
    )


def ancestor_paths(spark: SparkSession, source: Source) -> DataFrame:
    """List each placed member's ancestors and leader ancestors, root first, to show who may view their figures."""
    tree = placed_tree(spark, source)
    ancestor_struct = f"struct(low, ~high AS high, owner, {is_leader('owner_rank')} AS leads) AS ancestor"
    return (
        union_all(
            [
                tree.pairs().selectExpr("child", ancestor_struct),
                tree.children.select("child"),
            ]
        )
        .groupBy("child")
        .agg(expr("sort_array(collect_list(ancestor)) AS line"))
        .selectExpr(
            "child AS clave",
            "line.owner AS ancestors",
            "filter(line, a -> a.leads).owner AS leader_ancestors",
        )
    )
