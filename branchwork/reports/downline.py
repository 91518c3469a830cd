"""Downline member counts and sales. No report builds the full transitive closure, so tree depth doesn't matter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import IS_CURRENT, is_active
from branchwork.functions.money import total
from branchwork.operators.family import ranked_family_pairs, topmost_heads
from branchwork.operators.frames import union_all
from branchwork.operators.tree import (
    best_sellers,
    sum_over_intervals,
    subtotals_by_level,
    aggregate_downline_totals,
)
from branchwork.reports.inputs import master_tree, placed_tree
from branchwork.sources.catalog import Source
from branchwork.sources.tables import TOTAL_TYPE


def downline_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size, active members, leaders, sales and depth of every placed member's full downline."""
    return aggregate_downline_totals(placed_tree(spark, source))


def downline_by_level(
    spark: SparkSession, source: Source, levels: int = 7
) -> DataFrame:
    """Return member counts, sales and cumulative sales for each of the first ``levels`` below every placed member."""
    tree = placed_tree(spark, source)
    sum_exprs = {
        "members": "1",
        "active": f"if({is_active('sales')}, 1, 0)",
        "sales": "sales",
    }
    running_sales_expr = f"CAST(sum(level_sales) OVER (PARTITION BY owner ORDER BY depth_gap) AS {TOTAL_TYPE}) AS running_sales"
    return (
        subtotals_by_level(
            tree.grid, tree.owners, tree.children, sum_exprs, range(1, levels + 1)
        )
        .groupBy("owner", "depth_gap")
        .agg(
            expr("sum(members) AS members"),
            expr("sum(active) AS active_members"),
            total("sales").alias("level_sales"),
        )
        .selectExpr("*", running_sales_expr)
    )


def family_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return every placed member's downline size and sales, split into family and breakaway totals."""
    tree = placed_tree(spark, source)
    # A member with a null rank has no breakaway branches, so their family is their entire downline.
    downlines_df = aggregate_downline_totals(tree, carry=["nivel_ant"]).selectExpr(
        "clave",
        "downline_size",
        "downline_sales",
        "if(nivel_ant IS NULL, downline_size, 0) AS kept",
        "if(nivel_ant IS NULL, active_members, 0) AS active",
        "if(nivel_ant IS NULL, downline_sales, 0) AS sales",
    )
    families_df = ranked_family_pairs(tree, carry=["sales"]).selectExpr(
        "owner AS clave",
        "1 AS kept",
        f"if({is_active('sales')}, 1, 0) AS active",
        "sales",
    )
    return (
        union_all([downlines_df, families_df])
        .groupBy("clave")
        .agg(
            expr("sum(kept) AS family_size"),
            expr("sum(active) AS family_active"),
            total("sales").alias("family_sales"),
            expr("max(downline_size) - sum(kept) AS breakaway_size"),
            expr(
                f"CAST(max(downline_sales) - sum(sales) AS {TOTAL_TYPE}) AS breakaway_sales"
            ),
        )
    )


def breakaway_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each placed member's topmost breakaway branches, with the member count and sales of each."""
    tree = placed_tree(spark, source)
    legs_df = aggregate_downline_totals(tree, carry=["vta_personal"]).selectExpr(
        "clave AS head",
        "downline_size + 1 AS leg_size",
        f"CAST(downline_sales + coalesce(vta_personal, 0) AS {TOTAL_TYPE}) AS leg_sales",
    )
    return (
        topmost_heads(tree)
        .join(legs_df, "head")
        .select("owner", "head", "depth_gap", "leg_size", "leg_sales")
    )


def leg_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each current member's downline sales that comes from their top-selling direct leg.

    A leg consists of a direct child, terminated or not, and the current members in that child's interval.
    """
    tree = master_tree(spark, source)
    current_members_df = tree.members.filter(IS_CURRENT)
    sellers_df = current_members_df.selectExpr("armadonum AS position", "vta_personal")
    leg_sales_df = sum_over_intervals(
        tree.grid, tree.owners, sellers_df, {"sales": "vta_personal"}
    )
    legs_df = (
        tree.members.filter("upline <> clave")
        .join(leg_sales_df, expr("clave = owner"), "left")
        .selectExpr("upline", "clave AS leg", "coalesce(sales, 0) AS sales")
    )
    return (
        legs_df.groupBy(expr("upline AS clave"))
        .agg(
            expr("count(*) AS legs"),
            total("sales").alias("total_sales"),
            expr("max_by(leg, struct(sales, ~leg)) AS top_leg"),
            expr(f"CAST(max(sales) AS {TOTAL_TYPE}) AS top_leg_sales"),
        )
        .join(current_members_df, "clave", "left_semi")
        .selectExpr(
            "*",
            "if(total_sales > 0, double(top_leg_sales) / double(total_sales), NULL) AS top_leg_share",
        )
    )


def top_downline_sellers(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top sellers in each leader's downline, at any depth. Ties are broken by lowest member id."""
    tree = placed_tree(spark, source)
    return best_sellers(tree, tree.leaders, places).selectExpr(
        "owner", "place", "child", "sales AS vta_personal"
    )
