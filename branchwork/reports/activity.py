"""Member activity and qualification reports by sponsor, level, generation, region and rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import is_active, is_leader
from branchwork.functions.money import total
from branchwork.operators.members import member_snapshot
from branchwork.operators.metrics import (
    LEADER_LEVELS,
    qualified_leaders,
    recruit_metrics,
)
from branchwork.operators.rebuilds import live_members
from branchwork.operators.skew import lookup_join
from branchwork.operators.versions import select_version
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import DESCENDANTS, MEMBERS, PERFORMANCE


def active_recruit_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and sales of each sponsor's active recruits.

    ``sponsor_listed`` is false for sponsors missing from the performance table, which therefore omits their totals.
    """
    snapshot_df = member_snapshot(read_table(spark, source, MEMBERS))
    sponsor_lookup_df = snapshot_df.selectExpr(
        "clave AS brk_sponsor", "true AS sponsor_listed"
    )
    return (
        recruit_metrics(snapshot_df)
        .join(sponsor_lookup_df, "brk_sponsor", "left")
        .fillna({"sponsor_listed": False})
    )


def qualified_leaders_by_level(
    spark: SparkSession, source: Source, levels: int = LEADER_LEVELS
) -> DataFrame:
    """Count each current member's qualified leaders, in total and per level, omitting members with none."""
    level_counts_df = qualified_leaders(
        member_snapshot(read_table(spark, source, MEMBERS)), levels
    )
    return level_counts_df.groupBy(expr("owner AS clave")).agg(
        expr("sum(leaders) AS cant_lideres_calif"),
        *(
            expr(f"sum(if(depth_gap = {gap}, leaders, 0)) AS gap_{gap}")
            for gap in range(levels + 1)
        ),
    )


def generation_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate member count, activity and current sales of published descendants by leader and commission generation.

    ``missing_members`` counts children with no match in the live performance version.
    """
    descendants_df = select_version(
        DESCENDANTS.to_plain(read_table(spark, source, DESCENDANTS))
    )
    pairs_df = descendants_df.filter("owner IS NOT NULL").distinct()
    live_df = live_members(read_table(spark, source, PERFORMANCE))
    children_df = live_df.selectExpr(
        "clave AS child", "true AS is_listed", "nivel", "vta_personal"
    )
    return (
        lookup_join(pairs_df, children_df, ["child"], "left", hot_in=descendants_df)
        .groupBy("owner", "generation")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(is_listed IS NULL) AS missing_members"),
            expr(f"count_if({is_active('vta_personal')}) AS active_members"),
            expr(f"count_if({is_leader('nivel')}) AS leaders"),
            total("vta_personal").alias("generation_sales"),
        )
    )


def region_rank_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate live member count, activity, rank changes and sales by region and rank, with all subtotals.

    The grouping flags distinguish subtotals from nulls in the data. The cube runs on a small pre-aggregated result
    rather than on the member rows.
    """
    count_conditions = {
        "members": "true",
        "active_members": is_active("vta_personal"),
        "promoted": "nivel > nivel_ant",
        "demoted": "nivel < nivel_ant",
    }
    region_rank_df = (
        live_members(read_table(spark, source, PERFORMANCE))
        .groupBy("region", "nivel")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            total("vta_personal").alias("sales"),
        )
    )
    return (
        region_rank_df.cube("region", "nivel")
        .agg(
            expr("grouping(region) = 1 AS all_regions"),
            expr("grouping(nivel) = 1 AS all_ranks"),
            *(expr(f"sum({name}) AS {name}") for name in count_conditions),
            total("sales").alias("personal_sales"),
        )
        .select(
            "all_regions",
            "all_ranks",
            "region",
            "nivel",
            *count_conditions,
            "personal_sales",
        )
    )
