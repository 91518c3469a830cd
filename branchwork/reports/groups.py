"""Membership and sales of groups and cohorts over time.

Each window partition and collected set has at most one entry per period, so its size is bounded by the calendar.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, expr

from branchwork.functions.members import IS_CURRENT
from branchwork.functions.money import total
from branchwork.operators.members import latest_period
from branchwork.operators.skew import lookup_join
from branchwork.sources.calendar import Calendar
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import HISTORY, MEMBERS, TOTAL_TYPE


def group_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of consecutive periods a member spent in a group. ``is_open`` flags ongoing runs."""
    _, memberships = _read_memberships(spark, source)
    spell_expr = "ordinal - row_number() OVER (PARTITION BY clave, grupo ORDER BY ordinal) AS spell"
    return (
        memberships.select("clave", "grupo", "periodo", "ordinal")
        .distinct()
        .selectExpr("*", spell_expr)
        .groupBy("clave", "grupo", "spell")
        .agg(
            expr("min(periodo) AS first_period"),
            expr("max(periodo) AS last_period"),
            expr("CAST(count(*) AS int) AS period_count"),
        )
        .withColumn(
            "is_open", col("last_period") == latest_period(memberships).scalar()
        )
        .drop("spell")
    )


def group_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Count each group's members who stayed, moved in, entered, moved out or lapsed since the previous period."""
    calendar, memberships = _read_memberships(spark, source)
    periods_in_group = memberships.groupBy("clave", "grupo").agg(
        collect_set("ordinal").alias("in_group")
    )
    periods_in_any_group = memberships.groupBy("clave").agg(
        collect_set("ordinal").alias("in_any")
    )
    metric_conditions = {
        "members": "is_in",
        "stayed": "is_in AND was_in",
        "moved_in": "NOT was_in AND was_in_any",
        "entered": "NOT was_in_any",
        "moved_out": "NOT is_in AND is_in_any",
        "lapsed": "NOT is_in_any",
    }
    return (
        lookup_join(
            periods_in_group, periods_in_any_group, ["clave"], hot_in=memberships
        )
        .selectExpr(
            "*",
            "explode(array_union(in_group, transform(in_group, period -> period + 1))) AS ordinal",
        )
        .selectExpr(
            "grupo",
            "ordinal",
            "array_contains(in_group, ordinal) AS is_in",
            "array_contains(in_group, ordinal - 1) AS was_in",
            "array_contains(in_any, ordinal) AS is_in_any",
            "array_contains(in_any, ordinal - 1) AS was_in_any",
        )
        .groupBy("grupo", "ordinal")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .filter(col("ordinal") <= _latest_ordinal(memberships))
        .select("grupo", calendar.period().alias("periodo"), *metric_conditions)
    )


def last_known_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current member's latest group, even if the groups rebuild drops them for having no recent sale."""
    history = read_table(spark, source, HISTORY)
    latest_groups = (
        history.filter("grupo IS NOT NULL AND periodo IS NOT NULL")
        .groupBy("clave")
        .agg(
            expr("max_by(grupo, struct(periodo, registrado, ~grupo)) AS last_group"),
            expr("max(periodo) AS last_period"),
        )
    )
    return (
        read_table(spark, source, MEMBERS)
        .filter(IS_CURRENT)
        .join(latest_groups, "clave", "left")
        .withColumn("latest", latest_period(history).scalar())
        .selectExpr(
            *latest_groups.columns,
            "(last_period = latest) IS TRUE AS in_latest_period",
            "(last_group = sj_celula) IS TRUE AS matches_master",
        )
    )


def group_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return sellers and points per group and period, with gaps zero-filled and a three-period moving average."""
    calendar, memberships = _read_memberships(spark, source)
    group_window = "PARTITION BY grupo ORDER BY ordinal"
    sales = (
        memberships.distinct()
        .groupBy("grupo", "ordinal")
        .agg(
            expr("count(DISTINCT if(puntos > 0, clave, NULL)) AS sellers"),
            total("puntos").alias("points"),
        )
    )
    gap_filled = (
        sales.selectExpr("*", f"lead(ordinal) OVER ({group_window}) AS following")
        .selectExpr(
            "*", "explode(sequence(0, coalesce(following - ordinal - 1, 0))) AS idle"
        )
        .selectExpr(
            "grupo",
            "ordinal + idle AS ordinal",
            "if(idle = 0, sellers, 0) AS sellers",
            "if(idle = 0, points, 0) AS points",
        )
    )
    trailing_window = f"OVER ({group_window} ROWS 2 PRECEDING)"
    return gap_filled.withColumn("periodo", calendar.period()).selectExpr(
        "grupo",
        "periodo",
        "sellers",
        "points",
        f"CAST(points - lag(points) OVER ({group_window}) AS {TOTAL_TYPE}) AS points_change",
        f"double(sum(points) {trailing_window}) / count(*) {trailing_window} AS moving_average",
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each cohort, including terminated members, with sales in each period from enrolment on."""
    calendar = Calendar.read(spark, source)
    members = calendar.with_ordinal(read_table(spark, source, MEMBERS))
    cohorts = members.selectExpr(
        "clave", "periodo AS cohort", "ordinal AS cohort_ordinal"
    )
    # Safe to broadcast: there is at most one cohort per calendar period.
    cohort_sizes = broadcast(
        cohorts.groupBy("cohort").agg(expr("count(*) AS cohort_size"))
    )
    seller_periods = (
        read_table(spark, source, HISTORY)
        .filter("puntos > 0")
        .select("clave", "periodo")
        .distinct()
    )
    return (
        calendar.with_ordinal(seller_periods)
        .join(cohorts, "clave")
        .filter("periodo >= cohort")
        .groupBy("cohort", "periodo", expr("ordinal - cohort_ordinal AS periods_since"))
        .agg(expr("count(*) AS sellers"))
        .join(cohort_sizes, "cohort")
        .selectExpr(
            "* EXCEPT (sellers)", "sellers", "sellers / cohort_size AS retention"
        )
    )


def _read_memberships(
    spark: SparkSession, source: Source
) -> tuple[Calendar, DataFrame]:
    """Return the calendar and the history rows that have a non-null group and a valid calendar period."""
    calendar = Calendar.read(spark, source)
    return calendar, calendar.with_ordinal(
        read_table(spark, source, HISTORY).filter("grupo IS NOT NULL")
    )


def _latest_ordinal(memberships: DataFrame) -> Column:
    return memberships.agg(F.max("ordinal")).scalar()
