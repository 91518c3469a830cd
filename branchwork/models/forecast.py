"""Forecast each group's sales for the next period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from branchwork.functions.money import total
from branchwork.functions.periods import PERIOD_INDEX, next_period, period_index
from branchwork.models.fitting import fit_huber_regression
from branchwork.sources.calendar import CUTOFF_PERIOD
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import materialize
from branchwork.sources.tables import HISTORY

MOVING_AVERAGE_WINDOWS = (1, 3, 6, 12)
FEATURES = [
    f"{name} / scale"
    for name in (
        *(f"mean_{n}" for n in MOVING_AVERAGE_WINDOWS),
        "at_usual_size",
        "sales",
    )
]

# Approximate size of one sale in points. Keeps the scale above zero for a group with no sales volume.
NOMINAL_SALE = 100
# The loss is linear rather than quadratic beyond this fraction of the scale, so one mistyped sale can't distort the fit.
HUBER_THRESHOLD = 0.25


def forecast_group_sales(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF_PERIOD
) -> DataFrame:
    """Return the next period's forecast and actual points for each group with sales in the cut-off period.

    The model uses short and long moving averages to predict the next period's deviation from the three-period mean.
    Each group is normalized by its own scale and weighted by its number of sales, so that one model fits groups of any
    size. Training uses every row up to the cut-off, and none after it.
    """
    history = read_table(spark, source, HISTORY).filter(
        f"grupo IS NOT NULL AND periodo <= {next_period(cutoff)}"
    )
    totals = (total("puntos").alias("points"), expr("count(*) AS sales"))
    group_sales = materialize(
        history.distinct().groupBy("grupo", "periodo").agg(*totals)
    )
    actual = group_sales.filter(f"periodo = {next_period(cutoff)}").selectExpr(
        "grupo", "points AS actual_points"
    )
    features_df = materialize(
        _build_group_features(group_sales.filter(f"periodo <= {cutoff:d}"))
    )
    is_training = f"tick < {period_index(cutoff)}"
    label = "(next_points - mean_3) / scale"
    scaled_deviation = fit_huber_regression(
        features_df.filter(is_training), FEATURES, label, "sales", HUBER_THRESHOLD
    )
    forecast = col("mean_3") + scaled_deviation * col("scale")
    return (
        features_df.filter(f"NOT {is_training}")
        .withColumn("forecast_points", forecast)
        .join(actual, "grupo", "left")
        .selectExpr(
            "grupo",
            "points AS last_points",
            "coalesce(actual_points, 0) AS actual_points",
            "forecast_points",
        )
    )


def _build_group_features(group_sales: DataFrame) -> DataFrame:
    """Compute moving averages and next-period points per group and period with sales. Inactive periods count as 0."""
    window_spec = "PARTITION BY grupo ORDER BY tick"

    def rolling_sum(value: str, periods: int) -> str:
        return f"sum({value}) OVER ({window_spec} RANGE {periods - 1} PRECEDING)"

    def rolling_mean(value: str, periods: int) -> str:
        return f"{rolling_sum(value, periods)} / least({periods}, tick - min(tick) OVER ({window_spec}) + 1)"

    max_window = max(MOVING_AVERAGE_WINDOWS)
    by_period = group_sales.groupBy("grupo", expr(f"{PERIOD_INDEX} AS tick"))
    period_totals = by_period.agg(
        total("points").alias("points"), expr("sum(sales) AS sales")
    )
    return period_totals.selectExpr("*", "double(points) AS volume").selectExpr(
        *period_totals.columns,
        *(
            f"{rolling_mean('volume', periods)} AS mean_{periods}"
            for periods in MOVING_AVERAGE_WINDOWS
        ),
        f"sales * {rolling_sum('volume', max_window)} / {rolling_sum('sales', max_window)} AS at_usual_size",
        f"{rolling_mean('abs(volume)', max_window)} + {NOMINAL_SALE} * sales AS scale",
        f"if(lead(tick) OVER ({window_spec}) = tick + 1, lead(volume) OVER ({window_spec}), 0) AS next_points",
    )
