"""Predict which sellers will lapse, that is, make no sales in the next period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.periods import PERIOD_INDEX, next_period, period_index
from branchwork.models.fitting import fit_logistic_regression
from branchwork.sources.calendar import CUTOFF_PERIOD
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import materialize_with_metrics
from branchwork.sources.tables import HISTORY

FEATURES = (
    "ln((periods_sold + 0.5D) / (tenure - periods_sold + 0.5D))",
    "(recently_sold + 0.5D) / (least(tenure, 5) + 1)",
    "int(sold_before)",
    "1 / tenure",
    "sale_size",
    "usual_sale_size",
)


def predict_lapse(
    spark: SparkSession, source: Source, cutoff: int = CUTOFF_PERIOD
) -> DataFrame:
    """Predict the probability that each seller in the cut-off period lapses in the next, so leaders can follow up.

    Each earlier period in which a member sold is a training example, with features for their sales frequency and size
    to date. Rows after the cut-off are used only for ``lapsed``, the actual outcome.
    """
    sales = read_table(spark, source, HISTORY).filter("puntos > 0")
    retained_sellers = (
        sales.filter(f"periodo = {next_period(cutoff)}")
        .selectExpr("clave", "false AS lapsed")
        .distinct()
    )
    is_training = f"tick < {period_index(cutoff)}"
    features_df, train_counts = materialize_with_metrics(
        _build_member_features(sales.filter(f"periodo <= {cutoff:d}")),
        count=expr(f"count_if({is_training})"),
        positives=expr(f"count_if({is_training} AND then_lapsed)"),
    )
    probability = fit_logistic_regression(
        features_df.filter(is_training), FEATURES, "then_lapsed", **train_counts
    )
    return (
        features_df.filter(f"NOT {is_training}")
        .join(retained_sellers, "clave", "left")
        .select(
            "clave",
            expr("coalesce(lapsed, true) AS lapsed"),
            probability.alias("lapse_probability"),
        )
    )


def _build_member_features(sales: DataFrame) -> DataFrame:
    """Compute point-in-time features and the ``then_lapsed`` label per member and period with sales."""
    window_spec = "PARTITION BY clave ORDER BY tick"
    return (
        sales.groupBy("clave", expr(f"{PERIOD_INDEX} AS tick"))
        .agg(expr("ln(1 + max(puntos)) AS sale_size"))
        .selectExpr(
            "clave",
            "tick",
            "sale_size",
            f"avg(sale_size) OVER ({window_spec}) AS usual_sale_size",
            f"count(*) OVER ({window_spec}) AS periods_sold",
            f"count(*) OVER ({window_spec} RANGE 4 PRECEDING) AS recently_sold",
            f"tick - min(tick) OVER ({window_spec}) + 1 AS tenure",
            f"lag(tick) OVER ({window_spec}) <=> tick - 1 AS sold_before",
            f"NOT lead(tick) OVER ({window_spec}) <=> tick + 1 AS then_lapsed",
        )
    )
