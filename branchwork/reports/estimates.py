"""Approximate distinct counts and quantiles using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from branchwork.functions.money import total
from branchwork.operators.ledger import deduplicate_payments, drop_null_payment_keys
from branchwork.operators.skew import lookup_join
from branchwork.sources.calendar import Calendar
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import materialize
from branchwork.sources.tables import HISTORY, LEDGER, MEMBERS

# 2 ** 14 HLL registers give a standard error of 0.8% in at most 16 KB. Small sets use less and are counted exactly.
SKETCH_BITS = 14

INCOME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_earner_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct members each earner was paid on, per period and overall (null period)."""
    payments = drop_null_payment_keys(read_table(spark, source, LEDGER)).filter(
        "fuente <> 0"
    )
    per_period = payments.groupBy("destino", "periodo").agg(_hll_sketch("fuente"))
    overall = per_period.groupBy("destino").agg(expr("hll_union_agg(sketch) AS sketch"))
    sketches = per_period.unionByName(overall, allowMissingColumns=True)
    return sketches.selectExpr(
        "destino", "periodo", "hll_sketch_estimate(sketch) AS reach"
    )


def approx_rolling_sellers(
    spark: SparkSession, source: Source, periods: int = 12
) -> DataFrame:
    """Estimate distinct sellers per group over a trailing window of ``periods``, for each period with a sale."""
    sales = read_table(spark, source, HISTORY).filter(
        "grupo IS NOT NULL AND puntos > 0"
    )
    sketches = Calendar.read(spark, source).with_ordinal(
        sales.groupBy("grupo", "periodo").agg(_hll_sketch("clave"))
    )
    trailing_window = (
        f"PARTITION BY grupo ORDER BY ordinal RANGE {periods - 1:d} PRECEDING"
    )
    sellers_expr = f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({trailing_window})) AS sellers"
    return sketches.selectExpr("grupo", "periodo", sellers_expr)


def approx_income_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate commission income quantiles per period and current rank, for an income disclosure statement.

    The sketch uses floating point, so each quantile is mapped back to an actual income to keep it exact to the cent.
    """
    ledger = read_table(spark, source, LEDGER).dropna(
        subset=["destino", "periodo", "importe"]
    )
    ranks = read_table(spark, source, MEMBERS).selectExpr(
        "clave AS destino", "nivelred"
    )
    incomes = materialize(
        deduplicate_payments(ledger)
        .groupBy("destino", "periodo")
        .agg(total("importe").alias("income"))
        .join(ranks, "destino", "left")
        .selectExpr("destino", "struct(periodo, nivelred) AS bracket", "income")
    )
    probabilities = list(INCOME_QUANTILES.values())
    approx_quantiles = percentile_approx(
        expr("double(income)"), probabilities, QUANTILE_ACCURACY
    )
    thresholds = materialize(
        incomes.groupBy("bracket").agg(approx_quantiles.alias("cuts"))
    )
    quantiles = (
        f"min(if(double(income) >= cuts[{i}], income, NULL)) AS {q}"
        for i, q in enumerate(INCOME_QUANTILES)
    )
    return (
        lookup_join(incomes, thresholds, ["bracket"])
        .groupBy("bracket")
        .agg(expr("count(*) AS earners"), *map(expr, quantiles))
        .select("bracket.*", "earners", *INCOME_QUANTILES)
    )


def _hll_sketch(column: str) -> Column:
    return expr(f"hll_sketch_agg({column}, {SKETCH_BITS}) AS sketch")
