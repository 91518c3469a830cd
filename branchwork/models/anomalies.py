"""Detect earners whose commissions are anomalous given their rank, their downline and the underlying sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, percentile_approx

from branchwork.functions.members import IS_PLACED, is_leader
from branchwork.functions.money import total
from branchwork.models.fitting import fit_huber_regression
from branchwork.operators.frames import is_broadcastable, disable_broadcast
from branchwork.operators.ledger import deduplicate_payments
from branchwork.operators.ranking import with_rank
from branchwork.operators.rebuilds import live_members
from branchwork.operators.skew import has_hot_key, lookup_join
from branchwork.operators.tree import (
    Tree,
    sum_over_descendants,
    aggregate_downline_totals,
)
from branchwork.session import run_in_parallel
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import discard, materialize
from branchwork.sources.tables import HISTORY, LEDGER, PERFORMANCE

# The label is an earner's total pay per period. The features exclude anything an overpayment would also inflate.
LABEL = "log1p(paid)"
_LEADER_INDICATOR = f"if({is_leader('nivel_ant')}, 1, 0)"
FEATURES = (
    "1",
    _LEADER_INDICATOR,
    "log1p(greatest(nivel_ant, 0))",
    "if(downline_size IS NULL, 1, 0)",
    "log1p(coalesce(downline_size, 0))",
    "if(downline_points > 0, 0, 1)",
    "if(downline_points > 0, 0, log1p(coalesce(downline_size, 0)))",
    "log1p(downline_points)",
    f"{_LEADER_INDICATOR} * log1p(downline_points)",
    "if(reversed > 0, 1, 0)",
)

# The span from the 5th to the 95th percentile of a normal distribution, in standard deviations.
CENTRAL_SPAN = 3.29
# Floor on the standard deviation, so amounts within about 30% of the expected value score at most 1.
MIN_DEVIATION = 0.25


def commission_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual and expected pay per earner and period, ranked within each period for review.

    Three scores are computed on a log scale, in robust standard deviations within a peer group. ``total_score`` is how
    far the period's total is above or below the estimate from rank, downline size and downline sales.
    ``payment_score`` is how far the most extreme payment exceeds the typical share of its seller's sale, and
    ``repeat_score`` is how much duplicate payments inflate the total. ``anomaly_score`` is the largest in magnitude,
    and ``place`` 1 is the most anomalous. Reversals are reported as ``reversed`` and cannot mask an overpayment.
    """
    sales = materialize(
        read_table(spark, source, HISTORY)
        .filter("puntos > 0")
        .distinct()
        .groupBy("clave", "periodo")
        .agg(expr("double(sum(puntos)) AS points"))
    )
    payments, (earners, volumes) = run_in_parallel(
        spark,
        partial(_score_payments, read_table(spark, source, LEDGER), sales),
        partial(
            _compute_downline_stats,
            live_members(read_table(spark, source, PERFORMANCE)),
            sales,
        ),
    )
    earnings = materialize(
        payments.groupBy("destino", "periodo")
        .agg(
            expr("sum(if(importe > 0, copies, 0)) AS payments"),
            total("amount", where="importe > 0").alias("paid"),
            total("-amount", where="importe < 0").alias("reversed"),
            expr("max(if(importe > 0, importe, NULL)) AS largest_payment"),
            expr("greatest(max(payment_score), 0) AS payment_score"),
            expr("double(sum(if(importe > 0, importe, NULL))) AS paid_once"),
        )
        .join(earners, "destino", "left")
        .join(volumes, ["destino", "periodo"], "left")
        .withColumn("downline_points", expr("greatest(round(downline_points, 2), 0)"))
    )
    fitted = earnings.withColumn(
        "estimate", fit_huber_regression(earnings.filter("paid > 0"), FEATURES, LABEL)
    )
    peer_keys = (
        f"periodo, {_LEADER_INDICATOR} AS leads, downline_size IS NULL AS is_unplaced"
    )
    scored = _with_robust_z_score(
        fitted, f"if(paid > 0, {LABEL} - estimate, NULL)", peer_keys, "total_score"
    ).selectExpr(
        *("destino", "periodo", "payments", "paid", "reversed", "largest_payment"),
        *("nivel_ant", "downline_size", "downline_points"),
        "greatest(expm1(estimate + coalesce(usual[1], 0)), 0) AS expected",
        "total_score",
        "payment_score",
        f"coalesce(ln(double(paid) / paid_once), 0) / {MIN_DEVIATION} AS repeat_score",
        "greatest(abs(total_score), payment_score, repeat_score) AS strangeness",
        "if(strangeness = -total_score, total_score, strangeness) AS anomaly_score",
        "struct(periodo) AS period_or_none",
    )
    ranked = with_rank(scored, ["period_or_none"], "strangeness", spread_by="destino")
    discard(sales, earnings)
    return ranked.drop("period_or_none", "strangeness")


def _score_payments(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``copies`` and ``payment_score`` for each distinct amount per earner, period, seller and code.

    Each payment is compared with the seller's sales in that period. If the history has none, as in the open period, the
    baseline falls back to the seller's average sales, and then to the other amounts with the same code.

    The ledger is shuffled once, by seller, and joined to one row per seller holding the sales of all periods. The few
    hot-key sellers with too many payments for one task are spread across partitions, and their sales are broadcast.
    """
    ledger = ledger.filter("destino IS NOT NULL")
    sellers = sales.groupBy(expr("clave AS fuente")).agg(
        expr("avg(points) AS usual_points"),
        expr(
            "map_from_entries(collect_list(struct(periodo, points)) FILTER (WHERE periodo IS NOT NULL)) AS sold"
        ),
    )
    is_hot = has_hot_key(ledger, ["fuente"])
    regular_payments = _aggregate_amounts(
        deduplicate_payments(ledger.filter(~is_hot), together=["fuente"])
    )
    hot_payments = _aggregate_amounts(deduplicate_payments(ledger.filter(is_hot)))
    joined = regular_payments.join(
        sellers if is_broadcastable(sales) else disable_broadcast(sellers),
        "fuente",
        "left",
    ).unionByName(
        hot_payments.join(broadcast(sellers.filter(is_hot)), "fuente", "left")
    )
    with_points = materialize(
        joined.selectExpr("* EXCEPT (sold)", "try_element_at(sold, periodo) AS points")
    )
    log_share = (
        "if(importe > 0, ln(double(importe) / coalesce(points, usual_points, 1)), NULL)"
    )
    peer_keys = (
        "code, points IS NULL AS is_unbacked, usual_points IS NULL AS is_unknown"
    )
    return _with_robust_z_score(with_points, log_share, peer_keys, "payment_score")


def _aggregate_amounts(payments: DataFrame) -> DataFrame:
    grouped = payments.groupBy(
        "destino", "periodo", "fuente", expr("upper(codigo) AS code"), "importe"
    )
    return grouped.agg(expr("count(*) AS copies"), expr("sum(importe) AS amount"))


def _compute_downline_stats(
    members: DataFrame, sales: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each earner's live rank and downline size, and their downline's sales points per period."""
    tree = Tree(members.filter(IS_PLACED))
    earners = members.join(aggregate_downline_totals(tree), "clave", "left")
    volumes = sum_over_descendants(
        tree,
        tree.owners,
        sales.toDF("child", "periodo", "downline_points"),
        by=["periodo"],
    )
    profiles = earners.selectExpr("clave AS destino", "nivel_ant", "downline_size")
    return profiles, volumes.withColumnRenamed("owner", "destino")


def _with_robust_z_score(
    rows: DataFrame, value_expr: str, peer_keys: str, output_col: str
) -> DataFrame:
    """Add the robust z-score of ``value_expr`` per peer group (0 for null) and the group's percentiles as ``usual``."""
    rows = rows.selectExpr(
        "*", f"{value_expr} AS measured", f"struct({peer_keys}) AS peers"
    )
    percentiles = materialize(
        rows.groupBy("peers").agg(
            percentile_approx("measured", [0.05, 0.5, 0.95]).alias("usual")
        )
    )
    # Overpayments widen only the upper half of the distribution, so estimate the spread from the narrower half.
    robust_stddev = f"greatest(2 * least(usual[1] - usual[0], usual[2] - usual[1]) / {CENTRAL_SPAN}, {MIN_DEVIATION})"
    score = f"coalesce((measured - usual[1]) / {robust_stddev}, 0) AS {output_col}"
    return lookup_join(rows, percentiles, ["peers"]).selectExpr("*", score)
