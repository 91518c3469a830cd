"""Commission reports by earner and by seller group. Ledger rows are deduplicated before aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.codes import GENERATION_CODES, generation_for_code
from branchwork.functions.money import total
from branchwork.operators.frames import union_all
from branchwork.operators.ledger import deduplicate_payments
from branchwork.operators.ranking import with_rank
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import HISTORY, LEDGER, TOTAL_TYPE


def earner_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each earner's statement per period: amounts by generation, total, year to date and rank among earners."""
    payments_df = deduplicate_payments(
        read_table(spark, source, LEDGER).filter(
            "destino IS NOT NULL AND periodo IS NOT NULL"
        )
    )
    ytd_window = "PARTITION BY destino, periodo div 100 ORDER BY periodo"
    amount_conditions = {
        f"generation_{generation}": f"generation = {generation}"
        for generation in GENERATION_CODES.values()
    }
    amount_conditions["other_amount"] = "generation IS NULL"
    statements_df = (
        payments_df.withColumn("generation", generation_for_code())
        .groupBy("destino", "periodo")
        .agg(
            *(
                total("importe", where=condition).alias(name)
                for name, condition in amount_conditions.items()
            )
        )
        .selectExpr(
            "*",
            f"CAST({' + '.join(amount_conditions)} AS {TOTAL_TYPE}) AS total_amount",
        )
        .selectExpr(
            "*",
            f"CAST(sum(total_amount) OVER ({ytd_window}) AS {TOTAL_TYPE}) AS year_to_date",
        )
    )
    return with_rank(statements_df, ["periodo"], "total_amount", spread_by="destino")


def commission_cost_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate commissions by period and by the seller's last known group as of that period.

    Ledger and history are aggregated to one row per member and period, and the group is then forward-filled.
    """
    payments_df = deduplicate_payments(read_table(spark, source, LEDGER)).selectExpr(
        "*", "1 AS payment"
    )
    memberships_df = read_table(spark, source, HISTORY).selectExpr(
        "clave AS fuente", "periodo", "grupo"
    )
    timeline_df = (
        union_all([payments_df, memberships_df])
        .filter("periodo IS NOT NULL")
        .groupBy("fuente", "periodo")
        .agg(
            expr("min(grupo) AS grupo"),
            expr("count(payment) AS payments"),
            expr("sum(importe) AS amount"),
        )
    )
    return (
        timeline_df.withColumn(
            "grupo",
            expr(
                "last(grupo) IGNORE NULLS OVER (PARTITION BY fuente ORDER BY periodo)"
            ),
        )
        .filter("payments > 0")
        .groupBy("grupo", "periodo")
        .agg(
            expr("sum(payments) AS payments"),
            expr("count(fuente) AS sellers"),
            total("amount").alias("amount"),
        )
    )
