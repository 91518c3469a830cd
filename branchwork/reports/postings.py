"""Timeliness of sales and commission postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr

from branchwork.functions.money import total
from branchwork.operators.frames import union_all
from branchwork.sources.calendar import Calendar
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import HISTORY, LEDGER

AMOUNT_COLUMNS = {HISTORY: "puntos", LEDGER: "importe"}


def late_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize rows posted after the deadline, per table and period, to identify what needs to be rebuilt."""
    calendar = Calendar.read(spark, source)
    postings = union_all(
        read_table(spark, source, table).selectExpr(
            f"'{table.name}' AS table_name",
            "periodo",
            f"{amount_column} AS amount",
            "date(registrado) AS posted",
        )
        for table, amount_column in AMOUNT_COLUMNS.items()
    )
    return (
        calendar.with_ordinal(postings)
        .withColumn("days_late", datediff("posted", calendar.deadline()))
        .groupBy("table_name", "periodo")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(posted IS NULL) AS undated_rows"),
            expr("count_if(days_late > 0) AS late_rows"),
            total("amount", where="days_late > 0").alias("late_amount"),
            expr("greatest(max(days_late), 0) AS max_days_late"),
        )
    )
