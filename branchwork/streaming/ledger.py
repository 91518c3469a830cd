"""Streaming jobs that maintain tables derived from the commission ledger."""

from pyspark.sql import DataFrame, SparkSession

from branchwork.operators.ledger import (
    generation_payments,
    drop_null_payment_keys,
    with_remark_digest,
)
from branchwork.plans.run import Output, Run
from branchwork.sources.catalog import Source, stream_table
from branchwork.sources.products import (
    EARNER_WEEKS,
    EARNER_WEEKS_JOURNAL,
    GENERATION_LABELS,
)
from branchwork.sources.tables import LEDGER
from branchwork.streaming.batches import append_batch, deduplicate_batch, process_stream

WEEK_START = "trunc(date(registrado), 'week')"


def stream_generation_labels(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the highest paid generation per earner, seller and period."""

    def process_batch(batch: Run, labels_df: DataFrame) -> None:
        append_batch(batch, GENERATION_LABELS, labels_df)

    run = Run.start(spark, "stream_generation_labels", source, output)
    payments_df = generation_payments(
        drop_null_payment_keys(stream_table(spark, source, LEDGER, files_per_batch))
    )
    labels_df = payments_df.selectExpr(
        "periodo", "destino AS owner", "fuente AS child", "generation"
    )
    process_stream(run, [LEDGER], labels_df, process_batch, every)
    return run.published(GENERATION_LABELS)


def stream_earner_weeks(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain totals per earner and posting week (starting Monday). Duplicate and late rows count exactly once."""

    def process_batch(batch: Run, batch_df: DataFrame) -> None:
        payments_df = deduplicate_batch(
            batch, EARNER_WEEKS_JOURNAL, batch_df
        ).selectExpr(
            "destino",
            "month",
            f"{WEEK_START} AS week_start",
            "1 AS payments",
            "if(importe < 0, 1, 0) AS reversals",
            "coalesce(importe, 0) AS amount",
        )
        append_batch(batch, EARNER_WEEKS, payments_df)

    run = Run.start(spark, "stream_earner_weeks", source, output)
    ledger_df = stream_table(spark, source, LEDGER, files_per_batch).dropna(
        subset=["destino", "registrado"]
    )
    postings_df = with_remark_digest(ledger_df).selectExpr(
        "*", f"trunc({WEEK_START}, 'month') AS month"
    )
    process_stream(run, [LEDGER], postings_df, process_batch, every)
    return run.published(EARNER_WEEKS).drop("month")
