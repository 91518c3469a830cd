"""Streaming jobs that maintain tables derived from the sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import IS_PLACED
from branchwork.functions.money import total
from branchwork.operators.frames import union_all
from branchwork.operators.ledger import with_remark_digest
from branchwork.operators.members import latest_period
from branchwork.operators.rebuilds import live_members
from branchwork.operators.skew import count_rows_per_partition
from branchwork.operators.tree import Tree, sum_over_descendants
from branchwork.plans.run import Output, Run
from branchwork.sources.catalog import Source, stream_table
from branchwork.sources.folders import discard, materialize
from branchwork.sources.products import (
    DOWNLINE_SALES,
    DOWNLINE_SALES_JOURNAL,
    LATEST_GROUPS,
    SALES_COMMISSIONS,
    SALES_COMMISSIONS_JOURNAL,
)
from branchwork.sources.tables import HISTORY, LEDGER, PERFORMANCE
from branchwork.streaming.batches import (
    append_batch,
    compact_small_files,
    deduplicate_batch,
    process_stream,
)


def stream_latest_groups(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain group membership for the latest period seen. A newer period overwrites it in a single release."""

    def process_batch(batch: Run, batch_df: DataFrame) -> None:
        compact_small_files(batch, LATEST_GROUPS)
        stored_df, (batch_period,) = (
            batch.previous(LATEST_GROUPS),
            latest_period(batch_df).first(),
        )
        stored_period = (
            None if stored_df is None else latest_period(stored_df).first()[0]
        )
        if batch_period is None or (
            stored_period is not None and batch_period < stored_period
        ):
            return
        counts_df = LATEST_GROUPS.merge(batch_df.filter(f"periodo = {batch_period:d}"))
        if batch_period == stored_period:
            batch.append(LATEST_GROUPS, counts_df)
        else:
            batch.publish(LATEST_GROUPS, counts_df)

    run = Run.start(spark, "stream_latest_groups", source, output)
    history_df = stream_table(spark, source, HISTORY, files_per_batch)
    memberships_df = history_df.selectExpr(
        "grupo AS owner", "clave AS child", "periodo", "1L AS row_count"
    )
    process_stream(run, [HISTORY], memberships_df, process_batch, every)
    return run.published(LATEST_GROUPS)


def stream_downline_sales(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain downline volume per leader and period, crediting each sale once to every leader in the seller's upline.

    Sales are rolled up using the version of the tree that is live when the stream starts.
    """
    run = Run.start(spark, "stream_downline_sales", source, output)
    tree = Tree(live_members(run.read(PERFORMANCE)).filter(IS_PLACED))

    def process_batch(batch: Run, batch_df: DataFrame) -> None:
        sales_df = deduplicate_batch(batch, DOWNLINE_SALES_JOURNAL, batch_df)
        per_seller_df = sales_df.groupBy(expr("clave AS child"), "periodo").agg(
            expr("count(*) AS sale_rows"), total("puntos").alias("points")
        )
        rollup_df = materialize(
            sum_over_descendants(
                tree, tree.leaders, per_seller_df, by=["periodo"]
            ).filter("sale_rows > 0")
        )
        append_batch(batch, DOWNLINE_SALES, rollup_df)
        discard(rollup_df)

    history_df = stream_table(spark, source, HISTORY, files_per_batch)
    process_stream(
        run, [HISTORY], history_df.filter("periodo IS NOT NULL"), process_batch, every
    )
    return run.published(DOWNLINE_SALES)


def stream_sales_commissions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Reconcile sales with the commissions paid on them per member and period, updating as either side arrives.

    ``outcome`` is 'unpaid' for sales without commissions, 'unbacked' for commissions without sales, and 'ok' otherwise.
    """
    member_id_expr = "coalesce(clave, fuente)"

    def process_batch(batch: Run, batch_df: DataFrame) -> None:
        # The batch's per-period row counts are upper bounds on its new rows, so reuse them for both tables.
        sizes = count_rows_per_partition(batch_df, "periodo")
        new_df = deduplicate_batch(batch, SALES_COMMISSIONS_JOURNAL, batch_df, sizes)
        amounts_df = new_df.selectExpr(
            f"{member_id_expr} AS clave",
            "periodo",
            "puntos AS points",
            "importe AS commission",
        )
        append_batch(batch, SALES_COMMISSIONS, amounts_df, sizes)

    run = Run.start(spark, "stream_sales_commissions", source, output)
    sales_df = stream_table(spark, source, HISTORY, files_per_batch)
    payments_df = with_remark_digest(
        stream_table(spark, source, LEDGER, files_per_batch)
    )
    combined_df = union_all([sales_df, payments_df]).filter(
        f"periodo IS NOT NULL AND {member_id_expr} <> 0"
    )
    process_stream(run, [HISTORY, LEDGER], combined_df, process_batch, every)
    return run.published(SALES_COMMISSIONS)
