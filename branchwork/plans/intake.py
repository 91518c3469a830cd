"""Ingestion jobs that prepare the source tables for the rebuilds.

They publish under the source table names, so their output directory can be used as the source of any other job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from branchwork.functions.money import total
from branchwork.operators.differences import differing_slices, surplus_rows
from branchwork.operators.forest import Forest
from branchwork.operators.frames import null_safe_isin, union_all
from branchwork.operators.members import member_links
from branchwork.operators.netting import pair_reversals
from branchwork.operators.skew import (
    repartition_for_write,
    repartition_by_row_count,
    rebalance_for_write,
)
from branchwork.operators.validation import with_validation_errors
from branchwork.plans.run import Output, Run
from branchwork.session import run_in_parallel
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.products import (
    COUNTED_LEDGER,
    QUARANTINE,
    REVERSALS,
    ROOTED_MEMBERS,
)
from branchwork.sources.tables import (
    HISTORY,
    LEDGER,
    MEMBERS,
    PERFORMANCE,
    TOTAL_TYPE,
    Table,
)

# The member id and amount columns used for each landed table's control totals.
CONTROL_COLUMNS = {
    MEMBERS: ("clave", "p_puntos"),
    PERFORMANCE: ("clave", "vta_personal"),
    HISTORY: ("clave", "puntos"),
    LEDGER: ("destino", "importe"),
}


def land_source_tables(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Copy the four source tables, partitioned by period or version so that later jobs can prune partitions.

    All schemas are validated before anything is written, and existing copies are overwritten. Returns control totals
    per partition, computed from the copies.
    """
    run = Run.start(spark, "land_source_tables", source, output, run_id)
    inputs = {table: read_table(spark, source, table) for table in CONTROL_COLUMNS}

    def land_table(table: Table) -> DataFrame:
        member_column, amount_column = CONTROL_COLUMNS[table]
        return run.publish(
            table, repartition_for_write(inputs[table], table.split_by)
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"CAST({table.split_by or 'NULL'} AS int) AS slice",
            f"{member_column} AS member",
            f"{amount_column} AS amount",
        )

    landed = union_all(
        run_in_parallel(spark, *(partial(land_table, table) for table in inputs))
    )
    return landed.groupBy("table_name", "slice").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT member) AS members"),
        total("amount").alias("amount_total"),
    )


def sync_changed_periods(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Incrementally sync the landed history and ledger in the output, overwriting only the changed periods.

    Changes are detected with a checksum of each period's rows, which catches updates even when counts and totals match.
    Only changed periods are written or shuffled, and each table is updated atomically. Returns, per table and period,
    the number of rows added and removed (an updated row counts as both) and control totals of the synced copy.
    """
    run = Run.start(spark, "sync_changed_periods", source, output, run_id)
    inputs = {table: read_table(spark, source, table) for table in (HISTORY, LEDGER)}

    def sync_table(table: Table) -> DataFrame:
        if (previous := run.previous(table)) is None:
            previous = table.empty(spark)
        if not run.has_published(table):
            changed_partitions = differing_slices(
                inputs[table], previous, "periodo"
            ).collect()
            periods = [row.periodo for row in changed_partitions]
            sizes = {row.periodo: row.new_rows for row in changed_partitions}
            compared_count = sum(
                row.new_rows + row.old_rows for row in changed_partitions
            )
            source_rows = inputs[table].filter(null_safe_isin("periodo", periods))
            rows = (
                repartition_for_write(source_rows, "periodo", sizes)
                if periods
                else None
            )
            run.replace_slices(
                table,
                periods,
                rows,
                note={"periods": periods, "compared": compared_count},
            )
        metadata = run.note(table)
        replaced = previous.filter(null_safe_isin("periodo", metadata["periods"]))
        changes = surplus_rows(
            run.written(table), replaced, metadata.get("compared")
        ).select("periodo", "surplus")
        updated = run.result(table).selectExpr(
            "periodo", f"{CONTROL_COLUMNS[table][1]} AS amount"
        )
        return union_all([changes, updated]).withColumn("table_name", lit(table.name))

    synced = union_all(
        run_in_parallel(spark, *(partial(sync_table, table) for table in inputs))
    )
    return synced.groupBy("table_name", "periodo").agg(
        expr("sum(greatest(surplus, 0)) AS rows_added"),
        expr("sum(greatest(-surplus, 0)) AS rows_removed"),
        expr("count(surplus) > 0 AS rewritten"),
        expr("count_if(surplus IS NULL) AS row_count"),
        total("amount").alias("amount_total"),
    )


def validate_members(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Split the member master into a clean table and a quarantine of rows with invalid links, positions or status.

    Returns one row per quarantined member and failed check.
    """
    run = Run.start(spark, "validate_members", source, output, run_id)
    members = run.read(MEMBERS)
    quarantine = run.publish(
        QUARANTINE, with_validation_errors(members).filter("size(problems) > 0")
    )
    run.publish(MEMBERS, members.join(quarantine, "clave", "left_anti"))
    return quarantine.selectExpr("clave", "explode(problems) AS problem")


def repeated_payments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the deduplicated ledger and return the rows that had duplicates.

    Published rows record their number of ``copies``. ``excess_amount`` is what the duplicates would have overpaid.
    """
    run = Run.start(spark, "repeated_payments", source, output, run_id)
    deduped = (
        repartition_by_row_count(run.read(LEDGER))
        .groupBy(*LEDGER.columns)
        .agg(expr("count(*) AS copies"))
    )
    duplicates = run.publish(
        COUNTED_LEDGER, rebalance_for_write(deduped, LEDGER.split_by)
    ).filter("copies > 1")
    return duplicates.selectExpr(
        "*", f"CAST(importe * (copies - 1) AS {TOTAL_TYPE}) AS excess_amount"
    )


def net_ledger(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the ledger without duplicates or matched payment-reversal pairs; return each reversal with its payment.

    ``matched`` is false for a reversal with no matching payment, and ``paid_at`` is when the reversed payment was
    posted. Removing the pairs leaves every earner's total unchanged.
    """
    run = Run.start(spark, "net_ledger", source, output, run_id)
    paired = pair_reversals(run.read(LEDGER)).withColumnRenamed("partner_at", "paid_at")
    reversals = run.publish(REVERSALS, paired.filter("is_reversal"))
    run.publish(
        LEDGER, rebalance_for_write(paired.filter("NOT matched"), LEDGER.split_by)
    )
    return reversals


def renumber_tree(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the member master with intervals and depths recomputed from upline links, placing new and moved members.

    Members in or below a cycle have no root and stay unplaced. Returns the numbering and each member's root.
    """
    run = Run.start(spark, "renumber_tree", source, output, run_id)
    members = run.read(MEMBERS)
    preorder = (
        Forest(member_links(members, "upline"))
        .preorder()
        .withColumnRenamed("node", "clave")
    )
    numbering = {
        "armadoini": expr("coalesce(number, 0)"),
        "armadofin": expr("coalesce(number + size - 1, 0)"),
        "armadonum": expr("coalesce(number, 0)"),
        "armadodeep": expr("coalesce(depth, 0)"),
        "root_id": col("root"),
    }
    renumbered = members.join(preorder, "clave", "left").withColumns(numbering)
    return run.publish(ROOTED_MEMBERS, renumbered).select("clave", *numbering)
