"""Summary tables published for the member-facing application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from branchwork.functions.members import is_leader
from branchwork.functions.money import total
from branchwork.operators.bridges import stack_bridges
from branchwork.operators.frames import union_all
from branchwork.operators.ledger import deduplicate_payments
from branchwork.operators.rebuilds import live_members
from branchwork.operators.versions import select_version
from branchwork.plans.run import Output, Run
from branchwork.sources.calendar import CLOSED_PERIOD
from branchwork.sources.catalog import Source
from branchwork.sources.products import SCORECARD
from branchwork.sources.tables import BRIDGES, LEDGER, PERFORMANCE

# Maps each bridge table to the scorecard column that counts a leader's children in it.
BRIDGE_SIZES = {
    "family": "family_size",
    "groups": "group_size",
    "recruits": "recruits",
    "descendants": "descendants",
}


def leader_scorecard(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_id: str | None = None,
    closed_period: int = CLOSED_PERIOD,
) -> DataFrame:
    """Publish one row per leader with their sales, member count in each live bridge and commission for the period."""
    run = Run.start(
        spark, "leader_scorecard", source, output, run_id, closed_period=closed_period
    )
    pairs = select_version(
        stack_bridges({bridge: run.read(bridge) for bridge in BRIDGES})
    )
    children = pairs.selectExpr("owner AS clave", "bridge", "child").distinct()
    payments = deduplicate_payments(
        run.read(LEDGER).filter(f"periodo = {closed_period:d}")
    )
    totals = (
        union_all([children, payments.selectExpr("destino AS clave", "importe")])
        .groupBy("clave")
        .agg(
            *(
                expr(f"count_if(bridge = '{bridge}') AS {column}")
                for bridge, column in BRIDGE_SIZES.items()
            ),
            total("importe").alias("commission"),
        )
    )
    leaders = live_members(run.read(PERFORMANCE)).filter(is_leader("nivel_ant"))
    return run.publish(
        SCORECARD, leaders.join(totals, "clave", "left").fillna(0, totals.columns[1:])
    )
