"""Filters and projections of the member master and sales history that feed the versioned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from branchwork.functions.members import (
    COMPANY_ID,
    HAS_SPONSOR,
    IS_CURRENT,
    IS_NEWCOMER,
    is_listed,
)

# Column name mapping from the member master to the performance table.
PERFORMANCE_NAMES = {
    "nivelred": "nivel",
    "plan_nivpag1": "nivel_ant",
    "plan_nivpag2": "nivel_ant_2",
    "p_puntos": "vta_personal",
    "g_puntos": "vta_grupal",
    "plan_pghasta7": "vta_descendencia",
    "sj_celula": "grupo",
    "sj_region": "region",
    "saldo_puntos": "justcoins",
}


def with_performance_names(members: DataFrame) -> DataFrame:
    return members.withColumnsRenamed(PERFORMANCE_NAMES)


def member_snapshot(members: DataFrame, company_id: int = COMPANY_ID) -> DataFrame:
    """Return current members, placed or not, as performance rows without status or metrics. Excludes the company."""
    return with_performance_names(
        members.filter(is_listed(company_id)).drop("baja", "ingreso", "periodo")
    )


def sponsor_edges(snapshot: DataFrame) -> DataFrame:
    """Return direct sponsor-recruit edges with the recruit's paid rank and upline. The sponsor need not exist."""
    return snapshot.filter(HAS_SPONSOR).selectExpr(
        "brk_sponsor AS owner", "clave AS child", "nivel_ant", "upline"
    )


def unplaced_recruits(members: DataFrame) -> DataFrame:
    """Return sponsor edges for enrolled members who have no tree position yet, with paid rank set to 0."""
    newcomers = members.filter(f"{IS_NEWCOMER} AND {HAS_SPONSOR}")
    return newcomers.selectExpr(
        "brk_sponsor AS owner", "clave AS child", "0 AS nivel_ant", "upline"
    )


def period_members(members: DataFrame, period: int) -> DataFrame:
    """Pair each current, sponsored member who is new in ``period`` with their group leader."""
    new_members = members.filter(
        f"{IS_CURRENT} AND {HAS_SPONSOR} AND periodo = {period:d}"
    )
    return new_members.selectExpr("sj_celula AS owner", "clave AS child")


def latest_period(df: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``periodo``, which is null if there is none."""
    return df.agg(F.max("periodo").alias("periodo"))


def filter_latest_period(df: DataFrame) -> DataFrame:
    """Filter to the latest ``periodo``. Partition pruning applies to tables partitioned by period."""
    return df.filter(col("periodo") == latest_period(df).scalar())


def latest_period_groups(history: DataFrame) -> DataFrame:
    """Return the group and member of every history row in the latest overall period, including duplicates."""
    return filter_latest_period(history).selectExpr("grupo AS owner", "clave AS child")


def member_links(members: DataFrame, parent_col: str) -> DataFrame:
    """Return each member as a ``node`` with its ``parent`` from ``parent_col``, where 0 means no parent."""
    return members.selectExpr("clave AS node", f"nullif({parent_col}, 0) AS parent")
