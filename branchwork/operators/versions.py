"""The life cycle of a versioned table: rows are staged, go live, are superseded and are finally purged.

``status`` names the status column and defaults to the name used in bridge tables.

A *switch* is a status transition that drops rows or updates their status based on status alone. It therefore applies
equally to a table's rows and to a listing of its partitions, so published tables can be switched without a rewrite.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from branchwork.operators.frames import union_all
from branchwork.operators.skew import lookup_join, with_size_statistics

STAGED, LIVE, PREVIOUS = 0, 1, 2

PAIR_KEYS = ["owner", "child"]


@dataclass(frozen=True)
class Change:
    """An update to a versioned table: a ``switch`` of the existing rows, plus rows ``added`` to the live version."""

    switch: Callable[[DataFrame], DataFrame]
    added: DataFrame | None = None

    @property
    def live_rows(self) -> DataFrame | None:
        return (
            None if self.added is None else self.added.withColumn("status", lit(LIVE))
        )

    def applied_to(self, table: DataFrame) -> DataFrame:
        """Return the full table with this change applied."""
        return (
            self.switch(table)
            if self.added is None
            else self.switch(table).unionByName(self.live_rows)
        )

    def of_statuses(
        self, spark: SparkSession, statuses: Collection[int | None]
    ) -> dict[int | None, int | None]:
        """Map each old status to its new status, omitting those whose rows are dropped."""
        if not statuses:
            return {}
        values_sql = ", ".join(
            "(NULL)" if status is None else f"({status:d})" for status in statuses
        )
        versions = spark.sql(
            f"SELECT int(old) AS old, int(old) AS status FROM VALUES {values_sql} AS versions(old)"
        )
        return dict(self.switch(versions).collect())


def select_version(
    table: DataFrame, version: int = LIVE, status: str = "status"
) -> DataFrame:
    return table.filter(f"{status} = {version:d}")


def without_version(
    table: DataFrame, version: int, status: str = "status"
) -> DataFrame:
    """Filter out ``version``, keeping rows with a null status."""
    return table.filter(f"{status} IS DISTINCT FROM {version:d}")


def stage_version(
    table: DataFrame, rows: DataFrame, status: str = "status"
) -> DataFrame:
    """Append ``rows`` as the staged version, leaving existing rows unchanged."""
    return table.unionByName(rows.withColumn(status, lit(STAGED)))


def purge_previous(table: DataFrame, status: str = "status") -> DataFrame:
    """Drop the performance table's previous version, keeping any older ones."""
    return without_version(table, PREVIOUS, status)


def purge_expired(table: DataFrame, status: str = "status") -> DataFrame:
    """Drop every superseded version of a bridge table."""
    return table.filter(f"{status} <= {LIVE} OR {status} IS NULL")


def swap_status(
    table: DataFrame, old: int, new: int, status: str = "status"
) -> DataFrame:
    return table.withColumn(status, expr(f"if({status} = {old:d}, {new:d}, {status})"))


def promote_staged(table: DataFrame, status: str = "status") -> DataFrame:
    """Mark the performance table's live rows as previous and its staged rows as live. Other statuses are unchanged."""
    return swap_status(swap_status(table, LIVE, PREVIOUS, status), STAGED, LIVE, status)


def age_versions(table: DataFrame, status: str = "status") -> DataFrame:
    """Increment the status of a bridge table's live and superseded versions, and mark all other rows as live."""
    return table.withColumn(
        status, expr(f"if({status} >= {LIVE}, {status} + 1, {LIVE})")
    )


def retire_live(bridge: DataFrame) -> DataFrame:
    """Prepare a bridge table for a rebuild by keeping only the live version and marking it as previous.

    Rows left staged by an interrupted run are dropped first, or they would go live alongside the new ones.
    """
    return age_versions(without_version(purge_expired(bridge), STAGED))


def retire_snapshot(performance: DataFrame) -> DataFrame:
    """Drop the performance table's previous and staged versions, and mark the live version as previous."""
    return promote_staged(without_version(purge_previous(performance), STAGED))


def drop_live(table: DataFrame) -> DataFrame:
    """Drop the live version, for jobs that correct it in place."""
    return without_version(table, LIVE)


def replace_live(bridge: DataFrame, pairs: DataFrame) -> DataFrame:
    """Make ``pairs`` the live version and keep the one that it replaces, even if ``pairs`` is empty."""
    return Change(retire_live, pairs).applied_to(bridge)


def missing_from_live(bridge: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one live row for each candidate pair missing from the live version. Owner matching is null-safe.

    The live pairs are first filtered to the candidates' children. With few candidates this only scans the large
    bridge table, whereas an anti join would shuffle it.
    """
    candidates = with_size_statistics(candidates, bridge)
    existing = lookup_join(
        select_version(bridge), candidates.select("child"), ["child"], "left_semi"
    )
    payload = [column for column in candidates.columns if column not in PAIR_KEYS]
    return (
        union_all([candidates, existing.select(*PAIR_KEYS, "status")])
        .groupBy(*PAIR_KEYS)
        .agg(*(expr(f"max({column}) AS {column}") for column in (*payload, "status")))
        .filter("status IS NULL")
        .withColumn("status", lit(LIVE))
    )


def upsert_live(bridge: DataFrame, candidates: DataFrame) -> DataFrame:
    """Insert the missing candidates into the live version. A pair that is already live keeps its payload."""
    return bridge.unionByName(missing_from_live(bridge, candidates))


def compute_live_delta(bridge: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return the pairs to ``insert`` and ``delete`` so that the live version matches ``new_pairs``."""
    changed_pairs = _flag_pair_membership(bridge, new_pairs).filter("wanted <> stored")
    return changed_pairs.selectExpr(
        *PAIR_KEYS, "if(wanted, 'insert', 'delete') AS change_type"
    )


def compare_with_live(bridge: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return one row counting the distinct pairs in the live version, in ``new_pairs``, and exclusive to each."""
    return _flag_pair_membership(bridge, new_pairs).selectExpr(
        "count_if(stored) AS live_pairs",
        "count_if(wanted) AS new_pairs",
        "count_if(NOT wanted) AS lost_pairs",
        "count_if(NOT stored) AS gained_pairs",
    )


def merge_delta(bridge: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the live version of a bridge without payload columns, with a :func:`compute_live_delta` result applied."""
    retained = select_version(bridge).join(
        delta.filter("change_type = 'delete'"), PAIR_KEYS, "left_anti"
    )
    inserted = delta.filter("change_type = 'insert'").selectExpr(
        *PAIR_KEYS, f"{LIVE} AS status"
    )
    return retained.unionByName(inserted)


def roll_back(table: DataFrame, status: str = "status") -> DataFrame:
    """Drop the live version and decrement the status of superseded ones. No-op if there is no previous version."""
    if select_version(table, PREVIOUS, status).isEmpty():
        return table
    decremented_status = expr(f"if({status} > {LIVE}, {status} - 1, {status})")
    return without_version(table, LIVE, status).withColumn(status, decremented_status)


def _flag_pair_membership(bridge: DataFrame, new_pairs: DataFrame) -> DataFrame:
    live_pairs = select_version(bridge).selectExpr(*PAIR_KEYS, "false AS is_new")
    pairs = live_pairs.unionByName(new_pairs.selectExpr(*PAIR_KEYS, "true AS is_new"))
    return pairs.groupBy(*PAIR_KEYS).agg(
        expr("bool_or(is_new) AS wanted"), expr("bool_or(NOT is_new) AS stored")
    )
