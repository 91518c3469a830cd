"""Match ledger reversals to the payments they cancel."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from branchwork.operators.frames import union_all
from branchwork.operators.ranking import assign_range_bands, sum_before
from branchwork.operators.skew import (
    has_hot_key,
    repartition_by_row_count,
    compute_key_counts,
)
from branchwork.sources.folders import discard, materialize

_PAYMENT_KEYS = ("destino", "fuente", "periodo")

# The match key is a struct so that its fields are compared with null-safe equality.
_NORMALIZED_CODE = f"translate(codigo, '{ascii_lowercase}', '{ascii_uppercase}')"
_MATCH_KEY = f"struct(destino, fuente, periodo, {_NORMALIZED_CODE} AS code, abs(importe) AS amount) AS alike"
_POSTING_ORDER = "struct(registrado IS NULL, registrado, codigo, concepto IS NULL, concepto) AS posting"


def pair_reversals(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger and flag rows ``matched`` to an opposite-sign row, whose posting time is ``partner_at``.

    The match key is earner, seller, period, case-insensitive code and absolute amount. Within a key, the n-th reversal
    cancels the n-th payment in posting order. Only candidates for a match are numbered, using bands because a key can
    have any number of rows. A filter on ``is_reversal`` reads only those candidates.
    """
    deduplicated = materialize(_deduplicate_and_flag_candidates(ledger))
    keys = ["alike", "is_reversal"]
    candidates = deduplicated.filter("is_contested").selectExpr(
        *ledger.columns,
        _MATCH_KEY,
        "importe < 0 AS is_reversal",
        _POSTING_ORDER,
        "1L AS one",
    )
    banded = assign_range_bands(candidates, keys, "posting")
    pair_window = "OVER (PARTITION BY alike, earlier ORDER BY is_reversal)"
    paired = sum_before(banded, keys, "posting", "one", "earlier").selectExpr(
        *ledger.columns,
        "is_reversal",
        f"coalesce(lag(is_reversal) {pair_window}, lead(is_reversal) {pair_window}) IS NOT NULL AS matched",
        f"coalesce(lag(registrado) {pair_window}, lead(registrado) {pair_window}) AS partner_at",
    )
    paired = materialize(paired)
    discard(banded)
    non_candidates = deduplicated.filter("NOT is_contested").selectExpr(
        *ledger.columns, "false AS is_reversal", "false AS matched"
    )
    return union_all([paired, non_candidates])


def _deduplicate_and_flag_candidates(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger and set ``is_contested`` on at least every row that shares a match key with a reversal.

    A single shuffle and sort co-locates both duplicates and potential matches. Candidates are sorted last in each
    partition, so once materialized, Parquet can skip the other rows when only candidates are read. Hot keys (earner,
    seller and period with too many rows for one task) are spread across partitions, and all their nonzero rows are
    treated as candidates.
    """
    key_counts = compute_key_counts(ledger, _PAYMENT_KEYS)
    is_hot_key = has_hot_key(ledger, _PAYMENT_KEYS, key_counts)
    regular_rows = repartition_by_row_count(
        ledger.filter(~is_hot_key), _PAYMENT_KEYS, key_counts.total
    )
    hot_key_rows = repartition_by_row_count(
        ledger.filter(is_hot_key), count=sum(key_counts.hot.values())
    ).distinct()
    detail_cols = ", ".join(
        column for column in ledger.columns if column not in (*_PAYMENT_KEYS, "importe")
    )
    match_window = f"OVER (PARTITION BY {', '.join(_PAYMENT_KEYS)}, abs(importe) ORDER BY importe, {detail_cols})"
    flagged = regular_rows.selectExpr(
        "*",
        f"rank() {match_window} = row_number() {match_window} AS is_first_copy",
        f"(min(importe) {match_window} < 0) IS TRUE AS is_contested",
    )
    deduplicated = (
        flagged.filter("is_first_copy")
        .drop("is_first_copy")
        .sortWithinPartitions("is_contested")
    )
    return deduplicated.unionByName(
        hot_key_rows.selectExpr("*", "(importe <> 0) IS TRUE AS is_contested")
    )
