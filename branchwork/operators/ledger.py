"""Extract payments and commission generations from the ledger."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from branchwork.functions.codes import GENERATION_CODES, generation_for_code
from branchwork.operators.skew import repartition_by_row_count, lookup_join
from branchwork.operators.versions import (
    LIVE,
    PAIR_KEYS,
    select_version,
    without_version,
)


def with_remark_digest(ledger: DataFrame) -> DataFrame:
    """Replace the potentially very long remark with its SHA-256 digest, which is enough to distinguish rows."""
    return ledger.selectExpr(
        "* EXCEPT (concepto)", "unhex(sha2(concepto, 256)) AS remark_digest"
    )


def deduplicate_payments(ledger: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the ledger on all columns and drop the remark.

    A large ledger is partitioned by the ``together`` columns, so it can then be grouped or joined on them without
    another shuffle. These columns must not have hot keys.
    """
    return (
        repartition_by_row_count(with_remark_digest(ledger), together)
        .distinct()
        .drop("remark_digest")
    )


def generation_payments(
    ledger: DataFrame, codes: Mapping[str, int] = GENERATION_CODES
) -> DataFrame:
    """Filter to generation payments and add the generation number as ``generation``."""
    return ledger.withColumn("generation", generation_for_code(codes=codes)).filter(
        "generation IS NOT NULL"
    )


def drop_null_payment_keys(ledger: DataFrame) -> DataFrame:
    """Drop rows with a null period, earner or seller."""
    return ledger.filter(
        "periodo IS NOT NULL AND destino IS NOT NULL AND fuente IS NOT NULL"
    )


def generation_pairs(
    ledger: DataFrame, period: int, codes: Mapping[str, int] = GENERATION_CODES
) -> DataFrame:
    """Return the earner (``owner``), seller (``child``) and ``generation`` of each generation payment in a period."""
    payments = generation_payments(ledger.filter(f"periodo = {period:d}"), codes)
    return payments.selectExpr("destino AS owner", "fuente AS child", "generation")


def generation_labels(pairs: DataFrame) -> DataFrame:
    """Return the highest generation paid for each pair from :func:`generation_pairs` as ``label``."""
    return pairs.groupBy(*PAIR_KEYS).agg(expr("max(generation) AS label"))


def label_live_descendants(descendants: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label the live rows of the descendants bridge table from :func:`generation_pairs`, adding or removing no rows."""
    live = lookup_join(
        select_version(descendants), generation_labels(pairs), PAIR_KEYS, "left"
    )
    labelled = live.selectExpr(
        *PAIR_KEYS, "coalesce(label, generation) AS generation", "status"
    )
    return without_version(descendants, LIVE).unionByName(labelled)
