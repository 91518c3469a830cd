"""Top-N, running aggregates and ranking for groups of any size, without processing a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, rank, spark_partition_id, struct

from branchwork.sources.folders import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], keep: int
) -> DataFrame:
    """Return the first ``keep`` rows of each group, with the row number in ``place``.

    Spark limits each group to ``keep`` rows per task before the shuffle, so large groups don't cause skew. This applies
    while ``keep`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {keep:d}")


def assign_range_bands(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Add ``band``, a range partition ID that splits every group into contiguous ranges small enough for one task.

    Spark chooses the range boundaries by sampling, so the result is materialized to keep them consistent across reads.
    The ``keys`` must not be null.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn("band", spark_partition_id())
    )


def sum_before(
    banded: DataFrame, keys: Sequence[str], order: Column | str, value: str, name: str
) -> DataFrame:
    """Add the running sum of ``value`` over the preceding rows of the group; 0 for the first row."""
    partials = _aggregate_preceding_rows(banded, keys, order, F.sum, value)
    return partials.selectExpr(
        *_columns_without_band(banded),
        f"coalesce(in_band, 0) + coalesce(carried, 0) AS {name}",
    )


def max_before(
    banded: DataFrame, keys: Sequence[str], order: Column | str, value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` over the preceding rows of the group; null for the first row."""
    partials = _aggregate_preceding_rows(banded, keys, order, F.max, value)
    return partials.selectExpr(
        *_columns_without_band(banded), f"greatest(in_band, carried) AS {name}"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, spread_by: str
) -> DataFrame:
    """Add the rank as ``place``: 1 plus the number of rows in the group with a higher score. Null scores rank last.

    Rows are range-partitioned into bands once and ranked within each band. The ``spread_by`` column distributes ties
    across bands, so neither a large group nor a frequent score ends up in a single task.
    """
    banded = assign_range_bands(df, keys, desc(score_col), spread_by)
    ranked = banded.withColumn(
        "in_band",
        rank().over(Window.partitionBy(*keys, "band").orderBy(desc(score_col))),
    )
    rank_expr = "if(in_band = 1, above_best, ahead) + in_band AS place"
    return ranked.join(
        _compute_band_offsets(banded, keys, score_col), [*keys, "band"]
    ).selectExpr(*df.columns, rank_expr)


def _compute_band_offsets(
    banded: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Compute the rank offsets of each band within its group.

    ``ahead`` counts the rows in preceding bands, and ``above_best`` counts those that exceed the band's maximum score.
    They differ when that maximum ties with the minimum score of preceding bands.
    """
    band_window = Window.partitionBy(*keys).orderBy("band")
    min_score_window = Window.partitionBy(*keys, "worst.score")
    above_best_expr = "if(ahead > 0 AND previous.score <=> best, previous.above_worst, ahead) AS above_best"
    return (
        banded.groupBy(*keys, "band", col(score_col).alias("score"))
        .agg(expr("count(*) AS tied"))
        .groupBy(*keys, "band")
        .agg(
            expr("sum(tied) AS size"),
            expr("max(score) AS best"),
            expr("min(struct(score, tied)) AS worst"),
        )
        .withColumn("ahead", F.sum("size").over(band_window) - col("size"))
        .withColumn(
            "above_worst", expr("min(ahead + size - worst.tied)").over(min_score_window)
        )
        .withColumn(
            "previous", lag(struct("worst.score", "above_worst")).over(band_window)
        )
        .selectExpr(*keys, "band", "ahead", above_best_expr)
    )


def _aggregate_preceding_rows(
    banded: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    agg_func: Callable[[str], Column],
    value: str,
) -> DataFrame:
    """Add partial aggregates of a group's preceding rows: ``in_band`` for this band, ``carried`` for earlier bands."""
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_bands = (
        Window.partitionBy(*keys).orderBy("band").rowsBetween(*frame_bounds)
    )
    preceding_in_band = (
        Window.partitionBy(*keys, "band").orderBy(order).rowsBetween(*frame_bounds)
    )
    carried = (
        banded.groupBy(*keys, "band")
        .agg(agg_func(value).alias("whole_band"))
        .select(
            *keys, "band", agg_func("whole_band").over(preceding_bands).alias("carried")
        )
        .filter("carried IS NOT NULL")
    )
    return banded.withColumn("in_band", agg_func(value).over(preceding_in_band)).join(
        carried, [*keys, "band"], "left"
    )


def _columns_without_band(banded: DataFrame) -> list[str]:
    return [column for column in banded.columns if column != "band"]
