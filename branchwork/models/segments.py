"""Segment sellers by the recency, frequency and volume of their sales (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from branchwork.functions.money import total
from branchwork.models.fitting import feature_vector
from branchwork.sources.calendar import Calendar
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.folders import materialize_with_metrics
from branchwork.sources.tables import HISTORY

FEATURES = {
    "volume": "log1p(points)",
    "frequency": "periods_sold",
    "idleness": "periods_idle",
}

# Training stops when no centroid moves farther than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.005


def segment_members(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster sellers with k-means on standardized features. Segments are numbered in ascending order of sales."""
    sales = Calendar.read(spark, source).with_ordinal(
        read_table(spark, source, HISTORY).filter("puntos > 0")
    )
    periods_idle = sales.agg(F.max("ordinal")).scalar() - col("last_sold")
    sellers, stats = materialize_with_metrics(
        sales.distinct()
        .groupBy("clave")
        .agg(
            expr("CAST(count(DISTINCT ordinal) AS int) AS periods_sold"),
            expr("max(ordinal) AS last_sold"),
            total("puntos").alias("points"),
        )
        .select("clave", "periods_sold", periods_idle.alias("periods_idle"), "points"),
        **{
            f"mean_{name}": expr(f"avg({feature})")
            for name, feature in FEATURES.items()
        },
        **{name: expr(f"stddev_pop({feature})") for name, feature in FEATURES.items()},
    )
    nonconstant_features = [name for name in FEATURES if stats[name]]
    if not nonconstant_features:
        return sellers.withColumn("segment", lit(0))
    standardized = [
        f"({FEATURES[name]} - {stats[f'mean_{name}']!r}D) / {stats[name]!r}D"
        for name in nonconstant_features
    ]
    vectors = sellers.select("*", feature_vector(standardized))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE).fit(
        vectors
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).select(
        *sellers.columns, segment_ids[col("prediction")].alias("segment")
    )
