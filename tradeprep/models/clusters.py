"""K-means clustering of collections by trade count, active weeks and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset
from tradeprep.functions.numbers import is_positive_finite
from tradeprep.models.convergence import warn_unconverged
from tradeprep.operators.frames import collect_bounded
from tradeprep.operators.limits import get_shuffle_partitions
from tradeprep.operators.scratch import materialize_with_metrics

_FEATURES = ("log_trades", "log_weeks", "log_price")
# A feature with a standard deviation below this is constant up to floating-point error.
_MIN_STDDEV = 1e-12


def build_collection_features(trades: DataFrame) -> DataFrame:
    """Compute each collection's log trade count, log active week count and mean log ETH price."""
    return (
        trades.dropna(subset=["collection", "week_start"])
        .filter(is_positive_finite("price_eth"))
        .groupBy("collection")
        .agg(
            F.log(F.count("*")).alias("log_trades"),
            F.log(F.count_distinct("week_start")).alias("log_weeks"),
            F.avg(F.log("price_eth")).alias("log_price"),
        )
    )


def cluster_by_features(
    features: DataFrame,
    n_clusters: int = 6,
    tolerance: float = 0.02,
    max_iterations: int = 300,
    max_attempts: int = 3,
) -> DataFrame:
    """Add ``cluster_no`` from k-means on the standardized features; 1 is the largest cluster.

    Args:
        features: Output of ``build_collection_features``.
        n_clusters: Number of clusters to fit.
        tolerance: Convergence threshold on centroid movement, in standard deviations.
        max_iterations: Iteration limit; reaching it issues a ``ConvergenceWarning``.
        max_attempts: Maximum number of seeds to try if a fit leaves a cluster empty.
    """
    features, metrics = materialize_with_metrics(
        features,
        n_collections=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in _FEATURES},
        **{f"deviation_{name}": F.stddev_pop(name) for name in _FEATURES},
    )
    if metrics["n_collections"] == 0:
        return features.withColumn("cluster_no", F.lit(1))
    z_scores = [
        (
            (F.col(name) - metrics[f"mean_{name}"]) / metrics[f"deviation_{name}"]
            if metrics[f"deviation_{name}"] > _MIN_STDDEV
            else F.lit(0.0)
        )
        for name in _FEATURES
    ]
    vectors = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Seeded initialization samples rows by position, so reproducibility requires a deterministic row order.
    sorted_vectors = vectors.repartition(
        get_shuffle_partitions(features.sparkSession), "collection"
    )
    sorted_vectors = sorted_vectors.sortWithinPartitions("collection")

    for seed in range(max_attempts):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=max_iterations, tol=tolerance
        ).fit(sorted_vectors)
        predictions = model.transform(vectors)
        cluster_sizes = predictions.groupBy("prediction").agg(
            F.count("*").alias("size"), F.min("collection").alias("lowest")
        )
        clusters = collect_bounded(cluster_sizes, n_clusters, "clusters")
        if clusters.num_rows == n_clusters:
            break
    if model.summary.numIter >= max_iterations:
        warn_unconverged("k-means", max_iterations)
    ranking = clusters.sort_by([("size", "descending"), ("lowest", "ascending")])[
        "prediction"
    ]
    cluster_no = F.array_position(F.lit(ranking.to_pylist()), F.col("prediction"))
    return predictions.select(
        *features.columns, cluster_no.cast("int").alias("cluster_no")
    )


def cluster_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each collection to one of six clusters by trade count, active weeks and price level.

    Uses all raw trades with a positive price, so the clusters also cover collections the filters remove.
    """
    return cluster_by_features(
        build_collection_features(Dataset(spark, data_dir).trades)
    )
