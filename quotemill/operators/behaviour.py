"""Clustering of symbols by behaviour, as a basis for per-cluster alert settings."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.alerts import SPIKE_THRESHOLD
from quotemill.operators.moments import population_stddev
from quotemill.operators.quotes import extract_change_magnitudes
from quotemill.session import checkpoint_dataframe, run_in_parallel

BEHAVIOUR_CLUSTERS = 4
# k-means converges to a local optimum, so fit it with several seeds and keep the best model.
KMEANS_RESTARTS = 8
SYMBOLS_PER_TASK = 100_000
_FEATURE_COLUMNS = ("activity", "avg_volatility", "spike_share")


def cluster_symbols_by_behaviour(
    ticks: DataFrame, num_clusters: int = BEHAVIOUR_CLUSTERS
) -> DataFrame:
    """Compute each symbol's activity, volatility and spike share, and assign a k-means cluster."""
    features = checkpoint_dataframe(
        extract_change_magnitudes(ticks)
        .groupBy("symbol")
        .agg(
            F.log(F.count("*")).alias("activity"),
            F.avg("size").alias("avg_volatility"),
            (F.count_if(F.col("size") > SPIKE_THRESHOLD) / F.count("*")).alias(
                "spike_share"
            ),
        )
    )
    points = features.withColumn("point", F.array(*_standardise_features(features)))
    num_symbols, num_distinct_points = points.agg(
        F.count("*"), F.count_distinct("point")
    ).first()
    if num_distinct_points <= num_clusters:
        distinct_points = points.select(F.sort_array(F.collect_set("point"))).scalar()
        cluster_id = F.array_position(distinct_points, F.col("point")) - 1
        return points.select(
            "symbol", *_FEATURE_COLUMNS, cluster_id.cast("int").alias("cluster_no")
        )

    # Initial centroids are sampled per partition, so fix partitioning and order for determinism.
    points = checkpoint_dataframe(
        points.repartition(num_symbols // SYMBOLS_PER_TASK + 1, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", array_to_vector("point"))
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.0, predictionCol="cluster_no"
        )
        for seed in range(KMEANS_RESTARTS)
    ]
    models = run_in_parallel(
        ticks.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(
        "symbol", *_FEATURE_COLUMNS, "cluster_no"
    )


def _standardise_features(features: DataFrame) -> list[Column]:
    """Return each feature's z-score, rounded to remove noise caused by summation order."""
    stats = features.agg(
        *[F.array(F.avg(name), population_stddev(name)) for name in _FEATURE_COLUMNS]
    ).first()
    return [
        F.round((F.col(name) - mean) / stddev, 9) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
    ]
