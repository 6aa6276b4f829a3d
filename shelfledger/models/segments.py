"""Cluster the current assortment into segments by price and material composition."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from shelfledger.operators.observations import aggregate_observations
from shelfledger.operators.runs import filter_latest_run
from shelfledger.sources.schemas import MATERIALS
from shelfledger.workspace import materialize

log = logging.getLogger(__name__)

FEATURES = ("log_price", *MATERIALS)


def cluster_articles(
    history: DataFrame, n_segments: int = 8, seed: int = 0, max_steps: int = 100
) -> DataFrame:
    """Assign each priced article in the latest run a k-means ``segment`` and its ``distance`` to the centroid.

    Features are standardised. K-means is fitted on the distinct feature vectors, weighted by article count.
    """
    priced_df = aggregate_observations(filter_latest_run(history)).filter(
        col("product_price") > 0
    )
    articles = materialize(
        priced_df.select(
            "product_id", F.log("product_price").alias("log_price"), *MATERIALS
        ),
        "offer",
    )
    n_points = articles.select(*FEATURES).distinct().count()
    if n_points < 2:
        return articles.select(
            "product_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    scaled_df = _standardise(articles)
    feature_vector = array_to_vector(array(*FEATURES))
    weighted_points = (
        scaled_df.groupBy(*FEATURES).count().withColumn("features", feature_vector)
    )
    # K-means fails with fewer than k initial centres, and with outliers an init step may add only one.
    k = min(n_segments, n_points)
    kmeans = KMeans(
        k=k,
        initSteps=k,
        seed=seed,
        maxIter=max_steps,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(weighted_points)
    if model.summary.numIter >= max_steps:
        log.warning("The segments may not have settled within %d steps", max_steps)
    clustered_df = model.transform(scaled_df.withColumn("features", feature_vector))

    centroids = clustered_df.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURES)
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in FEATURES))
    # Safe to broadcast: there are at most n_segments centroids.
    return clustered_df.join(broadcast(centroids), "segment").select(
        "product_id", "segment", distance.alias("distance")
    )


def _standardise(df: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0."""
    feature_stats = df.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
        }
    )
