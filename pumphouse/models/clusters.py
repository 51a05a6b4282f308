"""Cluster series by behaviour to distinguish capped, sticky and floating prices."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumphouse.functions.columns import series_window
from pumphouse.functions.exact import TICKS_PER_RM, to_ticks
from pumphouse.schema import SERIES_KEY
from pumphouse.sources.scratch import materialise

FEATURE_COLUMNS = ("avg_price_rm", "volatility_rm", "move_share")

# Maximum fraction of the total variance that an acceptable clustering may leave unexplained.
_MAX_UNEXPLAINED_VARIANCE = 0.5


def compute_series_features(prices: DataFrame, min_rows: int = 26) -> DataFrame:
    """Compute mean price, volatility and change frequency for series of at least ``min_rows``."""
    price = to_ticks("price_rm")
    has_changed = F.col("price_rm") != F.lag("price_rm").over(series_window())
    return (
        prices.withColumn("has_moved", has_changed.cast("int"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("rows"),
            (F.avg(price) / TICKS_PER_RM).alias("avg_price_rm"),
            (F.stddev_samp(price) / TICKS_PER_RM).alias("volatility_rm"),
            F.avg("has_moved").alias("move_share"),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_series(
    features: DataFrame, n_clusters: int = 5, seed: int = 0, max_attempts: int = 4
) -> DataFrame:
    """Add a ``cluster`` label using k-means on the standardised features.

    Poor initialisation can leave a cluster empty or explain too little variance. The fit is then
    retried with a different seed and more initialisation steps, and the best model is used.
    """
    features = materialise(features, "traits")
    stats = features.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled: list[Column] = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev
    ]
    if not scaled:
        return features.withColumn("cluster", F.lit(0).cast("long"))
    points = features.withColumn("features", array_to_vector(F.array(*scaled)))

    fits = []
    for attempt in range(max_attempts):
        model = KMeans(
            k=n_clusters,
            seed=seed + attempt,
            initSteps=2 + 4 * attempt,
            maxIter=100,
            tol=0.005,
        ).fit(points)
        sizes = model.summary.clusterSizes
        cost = model.summary.trainingCost
        fits.append(((sizes.count(0), cost), model))
        if all(sizes) and cost <= _MAX_UNEXPLAINED_VARIANCE * sum(sizes) * len(scaled):
            break
    _, best_model = min(fits, key=lambda fit: fit[0])
    return best_model.transform(points).select(
        *features.columns, F.col("prediction").cast("long").alias("cluster")
    )
