"""User segmentation by browsing and purchase behaviour."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.events import revenue_amount, count_type, has
from clickledger.functions.numbers import log_scale, or_zero, sum_or_zero
from clickledger.schemas import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from clickledger.session import materialize

FEATURE_COLUMNS = ("sessions", "views", "cart_adds", "purchases", "total_spent")

# The fit has converged when no centroid moves further than this, in standard deviations.
CENTRE_TOLERANCE = 0.01

# Reaching this iteration limit is treated as a failure to converge.
MAX_ITERATIONS = 1000

# Retry with a new seed if a cluster contains only a few outliers, such as a crawler.
MIN_SEGMENT_SHARE = 0.01
MAX_STARTS = 4


def segment_users(events: DataFrame, segments: int = 4, seed: int = 1) -> DataFrame:
    """Return each user's features and k-means ``segment``, numbered from least to most active.

    Features are log-scaled and standardized so that neither spending nor a few very heavy
    users dominate the clustering.
    """
    users = materialize(
        events.filter(has("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            count_type(PRODUCT_VIEW).alias("views"),
            count_type(ADD_TO_CART).alias("cart_adds"),
            count_type(PURCHASE).alias("purchases"),
            sum_or_zero(revenue_amount()).alias("total_spent"),
        )
    )
    log_features = [log_scale(name) for name in FEATURE_COLUMNS]
    user_count, *stats = users.agg(
        F.count("*"),
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features),
    ).first()
    if not user_count:
        return users.withColumn("segment", F.lit(0))

    scaled = [
        (value - mean) / (std or 1.0) for value, (mean, std) in zip(log_features, stats)
    ]
    features_df = users.withColumn("features", F.array(*map(or_zero, scaled)))
    model = _fit_kmeans(features_df, segments, seed)

    centroids = model.clusterCenters()
    by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(by_activity), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *users.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, segments: int, seed: int) -> KMeansModel:
    # Spark's block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments, tol=CENTRE_TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
    )
    rejected_models = []
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not converge in {MAX_ITERATIONS} iterations"
            )
        cluster_sizes = model.summary.clusterSizes
        if min(filter(None, cluster_sizes)) >= MIN_SEGMENT_SHARE * sum(cluster_sizes):
            return model
        rejected_models.append(model)
    warnings.warn(
        f"all {MAX_STARTS} starts gave a few users a segment of their own", stacklevel=3
    )
    return min(rejected_models, key=lambda model: model.summary.trainingCost)
