"""Creator segmentation by k-means on event count, domain count, active hours and bot share.

Most creators share a feature vector with many others, so Spark's k-means runs on the distinct
vectors, weighted by creator count. Seeds and partitioning are fixed to make results deterministic.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
    when,
)

from pagetide.workspace import cached, staged

SEGMENTS = 5
MAX_ITERATIONS = 100
# K-means can converge to a poor local optimum, so keep the best of several initializations.
RESTARTS = 3
POINTS_PER_TASK = 200_000

# Means are rounded to remove floating-point noise from the nondeterministic summation order.
_DECIMALS = 9
_FEATURE_NAMES = ("log_amount", "log_domain_count", "log_active_hours", "bot_share")


def creator_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's event count, distinct domains, distinct active hours and bot share."""
    by_domain = ["user_name", "domain"]
    by_hour = ["user_name", "event_hour"]
    counts = events.groupingSets(
        [by_domain, by_hour], "user_name", "domain", "event_hour"
    ).agg(count("*").alias("events"), count_if("is_bot").alias("bot_events"))
    # Each event is counted once per grouping set, so sum only the per-domain rows for the totals.
    event_count, bot_event_count = (
        F.sum(when(col("domain").isNotNull(), col(name)))
        for name in ("events", "bot_events")
    )
    return counts.groupBy("user_name").agg(
        event_count.alias("amount"),
        count("domain").alias("domain_count"),
        count("event_hour").alias("active_hours"),
        (bot_event_count / event_count).alias("bot_share"),
    )


def assign_segments(profiles: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Add each profile's ``segment``, from 0 to ``k - 1`` in ascending order of event volume."""
    centers = _fit_centers(profiles, k)
    return profiles.withColumn(
        "segment", _nearest_segment(centers) if centers else lit(0)
    )


def segment_centers(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``size`` and centroid."""
    means = [
        F.round(avg(column), _DECIMALS).alias(name)
        for name, column in zip(_FEATURE_NAMES, _feature_columns())
    ]
    return segmented.groupBy("segment").agg(count("*").alias("size"), *means)


def _feature_columns() -> list[Column]:
    return [log("amount"), log("domain_count"), log("active_hours"), col("bot_share")]


def _nearest_segment(centers: list[list[float]]) -> Column:
    features = _feature_columns()
    distances = [
        struct(
            sum((x - c) ** 2 for x, c in zip(features, center)),
            lit(index).alias("segment"),
        )
        for index, center in enumerate(centers)
    ]
    return array_min(array(*distances))["segment"]


def _fit_centers(profiles: DataFrame, k: int) -> list[list[float]]:
    with staged(
        profiles.groupBy(array(*_feature_columns()).alias("point")).count(), "points"
    ) as points:
        num_points = points.count()
        if not num_points:
            return []
        # Initial centers are sampled per partition, so the partitioning must be deterministic.
        partitioned = points.repartition(num_points // POINTS_PER_TASK + 2, "point")
        features = array_to_vector("point").alias("features")
        with cached(
            partitioned.sortWithinPartitions("point").select(features, "count")
        ) as vectors:
            kmeans = KMeans(k=k, weightCol="count", maxIter=MAX_ITERATIONS)
            models = [kmeans.setSeed(seed).fit(vectors) for seed in range(RESTARTS)]
    best_model = min(models, key=lambda model: np.float32(model.summary.trainingCost))
    return sorted(np.round(best_model.clusterCenters(), _DECIMALS).tolist())
