"""Product segmentation using k-means on popularity, order size and discount depth.

Lloyd's algorithm is initialized with equal-sized popularity buckets, a typical manual segmentation, and can only
improve on that baseline. Unlike random initialization, this gives the same segments regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
    transform,
)

from tillworks.cleaning.orders import capped_qty
from tillworks.functions.amounts import ratio
from tillworks.operators.ranking import number_rows
from tillworks.sources.scratch import checkpoint

SEGMENTS = 4

# Clustering has converged once at most this fraction of products is closer to another segment's centroid.
REASSIGNMENT_TOLERANCE = 0.01

_FEATURES = ["popularity", "size", "depth"]

# Features are stored as integer millionths of a standard deviation, so their sums do not depend on row order.
_RESOLUTION = 1e6

Point = tuple[float, ...]


def _build_product_profiles(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_id").agg(
        count("*").alias("orders"),
        (F.sum(capped_qty()) / count("*")).alias("mean_qty"),
        coalesce(ratio(F.sum("discount_pct"), count("discount_pct")), lit(0.0)).alias(
            "mean_discount"
        ),
    )


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add the features as fixed-point z-scores across all products. Constant features become 0."""
    raw_features = dict(
        zip(_FEATURES, [log("orders"), col("mean_qty"), col("mean_discount")])
    )
    stats = profiles.agg(
        *[struct(avg(value), stddev_pop(value)) for value in raw_features.values()]
    ).first()
    features = {}
    for (name, value), feature_stats in zip(raw_features.items(), stats):
        mean, stddev = (round(stat or 0.0, 9) for stat in feature_stats)
        features[name] = (
            rint((value - mean) / stddev * _RESOLUTION) if stddev else lit(0)
        ).cast("long")
    return profiles.withColumns(features)


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``segment`` index."""

    def score_centroid(centroid: Column, index: Column) -> Column:
        distance = sum(
            F.pow(centroid[i] - col(name), 2) for i, name in enumerate(_FEATURES)
        )
        return struct(distance.alias("distance"), index.alias("segment"))

    return array_min(transform(lit(list(map(list, centroids))), score_centroid))


def _compute_centroids(
    points: DataFrame, segment: Column, previous: Column
) -> tuple[list[Point], int]:
    """Return the centroid of each non-empty segment and the number of points reassigned since ``previous``."""
    clusters = points.groupBy(segment.alias("segment")).agg(
        count_if(segment != previous).alias("moved"),
        *[(F.sum(name) / count("*")).alias(name) for name in _FEATURES]
    )
    rows = sorted(clusters.collect())
    return [tuple(row[name] for name in _FEATURES) for row in rows], sum(
        row["moved"] for row in rows
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid, while distinct points remain."""
    centroids = list(dict.fromkeys(centroids))
    while len(centroids) < k:
        distance, *farthest = points.agg(
            F.max(struct(_nearest_centroid(centroids)["distance"], *_FEATURES))
        ).first()[0]
        if distance == 0:
            break
        centroids.append(tuple(map(float, farthest)))
    return centroids


def segment_products(orders: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Return each ordered product's order count, mean quantity, mean discount and ``segment`` (0 to ``k - 1``)."""
    profiles = checkpoint(_build_product_profiles(orders))
    ranked, product_count = number_rows(
        _standardize_features(profiles), ["orders", "product_id"], "rank"
    )
    if product_count == 0:
        return profiles.withColumn("segment", lit(0))
    points = checkpoint(ranked)
    segment = floor((col("rank") - 1) * k / product_count)
    means, _ = _compute_centroids(points, segment, segment)
    centroids = []
    while True:
        # ``segment`` can only be final if it came from centroids, left no cluster empty, and needs no reseeding.
        can_stop = len(means) == len(centroids)
        centroids = _reseed_empty_clusters(points, means, k)
        can_stop = can_stop and centroids == means
        next_segment = _nearest_centroid(centroids)["segment"]
        means, reassigned_count = _compute_centroids(points, next_segment, segment)
        if can_stop and reassigned_count <= product_count * REASSIGNMENT_TOLERANCE:
            return points.select(*profiles.columns, segment.alias("segment"))
        segment = next_segment
