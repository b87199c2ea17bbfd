"""Author segmentation: cluster active authors by their shares of positive and negative comments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments
from threadpulse.functions.sentiment import count_tags
from threadpulse.operators.users import filter_known_authors
from threadpulse.session import materialize

SHARE_COLUMNS = ("positive_share", "negative_share")

# Maximum k-means runs. Poor initialisation can leave a cluster empty, so retry with a new seed.
MAX_ATTEMPTS = 10


def segment_authors(
    comments: DataFrame, n_segments: int = 4, min_comments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each active author's positive and negative shares and k-means ``segment``.

    Segments are numbered from most negative to most positive.
    """
    authors = materialize(
        filter_known_authors(comments)
        .groupBy("author")
        .agg(n_comments(), *count_tags())
        .filter(F.col("n_comments") >= min_comments)
        .select(
            "author",
            "n_comments",
            (F.col("n_positive") / F.col("n_comments")).alias("positive_share"),
            (F.col("n_negative") / F.col("n_comments")).alias("negative_share"),
        )
    )
    centroids = sorted(
        _fit_centroids(authors, n_segments, seed), key=lambda point: point[0] - point[1]
    )
    positive, negative = map(F.col, SHARE_COLUMNS)
    distances = F.array(*[F.hypot(positive - x, negative - y) for x, y in centroids])
    distances = distances.cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return authors.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    authors: DataFrame, n_segments: int, seed: int
) -> list[tuple[float, float]]:
    """Fit k-means centroids on the distinct share pairs, weighted by author count.

    Shares are ratios of small counts, so there are few distinct points.
    """
    points = materialize(
        authors.groupBy(*SHARE_COLUMNS).count().orderBy(*SHARE_COLUMNS)
    )
    first_points = points.select(*SHARE_COLUMNS).take(n_segments + 1)
    if len(first_points) <= n_segments:
        return [tuple(point) for point in first_points]
    features = points.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    k_means = KMeans(
        k=n_segments, initSteps=n_segments, weightCol="count", tol=0.0, maxIter=200
    )
    for attempt in range(MAX_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(features)
        if all(model.summary.clusterSizes):
            break
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def describe_segments(authors: DataFrame) -> DataFrame:
    """Return the author count and centroid of each segment."""
    mean_shares = [F.avg(share).alias(share) for share in SHARE_COLUMNS]
    return authors.groupBy("segment").agg(F.count("*").alias("n_authors"), *mean_shares)
