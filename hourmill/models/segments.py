"""Segment users by clustering their event type distributions."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import (
    FORK,
    PULL_REQUEST,
    PUSH,
    STAR,
    all_not_null,
    is_type,
)
from hourmill.models.scoring import as_vector
from hourmill.session import persisted, run_concurrently
from hourmill.sources.scratch import materialize

# Event types counted in each share column; all other types count towards other_share.
TYPES_BY_SHARE = {
    "push_share": (PUSH,),
    "pull_share": (PULL_REQUEST, "PullRequestReviewEvent"),
    "issue_share": ("IssuesEvent", "IssueCommentEvent"),
    "star_share": (STAR, FORK),
}
SHARES = (*TYPES_BY_SHARE, "other_share")


def event_type_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each user's events in each of the five categories. Shares sum to 1."""
    filters = [is_type(*types) for types in TYPES_BY_SHARE.values()]
    filters.append(
        ~is_type(*(name for types in TYPES_BY_SHARE.values() for name in types))
    )
    shares = [
        (F.count_if(f) / F.count("*")).alias(s)
        for f, s in zip(filters, SHARES, strict=True)
    ]
    return (
        events.filter(all_not_null("user_id", "event_type"))
        .groupBy("user_id")
        .agg(*shares)
    )


def fit_centroids(
    users: DataFrame, n_segments: int, n_init: int = 3
) -> list[list[float]]:
    """Return the centroids of the best of ``n_init`` k-means runs, by descending push share.

    Most users have few events, so many have identical feature vectors. Clustering the distinct
    vectors, weighted by user count, has the same optimum at a fraction of the cost.
    """
    distinct_shares = materialize(
        users.groupBy(*SHARES).agg(F.count("*").alias("n_users"))
    )
    with persisted(distinct_shares.select(as_vector(SHARES), "n_users")) as points:
        centroids = [row.features for row in points.take(n_segments + 1)]
        if len(centroids) > n_segments:
            estimators = (
                KMeans(k=n_segments, weightCol="n_users", seed=i) for i in range(n_init)
            )
            models = run_concurrently(
                users.sparkSession, *(partial(e.fit, points) for e in estimators)
            )
            centroids = min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
    return sorted((list(map(float, centroid)) for centroid in centroids), reverse=True)


def segment_users(events: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each user's event type shares and ``segment``, the index of the nearest centroid."""
    users = materialize(event_type_shares(events))
    distances = [
        sum(
            (F.col(share) - value) ** 2
            for share, value in zip(SHARES, centroid, strict=True)
        )
        for centroid in fit_centroids(users, n_segments)
    ]
    distances = F.array(*distances).cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))
