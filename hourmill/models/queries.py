"""Named queries that run the models on a snapshot folder.

Predictive models train on the first three weeks of the reporting period and predict the fourth, so
their output can be compared with actual outcomes.
"""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.times import DAY, DayRange
from hourmill.models import automation, forecast, recommendations, returns, segments
from hourmill.operators.activity import stars
from hourmill.sources.snapshot import REPORTING_DAYS, Snapshot

logger = logging.getLogger(__name__)

FORECAST_WEEK = DayRange(REPORTING_DAYS.end - 7 * DAY, REPORTING_DAYS.end)
HISTORY_WEEKS = DayRange(REPORTING_DAYS.start, FORECAST_WEEK.start)


def automated_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each account is automated.

    Holdout metrics are logged and stored in the metadata of the ``score`` column.
    """
    snapshot = Snapshot(spark, data_dir)
    labels = snapshot.table("account_labels")
    scores = automation.score_accounts(snapshot.fact, labels)
    metrics = automation.holdout_quality(scores, labels)
    logger.info("automated accounts: %s", metrics)
    return scores.withMetadata("score", {"holdout_quality": asdict(metrics)})


def user_return_prediction(
    spark: SparkSession, data_dir: str, horizon: DayRange = FORECAST_WEEK
) -> DataFrame:
    """Return each known user's probability of activity in ``horizon`` and the actual outcome."""
    return returns.predict_returns(Snapshot(spark, data_dir).fact, horizon)


def repo_recommendations(
    spark: SparkSession, data_dir: str, horizon: DayRange = FORECAST_WEEK
) -> DataFrame:
    """Recommend ten repositories for each user to star in ``horizon``, based on earlier stars."""
    events = Snapshot(spark, data_dir).fact
    training_events = events.filter(F.col("event_created_at") < horizon.start_time)
    return recommendations.recommend(stars(training_events))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's event type mix and assign it to one of five engagement segments."""
    return segments.segment_users(Snapshot(spark, data_dir).fact)


def event_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    history: DayRange = HISTORY_WEEKS,
    horizon: DayRange = FORECAST_WEEK,
) -> DataFrame:
    """Return the forecast and actual event counts for each hour of ``horizon``."""
    return forecast.forecast_volume(Snapshot(spark, data_dir).fact, history, horizon)
