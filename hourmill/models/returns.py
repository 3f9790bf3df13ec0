"""Predict which users will return."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null, event_day
from hourmill.functions.times import DayRange
from hourmill.models.scoring import fit_logistic_regression
from hourmill.sources.scratch import materialize

FEATURES = (
    "log_idle_days",
    "days_last_week",
    "days_week_before",
    "log_events",
    "momentum",
)


def _build_features_and_labels(
    activity: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build features as of ``start`` for existing users, labelled by activity in [start, end)."""
    age = F.datediff(F.lit(start.date()), "event_date")
    is_past = age > 0
    idle_seconds = start.timestamp() - F.unix_seconds("last_seen_at")
    return (
        activity.filter(F.col("event_date") < end.date())
        .groupBy("user_id")
        .agg(
            F.max(F.when(is_past, F.col("last_at"))).alias("last_seen_at"),
            F.count_if(age.between(1, 7)).alias("days_last_week"),
            F.count_if(age.between(8, 14)).alias("days_week_before"),
            F.log1p(F.sum(F.when(age.between(1, 14), F.col("n")).otherwise(0))).alias(
                "log_events"
            ),
            F.sum(F.when(is_past, 0.5 ** (age / 3)).otherwise(0)).alias("momentum"),
            F.bool_or(~is_past).alias("returned"),
        )
        .filter(all_not_null("last_seen_at"))
        .withColumn("log_idle_days", F.log1p(F.least(idle_seconds / 86_400, F.lit(28))))
    )


def predict_returns(events: DataFrame, horizon: DayRange) -> DataFrame:
    """Predict the probability that each user seen before ``horizon`` is active during it.

    The result includes the actual outcome. The model is trained on the immediately preceding
    period of the same length to avoid data leakage.
    """
    start, end = horizon.start_time, horizon.end_time
    activity = materialize(
        events.filter(all_not_null("user_id") & (F.col("event_created_at") < end))
        .groupBy("user_id", event_day().alias("event_date"))
        .agg(F.count("*").alias("n"), F.max("event_created_at").alias("last_at"))
    )
    training_df = materialize(
        _build_features_and_labels(activity, start - (end - start), start)
    )
    probability = fit_logistic_regression(training_df, FEATURES, "returned")
    return _build_features_and_labels(activity, start, end).select(
        "user_id", "last_seen_at", probability.alias("return_probability"), "returned"
    )
