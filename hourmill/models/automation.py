"""Detect automated accounts from behavioural features rather than account names."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import (
    FORK,
    PUSH,
    STAR,
    all_not_null,
    event_day,
    is_private,
    is_type,
)
from hourmill.functions.times import DAY, HOUR
from hourmill.models.scoring import area_under_roc, fit_logistic_regression
from hourmill.sources.scratch import materialize


@dataclass(frozen=True)
class HoldoutMetrics:
    """Classification metrics on the labelled holdout accounts. Undefined metrics are None."""

    n_accounts: int
    n_automated: int
    area_under_roc: float | None
    precision: float | None
    recall: float | None


def _smoothed_share(condition: Column, prior: float) -> Column:
    """Return the fraction of matching events, smoothed towards ``prior`` for small samples."""
    return (F.count_if(condition) + 2 * prior) / (F.count("*") + 2)


def _periodicity(period: timedelta) -> Column:
    """Measure periodicity: near 1 if events cluster at one phase of ``period``, near 0 if uniform."""
    phase = F.unix_seconds("event_created_at") * (2 * math.pi / period.total_seconds())
    n_timestamps = F.count("event_created_at").cast("double")
    pairwise_cos_sum = (
        F.sum(F.cos(phase)) ** 2 + F.sum(F.sin(phase)) ** 2 - n_timestamps
    )
    return F.coalesce(
        pairwise_cos_sum / (n_timestamps * (n_timestamps - 1) + 2), F.lit(0.0)
    )


def build_account_features(events: DataFrame) -> DataFrame:
    """Build numeric features per ``user_id``: volume, diversity, periodicity and event mix."""
    events = events.filter(all_not_null("user_id"))
    hour_bit = F.expr("shiftleft(1, hour(event_created_at))")
    activity_features = events.groupBy("user_id").agg(
        F.log1p(F.count("*")).alias("log_events"),
        F.coalesce(F.bit_count(F.bit_or(hour_bit)), F.lit(0)).alias("hours_of_day"),
        _periodicity(DAY).alias("daily_rhythm"),
        _periodicity(HOUR).alias("hourly_rhythm"),
        _smoothed_share(F.weekday("event_created_at") >= 5, 2 / 7).alias(
            "weekend_share"
        ),
        _smoothed_share(F.hour("event_created_at") < 6, 1 / 4).alias("night_share"),
        _smoothed_share(is_type(PUSH), 1 / 3).alias("push_share"),
        _smoothed_share(is_type(STAR, FORK), 1 / 5).alias("star_share"),
        _smoothed_share(is_private(), 1 / 10).alias("private_share"),
    )
    diversity_features = events.groupBy("user_id").agg(
        F.log1p(F.count_distinct(event_day())).alias("log_days"),
        F.log1p(F.count_distinct("repo_id")).alias("log_repos"),
        F.log1p(F.count_distinct("event_type")).alias("log_types"),
    )
    return activity_features.join(diversity_features, "user_id")


def score_accounts(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the non-holdout labels and return every account's ``score`` and predicted class."""
    accounts = materialize(build_account_features(events))
    feature_columns = [column for column in accounts.columns if column != "user_id"]
    training_set = accounts.join(labels.filter(~F.col("is_holdout")), "user_id")
    score = fit_logistic_regression(training_set, feature_columns, "is_automated")
    return accounts.select("user_id", score.alias("score")).withColumn(
        "predicted_automated", F.col("score") >= 0.5
    )


def holdout_quality(scores: DataFrame, labels: DataFrame) -> HoldoutMetrics:
    """Evaluate ``scores`` against the holdout labels."""
    holdout_set = scores.join(labels.filter("is_holdout"), "user_id")
    actual = F.col("is_automated")
    predicted = F.col("predicted_automated")
    n_accounts, n_automated, n_predicted_positives, n_true_positives = holdout_set.agg(
        F.count("*"),
        F.count_if(actual),
        F.count_if(predicted),
        F.count_if(actual & predicted),
    ).first()
    has_both_classes = 0 < n_automated < n_accounts
    return HoldoutMetrics(
        n_accounts,
        n_automated,
        (
            area_under_roc(holdout_set, "score", "is_automated")
            if has_both_classes
            else None
        ),
        n_true_positives / n_predicted_positives if n_predicted_positives else None,
        n_true_positives / n_automated if n_automated else None,
    )
