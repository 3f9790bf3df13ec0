"""Tests that compare sketches with exact results and evaluate models on holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmill.analytics import queries as reports
from hourmill.analytics import sketches
from hourmill.models import (
    automation,
    forecast,
    queries,
    recommendations,
    returns,
    segments,
)
from hourmill.sources.snapshot import TABLE_SCHEMAS, Snapshot
from tests.support import (
    data_dir,
    event,
    facts,
    make_df,
    collect_rows,
    sql_rows,
    collect_values,
)

CUTOFF = queries.FORECAST_WEEK.start_time
DAY_SQL = "make_timestamp(epoch_us(event_created_at))::DATE"


def area_under_roc(scores_and_labels):
    positive_scores = np.array([score for score, label in scores_and_labels if label])[
        :, None
    ]
    negative_scores = np.array(
        [score for score, label in scores_and_labels if not label]
    )
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def test_distinct_estimates_are_within_two_percent(spark):
    snapshot_dir = data_dir("sf0.1")
    exact_sql = f"""
        SELECT period, date_trunc(period, {DAY_SQL})::DATE, count(*), count(DISTINCT user_id),
            count(DISTINCT repo_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM fact_events)
        WHERE event_created_at IS NOT NULL GROUP BY ALL"""
    estimates = collect_rows(reports.approx_distinct_actives(spark, snapshot_dir))
    for estimate, expected in zip(
        estimates, sql_rows(exact_sql, snapshot_dir), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.02)


def test_sketches_count_empty_ids_and_ignore_nulls(spark, warehouse):
    users = ("", "1", "1 ", "1", None)
    events_df = facts(spark, [event(user_id=user, repo_id=None) for user in users])
    for _ in range(2):
        sketch_table = sketches.upsert_daily_sketches(warehouse, events_df)
    assert {
        row[2:]
        for row in collect_rows(sketches.estimate_active_counts(sketch_table.read()))
    } == {(5, 3, 0)}


def test_approx_quantiles_are_within_rank_error_bound(spark):
    snapshot_dir = data_dir("sf0.1")
    exact_sql = f"""
        SELECT day, list(n ORDER BY n) FROM (
            SELECT {DAY_SQL} AS day, user_id, count(*) AS n FROM fact_events GROUP BY ALL)
        WHERE day IS NOT NULL AND user_id IS NOT NULL GROUP BY day"""
    estimates = collect_rows(reports.approx_activity_quantiles(spark, snapshot_dir))
    for estimate, (day, counts) in zip(
        estimates, sql_rows(exact_sql, snapshot_dir), strict=True
    ):
        n = len(counts)
        assert (*estimate[:2], estimate[5]) == (day, n, counts[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[2:5], strict=True):
            ranks = (rank for rank, count in enumerate(counts, 1) if count == value)
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_classifier_detects_automated_accounts_in_holdout_set(spark):
    snapshot_dir = data_dir("sf0.1")
    result_df = queries.automated_account_classifier(spark, snapshot_dir)
    scores = dict(collect_rows(result_df, "user_id", "score"))
    holdout = sql_rows(
        "SELECT user_id, is_automated FROM account_labels WHERE is_holdout",
        snapshot_dir,
    )
    auc = area_under_roc(
        [(scores[user], label) for user, label in holdout if user in scores]
    )
    assert auc >= 0.8
    reported_auc = result_df.schema["score"].metadata["holdout_quality"][
        "area_under_roc"
    ]
    assert reported_auc == pytest.approx(auc, abs=0.01)
    assert [(len(scores),)] == sql_rows(
        "SELECT count(DISTINCT user_id) FROM fact_events", snapshot_dir
    )


def test_logins_and_holdout_labels_do_not_leak_into_scores(spark):
    snapshot = Snapshot(spark, data_dir("sf0.01"))
    labels_df = snapshot.table("account_labels")
    flipped_df = labels_df.withColumn(
        "is_automated", F.col("is_automated") != F.col("is_holdout")
    )
    no_logins_df = snapshot.fact.drop("user_login", "user_display_login")
    scores = dict(
        collect_rows(
            automation.score_accounts(snapshot.fact, labels_df), "user_id", "score"
        )
    )
    perturbed_scores = dict(
        collect_rows(
            automation.score_accounts(no_logins_df, flipped_df), "user_id", "score"
        )
    )
    assert perturbed_scores == pytest.approx(scores, abs=1e-6)


def test_accounts_are_scored_despite_null_fields_and_few_labels(spark):
    sparse_event = event(
        None, user_id="", event_type=None, is_public=None, repo_id=None
    )
    events_df = facts(spark, [event(), sparse_event, event(user_id=None)])
    for label_rows in (
        [],
        [("10", True, False), ("", False, False), ("absent", True, True)],
    ):
        labels_df = make_df(spark, label_rows, TABLE_SCHEMAS["account_labels"])
        scores_df = automation.score_accounts(events_df, labels_df)
        assert [0 < score < 1 for score in collect_values(scores_df, "score")] == [
            True,
            True,
        ]
        assert automation.holdout_quality(scores_df, labels_df).area_under_roc is None


def test_return_predictions_use_only_events_before_cutoff(spark):
    events_df = Snapshot(spark, data_dir("sf0.01")).fact
    predictions = collect_rows(
        returns.predict_returns(events_df, queries.FORECAST_WEEK)
    )
    assert area_under_roc([row[2:] for row in predictions]) >= 0.7
    history_df = events_df.filter(F.col("event_created_at") < CUTOFF)
    history_predictions = collect_rows(
        returns.predict_returns(history_df, queries.FORECAST_WEEK)
    )
    assert [row[2] for row in history_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-6
    )


def test_return_predictions_exclude_users_without_history(spark):
    before_cutoff = CUTOFF - timedelta(microseconds=1)
    rows = [event(before_cutoff), event(CUTOFF), event(CUTOFF, user_id="new")]
    rows.append(event(None, user_id=""))
    rows += [
        event(time, user_id="old") for time in ("1970-01-01T00:00", "2024-03-11T00:00")
    ]
    predictions = collect_rows(
        returns.predict_returns(facts(spark, rows), queries.FORECAST_WEEK)
    )
    outcomes = [
        (user, last_seen.year, returned) for user, last_seen, _, returned in predictions
    ]
    assert outcomes == [("10", 2024, True), ("old", 1970, False)]
    assert all(0 < row[2] < 1 for row in predictions)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, scale):
    snapshot_dir = data_dir(scale)
    first_stars_sql = """
        SELECT user_id, repo_id, min(event_created_at) FROM fact_events
        WHERE event_type = 'WatchEvent' AND user_id || repo_id || event_created_at IS NOT NULL
        GROUP BY ALL"""
    train_stars = defaultdict(set)
    holdout_stars = defaultdict(set)
    recommended = defaultdict(dict)
    for user, repo, time in sql_rows(first_stars_sql, snapshot_dir):
        (train_stars if time < CUTOFF else holdout_stars)[user].add(repo)
    for user, _, repo, score in collect_rows(
        queries.repo_recommendations(spark, snapshot_dir)
    ):
        recommended[user][repo] = score
    n_stars = Counter(repo for repos in train_stars.values() for repo in repos)
    popular_repos = sorted(n_stars, key=lambda repo: (-n_stars[repo], repo))

    assert recommended.keys() == train_stars.keys()
    hits = baseline_hits = 0
    for user, scores in recommended.items():
        assert len(scores) == 10 and not scores.keys() & train_stars[user]
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        hits += bool(holdout_stars[user] & scores.keys())
        baseline_hits += bool(
            holdout_stars[user]
            & set([r for r in popular_repos if r not in train_stars[user]][:10])
        )
    assert hits >= 1.2 * baseline_hits


def test_recommendations_avoid_pair_explosion_with_many_shared_stars(spark):
    shared_stars_df = spark.range(100_000).selectExpr(
        "explode(array('a', 'b'))", "string(id)"
    )
    extra_stars_df = make_df(
        spark, [("a", "only a"), ("c", "7")], "user_id string, repo_id string"
    )
    result_df = recommendations.recommend(extra_stars_df.union(shared_stars_df))
    assert collect_rows(
        result_df.groupBy("user_id").agg(F.count("*"), F.max("repo_id"))
    ) == [
        ("b", 1, "only a"),
        ("c", 10, "10004"),
    ]


def test_user_gets_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    repos = [f"r{n:02}" for n in range(40)]
    stars = [("all", repo) for repo in repos] + [("most", repo) for repo in repos[:37]]
    stars.append(("", "r00"))
    result_df = recommendations.recommend(
        make_df(spark, stars, "user_id string, repo_id string")
    )
    user_counts_df = result_df.groupBy("user_id").agg(F.count_distinct("repo_id"))
    assert collect_rows(user_counts_df) == [("", 10), ("most", 3)]
    assert collect_values(result_df.filter("user_id = 'most'"), "repo_id") == repos[37:]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, scale):
    result = np.array(
        [row[1:] for row in collect_rows(queries.user_segments(spark, data_dir(scale)))]
    )
    shares, segment_ids = result[:, :5], result[:, 5]

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segment_ids) == {0, 1, 2, 3, 4}
    assert shares.sum(axis=1) == pytest.approx(1)
    assert sum(
        sum_squared_deviations(shares[segment_ids == n]) for n in range(5)
    ) <= 0.35 * sum_squared_deviations(shares)


def test_segmentation_handles_fewer_distinct_vectors_than_clusters(spark):
    user_events = [
        ("a", "PushEvent"),
        ("b", "PushEvent"),
        ("b", None),
        ("c", "pushevent"),
        ("d", None),
    ]
    events_df = facts(
        spark,
        [
            event(user_id=user, event_type=event_type)
            for user, event_type in user_events
        ],
    )
    actual = collect_rows(
        segments.segment_users(events_df), "user_id", "other_share", "segment"
    )
    assert actual == [("a", 0.0, 0), ("b", 0.0, 0), ("c", 1.0, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_without_leakage(spark, scale):
    events_df = Snapshot(spark, data_dir(scale)).fact
    history_df = events_df.filter(queries.HISTORY_WEEKS.holds_time("event_created_at"))
    predictions = collect_rows(queries.event_volume_forecast(spark, data_dir(scale)))
    hourly_mean = history_df.count() / 504
    assert len(predictions) == 168
    total_error = sum(abs(predicted - actual) for _, predicted, actual in predictions)
    assert total_error <= 0.7 * sum(
        abs(hourly_mean - actual) for *_, actual in predictions
    )
    history_predictions = collect_rows(
        forecast.forecast_volume(
            history_df, queries.HISTORY_WEEKS, queries.FORECAST_WEEK
        )
    )
    assert [row[:2] for row in history_predictions] == [row[:2] for row in predictions]
