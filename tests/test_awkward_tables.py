"""Test reports against equivalent SQL on a synthetic fact table with many ties, nulls and hot keys.

The rows-per-slice setting is kept very low to exercise every skew-handling code path.
"""

import random
from datetime import timedelta

import pytest

from hourmill.operators.skew import ROWS_PER_SLICE_SETTING
from tests.support import at, event, facts

REPORT_NAMES = """
    active_users_rolling approx_heavy_hitters approx_similar_repos arrival_lateness
    collaboration_components collaboration_core contribution_funnel event_type_transitions
    fact_deduplicate hour_of_week_activity hourly_volume_outliers owner_activity
    repo_activity_summary repo_contributor_concentration repo_costar_pairs repo_influence_rank
    repo_name_history top_repos_daily top_users_by_type trending_repos user_activity_streaks
    user_profiles user_sessions conflicting_event_copies repo_name_reuse user_login_history
""".split()

EDGE_CASE_IDS = [None, "", "7", "7 ", "07", "￿", "😀"]
EVENT_TYPES = [
    None,
    "",
    "pushevent",
    *["PushEvent", "WatchEvent", "ForkEvent", "PullRequestEvent"] * 3,
]
LOGINS = [None, "", "ann", "Ann", "ann ", "ci[BOT]", "￿", "😀"]
REPO_NAMES = [
    None,
    "",
    "/a",
    "plain",
    "Org/a",
    "org/a",
    "org/a ",
    "ÖRG/a/b",
    "😀/a",
    "￿/a",
]
START_TIMES = [
    "1969-12-31T23:30",
    *(f"2024-02-{day}T23:00" for day in (11, 18, 19, 20, 28, 29)),
]
OFFSETS = [
    timedelta(minutes=30 * n, microseconds=off)
    for n in range(5)
    for off in (-1, 0, 0, 1)
]


@pytest.fixture(scope="module")
def snapshot_folder(spark, tmp_path_factory):
    rng = random.Random(7)

    def random_id(n_regular_ids):
        return rng.choice(
            ["hot", rng.choice(EDGE_CASE_IDS), str(rng.randrange(n_regular_ids))]
        )

    def random_event():
        event_time = at(rng.choice(START_TIMES)) + rng.choice(OFFSETS)
        return event(
            event_time if rng.random() < 0.95 else None,
            event_id=random_id(300),
            event_type=rng.choice(EVENT_TYPES),
            is_public=rng.choice([None, True, False]),
            user_id=random_id(80),
            user_login=rng.choice(LOGINS),
            repo_id=random_id(80),
            repo_name=rng.choice(REPO_NAMES),
            archive_hour=at(rng.choice(START_TIMES[1:]))
            + timedelta(hours=rng.randrange(3)),
        )

    rows = [random_event() for _ in range(1_500)]
    rows += rng.choices(rows, k=200) + [event(user_id="7", user_login="ci[bot]")]
    folder = tmp_path_factory.mktemp("awkward")
    facts(spark, rows).write.parquet(str(folder / "fact_events.parquet"))
    spark.conf.set(ROWS_PER_SLICE_SETTING, "8")
    yield str(folder)
    spark.conf.unset(ROWS_PER_SLICE_SETTING)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_matches_its_sql(sql_checks, name):
    sql_checks[name].result()
