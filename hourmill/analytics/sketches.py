"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null, event_day
from hourmill.functions.times import explode_period_starts
from hourmill.operators.activity import user_days
from hourmill.session import run_concurrently
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import Warehouse

# 2**15 HyperLogLog registers take 32 KiB and give a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
QUANTILE_ACCURACY = 10_000
ID_COLUMNS = {"user": "user_id", "repo": "repo_id"}

SKETCHES_LAYOUT = Layout(
    "event_date date, n_events bigint, users binary, repos binary, event_year int",
    partition_by=("event_year",),
    derived={"event_year": "year(event_date)"},
    key=("event_date",),
)


def _build_hll_sketch(column: str) -> Column:
    # Hash IDs first because the sketch ignores empty strings, which are valid IDs.
    hashed_id = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed_id, HLL_LG_CONFIG_K)


def upsert_daily_sketches(warehouse: Warehouse, events: DataFrame) -> Table:
    """Upsert daily HLL sketches of users and repositories. ``events`` must cover complete days."""
    table = warehouse.table("daily_digests", SKETCHES_LAYOUT)
    table.upsert(
        events.filter(all_not_null("event_created_at"))
        .groupBy(event_day().alias("event_date"))
        .agg(
            F.count("*").alias("n_events"),
            _build_hll_sketch("user_id").alias("users"),
            _build_hll_sketch("repo_id").alias("repos"),
        )
    )
    return table


def estimate_active_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and repositories per day, week and month using only the sketches."""
    return (
        daily_sketches.select(
            explode_period_starts("event_date", ("day", "week", "month")), "*"
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("repos")).alias("approx_repos"),
        )
    )


def estimate_activity_quantiles(events: DataFrame) -> DataFrame:
    """Compute each day's approximate p50, p90 and p99 and exact maximum of events per user."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "n_events", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        user_days(events)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_users"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            F.max("n_events").alias("max_events"),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and repositories with at least ``min_share`` of events, ignoring null IDs.

    A frequent-items sketch yields at most ``2 / min_share`` candidate IDs per key type, with no
    false negatives. A second scan counts only those, so neither pass shuffles the long tail.
    """

    def find_candidates(column: str) -> list[str]:
        return (
            events.filter(all_not_null(column))
            .freqItems([column], min_share / 2)
            .first()[0]
        )

    columns = ID_COLUMNS.values()
    candidates = run_concurrently(
        events.sparkSession, *(partial(find_candidates, name) for name in columns)
    )
    key_structs = [
        F.struct(
            F.when(F.col(column).isNotNull(), key_type).alias("key_type"),
            F.when(F.col(column).isin(ids), F.col(column)).alias("key_id"),
        )
        for (key_type, column), ids in zip(ID_COLUMNS.items(), candidates, strict=True)
    ]
    return (
        events.select(F.inline(F.array(*key_structs)))
        .filter(all_not_null("key_type"))
        .groupBy("key_type", "key_id")
        .agg(F.count("*").alias("approx_events"))
        .withColumn(
            "n_total", F.expr("sum(approx_events) OVER (PARTITION BY key_type)")
        )
        .filter(
            all_not_null("key_id")
            & (F.col("approx_events") / F.col("n_total") >= min_share)
        )
    )
