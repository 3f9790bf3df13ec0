"""Pre-load and post-load quality checks for the fact table, and event deduplication."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.events import all_not_null, any_of, event_day
from hourmill.functions.times import DAY, HOUR, DayRange, time_slot
from hourmill.operators.constraints import is_too_long
from hourmill.operators.hours import hours_of_days
from hourmill.schemas import EVENT_COLUMNS, EVENT_FIELDS, FACT_COLUMNS, SUMMARIES


def constraint_violations(clean_df: DataFrame) -> DataFrame:
    """Count constraint violations per hour, ``rule`` and column.

    Violating rows would be rejected by a load or excluded from a summary.
    """
    has_timestamp = all_not_null("event_created_at")
    string_columns = [
        field.column for field in EVENT_FIELDS if field.clean_type == "string"
    ]
    key_columns = [column for summary in SUMMARIES for column in summary.group_by]
    checks = [
        *(("too_long", column, is_too_long(column)) for column in string_columns),
        *(
            ("null_key", column, has_timestamp & F.col(column).isNull())
            for column in key_columns
        ),
        ("null_time", "event_created_at", ~has_timestamp),
    ]
    violation_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.count_if(is_violated).alias("n_rows"),
        )
        for rule, column, is_violated in checks
    ]
    return (
        clean_df.filter(any_of(is_violated for _, _, is_violated in checks))
        .groupBy("archive_hour")
        .agg(F.array(*violation_counts).alias("tallies"))
        .select("archive_hour", F.inline("tallies"))
        .filter("n_rows > 0")
    )


def rows_per_hour(fact_df: DataFrame, days: DayRange) -> DataFrame:
    """Count loaded rows as ``n_events`` for each archive hour in ``days``, filling gaps with 0."""
    filtered_df = fact_df.filter(days.holds_time("archive_hour"))
    if "archive_date" in fact_df.columns:
        filtered_df = filtered_df.filter(days.holds_day("archive_date"))
    spine_df = hours_of_days(fact_df.sparkSession, days).withColumn("n", F.lit(0))
    events_df = filtered_df.select("archive_hour", F.lit(1).alias("n"))
    return (
        events_df.union(spine_df)
        .groupBy("archive_hour")
        .agg(F.sum("n").alias("n_events"))
    )


def missing_hours(fact_df: DataFrame, runs_df: DataFrame, days: DayRange) -> DataFrame:
    """Return the hours in ``days`` with no loaded rows, with a ``reason`` from the run log."""
    is_http_ok = F.col("http_status") == 200
    reason = (
        F.when(F.bool_or(is_http_ok & (F.col("n_bytes") > 0)), "not_loaded")
        .when(F.bool_or(is_http_ok & (F.col("n_bytes") == 0)), "empty")
        .otherwise("fetch_failed")
    )
    attempts_df = runs_df.groupBy("archive_hour").agg(
        reason.alias("reason"), F.count("*").alias("n_runs")
    )
    missing_df = (
        rows_per_hour(fact_df, days).filter("n_events = 0").select("archive_hour")
    )
    joined_df = missing_df.join(attempts_df, "archive_hour", "left")
    return joined_df.fillna({"reason": "never_run", "n_runs": 0})


def volume_outliers(
    fact_df: DataFrame, days: DayRange, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Compare each hour's row count with the median for that hour of day.

    Outliers can indicate partial or duplicate loads.
    """
    n_events = F.col("n_events")
    median = F.col("usual_events")
    label = F.when(n_events < min_ratio * median, "low").when(
        n_events > max_ratio * median, "high"
    )
    hour_of_day_window = Window.partitionBy(F.hour("archive_hour"))
    return (
        rows_per_hour(fact_df, days)
        .withColumn("usual_events", F.median("n_events").over(hour_of_day_window))
        .withColumn("verdict", label.otherwise("normal"))
    )


def arrival_lateness(
    fact_df: DataFrame, grace: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarize the delay between event hour and archive hour for each event date.

    ``n_missed`` counts events that arrived too late for a daily run ``grace`` after the day ends.
    """
    delay_hours = time_slot("archive_hour", HOUR) - time_slot("event_created_at", HOUR)
    deadline = event_day().cast("timestamp") + F.lit(DAY + grace)
    return (
        fact_df.filter(all_not_null("event_created_at"))
        .groupBy(event_day().alias("event_date"))
        .agg(
            F.count_if(delay_hours < 0).alias("n_early"),
            F.count_if(delay_hours == 0).alias("n_on_time"),
            F.count_if(delay_hours > 0).alias("n_late"),
            F.count_if(F.col("archive_hour") >= deadline).alias("n_missed"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def deduplicate_events(
    events_df: DataFrame, is_copy: Column | None = None, **extra_aggs: Column
) -> DataFrame:
    """Return one full row per non-null ``event_id``, with its occurrence count in ``n_copies``.

    Keeps the row with the earliest archive hour, breaking ties by the remaining columns, ascending
    in table order. Map-side partial aggregation keeps heavily duplicated ids cheap.

    Only rows matching ``is_copy`` (all by default) are counted or eligible to be kept.
    ``extra_aggs`` adds named aggregates over all rows of an id, avoiding a separate join.
    """
    is_copy = F.lit(True) if is_copy is None else is_copy
    value_columns = [column for column in EVENT_COLUMNS if column != "event_id"]
    return (
        events_df.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(
            F.min(F.when(is_copy, F.struct("archive_hour", *value_columns))).alias(
                "copy"
            ),
            F.count(F.when(is_copy, 1)).alias("n_copies"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select("event_id", "copy.*", "n_copies", *extra_aggs)
        .select(*FACT_COLUMNS, "n_copies", *extra_aggs)
    )


def deduplicate(fact_df: DataFrame) -> DataFrame:
    """Keep the earliest row per ``event_id``. Null ids cannot be matched, so all are kept."""
    null_id_df = fact_df.filter(F.col("event_id").isNull()).select(
        *FACT_COLUMNS, F.lit(1)
    )
    return deduplicate_events(fact_df).union(null_id_df)


def find_conflicting_duplicates(fact_df: DataFrame) -> DataFrame:
    """Return event ids with conflicting duplicates, and the columns that differ.

    Null is treated as different from any non-null value.
    """

    def name_if_conflicting(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(column) != F.max(column)), column)

    value_columns = [column for column in EVENT_COLUMNS if column != "event_id"]
    return (
        fact_df.filter(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("n_copies"),
            F.min("archive_hour").alias("first_hour"),
            F.max("archive_hour").alias("last_hour"),
            F.concat_ws(",", *map(name_if_conflicting, value_columns)).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("differing_columns") != "")
    )
