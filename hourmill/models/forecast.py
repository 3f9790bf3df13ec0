"""Forecast hourly event volume from its daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.times import DayRange
from hourmill.operators.hours import events_within, hours_of_days


def hourly_volume(events: DataFrame, days: DayRange) -> DataFrame:
    """Count ``actual_events`` per ``event_hour`` in ``days``, filling empty hours with 0."""
    event_rows = events_within(events, days).select(
        F.date_trunc("hour", "event_created_at").alias("event_hour"),
        F.lit(1).alias("n"),
    )
    hour_spine = hours_of_days(events.sparkSession, days).withColumn("n", F.lit(0))
    return (
        event_rows.union(hour_spine)
        .groupBy("event_hour")
        .agg(F.sum("n").alias("actual_events"))
    )


def forecast_volume(
    events: DataFrame, history: DayRange, horizon: DayRange
) -> DataFrame:
    """Return forecast and actual counts for each hour of ``horizon``, fitting only on ``history``.

    The forecast is the baseline volume for the hour of day, times the weekday's ratio to that
    baseline. Both are medians, so they are robust to outages, duplicate loads and spikes in the
    history. The windows operate on just one row per hour.
    """
    history_count = F.when(history.holds_time("event_hour"), F.col("actual_events"))
    baseline = F.median(history_count).over(Window.partitionBy(F.hour("event_hour")))
    ratio = F.try_divide(history_count, F.col("usual"))
    weekday_factor = F.median(ratio).over(Window.partitionBy(F.weekday("event_hour")))
    return (
        hourly_volume(events, DayRange(history.start, horizon.end))
        .withColumn("usual", F.coalesce(baseline, F.lit(0.0)))
        .withColumn(
            "forecast_events", F.col("usual") * F.coalesce(weekday_factor, F.lit(1.0))
        )
        .filter(horizon.holds_time("event_hour"))
        .select("event_hour", "forecast_events", "actual_events")
    )
