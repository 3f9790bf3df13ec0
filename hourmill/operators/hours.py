"""Helpers for listing archive hours and event dates and filtering events by them.

Hours and dates have low cardinality regardless of event volume (under 9,000 hours a year), so jobs
collect them into lists and build literal filters that enable partition pruning.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions import paths
from hourmill.functions.events import event_day
from hourmill.functions.times import HOUR, DayRange, is_in_days, utc_hour


def hours_between(spark: SparkSession, first: datetime, last: datetime) -> DataFrame:
    """Return one ``archive_hour`` row per hour from ``first`` to ``last``, inclusive."""
    start, end = (int(utc_hour(hour).timestamp()) for hour in (first, last))
    epoch_seconds = spark.range(start, end + 1, HOUR.seconds, numPartitions=1)
    return epoch_seconds.select(F.timestamp_seconds("id").alias("archive_hour"))


def hours_of_days(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one ``archive_hour`` row per hour in ``days``."""
    return hours_between(spark, days.start_time, days.end_time - HOUR)


def hours_spanned(df: DataFrame) -> DataFrame:
    """Return every hour from the earliest to the latest ``archive_hour``, including gaps."""
    hour_range = F.sequence(F.min("archive_hour"), F.max("archive_hour"), F.lit(HOUR))
    return df.agg(hour_range.alias("span")).select(
        F.explode("span").alias("archive_hour")
    )


def list_hours(df: DataFrame) -> list[datetime]:
    """Collect the distinct archive hours in ``df`` into a sorted list."""
    epoch_seconds = (
        df.select("archive_hour").distinct().select(F.unix_seconds("archive_hour"))
    )
    return sorted(
        datetime.fromtimestamp(row[0], UTC) for row in epoch_seconds.collect()
    )


def hours_to_df(spark: SparkSession, hours: Iterable[datetime]) -> DataFrame:
    """Create a DataFrame with one ``archive_hour`` row per hour; the inverse of ``list_hours``."""
    timestamps = pa.array(map(utc_hour, hours), pa.timestamp("us", "UTC"))
    return spark.createDataFrame(pa.table({"archive_hour": timestamps}))


def list_days(df: DataFrame, date_col: Column) -> list[str]:
    """Collect the distinct non-null dates as ISO strings, which cover Spark's full year range."""
    days = df.select(date_col.alias("day")).filter("day IS NOT NULL").distinct()
    return sorted(row[0] for row in days.select(F.col("day").cast("string")).collect())


def events_within(events: DataFrame, days: DayRange) -> DataFrame:
    """Filter events to the range ``days``, dropping those with a null timestamp.

    Spark does not derive a partition filter from the timestamp, so an ``event_date`` filter is
    added for partition pruning when that column exists.
    """
    events = events.filter(days.holds_time("event_created_at"))
    return (
        events.filter(days.holds_day("event_date"))
        if "event_date" in events.columns
        else events
    )


def events_on(events: DataFrame, days: Iterable[date | str]) -> DataFrame:
    """Filter events to the given ``days``, adding ``event_date`` if it is missing."""
    if "event_date" not in events.columns:
        events = events.withColumn("event_date", event_day())
    return events.filter(is_in_days("event_date", days))


def filter_latest_revisions(
    lines: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Keep the rows of each hour's latest ``revision``, unless ``known`` has a newer one.

    The broadcast side has only one row per hour.
    """
    join_keys = ["archive_hour", "revision"]
    revisions = lines.select(join_keys)
    if known is not None:
        revisions = revisions.union(known.select(join_keys))
    latest_revisions = revisions.groupBy("archive_hour").agg(
        F.max("revision").alias("revision")
    )
    return lines.join(F.broadcast(latest_revisions), join_keys, "left_semi")


def build_manifest(
    hours: DataFrame,
    source: str,
    bucket: str,
    raw_root: str,
    clean_root: str,
    file_name: str = paths.RAW_FILE_NAME,
    scheme: str = "s3",
) -> DataFrame:
    """Build a manifest of each hour's source URL and its raw and clean object keys and URIs.

    The manifest is intended for tools that expect one object per hour and layer.
    Clean paths are built from their own root, so a bucket name containing "raw" is safe.
    """
    bucket_uri = F.lit(f"{scheme}://{bucket}")
    raw_key = paths.raw_path("archive_hour", raw_root.strip("/"), file_name)
    clean_name = file_name.removesuffix(paths.ARCHIVE_SUFFIX) + ".parquet"
    clean_key = paths.hour_path("archive_hour", "/" + clean_root.strip("/"), clean_name)
    return hours.select(
        "archive_hour",
        paths.source_url("archive_hour", source).alias("source_url"),
        raw_key.alias("raw_key"),
        F.concat_ws("/", bucket_uri, raw_key).alias("raw_uri"),
        F.concat(bucket_uri, clean_key).alias("clean_uri"),
        clean_key.alias("clean_key"),
    )
