"""Daily event counts by type, by repository and by user."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import (
    all_not_null,
    any_of,
    event_day,
    is_private,
    is_public,
)
from hourmill.schemas import EVENT_SUMMARY, Summary

STACKED_KEY = ("summary", "aggregation_date", "key_value", "key_name")


def _count_expressions(names: Iterable[str]) -> list[Column]:
    counts = {
        "total_events": F.count("*"),
        "total_public_events": F.count_if(is_public()),
        "total_private_events": F.count_if(is_private()),
    }
    return [counts[name].alias(name) for name in dict.fromkeys(names)]


def _with_aggregation_date(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("event_created_at")).withColumn(
        "aggregation_date", event_day()
    )


def count_events(events: DataFrame, summary: Summary) -> DataFrame:
    """Count events per UTC day and key as bigint, including duplicates and null keys.

    Partial aggregation limits skew: a high-volume account or repository shuffles only one row
    per task and day.
    """
    return (
        _with_aggregation_date(events)
        .groupBy(*summary.key)
        .agg(*_count_expressions(summary.counts))
    )


def count_events_for_summaries(
    events: DataFrame, summaries: Collection[Summary]
) -> DataFrame:
    """Compute ``count_events`` for several summaries in one scan, labeled by ``summary``."""
    key_columns = list(
        dict.fromkeys(column for summary in summaries for column in summary.key)
    )

    def label_grouping_set(summary: Summary) -> Column:
        grouping_bits = "".join(
            "0" if column in summary.key else "1" for column in key_columns
        )
        return F.when(F.grouping_id() == int(grouping_bits, 2), summary.name)

    grouped = _with_aggregation_date(events).groupingSets(
        [summary.key for summary in summaries], *key_columns
    )
    return grouped.agg(
        F.coalesce(*map(label_grouping_set, summaries)).alias("summary"),
        *_count_expressions(name for summary in summaries for name in summary.counts),
    )


def count_keyed_events(events: DataFrame, summary: Summary) -> DataFrame:
    """Count events whose key columns are all non-null, as stored summaries require."""
    return count_events(events.filter(all_not_null(*summary.group_by)), summary)


def summarize(events: DataFrame, summary: Summary) -> DataFrame:
    """Return ``count_events`` with the counts cast to int to match the stored table's schema."""
    int_counts = {name: F.col(name).cast("int") for name in summary.counts}
    return count_events(events, summary).withColumns(int_counts)


def merge_partial_counts(partial_counts: DataFrame, summary: Summary) -> DataFrame:
    """Sum partial counts computed over disjoint subsets of the events."""
    totals = (F.sum(name).alias(name) for name in summary.counts)
    return partial_counts.groupBy(*summary.key).agg(*totals)


def has_null_key(summary: Summary) -> Column:
    """Return a predicate matching events that have a timestamp but a null grouping column."""
    return all_not_null("event_created_at") & ~all_not_null(*summary.group_by)


def null_key_events(events: DataFrame, summaries: Iterable[Summary]) -> DataFrame:
    """Return one row per event and ``summary`` that excludes it because of a null key."""
    predicates = {summary.name: has_null_key(summary) for summary in summaries}
    summary_names = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    return events.filter(any_of(predicates.values())).withColumn(
        "summary", F.explode(summary_names)
    )


def stack_summaries(tables: Mapping[Summary, DataFrame]) -> DataFrame:
    """Union summaries under one schema: ``summary``, date, ``key_value``, ``key_name`` and counts.

    ``key_name`` is empty for a single-column key, and counts that a summary lacks are null.
    """

    def to_common_schema(summary: Summary, df: DataFrame) -> DataFrame:
        value_column, *name_columns = summary.group_by
        null_count = F.lit(None).cast("int")
        return df.select(
            F.lit(summary.name).alias("summary"),
            "aggregation_date",
            F.col(value_column).alias("key_value"),
            (F.col(name_columns[0]) if name_columns else F.lit("")).alias("key_name"),
            *(
                c if c in summary.counts else null_count.alias(c)
                for c in EVENT_SUMMARY.counts
            ),
        )

    return reduce(
        DataFrame.unionByName, (to_common_schema(*table) for table in tables.items())
    )


def unstack_summary(stacked: DataFrame, summary: Summary) -> DataFrame:
    """Extract one summary from the stacked rows and restore its original column names."""
    key_mapping = zip(("key_value", "key_name"), summary.group_by, strict=False)
    return stacked.filter(F.col("summary") == summary.name).select(
        "aggregation_date",
        *(F.col(source).alias(target) for source, target in key_mapping),
        *summary.counts,
    )
