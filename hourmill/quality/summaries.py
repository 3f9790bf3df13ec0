"""Consistency checks and drift repair for the stored summaries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import any_of
from hourmill.operators.summaries import count_keyed_events, stack_summaries
from hourmill.plans.refresh import DaysBySummary, recount
from hourmill.schemas import Summary
from hourmill.sources.warehouse import Warehouse


def _compute_drift(
    summary: Summary, stored_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    def pack_counts(counts_df: DataFrame, alias: str) -> DataFrame:
        return counts_df.select(*summary.key, F.struct(*summary.counts).alias(alias))

    stored = F.col("stored")
    recomputed = F.col("fresh")
    is_in_both = stored.isNotNull() & recomputed.isNotNull()
    counts_differ = any_of(~stored[c].eqNullSafe(recomputed[c]) for c in summary.counts)
    return (
        pack_counts(stored_df, "stored")
        .join(
            pack_counts(count_keyed_events(fact_df, summary), "fresh"),
            list(summary.key),
            "full",
        )
        .groupBy(F.lit(summary.name).alias("summary"), "aggregation_date")
        .agg(
            F.count_if(stored.isNull()).alias("n_missing"),
            F.count_if(recomputed.isNull()).alias("n_orphaned"),
            F.count_if(is_in_both & counts_differ).alias("n_stale"),
            F.count_if(is_in_both & ~counts_differ).alias("n_matching"),
            F.coalesce(F.sum(stored["total_events"]), F.lit(0)).alias("stored_total"),
            F.coalesce(F.sum(recomputed["total_events"]), F.lit(0)).alias(
                "fresh_total"
            ),
        )
    )


def summary_drift(
    stored_dfs: Mapping[Summary, DataFrame], fact_df: DataFrame
) -> DataFrame:
    """Compare the stored summaries with counts recomputed from the fact table.

    Returns the number of missing, orphaned, stale and matching keys per summary and day.
    """
    return reduce(
        DataFrame.union, (_compute_drift(*item, fact_df) for item in stored_dfs.items())
    )


def repair_drift(warehouse: Warehouse, fact_df: DataFrame) -> DaysBySummary:
    """Recompute the days with missing or stale keys and return those days for each summary."""
    tables = {summary: warehouse.summary(summary) for summary in warehouse.summaries}
    for table in tables.values():
        table.recover()
    drift_df = summary_drift(
        {summary: table.read() for summary, table in tables.items()}, fact_df
    )
    by_summary = drift_df.filter("n_missing + n_stale > 0").groupBy("summary")
    days = dict(
        by_summary.agg(
            F.collect_list(F.col("aggregation_date").cast("string"))
        ).collect()
    )
    repair_plan = {summary: sorted(days.get(summary.name, [])) for summary in tables}
    recount(warehouse, fact_df, repair_plan)
    return repair_plan


def compare_totals(stored_dfs: Mapping[Summary, DataFrame]) -> DataFrame:
    """Return each summary's daily total, and whether all totals are present and equal.

    All summaries count the same events, so this detects skipped runs and null keys without
    reading the fact table.
    """
    totals = [
        F.sum(F.when(F.col("summary") == s.name, F.col("total_events")))
        for s in stored_dfs
    ]
    has_mismatch = any_of(
        total.isNull() | ~total.eqNullSafe(totals[0]) for total in totals
    )
    aggs = (
        total.alias(f"{s.name}_total")
        for s, total in zip(stored_dfs, totals, strict=True)
    )
    by_day = stack_summaries(stored_dfs).groupBy("aggregation_date")
    return by_day.agg(*aggs, (~has_mismatch).alias("is_consistent"))
