"""Ranking and ordering within groups that may be too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.operators.skew import rows_per_slice

# Caps the number of slice boundaries, bounding both broadcasts below. Beyond it, slices get larger.
MAX_CUTS = 2**14 - 1


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Spark applies the window group limit in each task before the shuffle, so a large group is never
    sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _with_slice_index(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``_slice``, the number of boundaries in the sorted ``_cuts`` at or below ``sort_key``.

    The binary search is unrolled into plain projections, which compile into the same codegen stage
    as the join that supplies the boundaries. A higher-order function would copy the array per row.
    """
    rows = rows.withColumns({"_rank": sort_key, "_slice": F.lit(0)})
    for bit in reversed(range(MAX_CUTS.bit_length())):
        reaches_boundary = f"try_element_at(_cuts, _slice + {2**bit}) <= _rank"
        rows = rows.withColumn(
            "_slice", F.expr(f"_slice + if({reaches_boundary}, {2**bit}, 0)")
        )
    return rows


def with_position_and_neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and its ``previous`` and ``next`` rows.

    The neighbours are structs of the non-key columns, null at either end of a group. Keys must be
    non-null, and ``order`` (ascending, nulls first) must be unique within each group.

    Each group is range-partitioned at hash-sampled boundaries, so its number of slices is
    proportional to its size regardless of value distribution. Window functions run per slice, and
    the results are combined using a small table of each slice's size and first and last rows.
    """
    keys = list(keys)
    sort_key = F.struct(*order)
    payload = F.struct(*order, *(c for c in rows.columns if c not in (*keys, *order)))

    row_hash = F.xxhash64(*keys, *order)
    boundaries = (
        rows.filter(row_hash % rows_per_slice(rows.sparkSession) == 0)
        .orderBy(row_hash, *keys, *order)
        .limit(MAX_CUTS)
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    sliced = _with_slice_index(
        rows.join(F.broadcast(boundaries), keys, "left"), sort_key
    )

    group_window = Window.partitionBy(keys).orderBy("_slice")
    slice_summary = (
        sliced.filter("_cuts IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("n"),
            F.min(payload).alias("head"),
            F.max(payload).alias("tail"),
        )
        .select(
            *keys,
            "_slice",
            (F.sum("n").over(group_window) - F.col("n")).alias("_offset"),
            F.lag("tail").over(group_window).alias("_before"),
            F.lead("head").over(group_window).alias("_after"),
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    ranked_in_slice = sliced.select(
        *rows.columns,
        "_slice",
        F.row_number().over(slice_window).alias("position"),
        F.lag(payload).over(slice_window).alias("previous"),
        F.lead(payload).over(slice_window).alias("next"),
    )
    return ranked_in_slice.join(
        F.broadcast(slice_summary), [*keys, "_slice"], "left"
    ).select(
        *rows.columns,
        (F.col("position") + F.coalesce("_offset", F.lit(0))).alias("position"),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("next", "_after").alias("next"),
    )
