"""Mitigate data skew caused by hot keys or large files.

Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle.
That is not the case when joining rows to their own per-key aggregate, so such joins are salted.

Hot keys are detected by hash-based sampling. The sample only affects partitioning, never results,
and is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmill.session import parallelism

ROWS_PER_SLICE_SETTING = "spark.hourmill.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000
# Only the most frequent keys are salted, which bounds the broadcast size. Any other key has at
# most about 1 / MAX_HOT_KEYS of the rows and is joined normally.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
SALT = "_salt"

_PROBES_PER_SLICE = 8


def rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate number of rows a key can have before it is split."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan to one partition per core if it has fewer partitions than cores."""
    n_cores = parallelism(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def reshuffle_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregate so that AQE can split a skewed join against it.

    Prefer this to ``salted_join`` when the other side is too expensive to sample.
    """
    return agg_df.hint("rebalance")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Find keys whose ``salt_by`` values fill multiple slices, with ``_n_salts`` for each."""
    sample_interval = max(rows_per_slice(df.sparkSession) // _PROBES_PER_SLICE, 1)
    n_salts = F.least(F.ceil(F.count("*") / _PROBES_PER_SLICE), F.lit(MAX_SALTS))
    return (
        df.filter(F.xxhash64(*keys, *salt_by) % sample_interval == 0)
        .groupBy(*keys)
        .agg(n_salts.cast("int").alias("_n_salts"))
        .filter("_n_salts > 1")
        .orderBy(F.desc("_n_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _with_salt_count(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    keys = [column for column in hot_keys.columns if column != "_n_salts"]
    return df.join(F.broadcast(hot_keys), keys, "left").fillna({"_n_salts": 1})


def add_salt(df: DataFrame, hot_keys: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Assign each row one of its key's salts by hashing the ``salt_by`` columns."""
    salt = F.pmod(F.hash(*salt_by), F.col("_n_salts"))
    return _with_salt_count(df, hot_keys).withColumn(SALT, salt).drop("_n_salts")


def replicate_per_salt(lookup_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each key's row once per salt value."""
    salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    return (
        _with_salt_count(lookup_df, hot_keys).withColumn(SALT, salts).drop("_n_salts")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df``, which has one row per key, salting the hot keys.

    The ``salt_by`` columns should vary within a key so that its rows are spread across salts.
    """
    hot_keys = find_hot_keys(df, keys, salt_by)
    return (
        add_salt(df, hot_keys, salt_by)
        .join(replicate_per_salt(lookup_df, hot_keys), [*keys, SALT])
        .drop(SALT)
    )


def with_group_size(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the row count per key as ``output_col`` without shuffling a hot key to a single task."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias(output_col))
    return salted_join(df, sizes, keys, salt_by)


def with_distinct_count(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the distinct count of ``value_col`` per key as ``output_col``, counting null as a value.

    The full input is shuffled once. Hot keys are salted by value and counted separately. The
    ``SALT`` column is kept, so a downstream aggregation by key and salt needs no extra shuffle.
    """
    hot_keys = find_hot_keys(df, [key], [value_col])
    hot_values = (
        df.join(F.broadcast(hot_keys), key, "left_semi")
        .select(key, value_col)
        .distinct()
    )
    hot_counts = hot_values.groupBy(key).agg(F.count("*").alias(output_col))
    rank_window = Window.partitionBy(key, SALT).orderBy(value_col)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        add_salt(df, hot_keys, [value_col])
        .withColumn("_rank", F.dense_rank().over(rank_window))
        .join(F.broadcast(hot_counts), key, "left")
        .withColumn(
            output_col, F.coalesce(output_col, F.max("_rank").over(full_window))
        )
        .drop("_rank")
    )
