"""Run streaming queries that write to warehouse tables.

After a restart, Spark replays the uncommitted micro-batch with the same id and rows. Every batch
handler in this package is idempotent, which gives the stream end-to-end exactly-once semantics.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.operators.hours import list_hours
from hourmill.session import persisted
from hourmill.sources.scratch import scratch_folder
from hourmill.sources.tables import Table
from hourmill.sources.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def run_batches(
    stream: DataFrame,
    checkpoint_path: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: timedelta | None = None,
) -> None:
    """Call ``on_batch`` with each micro-batch and its id, resuming from ``checkpoint_path``.

    If ``every`` is set, run indefinitely with that trigger interval. Otherwise, process the
    available input and return.
    """
    trigger = {"processingTime": f"{every.total_seconds()} seconds"} if every else None
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(on_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream: DataFrame,
    handler: BatchHandler,
    output_mode: str = "append",
    every: timedelta | None = None,
) -> None:
    """Write a stream to a warehouse with ``run_batches``, resuming from the named checkpoint."""
    spark = warehouse.spark

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The streaming session may have AQE disabled. Use a global temp view to pass the batch to
        # the warehouse's session, where AQE splits skewed joins and writes.
        view_name = f"batch_{uuid.uuid4().hex}"
        with persisted(batch):
            batch.createGlobalTempView(view_name)
            try:
                handler(warehouse, spark.table(f"global_temp.{view_name}"), batch_id)
            finally:
                spark.catalog.dropGlobalTempView(view_name)

    run_batches(
        stream, warehouse.checkpoint_path(checkpoint_name), on_batch, output_mode, every
    )


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently by overwriting its ``batch_id`` partition."""
    batch_rows = rows.withColumn("batch_id", F.lit(batch_id))
    table.replace_partitions(F.col("batch_id") == batch_id, batch_rows)


def add_to_totals(
    totals: Table,
    counts: DataFrame,
    key: Sequence[str],
    is_touched: Column,
    batch_id: int,
) -> None:
    """Merge a micro-batch's ``counts`` by ``key`` into the partitions matching ``is_touched``.

    The totals record ``last_batch_id`` so that a replayed batch is not counted twice.
    """
    existing = totals.read_settled().filter(is_touched)
    if existing.filter(F.col("last_batch_id") == batch_id).isEmpty():
        sum_exprs = (
            F.sum(name).alias(name) for name in counts.columns if name not in key
        )
        merged = (
            existing.select(counts.columns).union(counts).groupBy(*key).agg(*sum_exprs)
        )
        with persisted(
            merged.withColumn("last_batch_id", F.lit(batch_id))
        ) as updated_totals:
            totals.replace_rows(is_touched, updated_totals)


def replay_in_order(
    history: DataFrame,
    consumer: Callable[[DataFrame], None],
    hours_per_batch: int = 336,
) -> None:
    """Replay stored rows unchanged, in ``archive_hour`` order, for an order-dependent job.

    ``consumer`` is called with the same stream after each batch is written, and must resume where
    it left off.
    """
    spark = history.sparkSession
    with scratch_folder(spark, "inbox") as staging_dir:
        stream = spark.readStream.schema(history.schema).parquet(staging_dir.path)
        for hours in batched(list_hours(history), hours_per_batch):
            batch = history.filter(F.col("archive_hour").between(hours[0], hours[-1]))
            batch.write.mode("append").parquet(staging_dir.path)
            consumer(stream)
