"""Erase account data from every warehouse layer."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.json_fields import parse_json_fields
from hourmill.operators.hours import list_hours
from hourmill.schemas import USER_SUMMARY
from hourmill.session import run_concurrently
from hourmill.sources import archives
from hourmill.sources.scratch import materialize
from hourmill.sources.tables import Table
from hourmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _with_user_id(lines: DataFrame) -> DataFrame:
    record = parse_json_fields(F.col("line_text"), {"actor.id": "bigint"})
    return lines.withColumn("user_id", record["actor"]["id"])


def _is_erasure_target() -> Column:
    return F.col("user_id").cast("string") == F.col("listed_id")


def _union_layer_rows(warehouse: Warehouse, tables: Mapping[str, Table]) -> DataFrame:
    """Return the ``layer``, ``user_id`` and ``archive_hour`` of every row in every layer.

    Summary rows use their aggregation date as ``archive_hour``. Each row also includes its
    table's partition columns, with nulls for those of other tables.
    """
    raw = _with_user_id(archives.read_raw_lines(warehouse.spark, warehouse.raw_root))
    layers = {"raw": raw} | {
        name: table.read_settled() for name, table in tables.items()
    }

    def select_layer_columns(name: str, df: DataFrame) -> DataFrame:
        time_column = (
            "archive_hour" if "archive_hour" in df.columns else "aggregation_date"
        )
        return df.select(
            F.lit(name).alias("layer"),
            F.col("user_id").cast("string"),
            F.col(time_column).cast("timestamp").alias("archive_hour"),
            *(tables[name].layout.partition_by if name in tables else ()),
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, (select_layer_columns(*layer) for layer in layers.items())
    )


def _erase_raw(warehouse: Warehouse, listed: DataFrame, affected: DataFrame) -> None:
    if hours := list_hours(affected):
        lines = archives.read_numbered_lines(warehouse.spark, warehouse.raw_root, hours)
        retained_lines = _with_user_id(lines).join(
            listed, _is_erasure_target(), "left_anti"
        )
        archives.land_lines(
            retained_lines.withColumnRenamed("line_no", "line_id"),
            warehouse.raw_root,
            hours,
        )


def erase_accounts(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Delete the rows and raw event lines of every ``user_id`` in ``accounts``.

    Covers the raw and clean layers, the fact table, the user summary and quarantined events.
    Only affected files are rewritten, each atomically or through a journal, so an interrupted run
    is safe to retry. Mentions in payloads and lines that are not JSON objects are not removed.

    Returns ``n_removed`` and ``n_kept`` per ``layer`` and ``data_date``. ``n_kept`` is counted by
    rereading the layers after deletion.
    """
    target_ids = materialize(
        accounts.selectExpr("string(user_id) AS listed_id").distinct()
    )
    tables = {
        "clean": warehouse.clean,
        "fact": warehouse.fact,
        "user_summary": warehouse.summary(USER_SUMMARY),
        "refused_events": warehouse.refused_events,
        "null_key_events": warehouse.null_key_events,
    }
    joined = _union_layer_rows(warehouse, tables).join(
        target_ids, _is_erasure_target(), "left"
    )
    by_partition = joined.groupBy(joined.drop("user_id", "listed_id").columns)
    match_counts = materialize(by_partition.agg(F.count("listed_id").alias("n")))

    def get_affected_partitions(layer: str) -> DataFrame:
        return match_counts.filter((F.col("layer") == layer) & (F.col("n") > 0))

    run_concurrently(
        warehouse.spark,
        partial(_erase_raw, warehouse, target_ids, get_affected_partitions("raw")),
        *(
            partial(
                tables[name].remove_rows,
                "user_id",
                target_ids,
                get_affected_partitions(name),
            )
            for name in tables
        ),
    )
    for folder in (folder for table in tables.values() for folder in table.leftovers()):
        logger.warning(
            "%s is left from a stopped run and may hold erased rows: remove it", folder
        )

    group_keys = ["layer", F.to_date("archive_hour").alias("data_date")]
    removed_counts = match_counts.groupBy(group_keys).agg(F.sum("n").alias("n_removed"))
    retained_counts = (
        _union_layer_rows(warehouse, tables)
        .groupBy(group_keys)
        .agg(F.count("*").alias("n_kept"))
    )
    return materialize(
        removed_counts.join(retained_counts, ["layer", "data_date"], "left").fillna(
            {"n_kept": 0}
        )
    )
