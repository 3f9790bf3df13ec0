"""Partitioned Parquet tables in the Spark catalog, with writes that are safe to retry.

Spark overwrites a partition by deleting it and moving a new one in, so a crash between the two
loses it. That is harmless when the rows will be recomputed, but not when the partition held rows
that were only being carried over, or may be aggregated in the meantime. Such writes stage their
output in the table's journal first, and the next job recovers any interrupted write. Each table
supports one writer at a time.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.operators.constraints import constraint_violation, raise_for_violations
from hourmill.session import persisted, run_concurrently
from hourmill.sources import filesystem
from hourmill.sources.journal import JournalEntry, Journal

# Partition column values as strings, for all partition columns or a prefix of them.
Partition = tuple[str | None, ...]

TARGET_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class Layout:
    """Schema, partitioning and sort order of a table.

    ``derived`` maps generated columns to SQL expressions. In compacted rows, the ``merged``
    expressions override them, so several partitions can be combined into the same files.
    """

    columns: str
    partition_by: tuple[str, ...]
    derived: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    merged: Mapping[str, str] = field(default_factory=dict)


class CompactionStats(NamedTuple):
    """File and row counts before and after a compaction."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str | None) -> str:
    """Quote ``text`` as a Spark SQL literal."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


class Table:
    """A table named ``database.name`` and stored at ``path``."""

    def __init__(
        self, spark: SparkSession, database: str, name: str, path: str, layout: Layout
    ):
        self.spark = spark
        self.name = f"{quote_identifier(database)}.{quote_identifier(name)}"
        self.path = filesystem.qualify_path(spark, path)
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self._order = (*layout.partition_by, *layout.sort_by)
        self._journal = Journal(spark, f"{self.path}/_journal")

    def create_if_absent(self) -> "Table":
        """Register the table in the catalog, preserving any existing data at its path."""
        has_files = filesystem.exists(self.spark, self.path)
        for path in sorted(
            filesystem.file_sizes(self.spark, f"{self.path}/_columns/*.ddl")
        ):
            self.schema.add(
                StructType.fromDDL(filesystem.read_text(self.spark, path))[0]
            )
        if self.spark.catalog.tableExists(self.name):
            self._check_catalog_entry()
            self.spark.catalog.refreshTable(self.name)
            return self
        filesystem.make_folder(self.spark, self.path)
        options = {"partitionOverwriteMode": "dynamic", **self.layout.options}
        options_sql = ", ".join(
            f"{quote_literal(k)} {quote_literal(v)}" for k, v in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet"
            f" OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(self.layout.partition_by)})"
            f" LOCATION {quote_literal(self.path)}"
        )
        if has_files:
            self.spark.catalog.recoverPartitions(self.name)
        return self

    def add_column(self, name: str, sql_type: str) -> None:
        """Add a nullable column if missing. No files are rewritten; existing rows read it as null.

        The column's DDL is also saved with the data, for sessions that start with an empty catalog.
        """
        ddl = f"{quote_identifier(name)} {sql_type}"
        if name not in self.spark.table(self.name).columns:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({ddl})")
        if name not in self.schema.names:
            ddl_path = f"{self.path}/_columns/{len(self.schema):04d}.ddl"
            filesystem.create_text(self.spark, ddl_path, ddl)
            self.schema.add(StructType.fromDDL(ddl)[0])

    def read(self) -> DataFrame:
        """Return all rows, with columns in schema order."""
        return self.spark.table(self.name).selectExpr(
            *map(quote_identifier, self.schema.names)
        )

    def read_settled(self) -> DataFrame:
        """Recover any interrupted write, then read. Only the table's writer may call this."""
        self.recover()
        return self.read()

    def is_being_written(self) -> bool:
        """Return whether a write is running or was interrupted, so reads may see partial data."""
        return bool(self._journal.open_entries())

    def append(
        self, df: DataFrame, clustered: bool = False, merged: Column | None = None
    ) -> None:
        """Append ``df``, matching columns by name and filling missing columns with null.

        Every file is sorted. If ``clustered``, the files of a large partition also cover disjoint
        ranges, which enables data skipping; computing the ranges costs an extra pass over ``df``.
        Rows matching ``merged`` are written directly to their post-compaction partition.
        """
        self.recover()
        df = self._conform(df)
        entry = self._journal.announce({})
        self._insert(
            self._spread(df if merged is None else self._merge(df, merged), clustered)
        )
        entry.close()

    def replace_partitions(
        self, predicate: Column, df: DataFrame, prepartitioned: bool = False
    ) -> None:
        """Overwrite the partitions matching ``predicate`` with ``df``.

        Set ``prepartitioned`` to skip the shuffle when ``df`` is already grouped by partition.
        """
        self.recover()
        df = self._conform(df)
        entry = self._journal.announce({})
        written = self._insert(
            df if prepartitioned else self._spread(df), overwrite=True
        )
        to_drop = self._partitions_of(
            self.read().filter(predicate & ~self._is_in(written))
        )
        self._clear(to_drop, expendable=to_drop)
        entry.close()

    def replace_rows(
        self,
        predicate: Column,
        df: DataFrame,
        before_write: Callable[[set[Partition]], None] | None = None,
    ) -> None:
        """Delete the existing rows matching ``predicate`` and insert ``df``.

        Only affected partitions are rewritten, and none if no existing row matches. After a crash,
        recovery completes a rewrite or rolls back new partitions, so neither is left partial.
        ``before_write`` is called with the partitions that are about to change.
        """
        self.recover()
        df = self._conform(df)
        matched, incoming = run_concurrently(
            self.spark,
            partial(self._partitions_of, self.read().filter(predicate)),
            partial(self._partitions_of, df),
        )
        affected = matched | incoming
        if before_write:
            before_write(affected)
        existing_df = self.read().filter(self._is_in(affected))
        if matched:
            self._rewrite(
                affected, existing_df.filter(~predicate.eqNullSafe(True)).union(df)
            )
        elif incoming:
            entry = self._journal.announce(
                {"new": list(incoming - self._partitions_of(existing_df))}
            )
            self._insert(self._spread(df))
            entry.close()

    def remove_rows(
        self, column: str, values_df: DataFrame, matched_df: DataFrame | None = None
    ) -> None:
        """Delete rows whose ``column``, cast to string, appears in the single-column ``values_df``.

        Only partitions containing matches are rewritten. To skip the scan that finds them, pass
        the matches as ``matched_df``, which must include the partition columns.
        """
        existing_df = self.read_settled()
        keys_df = values_df.toDF("_unwanted")
        join_condition = F.col(column).cast("string") == F.col("_unwanted")
        matched_df = (
            existing_df.join(keys_df, join_condition, "left_semi")
            if matched_df is None
            else matched_df
        )
        if affected := self._partitions_of(matched_df):
            remaining_df = existing_df.filter(self._is_in(affected)).join(
                keys_df, join_condition, "left_anti"
            )
            self._rewrite(affected, remaining_df)

    def upsert(self, df: DataFrame, within: Column | None = None) -> None:
        """Insert new keys and update matching ones, leaving all other rows unchanged.

        ``within`` is a partition filter that every input row must satisfy. Only the partitions it
        selects are read.

        Raises ``ConstraintError``, with the table unchanged, if a key is null or duplicated or a
        number overflows its column type.
        """
        self.recover()
        within = F.lit(True) if within is None else within
        key_cols = list(dict.fromkeys([*self.layout.key, *self.layout.partition_by]))
        value_cols = [name for name in self.schema.names if name not in key_cols]
        derived = {name: F.expr(sql) for name, sql in self.layout.derived.items()}
        violation = F.coalesce(
            constraint_violation(key_cols, self.schema),
            F.when(~within, "an unexpected partition"),
        )
        source_df = df.withColumns(derived).select(
            *key_cols, F.struct(*value_cols, violation.alias("_fault"))
        )
        target_df = self.read().filter(within).select(*key_cols, F.struct(*value_cols))

        def merge_column(name: str) -> Column:
            old = F.col("_old")[name]
            new = F.col("_new")[name].try_cast(self.schema[name].dataType)
            return F.when(F.col("_new").isNull(), old).otherwise(new).alias(name)

        observation = Observation()
        joined_df = target_df.toDF(*key_cols, "_old").join(
            source_df.toDF(*key_cols, "_new"), key_cols, "full"
        )
        joined_df = joined_df.observe(
            observation,
            F.collect_set("_new._fault").alias("faults"),
            F.collect_set(F.when(F.col("_new").isNotNull(), self._partition())).alias(
                "partitions"
            ),
        )

        def validate_and_build_note() -> dict:
            raise_for_violations(observation.get["faults"], self.name)
            return {"partitions": observation.get["partitions"], "emptied": []}

        merged_df = self._conform(
            joined_df.select(*key_cols, *map(merge_column, value_cols))
        )
        self._publish(self._journal.save(merged_df, validate_and_build_note))

    def compact(
        self, predicate: Column, target_bytes: int = TARGET_FILE_BYTES
    ) -> CompactionStats:
        """Compact small files into clustered files of about ``target_bytes``, preserving the data.

        ``predicate`` selects partitions. Files under a quarter of the target count as small.
        Compaction may leave one at each end of a partition; those alone do not trigger it again.
        """
        self.recover()
        with persisted(self._file_census(predicate, target_bytes // 4)) as stats_df:
            before = self._totals(stats_df)
            candidates_df = stats_df.filter(
                "n_small > 2 OR (n_small = 2 AND n_small_unmerged > 0)"
            )
            n_bytes = candidates_df.agg(F.sum("n_bytes")).first()[0]
            partition_rows = candidates_df.select(F.explode("sources")).collect()
        if not partition_rows:
            return CompactionStats(*before, *before)
        source_partitions = {tuple(partition) for (partition,) in partition_rows}
        df = self._merge(
            self.read().filter(self._is_in(source_partitions)), F.lit(True)
        )
        self._rewrite(source_partitions, df, n_ranges=math.ceil(n_bytes / target_bytes))
        return CompactionStats(*before, *self._totals(self._file_census(predicate, 0)))

    def recover(self) -> None:
        """Complete or roll back any interrupted write."""
        for entry in self._journal.open_entries():
            # The run may have crashed after moving the files but before updating the catalog.
            self.spark.catalog.recoverPartitions(self.name)
            incomplete_partitions = set(map(tuple, entry.note.get("new", ())))
            self._clear(incomplete_partitions, expendable=incomplete_partitions)
            self._publish(entry)

    def leftovers(self) -> list[str]:
        """List the staging folders that may contain orphaned data from interrupted runs."""
        pattern = f"{self.path}/{{_journal/entry_*/rows,_temporary,.spark-staging-*}}"
        return sorted(filesystem.file_sizes(self.spark, pattern))

    def _check_catalog_entry(self) -> None:
        """Require the expected location and dynamic overwrite, as static mode wipes the table."""
        description_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON")
        entry = json.loads(description_df.first()[0])
        options = {
            k.lower(): v.lower() for k, v in entry.get("storage_properties", {}).items()
        }
        location_matches = (
            filesystem.qualify_path(self.spark, entry["location"]) == self.path
        )
        if not location_matches or options.get("partitionoverwritemode") != "dynamic":
            raise ValueError(
                f"{self.name} already names another table, at {entry['location']}"
            )

    def _file_census(self, predicate: Column, small_file_bytes: int) -> DataFrame:
        """Return file, row and byte counts and source partitions per post-compaction partition."""
        partition_cols = self.layout.partition_by
        files_df = (
            self.spark.table(self.name)
            .filter(predicate)
            .select(*partition_cols, "_metadata.file_path", "_metadata.file_size")
            .groupBy(*partition_cols, "file_path", "file_size")
            .count()
            .withColumn("source", self._partition())
        )
        is_small = F.col("file_size") < small_file_bytes
        changes_partition = F.col("source") != self._partition()
        return (
            self._merge(files_df, F.lit(True))
            .groupBy(*partition_cols)
            .agg(
                F.count("*").alias("n_files"),
                F.sum("count").alias("n_rows"),
                F.sum("file_size").alias("n_bytes"),
                F.count_if(is_small).alias("n_small"),
                F.count_if(is_small & changes_partition).alias("n_small_unmerged"),
                F.collect_set("source").alias("sources"),
            )
        )

    @staticmethod
    def _totals(stats_df: DataFrame) -> tuple[int, int]:
        return stats_df.agg(
            F.zeroifnull(F.sum("n_files")), F.zeroifnull(F.sum("n_rows"))
        ).first()

    def _rewrite(
        self, partitions: set[Partition], df: DataFrame, n_ranges: int = 0
    ) -> None:
        """Replace ``partitions`` with ``df``, staging the data in the journal first."""
        df, get_written = self._watch_partitions(df)

        def build_note() -> dict:
            to_drop = partitions - get_written()
            return {
                "partitions": list(get_written()),
                "emptied": list(to_drop),
                "n_ranges": n_ranges,
            }

        self._publish(self._journal.save(df, build_note))

    def _publish(self, entry: JournalEntry) -> None:
        if "partitions" in entry.note:
            staged_df = self.spark.read.schema(self.schema).parquet(entry.rows_path)
            self._overwrite(staged_df, entry.note)
        entry.close()

    def _overwrite(self, staged_df: DataFrame, note: dict) -> None:
        to_write, to_drop = (
            set(map(tuple, note[name])) for name in ("partitions", "emptied")
        )
        self._clear(to_drop, expendable=to_write | to_drop)
        staged_df = staged_df.filter(self._is_in(to_write))
        if n_ranges := note.get("n_ranges"):
            self._insert(
                staged_df.repartitionByRange(n_ranges, *self._order), overwrite=True
            )
        elif to_write:
            self._insert(self._spread(staged_df), overwrite=True)

    def _clear(self, to_drop: set[Partition], expendable: set[Partition]) -> None:
        """Truncate and drop partitions, since dynamic overwrite skips those that receive no rows.

        A parent folder containing only ``expendable`` partitions is overwritten as a whole, so
        clearing an archive hour takes one write regardless of how many event dates it spans.
        """
        if not to_drop:
            return
        parents = {partition[:-1] for partition in to_drop} - {()}
        siblings = self._partitions_of(self.read().filter(self._is_in(parents)))
        parents -= {partition[:-1] for partition in siblings - expendable}
        folders = parents | {
            partition for partition in to_drop if partition[:-1] not in parents
        }
        run_concurrently(
            self.spark, *(partial(self._write_nothing, folder) for folder in folders)
        )

        def format_spec(partition: Partition) -> str:
            values = zip(self.layout.partition_by, partition, strict=True)
            return f"PARTITION ({', '.join(f'{c} = {quote_literal(value)}' for c, value in values)})"

        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(format_spec, to_drop))}"
        )

    def _write_nothing(self, folder: Partition) -> None:
        levels = zip(self.layout.partition_by, folder, strict=False)
        path_segments = (
            filesystem.partition_folder(self.spark, *level) for level in levels
        )
        # Writing an empty DataFrame with a partition column produces no data files.
        writer = (
            self.spark.range(0).withColumn("part", F.lit(0)).write.partitionBy("part")
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet("/".join([self.path, *path_segments]), mode="overwrite")

    def _spread(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Repartition so each small partition becomes one file and large ones span several tasks."""
        if clustered:
            return df.repartitionByRange(*self._order)
        return df.hint("rebalance", *self.layout.partition_by)

    def _insert(self, df: DataFrame, overwrite: bool = False) -> set[Partition]:
        df, get_written = self._watch_partitions(df)
        columns = map(quote_identifier, self.spark.table(self.name).columns)
        sorted_df = df.sortWithinPartitions(*self._order).selectExpr(*columns)
        sorted_df.write.insertInto(self.name, overwrite)
        return get_written()

    def _watch_partitions(
        self, df: DataFrame
    ) -> tuple[DataFrame, Callable[[], set[Partition]]]:
        """Return an observed ``df`` and a function that returns its partitions after the write."""
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(self._partition()).alias("partitions")
        )
        return observed_df, lambda: set(map(tuple, observation.get["partitions"]))

    def _merge(self, df: DataFrame, predicate: Column) -> DataFrame:
        overrides = self.layout.merged.items()
        columns = {
            name: F.when(predicate, F.expr(sql)).otherwise(F.col(name))
            for name, sql in overrides
        }
        return df.withColumns(columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        exprs = {name: quote_identifier(name) for name in df.columns} | dict(
            self.layout.derived
        )
        return df.selectExpr(
            *(
                f"CAST({exprs.get(column.name, 'NULL')} AS {column.dataType.simpleString()})"
                f" AS {quote_identifier(column.name)}"
                for column in self.schema
            )
        )

    def _partition(self) -> Column:
        return F.expr(
            f"array({', '.join(f'string({c})' for c in self.layout.partition_by)})"
        )

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        partitions_df = df.select(*self.layout.partition_by).distinct()
        return {
            tuple(values)
            for (values,) in partitions_df.select(self._partition()).collect()
        }

    def _is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching ``partitions``.

        Per-column filters allow metastore partition pruning; composite keys make the match exact.
        """
        if not partitions:
            return F.lit(False)
        values_by_level = map(set, zip(*partitions, strict=True))
        values_by_column = dict(
            zip(self.layout.partition_by, values_by_level, strict=False)
        )
        filters = [
            self._is_among(column, values)
            for column, values in values_by_column.items()
        ]
        if math.prod(map(len, values_by_column.values())) > len(partitions):
            keys = sorted(
                "/".join(value or "" for value in partition) for partition in partitions
            )
            parts = ", ".join(
                f"coalesce(string({column}), '')" for column in values_by_column
            )
            filters.append(
                f"concat_ws('/', {parts}) IN ({', '.join(map(quote_literal, keys))})"
            )
        return F.expr(" AND ".join(filters))

    def _is_among(self, column: str, values: set[str | None]) -> str:
        sql_type = self.schema[column].dataType.simpleString()
        literals = ", ".join(
            f"CAST({quote_literal(v)} AS {sql_type})" for v in sorted(values - {None})
        )
        in_clause = f"{column} IN ({literals})" if literals else "false"
        return f"({in_clause} OR {column} IS NULL)" if None in values else in_clause
