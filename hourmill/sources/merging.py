"""Merge-on-read tables: batches are appended on write and merged by key on read.

Write cost depends on batch size rather than table size. The aggregates must be order-independent
and idempotent, like min and max, so that a batch can safely be appended twice.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.sources import filesystem
from hourmill.sources.tables import Layout, Table

FOLDED, RECENT = "folded", "recent"
MAX_RECENT_FILES = 200


def merge_on_read_layout(columns: str, key: tuple[str, ...]) -> Layout:
    """Return a layout that stores recent batches and compacted rows in separate partitions."""
    return Layout(f"{columns}, tier string", ("tier",), key=key, sort_by=key)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``table`` using ``merge_on_read_layout``, with a merge aggregate for each value column."""

    table: Table
    aggregates: Mapping[str, Callable[[str], Column]]

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        agg_exprs = (
            agg_fn(name).alias(name) for name, agg_fn in self.aggregates.items()
        )
        return self.table.read().groupBy(*self.table.layout.key).agg(*agg_exprs)

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing ones.

        The table is rewritten only when recent batches exceed half the compacted size, which limits
        write amplification to three rewritten bytes per byte appended.
        """
        _, compacted_bytes = self._usage(FOLDED)
        self.table.append(
            rows.withColumn("tier", F.lit(RECENT if compacted_bytes else FOLDED))
        )
        n_files, recent_bytes = self._usage(RECENT)
        if 2 * recent_bytes > compacted_bytes:
            self.fold()
        elif n_files > MAX_RECENT_FILES:
            self.table.compact(F.col("tier") == RECENT)

    def fold(self) -> None:
        """Compact the table by rewriting it with one row per key."""
        self.table.recover()
        self.table.replace_rows(
            F.lit(True), self.read().withColumn("tier", F.lit(FOLDED))
        )

    def _usage(self, tier: str) -> tuple[int, int]:
        return filesystem.folder_usage(
            self.table.spark, f"{self.table.path}/tier={tier}"
        )
