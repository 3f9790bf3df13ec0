"""Write-ahead journal that lets a later run recover an operation that was interrupted."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourmill.sources import filesystem
from hourmill.sources.filesystem import WorkFolder


@dataclass(frozen=True)
class JournalEntry:
    """A pending operation: its metadata (``note``), staged data path and close callback."""

    note: dict
    rows_path: str
    close: Callable[[], None]


@dataclass(frozen=True)
class Journal:
    """A folder of entries. A run deletes its own entries but only marks other runs' as closed."""

    spark: SparkSession
    path: str

    def announce(self, note: dict) -> JournalEntry:
        """Create an entry with metadata only and no staged data."""
        return self._add_note(WorkFolder(self.spark, self.path, "entry"), note)

    def save(self, df: DataFrame, build_note: Callable[[], dict]) -> JournalEntry:
        """Stage ``df``, then commit the entry by writing the metadata from ``build_note``."""
        folder = WorkFolder(self.spark, self.path, "entry")
        try:
            df.write.parquet(f"{folder.path}/rows")
            return self._add_note(folder, build_note())
        except Exception:
            folder.remove()
            raise

    def open_entries(self) -> list[JournalEntry]:
        """Return the entries that were recorded but never closed."""
        paths = filesystem.file_sizes(self.spark, f"{self.path}/entry_*")
        closed = {
            path.removesuffix(".closed") for path in paths if path.endswith(".closed")
        }
        return [
            JournalEntry(
                json.loads(filesystem.read_text(self.spark, f"{folder}/note.json")),
                f"{folder}/rows",
                partial(filesystem.create_text, self.spark, f"{folder}.closed", ""),
            )
            for folder in sorted(
                {path.removesuffix(".closed") for path in paths} - closed
            )
            if filesystem.exists(self.spark, f"{folder}/note.json")
        ]

    def _add_note(self, folder: WorkFolder, note: dict) -> JournalEntry:
        filesystem.create_text(self.spark, f"{folder.path}/note.json", json.dumps(note))
        # Delete note.json first so an interrupted cleanup can't leave partial data in an open entry.
        return JournalEntry(
            note, f"{folder.path}/rows", partial(folder.remove, first="note.json")
        )
