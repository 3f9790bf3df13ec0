"""Helpers for building small inputs and comparing results."""

import importlib
import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hourmill.named_queries import named_queries
from hourmill.schemas import CLEAN_DDL, FACT_COLUMNS, FACT_DDL, LINES_DDL
from hourmill.sources.tables import Table


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(time: str | datetime | None = "2024-03-01T10:00", **columns) -> dict:
    """Build a fact row archived in the hour of ``time``, with ``columns`` overriding defaults."""
    event_time = at(time) if isinstance(time, str) else time
    archive_hour = (event_time or at("2024-03-01T10:00")).replace(
        minute=0, second=0, microsecond=0
    )
    values = (
        "1",
        "PushEvent",
        event_time,
        True,
        "10",
        "ann",
        "ann",
        "100",
        "o/a",
        "u",
        archive_hour,
    )
    return dict(zip(FACT_COLUMNS, values, strict=True)) | columns


def make_df(spark: SparkSession, rows: Iterable, ddl: str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    return spark.createDataFrame(list(rows), ddl)


def facts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the fact table schema."""
    return make_df(spark, rows, FACT_DDL)


def clean_events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a clean-layer DataFrame from fact rows, casting user and repo IDs to integers."""
    id_cols = ("user_id", "repo_id")
    return make_df(
        spark, (r | {c: r[c] and int(r[c]) for c in id_cols} for r in rows), CLEAN_DDL
    )


def event_line(
    event_id: str = "1", time: str = "2024-03-01T10:00:00Z", **overrides
) -> str:
    """Build one JSON archive line, applying ``overrides`` to its top-level fields."""
    defaults = {
        "id": event_id,
        "type": "PushEvent",
        "created_at": time,
        "public": True,
        "actor": {"id": 10, "login": "ann", "display_login": "ann"},
        "repo": {"id": 100, "name": "o/a", "url": "u"},
    }
    return json.dumps(defaults | overrides)


def lines(spark: SparkSession, lines_by_hour: dict[str, list[str]]) -> DataFrame:
    """Create a DataFrame of archive lines from hourly file contents keyed by ISO timestamp."""
    pairs = [
        (at(hour), text) for hour, texts in lines_by_hour.items() for text in texts
    ]
    return make_df(spark, ((i, *pair) for i, pair in enumerate(pairs)), LINES_DDL)


def table_path(table: Table) -> Path:
    """Return the local directory of a table in a temporary warehouse."""
    return Path(table.path.removeprefix("file:"))


def list_data_files(table: Table, pattern: str = "*") -> set[Path]:
    """Return the Parquet files in the partition directories that match ``pattern``."""
    return set(table_path(table).glob(f"{pattern}/**/*.parquet"))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, value) for value in floats_last]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    normalized_cols = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in normalized_cols), strict=True),
        key=_sort_key,
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the tables in a snapshot folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    """Return the result of a DuckDB query as sorted tuples."""
    return _to_sorted_tuples(run_sql(sql, folder))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` is non-empty and has the same schema and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows > 0
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b
            for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def check_named_query(spark: SparkSession, name: str, folder: str) -> None:
    """Assert that a named query matches the equivalent SQL of the same name in its package."""
    query = named_queries()[name]
    sql_module = importlib.import_module(
        query.__module__.replace("queries", "equivalent_sql")
    )
    assert_matches_sql(query(spark, folder), getattr(sql_module, name.upper()), folder)
