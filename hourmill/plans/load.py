"""Load clean events into the fact table.

Every load first records the affected event days in the warehouse's ``stale_days``, so none are
missed if the job is interrupted between the load and the summary refresh.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import is_in_archive_hours
from hourmill.operators import parsing
from hourmill.operators.constraints import has_oversized_field
from hourmill.operators.hours import list_hours
from hourmill.schemas import EVENT_FIELDS, EventField
from hourmill.session import persisted, run_concurrently
from hourmill.sources.tables import Partition
from hourmill.sources.warehouse import Warehouse


def store_facts(warehouse: Warehouse, events: DataFrame, replaced: Column) -> None:
    """Overwrite the fact rows matching the ``replaced`` predicate with unmodified ``events``."""

    def mark_stale_days(partitions: set[Partition]) -> None:
        days = {event_date for *_, event_date in partitions if event_date}
        warehouse.stale_days.announce({"days": sorted(days)})

    warehouse.fact.replace_rows(replaced, events, mark_stale_days)


def _load_events(
    warehouse: Warehouse,
    clean: DataFrame,
    replaced: Column,
    fields: Sequence[EventField],
) -> None:
    events = parsing.to_fact_types(clean)
    is_oversized = has_oversized_field(fields)
    run_concurrently(
        warehouse.spark,
        partial(store_facts, warehouse, events.filter(~is_oversized), replaced),
        partial(
            warehouse.refused_events.replace_rows, replaced, events.filter(is_oversized)
        ),
    )


def replace_hours(
    warehouse: Warehouse, clean: DataFrame, hours: Sequence[datetime] | None = None
) -> None:
    """Idempotently overwrite the fact rows for the archive hours in ``clean``.

    Pass ``hours`` explicitly to also clear hours that have no rows in ``clean``.
    """
    hours = list_hours(clean) if hours is None else hours
    _load_events(warehouse, clean, is_in_archive_hours(hours), EVENT_FIELDS)


def append_events(
    warehouse: Warehouse,
    clean: DataFrame,
    load_id: str | None = None,
    fields: Sequence[EventField] = EVENT_FIELDS,
) -> None:
    """Append ``clean`` to the fact table without deduplicating by archive hour or event id.

    Pass a ``load_id`` to make retries idempotent: loading the same rows with the same id replaces
    the previous attempt.
    """
    is_previous_attempt = F.lit(False)
    if load_id is not None:
        is_previous_attempt = is_in_archive_hours(list_hours(clean)) & (
            F.col("load_id") == load_id
        )
    _load_events(
        warehouse,
        clean.withColumn("load_id", F.lit(load_id)),
        is_previous_attempt,
        fields,
    )


def widen_and_append(
    warehouse: Warehouse,
    lines: DataFrame,
    added_fields: Sequence[EventField],
    load_id: str | None = None,
) -> None:
    """Add ``added_fields`` to the fact table schema and append the events parsed from ``lines``.

    Existing rows are not rewritten; they read as null in the new columns.
    """
    for field in added_fields:
        warehouse.fact.add_column(field.column, field.fact_type)
        warehouse.refused_events.add_column(field.column, field.fact_type)
    fields = (*EVENT_FIELDS, *added_fields)
    with persisted(parsing.parse_lines(lines, fields)) as parsed:
        hour_filter = is_in_archive_hours(list_hours(parsed))
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.rejected_lines.replace_partitions,
                hour_filter,
                parsing.select_rejected_lines(parsed),
            ),
            partial(
                append_events, warehouse, parsing.select_events(parsed), load_id, fields
            ),
        )
