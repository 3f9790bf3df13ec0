"""Parse raw lines into events. Malformed lines are quarantined without failing their hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import any_of, is_type
from hourmill.functions.json_fields import (
    is_blank,
    parse_json_object,
    parse_json_fields,
)
from hourmill.functions.times import parse_iso_timestamp
from hourmill.schemas import EVENT_FIELDS, EventField

BLANK = "blank"
REJECTED = "rejected"
EVENT = "event"


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse it without re-evaluating it."""
    return F.explode(F.array(expr))


def with_document(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``document`` variant column; null if it is not a JSON object."""
    return lines.withColumn(
        "document", _evaluate_once(parse_json_object(F.col("line_text")))
    )


def parse_lines(
    lines: DataFrame, fields: Sequence[EventField] = EVENT_FIELDS
) -> DataFrame:
    """Parse each line into a ``verdict`` (blank, rejected or event) and one column per field.

    Missing or invalid fields are null. ``line_text`` is kept for rejected lines only, which makes
    the result cheap to cache.
    """
    text = F.col("line_text")
    types = {
        f.path: "string" if f.clean_type == "timestamp" else f.clean_type
        for f in fields
    }
    status = F.when(F.col("record").isNotNull(), EVENT).when(is_blank(text), BLANK)
    status = status.otherwise(REJECTED)

    def extract_field(field: EventField) -> Column:
        value = F.col(f"record.{field.path}")
        return parse_iso_timestamp(value) if field.clean_type == "timestamp" else value

    return lines.withColumn(
        "record", _evaluate_once(parse_json_fields(text, types))
    ).select(
        *(column for column in lines.columns if column != "line_text"),
        status.alias("verdict"),
        F.when(status == REJECTED, text).alias("line_text"),
        *(extract_field(field).alias(field.column) for field in fields),
    )


def parse_events_of_types(
    lines: DataFrame, event_types: Sequence[str], *fields: EventField
) -> DataFrame:
    """Parse events of the given types into ``event_type`` and one column per field.

    A substring prefilter skips parsing lines that contain neither a requested type name nor a
    Unicode escape that could encode part of one.
    """
    candidates = lines.filter(
        any_of(map(F.col("line_text").contains, [*event_types, "\\u00"]))
    )
    parsed = parse_lines(candidates, (EventField("event_type", "type"), *fields))
    return select_events(parsed).filter(is_type(*event_types))


def parse_events_of_type(
    lines: DataFrame, event_type: str, *fields: EventField
) -> DataFrame:
    """Parse events of a single type into one column per field."""
    return parse_events_of_types(lines, [event_type], *fields).drop("event_type")


def select_events(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed events, with the column types of the clean layer."""
    return parsed.filter(F.col("verdict") == EVENT).drop("verdict", "line_text")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text."""
    columns = [
        name
        for name in ("line_id", "archive_hour", "line_text")
        if name in parsed.columns
    ]
    return parsed.filter(F.col("verdict") == REJECTED).select(columns)


def to_fact_types(events: DataFrame) -> DataFrame:
    """Cast clean events to the column types of the fact table."""
    return events.withColumns(
        {f.column: F.col(f.column).cast(f.fact_type) for f in EVENT_FIELDS}
    )
