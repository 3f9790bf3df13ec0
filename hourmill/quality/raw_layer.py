"""Raw layer checks: file integrity, schema profiling and row count reconciliation."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.events import any_of
from hourmill.functions.json_fields import nested_values, text_at
from hourmill.functions.times import parse_iso_timestamp
from hourmill.operators import parsing
from hourmill.operators.constraints import has_oversized_field
from hourmill.operators.summaries import has_null_key
from hourmill.schemas import EVENT_FIELDS, SUMMARIES
from hourmill.sources import archives
from hourmill.sources.tables import Layout, Table
from hourmill.sources.warehouse import BY_ARCHIVE_DATE, Warehouse

HOURS_TO_REFETCH_LAYOUT = Layout(
    "archive_hour timestamp, archive_date date", ("archive_date",), BY_ARCHIVE_DATE
)


def hours_to_refetch(warehouse: Warehouse) -> Table:
    """Return the table of corrupt hours from the last check, usable as is by the hourly job."""
    return warehouse.table("hours_to_refetch", HOURS_TO_REFETCH_LAYOUT)


def find_corrupt_hours(warehouse: Warehouse) -> DataFrame:
    """Validate every raw file, store the hours to refetch, and return all validation results."""
    results_df = archives.check_raw_files(warehouse.spark, warehouse.raw_root)
    corrupt_df = results_df.filter("status = 'damaged'")
    hours_to_refetch(warehouse).replace_partitions(F.lit(True), corrupt_df)
    return results_df


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Count the events containing each combination of field ``path`` and ``json_type``.

    Spark's schema inference merges a field's types and provides no counts. This traverses each
    line in a single expression and shuffles only partial counts. Lines that the hourly job skips
    or quarantines are excluded.
    """
    text = F.col("line_text")
    # Only a number's type matters here, so truncate long digit sequences to fit in 64 bits.
    truncated = F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+"?)|(\d{18})\d++', "$1$2")
    lines_df = lines_df.withColumn(
        "line_text", F.when(text.rlike(r"\d{19}"), truncated).otherwise(text)
    )

    def to_typed_path(node: Column) -> Column:
        return F.concat_ws("", node["json_type"], node["steps"])

    typed_paths = F.array_distinct(
        F.transform(nested_values(F.col("document")), to_typed_path)
    )
    counts_df = (
        parsing.with_document(lines_df)
        .select(F.explode(typed_paths))
        .groupBy("col")
        .count()
    )
    json_type, path = (F.split("col", r"\.", 2)[index] for index in (0, 1))
    return counts_df.select(path, json_type, "count").toDF(
        "path", "json_type", "n_events"
    )


def payload_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer a merged payload schema per event type. Fields with mixed types become VARIANT."""
    document = F.col("document")
    schema = F.schema_of_variant_agg(
        F.try_variant_get(document, "$.payload", "variant")
    )
    return (
        parsing.with_document(lines_df)
        .filter(document.isNotNull())
        .groupBy(text_at(document, "type").alias("event_type"))
        .agg(F.count("*").alias("n_events"), schema.alias("payload_schema"))
    )


def field_drift(lines_df: DataFrame) -> DataFrame:
    """Count events with a missing or invalid value, per hour and required field."""
    raw_fields, field_metrics = [], []
    for field in EVENT_FIELDS:
        value = F.col(field.column)
        if field.clean_type in ("string", "timestamp"):
            raw_fields.append(replace(field, clean_type="string"))
            is_missing = value.isNull()
            is_string = field.clean_type == "string"
            is_valid = (
                F.lit(True) if is_string else parse_iso_timestamp(value).isNotNull()
            )
        else:
            raw_fields.append(replace(field, clean_type="variant"))
            is_missing = value.isNull() | F.is_variant_null(value)
            is_valid = F.schema_of_variant(value) == field.clean_type.upper()
        field_metrics.append(
            F.struct(
                F.lit(field.path).alias("field"),
                F.count("*").alias("n_events"),
                F.count_if(is_missing).alias("n_absent"),
                F.count_if(~is_missing & ~is_valid).alias("n_unusable"),
            )
        )
    return (
        parsing.select_events(parsing.parse_lines(lines_df, raw_fields))
        .groupBy("archive_hour")
        .agg(F.array(*field_metrics).alias("tallies"))
        .select("archive_hour", F.inline("tallies"))
        .withColumn(
            "is_lost", F.col("n_absent") + F.col("n_unusable") == F.col("n_events")
        )
    )


def reconcile_layers(lines_df: DataFrame) -> DataFrame:
    """Count the lines accepted or excluded at each stage from raw to summary, per hour."""
    parse_status = F.col("verdict")
    is_loaded = (parse_status == parsing.EVENT) & ~has_oversized_field()
    return (
        parsing.parse_lines(lines_df)
        .groupBy("archive_hour")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(parse_status == parsing.BLANK).alias("n_blank"),
            F.count_if(parse_status == parsing.REJECTED).alias("n_rejected"),
            F.count_if(parse_status == parsing.EVENT).alias("n_clean"),
            F.count_if(has_oversized_field()).alias("n_refused"),
            F.count_if(is_loaded).alias("n_loaded"),
            F.count_if(is_loaded & F.col("event_created_at").isNull()).alias(
                "n_untimed"
            ),
            F.count_if(is_loaded & any_of(map(has_null_key, SUMMARIES))).alias(
                "n_null_key"
            ),
        )
    )
