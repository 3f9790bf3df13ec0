"""Parse raw events into typed, nested records using an explicit or inferred schema."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hourmill.functions.json_fields import (
    array_elements,
    json_type_of,
    object_members,
    nested_values,
)
from hourmill.functions.lambdas import let
from hourmill.functions.times import parse_iso_timestamp
from hourmill.operators.parsing import with_document
from hourmill.schemas import RAW_EVENT_DDL

MAX_INFERRED_PATHS = 100_000

_JSON_NAME = "json_name"
# A query plan can only unnest a fixed number of levels. Deeper values use ``nested_values``,
# which supports any depth but costs several times as much per value.
_MAX_UNNEST_DEPTH = 8


@dataclass
class _SchemaNode:
    """A JSON path's value counts by type (``kinds``) and children by path segment (``inner``)."""

    kinds: Counter = field(default_factory=Counter)
    inner: dict = field(default_factory=lambda: defaultdict(_SchemaNode))


def _child_path_columns(subpath: Column) -> list[Column]:
    """Return ``steps`` and ``n_shared`` for the child at ``pos``; unchanged if there is none."""
    path = F.when(F.col("pos").isNull(), F.col("steps")).otherwise(
        F.concat("steps", subpath)
    )
    n_shared = F.when(F.col("pos") > 0, F.size("steps") + F.size(subpath) - 1)
    return [
        path.alias("steps"),
        n_shared.otherwise(F.col("n_shared")).alias("n_shared"),
    ]


def _string_value(type_col: str, value_col: str) -> Column:
    return F.when(
        F.col(type_col) == "string", F.try_variant_get(value_col, "$", "string")
    )


def _explode_leaves(lines: DataFrame) -> DataFrame:
    """Flatten events into one row per leaf, with its path (``steps``), ``json_type`` and ``text``.

    ``n_shared`` counts the leaf's outermost ancestors, excluding the root, that also contain an
    earlier leaf; it is the first leaf of the remaining ones. Every value deeper than
    ``_MAX_UNNEST_DEPTH`` is treated as a leaf.
    """
    node = F.col("node")
    leaves = with_document(lines).select(
        F.array().cast("array<string>").alias("steps"),
        F.lit(0).alias("n_shared"),
        F.col("document").alias("node"),
    )
    segment = F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))
    for _ in range(_MAX_UNNEST_DEPTH):
        exploded = leaves.lateralJoin(
            lines.sparkSession.tvf.variant_explode_outer(node.outer())
        )
        leaves = exploded.select(
            *_child_path_columns(F.array(segment)),
            F.coalesce("value", node).alias("node"),
        )

    needs_unnest = (F.size("steps") == _MAX_UNNEST_DEPTH) & F.col("json_type").isin(
        "object", "array"
    )
    descendants = F.when(node.isNotNull(), nested_values(node))
    return (
        leaves.withColumn("json_type", json_type_of(node))
        .withColumns(
            {
                "text": _string_value("json_type", "node"),
                "node": F.when(needs_unnest, node),
            }
        )
        .select("*", F.posexplode_outer(descendants).alias("pos", "deep"))
        .select(
            *_child_path_columns(F.col("deep.steps")),
            F.coalesce("deep.json_type", "json_type").alias("json_type"),
            F.coalesce(_string_value("deep.json_type", "deep.scalar"), "text").alias(
                "text"
            ),
        )
        .filter(F.size("steps") > 0)
    )


def _count_values(lines: DataFrame) -> Counter:
    """Count values by path and type. Each object or array is counted once, via its first leaf."""
    value_type = F.when(
        parse_iso_timestamp(F.col("text")).isNotNull(), "time"
    ).otherwise(F.col("json_type"))
    depth_aggs = (
        F.count_if(F.col("n_shared") <= level) for level in range(_MAX_UNNEST_DEPTH)
    )
    totals = (
        _explode_leaves(lines)
        .groupBy("steps", value_type)
        .agg(F.count("*"), F.array(*depth_aggs))
    )
    counts = Counter()
    for path, type_name, n_leaves, ancestor_counts in totals.take(
        MAX_INFERRED_PATHS + 1
    ):
        counts[tuple(path), type_name] += n_leaves
        for depth, (segment, count) in enumerate(
            zip(path[1:], ancestor_counts, strict=False), 1
        ):
            counts[
                tuple(path[:depth]), "array" if segment == "[]" else "object"
            ] += count
    if len(counts) > MAX_INFERRED_PATHS:
        raise ValueError(
            f"the events have over {MAX_INFERRED_PATHS} paths; declare a schema"
        )
    return counts


def _build_schema_tree(lines: DataFrame) -> _SchemaNode:
    root = _SchemaNode()
    for (path, type_name), n_values in _count_values(lines).items():
        node = root
        for segment in path:
            node = node.inner[segment]
        node.kinds[type_name] = n_values
    return root


def _infer_struct_type(node: _SchemaNode, used_names: set[str]) -> StructType:
    members = {
        segment[1:]: child for segment, child in node.inner.items() if segment != "[]"
    }
    fields = []
    for name in sorted(members, key=lambda name: (-members[name].kinds.total(), name)):
        column = name or "_"
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        fields.append(
            StructField(
                column, _infer_data_type(members[name]), metadata={_JSON_NAME: name}
            )
        )
    return StructType(sorted(fields, key=lambda f: f.name))


def _infer_data_type(node: _SchemaNode) -> DataType:
    counts = node.kinds
    category_counts = {
        "string": counts["string"] + counts["time"],
        "number": counts["integer"] + counts["float"],
        **{name: counts[name] for name in ("boolean", "array", "object")},
    }
    match max(category_counts, key=category_counts.get):
        case "string":
            return (
                TimestampType() if counts["time"] > counts["string"] else StringType()
            )
        case "number":
            return DoubleType() if counts["float"] else LongType()
        case "boolean":
            return BooleanType()
        case "array":
            return ArrayType(_infer_data_type(node.inner["[]"]))
    # Parquet does not support empty structs, so an always-empty object is kept as a JSON string.
    return _infer_struct_type(node, set()) or StringType()


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema with one field per JSON path, using its most common non-null type.

    Numeric fields are longs if all their numbers are integers, and doubles otherwise. String fields
    that are mostly ISO-8601 become timestamps. Spark's built-in inference would fall back to string
    on a single mismatched value. Spark SQL is case-insensitive, so when two names differ only by
    case, the less frequent one gets a trailing underscore.
    """
    return _infer_struct_type(
        _build_schema_tree(lines), {column.lower() for column in lines.columns}
    )


def _json_name(struct_field: StructField) -> str:
    return struct_field.metadata.get(_JSON_NAME, struct_field.name)


def _build_struct(members: Column, schema: StructType) -> Column:
    values = (_cast_variant(members[_json_name(f)], f.dataType) for f in schema)
    return F.when(members.isNotNull(), F.struct(*values).cast(schema))


def _cast_variant(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            return let(
                object_members(value), lambda members: _build_struct(members, data_type)
            )
        case ArrayType():
            return F.transform(
                array_elements(value), lambda x: _cast_variant(x, data_type.elementType)
            )
        case TimestampType():
            return let(_cast_variant(value, StringType()), parse_iso_timestamp)
    converted = F.try_variant_get(value, "$", data_type.simpleString())
    match data_type:
        case LongType() | BooleanType():
            return F.when(
                F.schema_of_variant(value) == data_type.simpleString().upper(),
                converted,
            )
        case DoubleType():
            return F.when(
                F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), converted
            )
    return converted


def typed_records(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse the events in ``lines``, replacing ``line_text`` with the fields of ``schema``.

    The schema defaults to ``RAW_EVENT_DDL``. A type mismatch nulls only the affected field, except
    in string fields, which keep the value as JSON text.
    """
    schema = StructType.fromDDL(RAW_EVENT_DDL) if schema is None else schema
    events = with_document(lines).filter("document IS NOT NULL")
    events = events.withColumn("record", _cast_variant(F.col("document"), schema))
    return events.select(*lines.drop("line_text").columns, "record.*")


def field_or_null(records: DataFrame, path: str, sql_type: str) -> Column:
    """Extract a path such as ``a.b[0].c`` as ``sql_type``, regardless of the inferred schema.

    Return null if the field is not in the schema or the value is incompatible with the type.
    """
    value, source_type = F.struct("*"), records.schema
    for name, index in re.findall(r"([^.\[]+)|\[(\d+)\]", path):
        fields = source_type if isinstance(source_type, StructType) else ()
        if index and isinstance(source_type, ArrayType):
            value = F.get(value, int(index))
            source_type = source_type.elementType
        elif matches := [f for f in fields if _json_name(f) == name]:
            value = value[matches[0].name]
            source_type = matches[0].dataType
        else:
            return F.lit(None).cast(sql_type)
    target_type = DataType.fromDDL(sql_type)
    if source_type == target_type:
        return value
    if (source_type, target_type) == (DoubleType(), LongType()):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return _cast_variant(
        array_elements(F.to_variant_object(F.array(value)))[0], target_type
    )
