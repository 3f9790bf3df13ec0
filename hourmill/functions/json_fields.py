"""Strict parsing of JSON lines with Spark's built-in parsers.

Spark's parsers stop after the first value and ignore trailing content. Each line is therefore
wrapped in an array with a sentinel appended, and is accepted as an object only if the sentinel is
the second element. The sentinel is randomly generated per application, so input cannot forge it.

The parsers also have non-configurable limits: 1,000 levels of nesting, 1,000 digits per number,
50,000 characters per field name and 20 million per string. A line that exceeds them is treated as
invalid.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.functions.lambdas import let

_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}
_NESTED_VALUES_SCHEMA = (
    "array<struct<steps: array<string>, json_type: string, scalar: variant>>"
)
# Column expressions cannot exit a loop early. Two nested loops of this length exceed the parsers'
# depth limit while letting shallow documents skip most iterations.
_LEVELS_PER_PASS = 32


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*+\z")


def _starts_with_brace(line: Column) -> Column:
    return line.startswith("{") | line.rlike(r"^[ \t\r]++\{")


def parse_json_object(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one JSON object."""
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END_SENTINEL}"]')))

    def unwrap(wrapper: Column) -> Column:
        has_sentinel = F.try_variant_get(wrapper, "$[1]", "string") == _END_SENTINEL
        return F.when(has_sentinel, F.try_variant_get(wrapper, "$[0]", "variant"))

    return let(F.when(_starts_with_brace(line), parsed), unwrap)


def _build_struct_type(types_by_path: Mapping[str, str]) -> str:
    fields: dict[str, dict[str, str]] = {}
    for path, sql_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        fields.setdefault(name, {})[subpath] = sql_type
    types = {
        name: nested.get("") or _build_struct_type(nested)
        for name, nested in fields.items()
    }
    return "struct<" + ", ".join(f"`{name}`: {types[name]}" for name in types) + ">"


def parse_json_fields(line: Column, types_by_path: Mapping[str, str]) -> Column:
    """Parse the given dotted paths into a nested struct; null unless the line is a JSON object.

    Other fields are validated but not decoded. On a type mismatch, a ``string`` field returns the
    value's JSON text and any other field returns null. The parser reports the latter the same way
    as a syntax error, so those few lines are revalidated with ``parse_json_object``.
    """
    schema = _build_struct_type({**types_by_path, _END_SENTINEL: "boolean"})
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), line, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_END_SENTINEL} array<{schema}>, trouble string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        has_sentinel = F.get(wrapper[_END_SENTINEL], 1)[_END_SENTINEL]
        is_valid = wrapper["trouble"].isNull() | parse_json_object(line).isNotNull()
        return F.when(has_sentinel & is_valid, F.get(wrapper[_END_SENTINEL], 0))

    return let(F.when(_starts_with_brace(line), parsed), unwrap)


def text_at(value: Column, path: str) -> Column:
    """Extract the string at ``path`` in a variant, or the JSON text of a non-string value."""
    return F.try_variant_get(value, f"$.{path}", "string")


def object_members(value: Column) -> Column:
    """Return a variant's members as a map keyed by name, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def array_elements(value: Column) -> Column:
    """Return a variant's elements, or null if it is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def _scalar_type(value: Column) -> Column:
    json_types = {
        "STRING": "string",
        "BIGINT": "integer",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *(F.lit(part) for pair in json_types.items() for part in pair)
    )
    return F.coalesce(type_map[F.schema_of_variant(value)], F.lit("float"))


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type, using the same type names as ``nested_values``."""
    container_type = F.when(object_members(value).isNotNull(), "object")
    return container_type.when(array_elements(value).isNotNull(), "array").otherwise(
        _scalar_type(value)
    )


def nested_values(document: Column) -> Column:
    """Flatten a variant into the ``steps``, ``json_type`` and ``scalar`` of every nested value.

    ``steps`` holds the path segments: ``.name`` for an object member and ``[]`` for an array
    element. ``scalar`` is null for objects and arrays. A number is an integer if it is written as
    one and fits in 64 bits; otherwise it is a float.
    """

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("steps"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        def make_child(segment: Column, value: Column) -> Column:
            return make_node(F.concat(parent["steps"], F.array(segment)), value)

        def make_member(entry: Column) -> Column:
            return make_child(F.concat(F.lit("."), entry["key"]), entry["value"])

        members = F.transform(
            F.map_entries(object_members(parent["value"])), make_member
        )
        elements = F.transform(
            array_elements(parent["value"]), lambda x: make_child(F.lit("[]"), x)
        )
        return F.struct(
            parent.alias("node"), members.alias("members"), elements.alias("elements")
        )

    def describe_node(expanded: Column) -> Column:
        value = expanded["node"]["value"]
        container_type = F.when(expanded["members"].isNotNull(), "object")
        container_type = container_type.when(expanded["elements"].isNotNull(), "array")
        return F.struct(
            expanded["node"]["steps"].alias("steps"),
            F.coalesce(container_type, _scalar_type(value)).alias("json_type"),
            F.when(container_type.isNull(), value).alias("scalar"),
        )

    def traverse_level(state: Column, _: Column) -> Column:
        def update_state(level: Column) -> Column:
            children = F.array_compact(F.concat(level["members"], level["elements"]))
            visited = F.concat(state["found"], F.transform(level, describe_node))
            return F.struct(
                F.flatten(children).alias("pending"), visited.alias("found")
            )

        next_state = let(F.transform(state["pending"], expand_node), update_state)
        return F.when(F.size(state["pending"]) > 0, next_state).otherwise(state)

    def run_pass(state: Column, _: Column) -> Column:
        next_state = F.aggregate(
            F.array_repeat(F.lit(0), _LEVELS_PER_PASS), state, traverse_level
        )
        return F.when(F.size(state["pending"]) > 0, next_state).otherwise(state)

    root = make_node(F.array().cast("array<string>"), document)
    initial_state = F.struct(
        F.array(root).alias("pending"),
        F.array().cast(_NESTED_VALUES_SCHEMA).alias("found"),
    )
    state = F.aggregate(
        F.array_repeat(F.lit(0), _LEVELS_PER_PASS), initial_state, run_pass
    )
    return F.filter(state["found"], lambda value: F.size(value["steps"]) > 0)
