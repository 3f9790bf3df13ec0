"""Tests for parsing raw lines. The malformed lines are synthetic test data."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourmill.functions.json_fields import nested_values
from hourmill.functions.times import parse_iso_timestamp
from hourmill.operators import parsing
from hourmill.operators.records import (
    _count_values,
    field_or_null,
    infer_schema,
    typed_records,
)
from hourmill.plans import ingest
from hourmill.quality import raw_layer
from hourmill.schemas import EVENT_COLUMNS, EventField
from tests.support import at, event_line, make_df, lines, collect_rows, collect_values

HOUR = "2024-03-01T10:00"

JSON_OBJECT_LINES = [
    "{}",
    ' \t{"id": "1"} ',
    '{"id":"1"}\r',
    '{"id":"1","id":"2"}',
    '{"actor":"removed","repo":[1,{"id":2}],"public":"n/a"}',
    '{"payload":{"a":[[],{"b":1e400}]}}',
    '{"trouble":"x"}',
]
NON_OBJECT_LINES = [
    "not json",
    "null",
    "7",
    '"retry"',
    "[]",
    '[{"id":"1"}]',
    '{"id":"8","type":"PushEv',
    '{"id":"1","payload":{"commits":[1',
    '{"id":"1"} trailing',
    '{"id":"1"}{"id":"2"}',
    '{"id":"1"},{"id":"2"}',
    '{"id":"1"},{"end_5f0c2b7e":true}',
    '{"id":"1"},"end_5f0c2b7e"',
    '{"id":"1"}}',
    '{"id":"1"}]',
    '{"id":"1"}],"x":[{"id":"2"}',
    '{"id":"1",}',
    "{'id':'1'}",
    '{"size":NaN}',
    '{"size":01}',
    '{"actor":{"id":tru}}',
    '{"actor":{"login":"bad \\q escape"}}',
    '{"note":"raw\ttab"}',
    " ",
]


def parse(spark, *raw_lines):
    return parsing.parse_lines(lines(spark, {HOUR: list(raw_lines)}))


def test_only_standard_json_objects_are_events(spark):
    expected = {
        **dict.fromkeys(JSON_OBJECT_LINES, "event"),
        **dict.fromkeys(NON_OBJECT_LINES, "rejected"),
        **dict.fromkeys(["", "  \t"], "blank"),
    }
    parsed_df = parse(spark, *expected)
    statuses = [status for _, status in collect_rows(parsed_df, "line_id", "verdict")]
    assert dict(zip(expected, statuses, strict=True)) == expected
    assert collect_values(
        parsing.select_rejected_lines(parsed_df), "line_text"
    ) == sorted(NON_OBJECT_LINES)


def test_event_is_flattened_to_ten_columns(spark):
    events_df = parsing.select_events(
        parse(spark, event_line(payload={"ignored": [1]}))
    )
    assert collect_rows(events_df, *EVENT_COLUMNS) == [
        ("1", "PushEvent", at(HOUR), True, 10, "ann", "ann", 100, "o/a", "u")
    ]
    assert collect_rows(parsing.to_fact_types(events_df), "user_id", "repo_id") == [
        ("10", "100")
    ]
    nested_df = typed_records(lines(spark, {HOUR: [event_line()]}))
    assert collect_rows(nested_df, "actor.login", "repo.id") == [("ann", 100)]


def test_field_names_are_case_sensitive_and_may_be_escaped(spark):
    events_df = parsing.select_events(
        parse(spark, '{"ID":"1","\\u0074ype":"A","Actor":{"id":1}}')
    )
    assert collect_rows(events_df, "event_id", "event_type", "user_id") == [
        (None, "A", None)
    ]


def test_event_type_filter_matches_unicode_escapes(spark):
    raw_lines = ['{"id":"1","type":"\\u0050ushEvent"}', '{"id":"2","note":"PushEvent"}']
    lines_df = lines(spark, {HOUR: raw_lines})
    pushes_df = parsing.parse_events_of_type(
        lines_df, "PushEvent", EventField("id", "id")
    )
    assert collect_values(pushes_df, "id") == ["1"]


def test_timestamps_parse_as_iso_8601_or_null(spark):
    expected = {
        "2024-03-01T10:00:00Z": "2024-03-01T10:00",
        "2024-03-01T10:00:00": "2024-03-01T10:00",
        "2024-03-01T23:59:59.999999Z": "2024-03-01T23:59:59.999999",
        "2024-03-01T23:59:59.999999999Z": "2024-03-01T23:59:59.999999",
        "2024-03-01T01:00:00.5+05:30": "2024-02-29T19:30:00.5",
        "2024-03-01T10:00:00-0800": "2024-03-01T18:00",
        "2024-03-01T10:00:00,25+02": "2024-03-01T08:00:00.25",
        "2024-03-01T10:15Z": "2024-03-01T10:15",
        "20240301T101530Z": "2024-03-01T10:15:30",
    }
    invalid = [
        "",
        "2024",
        "2024-03-01",
        "T10:00:00",
        "now",
        "2024-02-30T10:00:00Z",
        "1709287200",
    ]
    input_df = make_df(
        spark, [(text,) for text in [*expected, *invalid]], "text string"
    )
    actual = dict(
        collect_rows(input_df.select("text", parse_iso_timestamp(F.col("text"))))
    )
    assert actual == {
        text: at(time) for text, time in expected.items()
    } | dict.fromkeys(invalid)


_SCALARS = st.none() | st.booleans() | st.integers(-(2**65), 2**65) | st.just(1.0)
_VALUES = (
    _SCALARS
    | st.text('a"é😀')
    | st.lists(st.integers(0, 9))
    | st.just({"z": 1, "a": None})
)
_PARENTS = _VALUES | st.fixed_dictionaries(
    {}, optional={"id": _VALUES, "login": _VALUES}
)
_EVENTS = st.fixed_dictionaries(
    {}, optional={"actor": _PARENTS, "public": _VALUES, "id": _VALUES}
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(events=st.lists(_EVENTS, min_size=40, max_size=40))
def test_type_mismatch_does_not_affect_other_fields(spark, events):
    def as_text(value):
        is_string_or_null = value is None or isinstance(value, str)
        return value if is_string_or_null else json.dumps(value, separators=(",", ":"))

    def build_expected_row(line_id, event):
        actor = event["actor"] if isinstance(event.get("actor"), dict) else {}
        user_id = actor.get("id")
        public = event.get("public")
        return (
            line_id,
            as_text(event.get("id")),
            public if isinstance(public, bool) else None,
            user_id if type(user_id) is int and -(2**63) <= user_id < 2**63 else None,
            as_text(actor.get("login")),
        )

    events_df = parsing.select_events(parse(spark, *map(json.dumps, events)))
    columns = ("line_id", "event_id", "is_public", "user_id", "user_login")
    assert collect_rows(events_df, *columns) == [
        build_expected_row(*pair) for pair in enumerate(events)
    ]


def test_each_line_is_parsed_once_regardless_of_filters(spark, capsys):
    events_df = parsing.select_events(parse(spark, event_line()))
    events_df.filter("user_id > 0 AND length(repo_name) < 9").explain("formatted")
    assert capsys.readouterr().out.count("from_json(") == 1


def test_field_profile_lists_every_path_and_type(spark):
    raw_lines = [
        '{"a":[1,2.0,{"b":null}],"c":"1"}',
        '{"a":[[1e3]],"c":true}',
        *NON_OBJECT_LINES,
    ]
    assert collect_rows(raw_layer.profile_fields(lines(spark, {HOUR: raw_lines}))) == [
        ("a", "array", 2),
        ("a[]", "array", 1),
        ("a[]", "float", 1),
        ("a[]", "integer", 1),
        ("a[]", "object", 1),
        ("a[].b", "null", 1),
        ("a[][]", "float", 1),
        ("c", "boolean", 1),
        ("c", "string", 1),
    ]


def test_payload_schemas_are_merged_per_event_type(spark):
    payloads = [{"size": 1, "ref": "a"}, {"ref": 7, "commits": [{"sha": "a1"}]}, None]
    raw_lines = [
        *(event_line(payload=payload) for payload in payloads),
        "{}",
        "not json",
    ]
    assert collect_rows(raw_layer.payload_schemas(lines(spark, {HOUR: raw_lines}))) == [
        (None, 1, "VOID"),
        (
            "PushEvent",
            3,
            "OBJECT<commits: ARRAY<OBJECT<sha: STRING>>, ref: VARIANT, size: BIGINT>",
        ),
    ]


@pytest.mark.parametrize(
    ("field", "expected"),
    [("created_at", (1, 2, True)), ("actor.id", (1, 1, False)), ("id", (2, 0, False))],
)
def test_field_drift_distinguishes_missing_from_invalid_values(spark, field, expected):
    raw_lines = [
        '{"id":5,"created_at":"","actor":{"id":"7"}}',
        '{"id":null,"created_at":17,"actor":{"id":7}}',
        '{"created_at":null,"actor":"removed"}',
        "not json",
    ]
    drift_df = raw_layer.field_drift(lines(spark, {HOUR: raw_lines})).filter(
        F.col("field") == field
    )
    assert collect_rows(drift_df, "n_absent", "n_unusable", "is_lost") == [expected]


def test_field_profile_handles_deep_nesting_and_classifies_numbers_by_syntax(spark):
    long_name = "n:" + "1" * 30
    numbers_json = f'{{"f":1.0,"g":{"1" * 20}.0,"i":{"9" * 1_200},"{long_name}":-{"9" * 19},"":{{}}}}'
    nested_json = '{"a":' * 300 + "0" + "}" * 300
    profile = collect_rows(
        raw_layer.profile_fields(lines(spark, {HOUR: [numbers_json, nested_json]}))
    )
    types_by_path = {path: json_type for path, json_type, _ in profile}
    assert len(profile) == 305 and types_by_path[".".join("a" * 300)] == "integer"
    actual_types = [types_by_path[path] for path in ("f", "g", "i", long_name, "")]
    assert actual_types == ["float", "float", "integer", "integer", "object"]


def test_raw_views_have_typed_payloads(spark, warehouse):
    payload = {
        "commits": [{"author": {"name": "Ann"}}, 7],
        "pull_request": {"merged": True},
    }
    lines_df = lines(
        spark, {HOUR: [event_line(payload=payload, org={"id": 3}), "not json"]}
    )
    ingest.parse_and_quarantine(warehouse, lines_df).createOrReplaceTempView(
        "raw_events"
    )
    ingest.clean_lines(warehouse, lines_df)
    fields = (
        "actor.id, org.id, payload.commits.author.name, payload.pull_request.merged"
    )
    for view in ("raw", "raw_events"):
        actual = collect_rows(spark.sql(f"SELECT created_at, {fields} FROM {view}"))
        assert actual == [(at(HOUR), 10, 3, ["Ann", None], True)]


def test_schema_inference_picks_most_common_type_and_nulls_mismatches(spark):
    typical = {
        "n": 1,
        "w": 2,
        "at": "2024-03-01T10:00:00Z",
        "s": "x",
        "o": {"a.b": [True]},
    }
    mismatched = {
        "n": "1",
        "w": 0.5,
        "at": "soon",
        "s": [1],
        "o": 3,
        "N": False,
        "line_id": "mine",
    }
    mixed = {"w": "2", "o": {"a.b": ["true", False]}, "never": None, "empty": {}}
    lines_df = lines(
        spark, {HOUR: [*map(json.dumps, [typical, typical, mismatched, mixed]), "[]"]}
    )
    records_df = typed_records(lines_df, infer_schema(lines_df)).drop("archive_hour")

    assert records_df.schema.simpleString() == (
        "struct<line_id:bigint,N_:boolean,at:timestamp,empty:string,line_id_:string,n:bigint,"
        "never:string,o:struct<a.b:array<boolean>>,s:string,w:double>"
    )
    assert collect_rows(records_df)[1:] == [
        (1, None, at(HOUR), None, None, 1, None, {"a.b": [True]}, "x", 2.0),
        (2, False, None, None, "mine", None, None, None, "[1]", 0.5),
        (3, None, None, "{}", None, None, None, {"a.b": [None, False]}, None, None),
    ]
    field_specs = [
        ("w", "bigint"),
        ("n", "double"),
        ("n", "boolean"),
        ("N", "string"),
        ("x[0].y", "int"),
    ]
    fields_df = records_df.select(
        "line_id", *(field_or_null(records_df, *spec) for spec in field_specs)
    )
    assert collect_rows(fields_df)[1:3] == [
        (1, 2, 1.0, *[None] * 3),
        (2, *[None] * 3, "false", None),
    ]


def test_schema_inference_counts_each_value_once_at_any_depth(spark):
    timestamp = "2024-03-01T10:00:00Z"
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "integer",
        float: "float",
    }
    type_names |= {bool: "boolean", type(None): "null"}

    def iter_path_types(value, path=()):
        if path:
            yield path, "time" if value == timestamp else type_names[type(value)]
        if isinstance(value, dict):
            for name, child in value.items():
                yield from iter_path_types(child, (*path, f".{name}"))
        elif isinstance(value, list):
            for child in value:
                yield from iter_path_types(child, (*path, "[]"))

    events = [
        {},
        {
            "": {},
            "[]": [[], [[1, 2], None], {"a": 0.5, "b": timestamp}],
            "t": [True, "x"],
        },
    ]
    for _ in range(12):
        events.append({"a": events[-1], "z": [events[1], None, events[1]]})
    events += [events[1], json.loads('{"a":[' * 150 + "0" + "]}" * 150)]
    lines_df = lines(
        spark, {HOUR: [*map(json.dumps, events), *NON_OBJECT_LINES, "", None]}
    )
    expected = Counter(
        path_type for event in events for path_type in iter_path_types(event)
    )
    assert _count_values(lines_df) == expected


def test_schema_inference_skips_expensive_traversal_for_shallow_values(
    spark, monkeypatch
):
    def fail_on_traversal(value):
        return nested_values(F.coalesce(F.raise_error("walked"), value))

    monkeypatch.setattr("hourmill.operators.records.nested_values", fail_on_traversal)
    payload = {"commits": [{"author": {"name": "Ann"}}], "labels": []}
    schema = infer_schema(lines(spark, {HOUR: [event_line(payload=payload)]}))
    assert schema["payload"].dataType.simpleString() == (
        "struct<commits:array<struct<author:struct<name:string>>>,labels:array<string>>"
    )


def test_schema_inference_handles_empty_input_and_enforces_path_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("hourmill.operators.records.MAX_INFERRED_PATHS", 3)
    assert infer_schema(lines(spark, {})).names == []
    assert infer_schema(
        lines(spark, {HOUR: ['{"a":0,"a":[[1,2],[3]]}', "{}"]})
    ).names == ["a"]
    with pytest.raises(ValueError, match="over 3 paths"):
        infer_schema(lines(spark, {HOUR: ['{"a":[[[1]]]}']}))
