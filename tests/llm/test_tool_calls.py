"""Test tool-call linking on synthetic conversations."""

import json

import pytest
from pyspark.sql import functions as F

from kitstock.llm.json_schema import conforms_to_schema
from kitstock.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls, to_transcripts
from tests.llm.corpus import assert_no_python_udfs_or_cross_joins, table
from tests.support import assert_rows_equal, collect_rows

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    }
}


def call(call_id, *dependencies, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def tool_call_message(turn, *calls):
    return turn, "assistant", None, None, list(calls)


def tool_result_message(turn, call_id):
    return turn, "tool", f"turn {turn}", call_id


INVALID_CONVERSATIONS = {
    "missing_id": [tool_call_message(0, call(None))],
    "duplicate_id": [
        tool_call_message(0, call("x")),
        tool_result_message(1, "x"),
        tool_call_message(2, call("x")),
    ],
    "unknown_tool": [
        tool_call_message(0, call("x", name="divide"), call("y", name=None)),
        tool_result_message(1, "x"),
        tool_result_message(2, "y"),
    ],
    "malformed_arguments": [
        tool_call_message(0, call("x", arguments='{"a": ')),
        tool_result_message(1, "x"),
    ],
    "invalid_arguments": [
        tool_call_message(0, call("x", arguments='{"a": "1"}')),
        tool_result_message(1, "x"),
    ],
    "circular_dependency": [
        tool_call_message(0, call("x", "y"), call("y", "x")),
        tool_result_message(1, "x"),
        tool_result_message(2, "y"),
    ],
    "unmet_dependency": [
        tool_call_message(0, call("x", "y")),
        tool_result_message(1, "x"),
        tool_call_message(2, call("y")),
        tool_result_message(3, "y"),
    ],
    "unanswered_call": [tool_call_message(0, call("x"))],
    "orphan_result": [tool_result_message(0, "x"), tool_result_message(1, None)],
    "duplicate_result": [
        tool_call_message(0, call("x")),
        tool_result_message(1, "x"),
        tool_result_message(2, "x"),
    ],
}
SHUFFLED, ODD, LONG = 100, 101, 102


@pytest.fixture(scope="module")
def linked(spark):
    unsorted_json = '{ "z": {"y": [], "x": null}, "a": 1}'
    conversations = {
        **dict(enumerate(INVALID_CONVERSATIONS.values())),
        SHUFFLED: [
            (0, "user", 'Say "é"\n'),
            tool_result_message(1, "c"),
            tool_call_message(
                2,
                call("c", "b", "a"),
                call("b", "a", None),
                None,
                call("a", arguments=unsorted_json),
            ),
            (3, "user", "Well?"),
            tool_result_message(4, "b"),
            tool_result_message(5, "a"),
            tool_call_message(6, call("d", "c")),
            tool_result_message(7, "d"),
        ],
        ODD: [
            *[(1, "user", "x" * 10**6)] * 2,
            (None, None, None),
            (2, "user", ""),
            (2, "system", ""),
        ],
        LONG: [(turn, "user", str(turn)) for turn in range(9000)],
        None: [(0, "user", "no conversation")],
    }
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    conflicting_columns = dict.fromkeys(
        ["at", "id", "call", "step", "faults", "position"], F.lit("own")
    )
    return link_tool_calls(
        table(spark, rows[::-1], MESSAGE_SCHEMA).withColumns(conflicting_columns), TOOLS
    )


@pytest.fixture(scope="module")
def transcripts(linked):
    return {(row.conv_id, row.part): row for row in to_transcripts(linked).collect()}


def test_reports_each_fault_without_dropping_messages(transcripts):
    for conv_id, (fault, messages) in enumerate(INVALID_CONVERSATIONS.items()):
        expected = [fault, "unanswered_call"] if fault == "missing_id" else [fault]
        assert (transcripts[conv_id, 0].faults, transcripts[conv_id, 0].n_messages) == (
            expected,
            len(messages),
        )
    assert (
        '"arguments":"{\\"a\\": "'
        in transcripts[
            list(INVALID_CONVERSATIONS).index("malformed_arguments"), 0
        ].transcript
    )


def test_serializes_calls_and_results_in_dependency_order_as_canonical_json(
    transcripts,
):
    def build_expected_call(call_id, *dependencies, **extra_arguments):
        return {
            "id": call_id,
            "name": "add",
            "arguments": {"a": 1, **extra_arguments},
        } | ({"depends_on": dependencies} if dependencies else {})

    def build_expected_result(turn, call_id):
        return {
            "role": "tool",
            "content": f"turn {turn}",
            "tool_call_id": call_id,
            "name": "add",
        }

    messages = [
        {"role": "user", "content": 'Say "é"\n'},
        {
            "role": "assistant",
            "tool_calls": [
                build_expected_call("a", z={"y": [], "x": None}),
                build_expected_call("b", "a"),
                build_expected_call("c", "a", "b"),
            ],
        },
        *[
            build_expected_result(5, "a"),
            build_expected_result(4, "b"),
            build_expected_result(1, "c"),
        ],
        {"role": "user", "content": "Well?"},
        {"role": "assistant", "tool_calls": [build_expected_call("d", "c")]},
        build_expected_result(7, "d"),
    ]
    canonical_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (transcripts[SHUFFLED, 0].transcript, transcripts[SHUFFLED, 0].faults) == (
        canonical_json,
        [],
    )


def test_handles_nulls_duplicates_and_tied_turns(transcripts):
    first, second, *tied_messages = json.loads(transcripts[ODD, 0].transcript)[
        "messages"
    ]
    assert (first, second) == ({}, {"role": "user", "content": "x" * 10**6})
    assert sorted(message["role"] for message in tied_messages) == ["system", "user"]
    assert (None, 0) not in transcripts


def test_splits_long_conversation_into_parts(transcripts):
    parts = [
        json.loads(transcripts[LONG, part].transcript)["messages"] for part in range(36)
    ]
    assert [message["content"] for part in parts for message in part] == list(
        map(str, range(9000))
    )
    assert max(map(len, parts)) == 256


def test_avoids_python_udfs_and_handles_empty_input(spark, linked):
    assert_no_python_udfs_or_cross_joins(to_transcripts(linked))
    assert_rows_equal(
        to_transcripts(link_tool_calls(table(spark, [], MESSAGE_SCHEMA), {})), []
    )


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"type": ["integer", "null"]}, [3, -2.0, None], [2.5, "3", True, [3]]),
        (
            {"type": "number", "minimum": 1, "exclusiveMaximum": 2},
            [1, 1.5],
            [0, 2, "1"],
        ),
        (
            {"minLength": 2, "maxLength": 3, "pattern": "^é"},
            ["éa", 7],
            ["é", "éabc", "ab"],
        ),
        (
            {"enum": [1, "a", {"x": 1, "y": 2}]},
            [1, "a", {"y": 2, "x": 1}],
            ["1", True, {}],
        ),
        (
            {"anyOf": [{"const": 1}, {"type": "boolean"}], "title": "t"},
            [1, False],
            [0, None],
        ),
        (
            {"items": {"type": "string"}, "minItems": 1, "maxItems": 2},
            [["a"], {}],
            [[], ["a", None], ["a"] * 3],
        ),
        (
            {
                "properties": {"a": {"type": "object", "required": ["b"]}},
                "additionalProperties": False,
            },
            [{}, {"a": {"b": None}}],
            [{"a": {}}, {"a": None}, {"A": {"b": 1}}],
        ),
        (
            {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 2}]},
            [1, 2.5],
            [3, 1.5, "3"],
        ),
        ({"not": {"type": "null"}}, [0, ""], [None]),
        (
            {"if": {"type": "string"}, "then": {"minLength": 1}, "else": {"const": 0}},
            ["a", 0],
            ["", 1],
        ),
        ({"then": False, "else": False}, [1, None], []),
        ({"multipleOf": 0.1}, [0.3, -7, 0, "x"], [0.35, 1e-30]),
        ({"multipleOf": 2}, [4, 1e30], [3, 2**53 + 1]),
        (
            {"uniqueItems": True},
            [[], [1, "1", True]],
            [[1, 1.0], [None, None], [{"a": 1, "b": 2}, {"b": 2, "a": 1}]],
        ),
        (
            {"prefixItems": [{"type": "string"}, {"type": "null"}], "items": False},
            [[], ["a", None]],
            [[1], ["a"] * 3],
        ),
        (
            {"prefixItems": [True], "items": {"type": "integer"}},
            [["a", 1]],
            [["a", "b"]],
        ),
        ({"contains": {"const": 1}}, [[2, 1]], [[], [2]]),
        (
            {"minProperties": 1, "maxProperties": 1},
            [{"a": None}],
            [{}, {"a": 1, "b": 2}],
        ),
        ({"propertyNames": {"maxLength": 1}}, [{}, {"1": 1}], [{"12": 1}]),
        (
            {"dependentRequired": {"a": ["b"]}},
            [{"b": 1}, {"a": 1, "b": None}],
            [{"a": None}],
        ),
        (
            {
                "patternProperties": {"^x": {"type": "integer"}},
                "additionalProperties": False,
            },
            [{"x1": 1}],
            [{"x1": "1"}, {"y": 1}],
        ),
        (
            {
                "$defs": {
                    "a/b c": {"type": "integer"},
                    "list": {"items": {"$ref": "#/$defs/a~1b%20c"}},
                },
                "properties": {
                    "$ref": {"$ref": "#/$defs/list", "maxItems": 1},
                    "plain": {"const": {"$ref": "#"}},
                },
            },
            [{"$ref": [1], "plain": {"$ref": "#"}}],
            [{"$ref": ["1"]}, {"$ref": [1, 2]}, {"plain": {}}],
        ),
    ],
)
def test_json_schema_keywords(spark, schema, valid, invalid):
    values_df = table(
        spark, [(json.dumps(value),) for value in valid + invalid], "value string"
    )
    result_df = values_df.select(conforms_to_schema(F.parse_json("value"), schema))
    assert collect_rows(result_df) == [(True,)] * len(valid) + [(False,)] * len(invalid)


def test_rejects_recursive_ref_and_unsupported_keyword(spark):
    with pytest.raises(ValueError, match=r"\$ref"):
        conforms_to_schema(F.col("value"), {"items": {"$ref": "#"}})
    with pytest.raises(ValueError, match="unevaluatedItems"):
        conforms_to_schema(F.col("value"), {"not": {"unevaluatedItems": False}})


@pytest.mark.parametrize(
    "reference",
    ["https://tools.invalid/schema", "#name", "#/$defs/missing", "#/allOf/1"],
)
def test_rejects_unresolvable_ref(spark, reference):
    with pytest.raises(ValueError, match=r"\$ref"):
        conforms_to_schema(F.col("value"), {"allOf": [{"$ref": reference}]})
