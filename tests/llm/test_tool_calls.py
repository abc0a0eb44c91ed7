"""Test linking, ordering, validating and serialising tool calls. All conversations and tools are synthetic."""

import json
import random
from functools import cache

from pyspark.sql.functions import col, lit, to_json

from riskweave.llm.json_schema import parse_strict_json, violations_sql
from riskweave.llm.tool_calls import link_tool_calls
from tests.llm.corpus import to_multiset

TURN_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
STOP_SCHEMA = {"required": ["at"], "properties": {"at": {"type": "number"}}}
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1]},
        "stops": {"type": "array", "maxItems": 2, "items": STOP_SCHEMA},
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_tool_call_turn(conv_id, turn, *calls):
    return (
        conv_id,
        turn,
        "assistant",
        None,
        json.dumps([{"name": "any", **call} for call in calls]),
        None,
    )


def answer(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_calls(spark, rows, schema=TURN_SCHEMA):
    turns_df = spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys(("message", "calls", "link", "id"), lit(7))
    )
    tools = [("weather", json.dumps(WEATHER_SCHEMA)), ("any", None), ("any", None)]
    linked_df = link_tool_calls(
        turns_df, spark.createDataFrame(tools, "name string, parameters string")
    )
    return linked_df.orderBy("conv_id", "turn", "message_json").collect()


def test_strict_parser_accepts_only_single_valid_json_value(spark):
    cases = {' {"b": 1.0, "a": [2]} ': '{"a":[2],"b":1}'} | dict.fromkeys(
        ["1,2", "{}] junk", '{"a":1,"a":2}', ""]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(df.select("text", to_json(parse_strict_json(col("text")))).collect())
        == cases
    )


def test_validates_deeply_nested_schemas(spark):
    cases, expected = [], []
    schema = {"items": STOP_SCHEMA}
    value = [{"at": "noon"}, {}, {"at": 1}]
    path = "$"
    for _ in range(30):
        cases.append((json.dumps(value), json.dumps(schema)))
        expected.append([f"type at {path}[0].at", f"required at {path}[1].at"])
        schema = {"properties": {"legs": {"items": schema}}}
        value = {"legs": [value]}
        path = f"{path}.legs[0]"
    df = spark.createDataFrame(cases, "text string, rules string")
    actual = df.selectExpr(
        violations_sql("parse_json(text)", "parse_json(rules)")
    ).collect()
    assert [errors for (errors,) in actual] == expected


def test_reports_each_keyword_violation_with_json_path(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 1, "stops": [{"at": 1}, {"at": 2.5}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": "3", "when": 1}': [
            "required at $.city",
            "additionalProperties at $.when",
            "type at $.days",
        ],
        '{"city": "O", "days": 0, "unit": "1"}': [
            "minLength at $.city",
            "minimum at $.days",
            "enum at $.unit",
        ],
        '{"city": "Longyearbyen", "days": 7.5}': [
            "maxLength at $.city",
            "type at $.days",
            "maximum at $.days",
        ],
        '{"city": "Oslo", "stops": [{}, {"at": true}]}': [
            "required at $.stops[0].at",
            "type at $.stops[1].at",
        ],
        '{"city": null, "stops": [1, 2, 3]}': ["type at $.city", "maxItems at $.stops"],
    }
    df = spark.createDataFrame(
        [(text, json.dumps(WEATHER_SCHEMA)) for text in cases],
        "text string, rules string",
    )
    assert (
        dict(
            df.selectExpr(
                "text", violations_sql("parse_json(text)", "parse_json(rules)")
            ).collect()
        )
        == cases
    )


def test_messages_are_canonical_json_with_results_nested_in_calls(spark):
    nested_call = {
        "id": "b",
        "function": {"name": "weather", "arguments": '{ "days": 2,\n"city": "Köln" }'},
    }
    rows = [
        (1, 0, "user", 'Say "hi"\n', None, None),
        make_tool_call_turn(1, 1, {"id": "a", "depends_on": ["b", "b"]}, nested_call),
        answer(1, 2, "a", "second"),
        answer(1, 3, "b", "first"),
    ]
    expected_calls = [
        {
            "id": "b",
            "name": "weather",
            "arguments": {"days": 2, "city": "Köln"},
            "depends_on": [],
            "result": "first",
        },
        {
            "id": "a",
            "name": "any",
            "arguments": {},
            "depends_on": ["b"],
            "result": "second",
        },
    ]
    expected_messages = [
        {"role": "user", "content": 'Say "hi"\n', "tool_calls": []},
        {"role": "assistant", "content": None, "tool_calls": expected_calls},
    ]
    user_json, assistant_json = (
        json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for message in expected_messages
    )
    assert collect_linked_calls(spark, rows * 2) == [
        (1, 0, "user", user_json, 0, 0, []),
        (1, 1, "assistant", assistant_json, 2, 2, []),
    ]


def test_calls_are_topologically_sorted(spark):
    rng = random.Random(1)
    dependencies = {
        f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.1] for n in range(60)
    }
    shuffled_ids = rng.sample(sorted(dependencies), len(dependencies))

    @cache
    def get_depth(call_id):
        return max(
            (get_depth(dependency) + 1 for dependency in dependencies[call_id]),
            default=0,
        )

    (row,) = collect_linked_calls(
        spark,
        [
            make_tool_call_turn(
                1,
                0,
                *(
                    {"id": call_id, "depends_on": dependencies[call_id]}
                    for call_id in shuffled_ids
                ),
            )
        ],
    )
    assert [
        call["id"] for call in json.loads(row.message_json)["tool_calls"]
    ] == sorted(shuffled_ids, key=get_depth)


def test_reports_all_errors_without_dropping_records(spark):
    calls_with_cycle = [
        {"id": "a", "depends_on": ["b"]},
        {"id": "b", "depends_on": ["a"]},
        {"id": "c"},
    ]
    rows = [
        *(
            make_tool_call_turn(1, 0, *calls_with_cycle),
            *(answer(1, 1, call_id) for call_id in "abc"),
        ),
        *(
            make_tool_call_turn(2, 0, {"id": "a", "name": "nothing"}, {"id": "a"}, {}),
            answer(2, 1, "a"),
            answer(2, 2, "a"),
        ),
        *(
            answer(3, 0, "a"),
            make_tool_call_turn(3, 1, {"id": "a", "arguments": "{} trailing"}),
        ),
        *(
            make_tool_call_turn(4, 0, {"id": "a", "depends_on": ["b"]}),
            make_tool_call_turn(4, 1, {"id": "b", "depends_on": ["a"]}),
        ),
        *(answer(5, 0, "a"), (5, 1, "assistant", "cut", '[{"id":', None)),
        *(
            make_tool_call_turn(None, None, {"id": "a", "name": "weather"}),
            answer(None, None, "a", None),
        ),
    ]
    actual = collect_linked_calls(spark, rows)
    assert [(row.conv_id, row.turn, row.n_linked, row.errors) for row in actual] == [
        (None, None, 1, ["a: required at $.city"]),
        (1, 0, 3, ["a: dependency cycle", "b: dependency cycle"]),
        (2, 0, 1, ["a: unknown tool", "a: duplicate id", "missing id"]),
        (2, 2, 0, ["a: unlinked result"]),
        (3, 1, 1, ["a: arguments not an object", "a: result before call"]),
        (4, 0, 0, ["a: unknown dependency", "a: missing result"]),
        (4, 1, 0, ["b: missing result"]),
        (5, 0, 0, ["a: unlinked result"]),
        (5, 1, 0, ["unreadable calls"]),
    ]
    assert [
        call["id"] for call in json.loads(actual[1].message_json)["tool_calls"]
    ] == ["c", "a", "b"]


def test_result_turn_keeps_its_calls_and_empty_call_lists_are_valid(spark):
    result_with_calls = (
        1,
        1,
        "tool",
        "passed on",
        json.dumps([{"id": "b", "name": "any"}]),
        "a",
    )
    turns_without_calls = [
        (2, turn, "assistant", "hi", calls_json, None)
        for turn, calls_json in enumerate(["", "null", " [\n] "])
    ]
    actual = collect_linked_calls(
        spark,
        [
            make_tool_call_turn(1, 0, {"id": "a"}),
            result_with_calls,
            answer(1, 2, "b"),
            *turns_without_calls,
        ],
    )
    results = [
        [call["result"] for call in json.loads(row.message_json)["tool_calls"]]
        for row in actual
    ]
    assert results == [["passed on"], ["done"], [], [], []]
    assert not any(row.errors for row in actual)


def test_conversations_without_tool_columns_preserve_nulls_ties_and_long_texts(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 1, None, "x"),
        (1, 1, "x", None),
        (1, 2, "user", "é" * 10**6),
    ]
    schema = "conv_id long, turn long, role string, text string"
    assert to_multiset(
        (*row[:3], json.loads(row.message_json)["content"])
        for row in collect_linked_calls(spark, rows, schema)
    ) == to_multiset(rows)
    assert collect_linked_calls(spark, [], schema) == []
