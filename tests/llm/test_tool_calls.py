"""All calls, results and schemas here are made up for the tests."""

import json

from jobmart.llm.tool_calls import argument_problem, call_levels, canonical, link_tool_calls

SCHEMA = json.dumps({"required": ["q"], "additionalProperties": False,
                     "properties": {"q": {"type": "string", "enum": ["a", "é"]}, "n": {"type": "integer"}}})
CALLS = "conv_id bigint, turn bigint, call_id string, name string, arguments string, after string, level string"


def test_calls_meet_results_in_order(spark):
    ok = '{"q": "é",  "n": 1}'
    calls = spark.createDataFrame([
        (1, 1, "b", "t", ok, None, "x"), (1, 0, "a", "t", ok, "b", "x"), (1, 0, "a", "t", ok, "b", "x"),
        (1, 2, "c", "t", '{"n": 1}', "a", "x"), (1, 3, "d", "t", '{"q": 5}', "zz", "x"), (1, 4, "e", "u", ok, None, "x"),
        (1, 5, "f", "t", "{", "g", "x"), (1, 6, "g", "t", ok, "f", "x"), (1, 7, "h", "t", '{"q": "a", "n": true}', "g", "x"),
        (2, 0, "a", "t", ok, None, "x"), (2, 1, None, "t", ok, None, "x"), (2, None, "i", None, None, None, None),
        (2, 3, "j", "t", '{"q": "b"}', None, "x"), (2, 3, "k", "t", '{"q": "a", "z": 1}', None, "x")], CALLS)
    results = spark.createDataFrame(
        [(1, "a", "r"), (1, "b", None), (1, "g", "r"), (1, "c", "r"), (None, "a", "r"), (1, "a", "r")],
        "conv_id bigint, call_id string, content string")
    schemas = spark.createDataFrame([("t", SCHEMA)], "name string, schema string")
    rows = {(r.conv_id, r.call_id): (r.level, r.problem, r.record) for r in
            link_tool_calls(calls, results, schemas).collect()}
    record = '{"arguments":{"n":1,"q":"é"},"id":"%s","name":"t","result":%s}'
    assert rows == {
        (1, "b"): (0, "", record % ("b", "null")), (1, "a"): (1, "", record % ("a", '"r"')),
        (1, "c"): (2, "missing q", ""), (1, "d"): (0, "q is no string", ""), (1, "e"): (0, "unknown tool", ""),
        (1, "f"): (None, "arguments are no JSON", ""), (1, "g"): (None, "calls need each other", ""),
        (1, "h"): (None, "n is no integer", ""), (2, "a"): (0, "no result", ""), (2, "i"): (0, "unknown tool", ""),
        (2, "j"): (0, "q has an unknown value", ""), (2, "k"): (0, "unexpected z", "")}
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_long_chain(spark):
    calls = spark.range(200).selectExpr("1 as conv_id", "id as call_id", "nullif(id - 1, -1) as after")
    assert {r.call_id: r.level for r in call_levels(calls).collect()} == {k: k for k in range(200)}


def test_unusual_arguments_and_schemas(spark):
    schema = json.dumps({"properties": {"q": {"type": ["string", "null"]}, "n": {"type": "null"}, "x": {"type": "new"}}})
    assert argument_problem('{"q": null, "n": null, "x": [true]}', schema) is None
    assert argument_problem('{"q": 1}', schema) == "q is no string or null"
    for text in ('{"q": NaN}', '{"q": -Infinity}', '{"q": 1e999}'):
        assert argument_problem(text, schema) == "arguments are no JSON"
    assert argument_problem("{}", "{") == argument_problem("{}", "[]") == "the tool's schema is no JSON object"
    assert json.loads(canonical({"q": "\ud800", "r": "🙂"})) == {"q": "\ud800", "r": "🙂"}
    calls = spark.createDataFrame([(1, 0, "a", "t", '{"q": "\\ud800"}', None, "x"), (1, 0, "b", "t", '{"\\ud800": 1}', None, "x")], CALLS)
    results = spark.createDataFrame([(1, "a", "r"), (1, "b", "r")], "conv_id bigint, call_id string, content string")
    tools = spark.createDataFrame([("t", '{"properties": {"q": {}}, "additionalProperties": false}')], "name string, schema string")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert json.loads(rows["a"].record)["arguments"] == {"q": "\ud800"} and rows["b"].problem == "unexpected \\ud800"
