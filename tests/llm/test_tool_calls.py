"""Tool-call linking; all conversations here are made up for the tests."""

import json

from tripspark.llm.tool_calls import link_tool_calls

TOOLS = {"tools": [{"name": "find", "parameters": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}}]}


def call(*calls):
    return json.dumps({"tool_calls": [{"id": i, "name": name, "arguments": arguments} for i, name, arguments in calls]})


def result(i, content):
    return json.dumps({"tool_call_id": i, "content": content})


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [
        (1, 0, "system", json.dumps(TOOLS)), (1, 1, "user", "please"), (1, 2, "tool", result("b", {"z": 1, "a": [True, None]})),
        (1, 3, "assistant", call(("b", "find", {"q": {"$result": "a"}, "n": "x"}), ("a", "find", {"q": "é", "n": 2}))),
        (1, 4, "tool", result("a", "text")), (1, 4, "tool", result("a", "text")), (1, 5, "tool", result("lost", 1)),
        (1, 6, "assistant", call((None, "other", {}), ("c", "find", {"n": 1}), ("d", "find", {"q": {"$result": "d"}}))),
        (2, 0, "assistant", "no json"), (2, 1, "assistant", None), (2, 2, "assistant", "null"), (2, 3, "assistant", "{}"), (None, 1, "tool", result("a", 1)), (2, None, None, "[1]"),
    ]
    found = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert len(found) == 7
    first, second = found[1, "a"], found[1, "b"]
    assert (first["depth"], second["depth"], first["status"], second["status"]) == (0, 1, "answered", "answered")
    assert first["json"] == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"text"}'
    assert json.loads(second["json"])["result"] == {"a": [True, None], "z": 1} and '{"a":[true,null],"z":1}' in second["json"]
    assert second["problems"] == ["wrong type of n"] and first["problems"] == []
    assert found[1, "lost"]["status"] == "no call" and found[None, "a"]["status"] == "no call"
    assert found[1, "turn:6:0"]["problems"] == ["unknown tool"] and found[1, "c"]["problems"] == ["missing q"]
    assert found[1, "d"]["depth"] is None and found[1, "d"]["status"] == "unanswered"


def test_ids_that_start_anew_in_every_turn(spark):
    rows = [
        (1, 0, "system", json.dumps(TOOLS)), (1, 1, "assistant", call(("call_0", "find", {"q": "one"}))), (1, 2, "tool", result("call_0", 1)),
        (1, 3, "assistant", call(("call_0", "find", {"q": "never answered"}))),
        (1, 5, "assistant", call(("call_0", "find", {"q": {"$result": "call_0"}}), ("call_1", "find", {"q": {"$result": "call_0"}}))), (1, 6, "tool", result("call_0", 3)),
        (1, None, "assistant", call(("early", "find", {"q": "x"}))), (2, 1, "assistant", call(("call_0", "find", {"q": "other"}))),
    ]
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["conv_id"], r["turn"], r["call_id"], r["depth"], r["status"], json.loads(r["json"]).get("result")) for r in found) == [
        (1, -1, "early", 0, "unanswered", None), (1, 1, "call_0", 0, "answered", 1), (1, 3, "call_0", 0, "unanswered", None),
        (1, 5, "call_0", 1, "answered", 3), (1, 5, "call_1", 2, "unanswered", None), (2, 1, "call_0", 0, "unanswered", None)]


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
