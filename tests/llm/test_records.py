"""Revisit records and tool calls, on rows made up for the tests."""

import json
import random

from strata.llm.revisits import resolve_revisits
from strata.llm.tool_calls import call_steps, format_tool_calls


def record(kind, id_, url, at, status, headers, body=""):
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {id_}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2024-01-{at}Z\r\n\r\nHTTP/1.1 {status} x\r\n{headers}\r\n\r\n{body}",)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        record("response", "a", "http://Ex.org/p?b=2&a=1#top", "01T10:00:00", 200, 'ETag: "1"\r\nContent-Type: text/html\r\nAge: 9', "old\r\n\r\nbody"),
        record("response", "b", "https://ex.org:443/p/?a=1&b=2", "02T10:00:00", 200, 'ETag: W/"2"\r\nAge: 9', "new"),
        record("response", "c", "http://ex.org/p?a=1&b=2", "02T12:00:00", 404, 'ETag: "3"', "gone"),
        record("revisit", "r1", "http://ex.org/p?a=1&b=2", "01T10:30:00", 304, 'ETag: "1"\r\nContent-Type: text/plain\r\nAge: 1'),
        record("revisit", "r2", "http://ex.org/p?a=1&b=2", "03T10:00:00", 304, 'ETag: "2"'),
        record("revisit", "r3", "http://ex.org/p?a=1&b=2", "02T10:00:00", 304, 'ETag: "2"'),
        record("revisit", "r4", "http://ex.org/other", "03T10:00:00", 304, 'ETag: "2"'),
        record("revisit", "r5", "http://ex.org/p?a=1&b=2", "04T10:00:00", 304, "Age: 2"),
        (None,), ("",), ("no record",),
    ]
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, "record string")).collect()}
    assert {k: (r["outcome"], r["source_id"], r["payload"]) for k, r in got.items()} == {
        "r1": ("resolved", "a", "old\r\n\r\nbody"), "r2": ("resolved", "b", "new"), "r3": ("changed", "a", None), "r4": ("missing", None, None), "r5": ("unchecked", "b", None)}
    assert {x["name"]: x["value"] for x in got["r1"]["headers"]} == {"etag": '"1"', "content-type": "text/html", "age": "1"}
    assert resolve_revisits(spark.createDataFrame([], "record string")).count() == 0


def test_each_revisit_without_an_id_has_a_row(spark):
    rows = [(record("revisit", "", f"http://ex.org/{i}", "03T10:00:00", 304, "Age: 2")[0].replace("WARC-Record-ID: \r\n", ""),) for i in range(3)]
    got = resolve_revisits(spark.createDataFrame(rows, "record string")).collect()
    assert sorted((r["url"], r["outcome"]) for r in got) == [(f"http://ex.org/{i}", "missing") for i in range(3)]


SCHEMAS = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "number"}}, "required": ["x"], "additionalProperties": False}}


def test_calls_are_linked_ordered_and_checked(spark):
    call = lambda turn, id_, arguments, tool="add": (1, turn, "assistant", None, id_, tool, arguments)
    answer = lambda turn, id_, text: (1, turn, "tool", text, id_, None, None)
    rows = [
        call(0, "late", '{"y": 1.5, "x": "$call:first"}'), call(1, "first", '{ "x": 1 }'), answer(2, "first", "2"), answer(3, "late", "3"),
        call(4, "text", '{"x": "one"}'), call(5, "none", "{}"), call(6, "more", '{"x": 1, "z": 2}'), call(7, "broken", "{"), call(8, "who", "{}", "fly"), call(9, "list", "[1]"),
        call(10, "p", '{"x": "$call:q"}'), call(11, "q", '{"x": "$call:p"}'), call(12, "open", '{"x": 5}'), (None, 1, "assistant", None, "lost", "add", "{}"), (1, 1, "user", "hi", None, None, None),
    ]
    schema = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string"
    got = {r["call_id"]: r for r in format_tool_calls(spark.createDataFrame(rows, schema), SCHEMAS).collect()}
    assert {k: (r["step"], r["outcome"]) for k, r in got.items()} == {
        "late": (1, "ok"), "first": (0, "ok"), "text": (0, "x is no integer"), "none": (0, "x is missing"), "more": (0, "unknown argument"), "broken": (0, "arguments are no JSON"),
        "who": (0, "unknown tool"), "list": (0, "arguments are no object"), "p": (None, "circular"), "q": (None, "circular"), "open": (0, "unanswered")}
    assert got["late"]["message"] == json.dumps({"arguments": {"x": "$call:first", "y": 1.5}, "id": "late", "name": "add", "result": "3"}, separators=(",", ":"))
    assert format_tool_calls(spark.createDataFrame([], schema), SCHEMAS).count() == 0


def steps_by_hand(uses):
    """The longest way from each call to one that uses nothing; None where it runs in a circle."""
    steps, left = {}, dict(uses)
    while free := [c for c, used in left.items() if all(u in steps for u in used)]:
        steps |= {c: max((steps[u] + 1 for u in left[c]), default=0) for c in free}
        left = {c: used for c, used in left.items() if c not in steps}
    return steps | dict.fromkeys(left)


def test_steps_follow_chains_branches_and_circles(spark):
    """Calls made up at random: a long chain, a net without circles, one with some, and circles of all kinds."""
    draw = random.Random(4)
    graphs = [
        {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(150)},
        {f"c{i}": draw.sample([f"c{k}" for k in range(i)], min(i, draw.randrange(4))) for i in range(60)},
        {f"c{i}": [f"c{draw.randrange(40)}"] if draw.random() < 0.7 else [] for i in range(40)},
        {"a": ["b"], "b": ["c"], "c": ["a"], "d": ["c"], "self": ["self"], "x": ["y", "z"], "y": ["x", "z"], "z": ["x", "y"], "free": [], "last": ["free", "x"], "ok": ["free"]},
    ]
    rows = [(i, name, json.dumps({f"k{n}": f"$call:{u}" for n, u in enumerate(used)})) for i, graph in enumerate(graphs) for name, used in graph.items()]
    got = {(r["conv_id"], r["call_id"]): r["step"] for r in call_steps(spark.createDataFrame(rows, "conv_id int, call_id string, arguments string")).collect()}
    assert got == {(i, name): step for i, graph in enumerate(graphs) for name, step in steps_by_hand(graph).items()}


def test_whole_numbers_are_written_alike(spark):
    """Numbers inside of strings stay as they are."""
    schemas = {"add": {"properties": {"x": {"type": "integer"}, "note": {"type": "string"}}}}
    rows = [(1, i, "assistant", None, f"{i}", "add", x) for i, x in enumerate(['{"x": 100}', '{"x": 1e2}', '{"x": 100.0}', '{"x": 100.5}', '{"x": 1, "note": "is \\"2.0\\" or 3.0"}'])]
    schema = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string"
    got = sorted((int(r["call_id"]), r["outcome"], r["message"]) for r in format_tool_calls(spark.createDataFrame(rows, schema), schemas).collect())
    line = lambda i, x: f'{{"arguments":{x},"id":"{i}","name":"add"}}'
    assert got == [
        *((i, "unanswered", line(i, '{"x":100}')) for i in range(3)), (3, "x is no integer", line(3, '{"x":100.5}')),
        (4, "unanswered", line(4, '{"note":"is \\"2.0\\" or 3.0","x":1}'))]
