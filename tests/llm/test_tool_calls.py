import json

from strideline.llm.tool_calls import canonical_json, format_chats, schema_error

SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}, "in": {"type": "array", "items": {"enum": ["a", "b"]}}}}
MESSAGES = "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"

# Chat turns below are made up for the tests.
ROWS = [
    (1, 0, "user", "find é", None, None),
    (1, 1, "assistant", None, [("c", "find", '{"q": "${b}"}'), ("b", "find", '{"n":2, "q": "${a}"}'), ("a", "find", '{"q":"x"}')], None),
    (1, 2, "tool", "A", None, "a"), (1, 3, "tool", "B", None, "b"), (1, 4, "tool", "lost", None, "zz"), (1, 5, "tool", "again", None, "a"),
    (2, 0, "assistant", "both", [("a", "find", '{"q": "${b}"}'), ("b", "find", '{"q": "${a}"}'), ("d", "find", "{"), ("e", "other", "{}"),
                                 ("f", "find", '{"q": 1}'), ("g", "find", '{"q": NaN}')], None),
    (None, 0, "user", None, None, None), (None, 1, "assistant", None, [(None, None, None)], None), (3, 0, "assistant", None, [], None),
]


def test_schema_errors():
    good = [{"q": "x"}, {"q": "x", "n": 1, "in": ["a", "b"]}]
    bad = [{}, {"q": 1}, {"q": "x", "n": 0}, {"q": "x", "n": True}, {"q": "x", "in": ["c"]}, {"q": "x", "z": 1}, [], None]
    assert [schema_error(v, SCHEMA) for v in good] == [None, None]
    assert all(schema_error(v, SCHEMA) for v in bad)


def test_links_orders_and_checks(spark):
    got = format_chats(spark.createDataFrame(ROWS, MESSAGES), {"find": SCHEMA}).collect()
    assert all(canonical_json(json.loads(r.line)) == r.line for r in got)
    calls = {(r.conv_id, r.call_id): (r.step, json.loads(r.line)["result"], r.error) for r in got if r.kind == "call"}
    assert calls == {
        (1, "a"): (0, "A", None), (1, "b"): (1, "B", None), (1, "c"): (2, None, "no result"),
        (2, "a"): (None, None, "calls wait for each other"), (2, "b"): (None, None, "calls wait for each other"),
        (2, "d"): (0, None, "arguments are not JSON"), (2, "e"): (0, None, "unknown tool"),
        (2, "f"): (0, None, "arguments.q is not of type string"), (2, "g"): (0, None, "arguments are not JSON"),
        (None, None): (None, None, "calls wait for each other")}
    assert sorted(r.line for r in got if r.kind == "message") == sorted([
        '{"content":"find é","role":"user"}', '{"content":"both","role":"assistant"}', '{"content":null,"role":"user"}', '{"content":null,"role":"assistant"}'])
    assert sorted((r.call_id, r.error) for r in got if r.kind == "result") == [("a", "repeated result"), ("zz", "no call")]


def test_every_result_is_kept(spark):
    call = (1, 0, "assistant", None, [("a", "find", '{"q":"x"}')], None)
    answers = [(1, 1, "tool", "part", None, "a"), (1, 1, "tool", "part", None, "a"), (1, 2, "tool", "whole", None, "a"), (1, 3, "tool", None, None, "a"),
               (None, 1, "tool", "stray", None, "a"), (None, 1, "tool", "stray", None, "a")]
    got = format_chats(spark.createDataFrame([call, call, *answers], MESSAGES), {"find": SCHEMA}).collect()
    assert [json.loads(r.line)["result"] for r in got if r.kind == "call"] == ["part", "part"]
    assert sorted((str(r.conv_id), r.turn, r.call_id, json.loads(r.line)["content"], r.error) for r in got if r.kind == "result") == [
        ("1", 1, "a", "part", "repeated result"), ("1", 2, "a", "whole", "repeated result"), ("1", 3, "a", None, "repeated result"),
        ("None", 1, "a", "stray", "no call"), ("None", 1, "a", "stray", "no call")]


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame(ROWS[:2] + ROWS[:2], MESSAGES)
    assert format_chats(table.limit(0), {}).collect() == []
    assert format_chats(table, {"find": SCHEMA}).count() == 8
