import json

from pricetide.llm.tool_calls import ORDER, fault, link_tool_calls

SCHEMAS = {"find": {"type": "object", "required": ["q"], "additionalProperties": False, "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}


def call(name, tool="find", **arguments):
    return {"id": name, "name": tool, "arguments": arguments}


def said(*calls):
    return json.dumps({"content": "é", "tool_calls": calls})


def answer(name):
    return json.dumps({"tool_call_id": name, "content": f"of {name}"})


def test_schema_faults():
    assert fault({"q": "x", "n": 2}, SCHEMAS["find"]) is None
    assert fault({"q": {"$result": "a"}}, SCHEMAS["find"]) is None
    assert fault({"n": 2}, SCHEMAS["find"]) == "arguments.q is missing"
    assert fault({"q": "x", "n": True}, SCHEMAS["find"]) == "arguments.n is not of type integer"
    assert fault({"q": "x", "z": 1}, SCHEMAS["find"]) == "arguments.z is unknown"
    assert fault([1, "a"], {"items": {"type": "number"}}) == "arguments[1] is not of type number"


def test_links_and_order(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", "hi"), (1, 1, "tool", answer("b")), (1, 2, "assistant", said(call("b", q={"$result": "c"}), call("a", q="x"))),
        (1, 3, "tool", answer("a")), (1, 4, "assistant", said(call("c", q="y", n="two"))), (1, 5, "tool", answer("c")), (1, 6, "assistant", "{not json"),
        (2, 0, "assistant", said(call("a", q={"$result": "a"}), call("d", "other"), call("e", q={"$result": "zz"}))), (2, 1, "tool", answer("nobody")), (2, 2, "tool", None),
        (3, 0, None, None), (3, 0, None, None), (4, 0, "assistant", said(call("a", q="1"))), (4, 0, "assistant", said(call("a", q="1"))), (4, 1, "tool", answer("a")), (None, 0, "user", "x"),
    ]
    messages = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn int, role string, text string, level int")
    found = link_tool_calls(messages, SCHEMAS).orderBy("conv_id", *ORDER).collect()
    told = [(r["kind"], r["call_id"], r["problem"]) for r in found if r["conv_id"] == 1]
    assert told == [("message", None, None), ("message", None, None), ("call", "a", None), ("result", "a", None), ("message", None, None),
                    ("call", "c", "arguments.n is not of type integer"), ("result", "c", None), ("call", "b", None), ("result", "b", None), ("message", None, None)]
    assert found[2]["json"] == '{"arguments":{"q":"x"},"id":"a","name":"find"}' and found[1]["json"] == '{"content":"é","role":"assistant"}'
    problems = sorted((r["kind"], r["call_id"] or "", r["problem"]) for r in found if r["conv_id"] == 2 and r["problem"])
    assert problems == [("call", "a", "needs a call that can't come first"), ("call", "d", "unknown tool"), ("call", "e", "needs a call that can't come first"),
                        ("result", "", "no call id"), ("result", "nobody", "repeated id or no call")]
    assert len([r for r in found if r["conv_id"] == 3]) == 2
    assert [r["problem"] for r in found if r["conv_id"] == 4 and r["kind"] == "call"] in ([None, "repeated id"], ["repeated id", None])
    assert link_tool_calls(messages.limit(0), SCHEMAS).count() == 0


def test_odd_texts_and_schemas(spark):
    # Broken messages made up for the test: half a surrogate pair, deep nesting, numbers that JSON lacks.
    half = '{"content": "\\ud800", "tool_calls": [{"id": "\\udfff", "name": "find", "arguments": {"q": "\\ud800", "\\ud801": 1}}]}'
    deep, long = '{"a":' * 50_000 + "1" + "}" * 50_000, "word " * 200_000
    nested = json.dumps({"tool_calls": [call("a", q="x"), {"id": "b", "name": "find", "arguments": "[" * 50_000}]})
    texts = [half, deep, '{"tool_calls": [{"id": "a", "arguments": {"q": NaN}}]}', long, nested]
    messages = spark.createDataFrame([(1, k, "assistant", t) for k, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    found = link_tool_calls(messages, SCHEMAS).orderBy(*ORDER).collect()
    plain = {r["turn"]: json.loads(r["json"])["content"] for r in found if r["kind"] == "message"}
    assert plain == {0: "\ud800", 1: deep, 2: texts[2], 3: long, 4: ""}
    assert [(r["call_id"], r["problem"]) for r in found if r["kind"] == "call"] == [
        ("\\udfff", "arguments.\\ud801 is unknown"), ("a", "no result"), ("b", "arguments is not of type object")]
    either = {"type": ["string", "null"]}
    assert fault(None, either) is None and fault(1, either) == "arguments is not of type string or null"
    assert fault({"a": 1}, {"properties": {"a": False}}) == "arguments.a is not allowed" and fault([1], {"items": True}) is None
