import json
import random

import pytest
from pyspark.sql.functions import parse_json

from reelwise.llm import jobs
from reelwise.llm.json_schema import find_violations
from reelwise.llm.tool_calls import link_tool_calls, serialise_conversations
from tests.llm.support import table

# All chat turns in this module are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_tool_call(call_id, *depends_on, name="add", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return json.dumps({"id": call_id, "content": content})


def collect_linked_messages(spark, rows):
    messages_df = link_tool_calls(table(spark, rows, TURNS_SCHEMA), TOOLS).orderBy(
        "conv_id", "place"
    )
    return [
        (row.role, json.loads(row.json).get("id"), *row.problems)
        for row in messages_df.collect()
    ]


def test_orders_calls_after_dependencies_and_results_after_calls(spark, without_python):
    arguments = {"z": [1, {"b": None, "a": "é\n"}], "n": 2}
    calls = (
        make_tool_call("d", "b", "c")
        + make_tool_call("c", "a")
        + " I'll check."
        + make_tool_call("b", "a")
        + make_tool_call("a")
    )
    rows = [
        (1, 0, "user", 'Say "hi"'),
        (1, 1, "assistant", f"Wait.{calls}"),
        *(
            (1, 2 + i, "tool", result(call_id, {"y": i, "x": 1.5}))
            for i, call_id in enumerate("cadb")
        ),
        (1, 6, "assistant", make_tool_call("e", "d", arguments=json.dumps(arguments))),
        (1, 7, "tool", result("e", None)),
    ]

    def make_call_and_result(call_id, content, arguments, *depends_on):
        common_fields = {"id": call_id, "name": "add"}
        call_fields = {"role": "tool_call", "arguments": arguments}
        call_fields |= {"depends_on": depends_on} if depends_on else {}
        return common_fields | call_fields, common_fields | {
            "role": "tool",
            "content": content,
        }

    expected = [
        {"role": "user", "content": 'Say "hi"'},
        {"role": "assistant", "content": "Wait. I'll check."},
        *make_call_and_result("a", {"y": 1, "x": 1.5}, {}),
        *make_call_and_result("c", {"y": 0, "x": 1.5}, {}, "a"),
        *make_call_and_result("b", {"y": 3, "x": 1.5}, {}, "a"),
        *make_call_and_result("d", {"y": 2, "x": 1.5}, {}, "b", "c"),
        *make_call_and_result("e", None, arguments, "d"),
    ]
    expected_json = json.dumps(
        {"messages": expected}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    actual_df = serialise_conversations(
        link_tool_calls(table(spark, rows[::-1] + rows, TURNS_SCHEMA), TOOLS)
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (1, 0, expected_json, 12, 5, [])
    ]


def test_flags_every_problem_without_dropping_messages(shuffling_spark):
    turns = [
        ("tool", result("early")),
        (
            "assistant",
            make_tool_call("x", "y")
            + make_tool_call("y", "x")
            + make_tool_call("early")
            + make_tool_call("w", "late", "never"),
        ),
        (
            "assistant",
            make_tool_call("late", name="no")
            + make_tool_call("x", arguments={"n": 0.5})
            + "<tool_call>{",
        ),
        ("tool", result("late")),
        ("tool", result("late", "again")),
        ("tool", result("elsewhere")),
        ("tool", "not json"),
        (None, None),
        ("user", make_tool_call("quoted")),
    ]
    rows = [(None, turn, *message) for turn, message in enumerate(turns)]
    rows += [
        (None, None, "assistant", "x" * 1_000_000),
        (2, 0, "assistant", make_tool_call("elsewhere")),
    ]
    assert collect_linked_messages(shuffling_spark, rows) == [
        ("tool_call", "early"),
        ("tool", "early", "early_result"),
        ("tool_call", "w", "unmet_dependency", "no_result"),
        ("tool_call", "x", "cyclic_dependency", "no_result"),
        ("tool_call", "y", "cyclic_dependency", "no_result"),
        ("tool_call", "late", "unknown_tool"),
        ("tool", "late"),
        ("tool_call", "x", "$.n: type", "duplicate_id"),
        ("tool_call", None, "malformed_call"),
        ("tool", "late", "duplicate_result"),
        ("tool", "elsewhere", "orphan_result"),
        ("tool", None, "malformed_result"),
        ("unknown", None),
        ("user", None),
        ("assistant", None),
        ("tool_call", "elsewhere", "no_result"),
    ]


def test_unknown_and_invalid_fields_are_preserved_and_flagged(spark):
    quoted_args = {"n": 1, "say": 'a \\" </tool_call> b <tool_call>'}
    overflow_result = '{"id":"b","content":1e400}'
    calls = [
        '{"id":"b","name":"add","parameters":{"n":1},"depends_on":"a"}',
        '{"id":"never closed',
        json.dumps({"id": "a", "name": "add", "arguments": quoted_args}),
        '{"id":"c","name":"add","arguments":{"m":1e400,"text":"1e400"}}',
    ]
    turns = [
        ("assistant", "".join(f"<tool_call>{body}</tool_call>" for body in calls)),
        ("tool", '{"id":"a","error":"disk full","is_error":true}'),
        ("tool", overflow_result),
        ("tool", result("c", "1e400")),
    ]
    turns_df = table(
        spark, [(1, turn, *message) for turn, message in enumerate(turns)], TURNS_SCHEMA
    )
    rows = link_tool_calls(turns_df, TOOLS).orderBy("place").collect()
    expected = [
        ({"content": calls[1]}, ["malformed_call"]),
        ({"id": "a", "arguments": quoted_args}, []),
        (
            {"id": "a", "extra": {"error": "disk full", "is_error": True}},
            ["unknown_member"],
        ),
        ({"id": "c", "raw": calls[3]}, ["extreme_number"]),
        ({"id": "c", "content": "1e400"}, []),
        (
            {"id": "b", "depends_on": ["a"], "extra": {"parameters": {"n": 1}}},
            ["unknown_member", "mistyped_member"],
        ),
        ({"id": "b", "raw": overflow_result}, ["extreme_number"]),
    ]
    for row, (fields, problems) in zip(rows, expected, strict=True):
        assert {name: json.loads(row.json)[name] for name in fields} == fields
        assert row.problems == problems


def generate_random_log(rng):
    turns = []
    for _ in range(rng.randint(1, 14)):
        role = rng.choice(["user", "assistant", "tool", "tool"])
        ids = "abcdefg"
        text = (
            result(rng.choice(ids), len(turns))
            if role == "tool"
            else rng.choice(["", "é"])
        )
        for _ in range(rng.randint(0, 4) * (role == "assistant")):
            name = rng.choice(["add"] * 5 + ["no"])
            n = rng.choice([1, 2, "</tool_call>"])
            depends_on = rng.sample(ids, rng.randint(0, 2))
            text += make_tool_call(
                rng.choice(ids), *depends_on, name=name, arguments={"n": n}
            )
        turns.append((role, text))
    return turns


def plain_linker(turns):
    """Link one conversation's tool calls in memory and return its messages and problems."""
    messages, problems, first_calls, dependencies = {}, set(), {}, []
    for turn, (role, text) in enumerate(turns):
        content, open_tag, rest = text.partition("<tool_call>")
        if role != "tool" and (content or not open_tag):
            messages[turn, 0] = {"role": role, "content": content}
        pending, ordered = [], []
        while rest:
            body, end = json.JSONDecoder().raw_decode(rest)
            pending.append(body)
            rest = rest[end:].partition("<tool_call>")[2]
        while ready := [
            call
            for call in pending
            if not {other["id"] for other in pending} & {*call["depends_on"]}
        ]:
            ordered, pending = ordered + ready, [
                body for body in pending if body not in ready
            ]
        problems |= {"cyclic_dependency"} if pending else set()
        for rank, body in enumerate(ordered + pending):
            position, depends_on = (turn, 2 * rank + 1), sorted(body.pop("depends_on"))
            messages[position] = body | {"role": "tool_call"}
            messages[position] |= {"depends_on": depends_on} if depends_on else {}
            dependencies += [(turn, dep_id) for dep_id in depends_on]
            if first_calls.setdefault(body["id"], position) != position:
                problems.add("duplicate_id")
            if body["name"] not in TOOLS or isinstance(body["arguments"]["n"], str):
                problems.add("$.n: type" if body["name"] in TOOLS else "unknown_tool")
    if any(
        dep_id not in first_calls or first_calls[dep_id][0] > turn
        for turn, dep_id in dependencies
    ):
        problems.add("unmet_dependency")

    seen_result_ids = set()
    for turn, body in (
        (n, json.loads(t)) for n, (role, t) in enumerate(turns) if role == "tool"
    ):
        call_position, position, body["role"] = (
            first_calls.get(body["id"]),
            (turn, 0),
            "tool",
        )
        body |= {"name": messages[call_position]["name"]} if call_position else {}
        problems |= set() if call_position else {"orphan_result"}
        if body["id"] in seen_result_ids:
            problems.add("duplicate_result")
        elif call_position:
            position = (call_position[0], call_position[1] + 1)
            problems |= {"early_result"} if turn < call_position[0] else set()
        messages[position] = body
        seen_result_ids.add(body["id"])
    problems |= {"no_result"} if set(first_calls) - seen_result_ids else set()
    return [messages[position] for position in sorted(messages)], sorted(problems)


def test_job_matches_reference_linker_on_random_logs(
    shuffling_spark, tmp_path, without_python
):
    logs = [generate_random_log(random.Random(seed)) for seed in range(200)]
    logs.append(
        [
            ("assistant", make_tool_call("a", "a", arguments={"n": 1})),
            ("tool", result("a")),
        ]
        * 600
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, log in enumerate(logs)
        for turn, message in enumerate(log)
    ]
    table(shuffling_spark, rows, TURNS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    actual_df = jobs.chat_documents(
        shuffling_spark, str(tmp_path), str(tmp_path / "tools.json")
    )
    for row, (messages, problems) in zip(
        sorted(actual_df.collect()), map(plain_linker, logs), strict=True
    ):
        expected_json = json.dumps(
            {"messages": messages}, sort_keys=True, separators=",:", ensure_ascii=False
        )
        assert (json.loads(row.json), row.problems) == (
            {"messages": messages},
            problems,
        )
        assert row.json == expected_json


def test_conversation_is_not_split_regardless_of_turn_numbering(spark):
    rows = [
        (1, 5 * turn + 4, ("user", "assistant")[turn % 2], "hi") for turn in range(52)
    ]
    rows += [(2, turn, "user", "hi") for turn in (0, 1000, 2000, 10**12, None)]
    rows += [(3, turn, "user", "hi") for turn in range(5000)]
    actual_df = serialise_conversations(
        link_tool_calls(table(spark, rows, TURNS_SCHEMA), TOOLS)
    )
    assert sorted(actual_df.select("conv_id", "n_messages").collect()) == [
        (1, 52),
        (2, 5),
        (3, 5000),
    ]


def test_splits_by_message_count_at_user_turn_boundaries(
    shuffling_spark, without_python
):
    roles = {
        turn: "assistant" if turn % 3 or 20 < turn < 70 else "user"
        for turn in range(-2, 99)
    }
    rows = [(None, 1000 * turn, role, f"{turn}") for turn, role in roles.items()]
    rows += [
        (None, turn, "user", f"tie {n}") for turn in (80_000, None) for n in range(200)
    ]
    rows += [(2, 1000 * turn, "user", "short") for turn in range(20)]
    messages_df = link_tool_calls(table(shuffling_spark, rows, TURNS_SCHEMA), TOOLS)
    *parts, short_conversation = (
        serialise_conversations(messages_df, 20).orderBy("conv_id", "part").collect()
    )
    assert (short_conversation.part, short_conversation.n_messages) == (0, 20)
    assert [part.part for part in parts] == list(range(len(parts)))

    messages_by_part = [json.loads(part.json)["messages"] for part in parts]
    ordered_rows = messages_df.where("conv_id IS NULL").orderBy("place").collect()
    assert (
        sum(messages_by_part, []) == [json.loads(row.json) for row in ordered_rows]
        and len(ordered_rows) == 501
    )
    assert all(part[0]["role"] == "user" for part in messages_by_part[1:])
    assert [len(part) for part in messages_by_part if len(part) > 23] == [54]


def test_empty_input_returns_no_rows(spark):
    assert (
        serialise_conversations(
            link_tool_calls(table(spark, [], TURNS_SCHEMA), {})
        ).count()
        == 0
    )


def test_validates_nested_json_schemas(spark):
    schema = {
        "type": "object",
        "required": ["a.b"],
        "additionalProperties": False,
        "properties": {
            "a.b": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 9},
            "mode": {"enum": ["on", 2, None]},
            "tags": {
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2, "pattern": "^t"},
            },
            "flags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    expected = {
        '{"a.b": 1.0, "mode": 2.0, "tags": ["to"], "flags": {"x": true}}': [],
        '{"a.b": null, "mode": null, "tags": "not a list", "flags": 3}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.a.b: required", "$: additionalProperties"],
        '{"a.b": "3", "mode": "2"}': ["$.a.b: type", "$.mode: enum"],
        '{"a.b": 0.5, "flags": {"x": 1}}': [
            "$.a.b: type",
            "$.a.b: minimum",
            "$.flags.*: type",
        ],
        '{"a.b": 9, "tags": ["t", "no", 1]}': [
            "$.a.b: exclusiveMaximum",
            "$.tags: maxItems",
            "$.tags[]: minLength",
            "$.tags[]: pattern",
            "$.tags[]: type",
        ],
    }
    json_df = table(spark, zip(expected), "json string")
    assert (
        dict(
            json_df.select(
                "json", find_violations(parse_json("json"), schema)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("json"), {"items": {"oneOf": []}})
