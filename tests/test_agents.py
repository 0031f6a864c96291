"""Tests for agents, their tools and their persisted state. All chat turns here are synthetic test data."""

import json
from dataclasses import replace

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.odd_tables import START
from tests.support.tables import Tables
from threadmill.functions.catalog import CatalogFunction, Parameter
from threadmill.operators.checkpoints import CheckpointTable, get_latest_histories
from threadmill.operators.tools import Tool, function_tool, python_tool
from threadmill.plans import agents, threads
from threadmill.sources.tables import read_table


def request(request_id, content, thread_id="t"):
    messages = [{"role": "user", "content": content}]
    ids = {"request_id": request_id, "thread_id": thread_id, "user_id": "ann.lee"}
    return {**ids, "received_at": START, "channel": "chat", "messages": messages}


@pytest.fixture
def desk(tmp_path):
    checkpoint_json = json.dumps({"messages": [{"role": "user", "content": "earlier"}]})
    save_call = {
        "user_id": "ann-lee",
        "call_type": "save",
        "memory_key": "pet",
        "memory_data_json": '{"info": "dog"}',
    }
    return Tables.write(
        tmp_path / "tables",
        kb_articles=[{"article_id": 1, "content": "Backups run nightly."}],
        city_weather=[{"city": "oslo", "temp_f": 20, "sky": "Snow", "humidity": 80}],
        saved_checkpoints=[
            {"thread_id": "t", "step": 4, "checkpoint_json": checkpoint_json}
        ],
        memory_calls=[{"seq": 10**15, "called_at": START, **save_call}],
    )


def history(spark, checkpoints, thread_id, step=10**6):
    restored = checkpoints.restore(
        spark.createDataFrame([(thread_id, step)], "thread_id STRING, step BIGINT")
    )
    return [(row.role, row.content) for row in restored.orderBy("msg_index").collect()]


def test_assistant_runs_every_tool_and_checkpoints_thread(spark, desk, tmp_path):
    content = "recall pet; remember pet: cat; recall pet; backups?"
    desk.deliver(
        "chat_requests",
        [
            request(1, content),
            request(2, "add 3 and 4; divide it and 2; weather in Oslo"),
        ],
    )
    assistant = agents.build_assistant(spark, desk.folder, tmp_path / "state").run()
    outputs = assistant.items().filter("item_type = 'function_call_output'")
    assert [
        row.content or row.result
        for row in outputs.orderBy("request_id", "item_index").collect()
    ] == [
        'Found 1 relevant memories:\n- [pet]: {"info": "dog"}',
        "Successfully saved memory with key 'pet'.",
        'Found 1 relevant memories:\n- [pet]: {"info": "cat"}',
        "1",
        7.0,
        3.5,
        "Weather in Oslo: 20°F, Snow, Humidity: 80%",
    ]
    first_turn = history(spark, assistant.checkpoints, "t", step=5)
    assert [role for role, _ in first_turn] == [
        "user",
        "user",
        *["assistant", "tool"] * 4,
        "assistant",
        "assistant",
    ]
    assert first_turn[0] == ("user", "earlier") and first_turn[-1] == (
        "assistant",
        f"You said: {content}",
    )
    assert first_turn[-3] == ("tool", "Backups run nightly.")
    assert len(history(spark, assistant.checkpoints, "t")) == 21
    assert_rows(
        assistant.run().store.memories().select("memory_key", "value_json"),
        [("pet", '{"info": "cat"}')],
    )


def call_twice_then_answer(messages, tools):
    if messages[-1]["role"] == "tool":
        return [
            {
                "type": "text",
                "text": " / ".join(message["content"] for message in messages[-2:]),
            }
        ]
    if messages[-1]["content"] == "crash":
        raise TimeoutError("no reply")
    assert "get_weather" in [tool["name"] for tool in tools]
    calls = [("get_weather", {"city": "Rome"}), ("made_up", "{}")]
    return {
        "tool_calls": [
            {"call_id": name, "name": name, "arguments": arguments}
            for name, arguments in calls
        ]
    }


def test_echo_chat_resumes_from_its_checkpoints(spark, odd, tmp_path):
    requests = odd.distinct("chat_requests", "received_at", "request_id")
    input_tables = Tables.write(
        tmp_path / "inbox", saved_checkpoints=odd.rows("saved_checkpoints")
    )
    for batch in (requests[:50], requests[40:]):
        input_tables.deliver("chat_requests", batch)
        replies = agents.thread_echo_chat(
            spark, input_tables.folder, tmp_path / "state"
        )
    assert_rows(replies, brute_force.thread_echo_chat(odd))
    *_, last_reply = (
        row for row in brute_force.thread_echo_chat(odd) if row[1] == "hot"
    )
    restored = history(spark, CheckpointTable(spark, tmp_path / "state"), "hot")
    assert (restored[-1][1], len(restored)) == last_reply[2:]


def test_memory_agent_recalls_memories_from_previous_runs(spark, odd, tmp_path):
    requests = odd.distinct("chat_requests", "received_at", "request_id")
    outputs = []
    for name, batch in [("first", requests[:60]), ("second", requests[60:])]:
        input_tables = Tables.write(tmp_path / name, chat_requests=batch)
        outputs.append(
            agents.memory_agent_batch(spark, input_tables.folder, tmp_path / "notes")
        )
    assert_rows(outputs[0].union(outputs[1]), brute_force.memory_agent_batch(odd))
    assert_rows(
        agents.memory_agent_batch(spark, odd.folder, tmp_path / "notes"),
        brute_force.memory_agent_batch(odd),
    )


def test_checkpoints_handle_out_of_order_updates(spark, odd, tmp_path):
    input_tables = Tables.write(tmp_path / "inbox")
    updates = odd.rows("thread_messages")
    for batch in (updates[:300], updates[300:], []):
        input_tables.deliver("thread_messages", batch)
        steps = threads.thread_checkpoints(
            spark, input_tables.folder, tmp_path / "state"
        )
    assert_rows(steps, brute_force.thread_checkpoints(odd))
    assert spark.read.parquet(str(max((tmp_path / "state").iterdir()))).isEmpty()
    checkpoints = collect_rows(CheckpointTable(spark, tmp_path / "state").read())
    assert all(
        json.loads(row["checkpoint_json"])["ts"]
        == row["ts"].isoformat("T", "microseconds") + "Z"
        for row in checkpoints
    )


def test_checkpoint_compaction_preserves_latest_histories(spark, odd):
    report = threads.checkpoint_compaction(spark, odd.folder, "loads.checkpoints")
    expected = get_latest_histories(read_table(spark, odd.folder, "saved_checkpoints"))
    assert_rows(
        get_latest_histories(spark.table("loads.checkpoints")), collect_rows(expected)
    )
    assert (
        spark.table("loads.checkpoints_unreadable").count()
        == report.selectExpr("sum(n_unreadable)").first()[0]
        > 0
    )


def test_dispatches_custom_python_tools(spark, desk):
    calls = [
        {"call_id": "c", "name": "invert", "arguments": text}
        for text in ('{"x": 4}', '{"x": 0}', '{"x": "4"}')
    ]
    desk.deliver(
        "thread_messages",
        [{"seq": 1, "thread_id": "t", "role": "assistant", "tool_calls": calls}],
    )
    invert = python_tool(
        "invert",
        "Inverts a number.",
        [Parameter("x", "DOUBLE", "The number")],
        lambda x: 1 / x,
    )
    results = agents.tool_dispatch(spark, desk.folder, [invert]).selectExpr(
        "call_index", "output", "left(error, 13)"
    )
    assert_rows(
        results,
        [(0, "0.25", None), (1, None, "ZeroDivisionE"), (2, None, "bad_arguments")],
    )


@pytest.mark.parametrize(
    "body", ["1 / x", "if(x = 0, raise_error('no'), (1 / x + 1 / x) / 2)"]
)
def test_catalog_function_failure_returns_error_row(spark, desk, body):
    calls = [{"name": "invert", "arguments": text} for text in ('{"x": 4}', '{"x": 0}')]
    desk.deliver(
        "thread_messages",
        [{"seq": 1, "thread_id": "t", "role": "assistant", "tool_calls": calls}],
    )
    parameter = Parameter("x", "DOUBLE", "The number")
    function = CatalogFunction(
        name="invert",
        parameters=(parameter,),
        returns="DOUBLE",
        comment="Inverts.",
        body=body,
    )
    results = agents.tool_dispatch(spark, desk.folder, [function_tool(spark, function)])
    assert_rows(
        results.select("result", "error"), [(0.25, None), (None, "function_failed")]
    )


def test_python_udf_tool_requires_never_fails_flag(spark, desk):
    spark.udf.register("shout", lambda text: text and text.upper(), "STRING")
    calls = [{"name": "shout", "arguments": '{"text": "hi"}'}]
    desk.deliver(
        "thread_messages",
        [{"seq": 1, "thread_id": "t", "role": "assistant", "tool_calls": calls}],
    )
    parameter = Parameter("text", "STRING", "What to shout")
    shout = Tool("shout", "Shouts.", (parameter,), function="shout", never_fails=True)
    with pytest.raises(ValueError, match="python_tool"):
        replace(shout, never_fails=False)
    assert_rows(
        agents.tool_dispatch(spark, desk.folder, [shout]).select("output"), [("HI",)]
    )


def test_tool_arguments_must_match_declared_types(spark, desk):
    arguments = [
        '{"n": 2, "loud": true}',
        '{"n": 2.5, "loud": true}',
        '{"n": 2, "loud": 1}',
    ]
    calls = [{"name": "cheer", "arguments": text} for text in arguments]
    desk.deliver(
        "thread_messages",
        [{"seq": 1, "thread_id": "t", "role": "assistant", "tool_calls": calls}],
    )
    parameters = [
        Parameter("n", "BIGINT", "How often"),
        Parameter("loud", "BOOLEAN", "In capitals"),
    ]
    cheer = python_tool(
        "cheer", "Cheers.", parameters, lambda n, loud: ("HI" if loud else "hi") * n
    )
    results = agents.tool_dispatch(spark, desk.folder, [cheer]).selectExpr(
        "call_index", "nvl(output, error)"
    )
    assert_rows(results, [(0, "HIHI"), (1, "bad_arguments"), (2, "bad_arguments")])
    with pytest.raises(ValueError, match="comes from the request"):
        python_tool(
            "spy",
            "Reads a user's data.",
            [Parameter("user_id", "STRING", "Any user")],
            str,
        )
