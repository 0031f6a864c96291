"""Tests that the full assistant preserves request order. All chat turns here are synthetic test data."""

import json
from datetime import timedelta

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.odd_tables import START
from tests.support.probes import fail_after_writes
from tests.support.tables import Tables
from threadmill.models.standins import SCRIPTED_MODEL
from threadmill.operators.span_trees import build_span_trees
from threadmill.plans import agents, indexing

CAR_RECALL_REPLY = (
    'Found 2 relevant memories:\n- [car]: {"info": "red"}\n- [pet]: {"info": "cat"}'
)


class UnpredictableModel:
    """The scripted model without its predictability guarantee, which forces requests to run sequentially."""

    respond = SCRIPTED_MODEL.respond


def requests(*turns):
    """Yield requests for a single user, ten minutes apart, from (thread_id, content) pairs."""
    for request_id, (thread_id, content) in enumerate(turns, 1):
        metadata = {
            "request_id": request_id,
            "thread_id": thread_id,
            "user_id": "ann",
            "channel": "chat",
        }
        received_at = START + timedelta(minutes=10 * request_id)
        yield {
            **metadata,
            "received_at": received_at,
            "messages": [{"role": "user", "content": content}],
        }


def collect_recall_outputs(assistant):
    outputs = assistant.items().filter(
        "name = 'get_user_memory' AND item_type = 'function_call_output'"
    )
    return [row.content for row in outputs.orderBy("request_id").collect()]


@pytest.fixture
def forgetful(tmp_path):
    turns = zip(
        "abac",
        [
            "recall pet",
            "remember pet: cat",
            "add 1 and 1; remember car: red",
            "recall car",
        ],
    )
    return Tables.write(tmp_path / "tables", chat_requests=list(requests(*turns)))


def test_items_traces_responses_and_memory_match_sequential_replay(spark, tables):
    assistant = agents.build_assistant(spark, tables.folder).run()
    items, spans, memories = brute_force.assistant_replay(tables)
    actual = sorted(assistant.items().drop("call_id").collect())
    assert [
        (*row[:4], row.arguments and json.loads(row.arguments), *row[5:])
        for row in actual
    ] == sorted(items)
    columns = "request_id span_index parent_index session_id span_type tool n_input article_id score".split()
    assert_rows(assistant.spans().select(*columns), spans)
    assert build_span_trees(assistant.spans()).filter("orphaned OR depth > 2").isEmpty()
    assert_rows(
        assistant.store.memories().select("namespace", "memory_key", "value_json"),
        memories,
    )
    responses = {row.request_id: row for row in assistant.responses().collect()}
    for request in brute_force.requests(tables):
        response = responses.pop(request["request_id"])
        expected = {} if request["channel"] == "chat" else request["custom_inputs"]
        expected |= {"thread_id": request["thread"] or response.new_thread_id}
        expected |= {"user_id": request["user"]} if request["user"] else {}
        assert json.loads(response.custom_outputs) == expected
        assert bool(response.new_thread_id) != bool(response.thread_id)
        assert response.n_items == sum(item[0] == response.request_id for item in items)
    assert not responses


def test_recall_reads_only_earlier_saves_with_unpredictable_model(spark, forgetful):
    assistant = agents.build_assistant(
        spark, forgetful.folder, model=UnpredictableModel()
    ).run()
    assert collect_recall_outputs(assistant) == [
        "No memories found for this user.",
        CAR_RECALL_REPLY,
    ]


def test_failure_after_saving_memories_does_not_change_recall_on_resume(
    spark, forgetful, tmp_path
):
    with fail_after_writes("progress"):
        agents.assistant_items(spark, forgetful.folder, tmp_path / "state")
    resumed = agents.build_assistant(spark, forgetful.folder, tmp_path / "state").run()
    assert collect_recall_outputs(resumed) == [
        "No memories found for this user.",
        CAR_RECALL_REPLY,
    ]


def test_custom_outputs_resume_new_thread_on_synced_index_despite_tracing_failure(
    spark, tmp_path, monkeypatch
):
    change = {
        "article_id": 2,
        "commit_version": 1,
        "change_type": "insert",
        "content": "Backups run nightly.",
    }
    tables = Tables.write(
        tmp_path / "tables",
        chat_requests=list(requests((None, "backups?"))),
        kb_changes=[change],
    )
    settings = {"folder": tmp_path / "state", "index_folder": f"{tmp_path}/index"}
    indexing.index_sync(spark, tables.folder, settings["index_folder"])
    with monkeypatch.context() as patch:
        patch.setattr("threadmill.operators.assistant.request_spans", None)
        first_response = agents.assistant_responses(
            spark, tables.folder, **settings
        ).first()
    follow_up = {
        "request_id": 2,
        "channel": "api",
        "custom_inputs": json.loads(first_response.custom_outputs),
    }
    tables.deliver(
        "chat_requests",
        [{**request, **follow_up} for request in requests((None, "thanks"))],
    )
    spans = agents.assistant_traces(spark, tables.folder, **settings).filter(
        "span_type IN ('CHAT_MODEL', 'FETCH')"
    )
    expected = [(1, 2, None), (1, None, 2), (1, 4, None), (2, 7, None)]
    assert_rows(spans.select("request_id", "n_input", "article_id"), expected)
