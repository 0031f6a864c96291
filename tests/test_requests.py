"""Tests for resolving user, thread and session IDs from requests."""

import json

from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from threadmill.plans import threads


def test_normalizes_chat_requests(spark, tables):
    normalized_df = threads.request_normalize(spark, tables.folder)
    expected = [
        (
            row["request_id"],
            row["user"],
            row["thread"],
            row["messages"],
            row["messages"] is not None,
            row["thread"] is None,
        )
        for row in brute_force.requests(tables)
        if row["channel"] == "chat"
    ]
    assert_rows(
        normalized_df.selectExpr(
            "* EXCEPT (new_thread_id)", "new_thread_id IS NOT NULL"
        ),
        expected,
    )


def test_resolves_ids_for_direct_calls(spark, tables):
    requests = {
        row["request_id"]: row
        for row in brute_force.requests(tables)
        if row["channel"] != "chat"
    }
    rows = threads.request_identity(spark, tables.folder).collect()
    assert sorted(row.request_id for row in rows) == sorted(requests)
    for row in rows:
        request = requests[row.request_id]
        custom_inputs = request["custom_inputs"]
        user_id = request["user"]
        conversation_id = request["context"].get("conversation_id")
        thread_id = custom_inputs.get("thread_id", conversation_id or None)
        assert (row.thread_id, row.user_id, row.session_id) == (
            thread_id,
            user_id,
            custom_inputs.get("session_id", conversation_id or thread_id),
        )
        assert bool(row.new_thread_id) == (
            "thread_id" not in custom_inputs and not conversation_id
        )
        resolved_ids = {
            "thread_id": row.new_thread_id or thread_id,
            **({"user_id": user_id} if user_id else {}),
        }
        assert json.loads(row.custom_outputs) == custom_inputs | resolved_ids


def test_generated_thread_ids_are_unique_and_deterministic(spark, odd):
    def collect_new_thread_ids():
        rows = collect_rows(
            threads.request_normalize(spark, odd.folder)
        ) + collect_rows(threads.request_identity(spark, odd.folder))
        return {
            row["request_id"]: row["new_thread_id"]
            for row in rows
            if row["new_thread_id"] is not None
        }

    first_run_ids = collect_new_thread_ids()
    assert len(set(first_run_ids.values())) == len(first_run_ids) > 0
    assert collect_new_thread_ids() == first_run_ids
