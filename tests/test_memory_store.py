"""Tests for the persisted long-term memory store. All users and facts are synthetic."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.odd_tables import START
from threadmill.models.embedders import (
    DEFAULT_EMBEDDER,
    EmbedderMismatch,
    HashingEmbedder,
)
from threadmill.operators.memory import (
    MemoryStore,
    extract_logged_saves,
    extract_logged_searches,
)
from threadmill.sources.schemas import SCHEMAS
from threadmill.sources.tables import read_table


def test_rejects_are_deduplicated_and_users_are_isolated_without_dot_rewriting(
    spark, odd, tmp_path
):
    calls_df = read_table(spark, odd.folder, "memory_calls")
    store = (
        MemoryStore(spark, tmp_path, rewrite_dots=False)
        .merge_log(calls_df)
        .merge_log(calls_df)
    )
    rejected = [
        (seq, status)
        for seq, _, _, status, _ in brute_force.memory_validate(odd)
        if status != "saved"
    ]
    assert_rows(store.rejects().select("seq", "status"), rejected)
    expected = {
        ("user_memories." + save["user_id"], save["memory_key"])
        for save in brute_force.accepted_saves(odd)
    }
    assert_rows(store.memories().select("namespace", "memory_key"), expected)


def test_log_and_tool_call_replays_do_not_overwrite_each_other(spark, tmp_path):
    def create_save_df(seq, pet):
        row = (seq, START, "ann", "save", "pet", f'{{"is": "{pet}"}}', None)
        return spark.createDataFrame([row], SCHEMAS["memory_calls"])

    store = MemoryStore(spark, tmp_path)
    tool_call_df = extract_logged_saves(create_save_df(0, "cat")).selectExpr(
        "*", "array(1L) AS turn"
    )
    store.merge_log(create_save_df(5, "dog")).put(tool_call_df)
    assert (
        store.merge_log(create_save_df(5, "dog")).memories().first().value_json
        == '{"is": "cat"}'
    )
    store.merge_log(create_save_df(6, "owl")).put(tool_call_df)
    assert store.memories().first().value_json == '{"is": "owl"}'


def test_embedder_migration(spark, odd, tmp_path):
    calls_df = read_table(spark, odd.folder, "memory_calls")
    low_dim_store = MemoryStore(spark, tmp_path, HashingEmbedder(width=8)).merge_log(
        calls_df
    )
    with pytest.raises(EmbedderMismatch):
        MemoryStore(spark, tmp_path)
    low_dim_store.move_to(DEFAULT_EMBEDDER)
    hits_df = MemoryStore(spark, tmp_path).search(extract_logged_searches(calls_df))
    expected = brute_force.memory_search(odd)
    assert_rows(
        hits_df.select("query_id", "hit_rank", "memory_key", "value_json", "score"),
        expected,
    )
