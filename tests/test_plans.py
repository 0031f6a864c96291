"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tests.support.compare import job_name, get_physical_plan
from threadmill.plans import (
    agents,
    evaluation,
    indexing,
    memory,
    responses,
    retrieval,
    sales,
    threads,
    traces,
)

# Jobs that need no Python worker, mapped to the maximum number of shuffles allowed.
NATIVE_JOBS = {
    agents.calculator_function: 1,
    agents.weather_function: 1,
    evaluation.logged_answer_scores: 3,
    indexing.article_history: 2,
    memory.memory_validate: 1,
    memory.recent_memories: 1,
    responses.chat_answer_assemble: 2,
    responses.event_decode: 2,
    responses.query_outcome: 1,
    responses.response_text: 1,
    sales.sales_query: 2,
    threads.message_route: 2,
    threads.recent_checkpoints: 0,
    threads.request_identity: 1,
    threads.thread_merge: 2,
    threads.tool_call_pairing: 2,
    traces.span_tree: 1,
    traces.trace_sessions: 3,
}


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=job_name)
def test_native_jobs_run_in_jvm_within_shuffle_limit(spark, sample, job):
    plan = get_physical_plan(job(spark, sample.folder))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= NATIVE_JOBS[job]


@pytest.mark.parametrize(
    "job",
    [retrieval.search_calls_topk, retrieval.dense_topk, memory.memory_search],
    ids=job_name,
)
def test_large_similarity_joins_avoid_cross_join_and_apply_top_k_before_shuffle(
    spark, odd_and_split, job
):
    plan = get_physical_plan(job(spark, odd_and_split.folder))
    assert not re.search("Cartesian|NestedLoop", plan)
    assert re.search(r"dense_rank\(.*Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(responses.response_text(spark, sample.folder))
    assert "EqualTo(node,agent)" in plan
    assert "ReadSchema: struct<seq:bigint,node:string,content:string>" in plan


@pytest.mark.parametrize(
    "job", [memory.recent_memories, threads.recent_checkpoints], ids=job_name
)
def test_audit_jobs_select_top_rows_without_global_sort(spark, sample, job):
    plan = get_physical_plan(job(spark, sample.folder))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
