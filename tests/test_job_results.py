"""Compare every job that has an exact result with a SQL or brute-force reference implementation."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, job_name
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
from threadmill.plans import (
    evaluation_sql,
    indexing_sql,
    sales_sql,
    threads_sql,
    traces_sql,
)

EXPECTED = {
    indexing.documents_load: indexing_sql.DOCUMENTS_SQL,
    indexing.embed_text: brute_force.embed_text,
    indexing.change_feed: indexing_sql.NET_CHANGES_SQL,
    indexing.article_history: indexing_sql.ARTICLE_REVISIONS_SQL,
    indexing.index_build: indexing_sql.BUILT_INDEX_SQL,
    indexing.index_sync: indexing_sql.SYNCED_INDEX_SQL,
    indexing.index_sync_stream: indexing_sql.STREAMED_INDEX_SQL,
    indexing.index_status: indexing_sql.INDEX_STATUS_SQL,
    indexing.index_reembed: indexing_sql.REBUILT_INDEX_SQL,
    retrieval.similarity_search: brute_force.similarity_search,
    retrieval.synced_index_search: brute_force.synced_index_search,
    retrieval.retrieve_topk: brute_force.retrieve_topk,
    retrieval.search_calls_topk: brute_force.search_calls_topk,
    retrieval.dense_topk: brute_force.dense_topk,
    retrieval.rag_prompt: brute_force.rag_prompt,
    retrieval.rag_answer: brute_force.rag_answer,
    retrieval.retrieval_quality: brute_force.retrieval_quality,
    retrieval.retrieval_drift: brute_force.retrieval_drift,
    memory.memory_validate: brute_force.memory_validate,
    memory.memory_store_upsert: brute_force.memory_store_upsert,
    memory.memory_store_stream: brute_force.memory_store_upsert,
    memory.recent_memories: brute_force.recent_memories,
    memory.memory_search: brute_force.memory_search,
    memory.memory_recall: brute_force.memory_recall,
    memory.memory_search_as_of: brute_force.memory_search_as_of,
    memory.memory_namespace_collisions: brute_force.memory_namespace_collisions,
    threads.thread_merge: threads_sql.MERGED_THREADS_SQL,
    threads.thread_state_stream: threads_sql.MERGED_THREADS_SQL,
    threads.message_route: threads_sql.ROUTES_SQL,
    threads.model_input: threads_sql.MODEL_INPUTS_SQL,
    threads.output_items: threads_sql.CLIENT_ITEMS_SQL,
    threads.tool_call_pairing: threads_sql.PAIRED_CALLS_SQL,
    threads.frequent_questions: threads_sql.FREQUENT_QUESTIONS_SQL,
    threads.thread_checkpoints: brute_force.thread_checkpoints,
    threads.checkpoint_restore: brute_force.checkpoint_restore,
    threads.recent_checkpoints: brute_force.recent_checkpoints,
    threads.checkpoint_compaction: brute_force.checkpoint_compaction,
    threads.thread_resume: brute_force.thread_resume,
    threads.resent_history_trim: brute_force.resent_history_trim,
    agents.calculator_function: brute_force.calculator_function,
    agents.weather_function: brute_force.weather_function,
    agents.tool_dispatch: brute_force.tool_dispatch,
    agents.batch_infer: brute_force.batch_infer,
    agents.request_reply_stream: brute_force.request_reply_stream,
    agents.thread_echo_chat: brute_force.thread_echo_chat,
    agents.memory_agent_batch: brute_force.memory_agent_batch,
    agents.tool_agent_batch: brute_force.tool_agent_batch,
    agents.assistant_batch: brute_force.assistant_batch,
    responses.response_text: brute_force.response_text,
    responses.response_format: brute_force.response_format,
    responses.event_decode: brute_force.event_decode,
    responses.response_collect: brute_force.response_collect,
    responses.chat_answer_assemble: brute_force.chat_answer_assemble,
    responses.chat_answer_stream: brute_force.chat_answer_stream,
    responses.endpoint_health_daily: brute_force.endpoint_health_daily,
    responses.query_outcome: brute_force.query_outcome,
    responses.query_outcome_stream: brute_force.query_outcome,
    responses.data_agent_answers: brute_force.data_agent_answers,
    traces.trace_sessions: traces_sql.SESSION_TOTALS_SQL,
    traces.tool_usage_daily: traces_sql.DAILY_TOOL_USAGE_SQL,
    traces.version_comparison: traces_sql.VERSION_COMPARISON_SQL,
    traces.span_tree: traces_sql.SPAN_TREES_SQL,
    traces.article_retrieval_stats: traces_sql.ARTICLE_USAGE_SQL,
    traces.stale_retrievals: traces_sql.STALE_FETCHES_SQL,
    traces.usage_windows_stream: traces_sql.HOURLY_USAGE_SQL,
    evaluation.agent_evaluation: brute_force.agent_evaluation,
    evaluation.eval_summary: brute_force.eval_summary,
    evaluation.logged_answer_scores: evaluation_sql.LOGGED_SCORES_SQL,
    evaluation.scorer_agreement: evaluation_sql.SCORER_AGREEMENT_SQL,
    sales.read_valid_sales: sales_sql.VALID_SALES_SQL,
    sales.sales_load: sales_sql.VALID_SALES_SQL,
    sales.sales_rejects: sales_sql.REJECTED_SALES_SQL,
    sales.sales_query: sales_sql.SALES_2025_SQL,
    sales.sales_top_products: sales_sql.TOP_PRODUCTS_SQL,
    sales.sales_rep_ranking: sales_sql.REP_RANKING_SQL,
    sales.sales_subtotals: sales_sql.SUBTOTALS_SQL,
    sales.sales_monthly_trend: sales_sql.MONTHLY_TREND_SQL,
    sales.table_profile: sales_sql.TABLE_PROFILE_SQL,
    sales.row_count: sales_sql.ROW_COUNTS_SQL,
}

# Jobs that switch to a different plan for hot keys or large inputs.
SPLITTING_JOBS = [
    indexing.article_history,
    retrieval.retrieve_topk,
    retrieval.search_calls_topk,
    retrieval.dense_topk,
    memory.memory_search,
    memory.memory_search_as_of,
    memory.memory_namespace_collisions,
    threads.thread_merge,
    threads.output_items,
    threads.tool_call_pairing,
    threads.thread_checkpoints,
    threads.checkpoint_restore,
    threads.thread_resume,
    agents.tool_dispatch,
    agents.thread_echo_chat,
    agents.memory_agent_batch,
    agents.assistant_batch,
    responses.event_decode,
    responses.response_collect,
    responses.chat_answer_assemble,
    responses.chat_answer_stream,
    responses.endpoint_health_daily,
    traces.span_tree,
    traces.stale_retrievals,
    evaluation.logged_answer_scores,
    sales.sales_rep_ranking,
]


def expected_rows(job, tables):
    reference = EXPECTED[job]
    return tables.sql(reference) if isinstance(reference, str) else reference(tables)


@pytest.mark.parametrize("job", EXPECTED, ids=job_name)
def test_job_matches_reference(spark, job, tables):
    assert_rows(job(spark, tables.folder), expected_rows(job, tables))


@pytest.mark.parametrize("job", SPLITTING_JOBS, ids=job_name)
def test_job_matches_reference_when_hot_keys_are_split(spark, job, odd_and_split):
    assert_rows(job(spark, odd_and_split.folder), expected_rows(job, odd_and_split))
