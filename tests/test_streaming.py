"""Streaming jobs match their batch results regardless of arrival order, micro-batch boundaries and restarts."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, job_name
from tests.support.odd_tables import START
from tests.support.probes import fail_after_writes
from tests.support.tables import Tables
from tests.test_job_results import expected_rows
from threadmill.plans import agents, indexing, memory, responses, threads, traces
from threadmill.sources.saved import AppendOnlyTable
from threadmill.sources.tables import stream_table
from threadmill.streaming.answers import AnswerAssembler
from threadmill.streaming.monitors import track_usage

# Each entry is (job, source table, last table written in a micro-batch).
STREAMS = [
    (indexing.index_sync_stream, "kb_changes", "entries"),
    (memory.memory_store_stream, "memory_calls", "memories"),
    (threads.thread_state_stream, "thread_messages", "messages"),
    (agents.request_reply_stream, "chat_requests", "replies"),
    (responses.chat_answer_stream, "response_lines", "waiting"),
    (responses.query_outcome_stream, "poll_log", "table"),
    (traces.usage_windows_stream, "trace_spans", "table"),
]


@pytest.mark.parametrize(("job", "source", "written"), STREAMS, ids=job_name)
def test_stream_handles_out_of_order_rows_duplicates_and_mid_batch_failure(
    spark, odd, tmp_path, job, source, written
):
    inputs = Tables.write(tmp_path / "inbox", kb_articles=odd.rows("kb_articles"))
    rows = odd.rows(source)

    def run_stream():
        return job(spark, inputs.folder, folder=str(tmp_path / "state"))

    inputs.deliver(source, rows[0::3])
    run_stream()
    inputs.deliver(source, rows[1::3])
    with fail_after_writes(written):
        run_stream()
    inputs.deliver(source, rows[2::3] + rows[::5])
    assert_rows(run_stream(), expected_rows(job, odd))


def test_compaction_preserves_pending_lines_and_bounds_folder_count(
    spark, odd, tmp_path
):
    inputs = Tables.write(tmp_path / "inbox")
    lines = odd.rows("response_lines")
    assembler = AnswerAssembler(spark, tmp_path / "state", max_parts=1)
    for batch in (lines[::3], lines[1::3], lines[2::3]):
        inputs.deliver("response_lines", batch)
        assembler.follow(stream_table(spark, inputs.folder, "response_lines"))
        for name in ("answers", "waiting"):
            assert (
                len(
                    AppendOnlyTable(
                        spark, tmp_path / "state" / name, "request_id BIGINT"
                    ).live_folders()
                )
                <= 2
            )
    assert_rows(assembler.requests(), brute_force.chat_answer_stream(odd))


def test_usage_tracking_drops_spans_beyond_max_lateness(spark, tmp_path):
    inputs = Tables.write(tmp_path / "inbox")
    for span_id, day in enumerate([20, 19, 1]):
        inputs.deliver(
            "trace_spans",
            [
                {
                    "span_id": span_id,
                    "agent_version": 1,
                    "started_at": START.replace(day=day),
                }
            ],
        )
        usage_df = track_usage(
            stream_table(spark, inputs.folder, "trace_spans"),
            tmp_path / "state",
            max_lateness="7 days",
        )
    assert_rows(
        usage_df.select("window_start", "n_requests"),
        [(START.replace(day=day), 1) for day in (19, 20)],
    )
