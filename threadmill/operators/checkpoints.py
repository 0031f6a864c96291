"""Short-term memory: checkpoints of thread state.

A *dump* is a table of JSON documents that each contain a thread's full history. :class:`CheckpointTable`
resumes from a dump but stores only each step's incremental writes, so its size is linear in thread
length and no row has to hold an entire thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first, expr

from threadmill.functions.messages import as_messages, array_size_or_zero, message
from threadmill.functions.strict_json import with_parsed_json
from threadmill.functions.times import to_json_micros, parse_zoned_timestamp
from threadmill.operators.lookup import skew_safe_semi_join, lookup
from threadmill.operators.ordered import OrderedGroups, running_max, running_sum
from threadmill.operators.threads import merge_threads, build_thread_steps
from threadmill.session import materialize, materialize_if_large, spread
from threadmill.sources.saved import UpsertTable
from threadmill.sources.schemas import CHAT_TURNS_TYPE, TOOL_CALLS_TYPE

_WRITES_TYPE = f"""ARRAY<STRUCT<
    message_id: STRING, role: STRING, content: STRING, tool_calls: {TOOL_CALLS_TYPE}, tool_call_id: STRING>>"""


def parse_dump(dump: DataFrame) -> DataFrame:
    """Parse checkpoint JSON into ``is_object``, ``ts`` and ``history``. Unreadable checkpoints have a null history."""
    return with_parsed_json(
        dump,
        "checkpoint_json",
        "_state",
        f"STRUCT<ts: STRING, messages: {CHAT_TURNS_TYPE}>",
    ).selectExpr(
        "* EXCEPT (_state)",
        "_state IS NOT NULL AS is_object",
        f"{parse_zoned_timestamp('_state.ts')} AS ts",
        "_state.messages AS history",
    )


def get_latest_checkpoints(dump: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` checkpoints by JSON timestamp, ranked in ``place``. Null timestamps sort first."""
    parsed = parse_dump(dump).filter("is_object").drop("is_object", "history")
    latest = parsed.orderBy(desc_nulls_first("ts"), "thread_id", "step").limit(n)
    return latest.selectExpr(
        "row_number() OVER (ORDER BY ts DESC NULLS FIRST, thread_id, step) AS place",
        "*",
    )


def get_latest_histories(dump: DataFrame) -> DataFrame:
    """Return the ``step``, ``ts`` and ``history`` of each thread's latest readable checkpoint, by step."""
    return (
        parse_dump(dump)
        .filter("history IS NOT NULL")
        .groupBy("thread_id")
        .agg(expr("max_by(struct(step, ts, history), step) AS latest"))
        .selectExpr("thread_id", "latest.*")
    )


def compact_dump(dump: DataFrame) -> DataFrame:
    """Keep each thread's latest readable checkpoint, if any, and count the superseded and unreadable ones."""
    checkpoint_struct = "struct(step, checkpoint_json, size(history) AS n_messages)"
    return (
        parse_dump(dump)
        .groupBy("thread_id")
        .agg(
            expr(
                f"max_by({checkpoint_struct}, step) FILTER (WHERE history IS NOT NULL) AS kept"
            ),
            expr("greatest(count(history) - 1, 0) AS n_superseded"),
            expr("count(*) - count(history) AS n_unreadable"),
        )
        .selectExpr("thread_id", "kept.*", "n_superseded", "n_unreadable")
    )


def find_unreadable_checkpoints(dump: DataFrame) -> DataFrame:
    """Return the dump rows that have no parseable history and so can't be used to resume a thread."""
    return parse_dump(dump).filter("history IS NULL").selectExpr(*dump.columns)


def _with_saved_history(requests: DataFrame, dump: DataFrame) -> DataFrame:
    joined = lookup(requests, get_latest_histories(dump), "thread_id")
    return joined.selectExpr(
        "request_id",
        "nvl(history, array()) AS history",
        "nvl(messages, array()) AS messages",
    )


def resume_threads(requests: DataFrame, dump: DataFrame) -> DataFrame:
    """Prepend the saved thread history to each request and explode to one row per message, tagged with ``origin``."""
    return (
        _with_saved_history(requests, dump)
        .selectExpr(
            "request_id",
            "size(history) AS n_saved",
            "posexplode(concat(history, messages)) AS (place, turn)",
        )
        .selectExpr(
            "request_id",
            "bigint(place) AS msg_index",
            "if(place < n_saved, 'saved', 'new') AS origin",
            "turn.*",
        )
    )


def trim_resent_messages(requests: DataFrame, dump: DataFrame) -> DataFrame:
    """Return each request's ``new_messages`` after removing the prefix it shares with the saved thread history."""
    matches_history = """transform(messages, (sent, i) ->
        i < size(history) AND sent.role <=> get(history, i).role AND sent.content <=> get(history, i).content)"""
    return (
        _with_saved_history(requests, dump)
        .selectExpr(
            "*",
            f"int(array_position(array_append({matches_history}, false), false) - 1) AS n_resent",
        )
        .selectExpr(
            "request_id",
            "size(history) AS n_saved",
            "size(messages) AS n_sent",
            "n_resent",
            "slice(messages, n_resent + 1, size(messages)) AS new_messages",
        )
    )


def _summary_exprs(messages: str) -> list[str]:
    """Build SQL expressions for the summary columns of a message array."""
    return [
        f"bigint({array_size_or_zero(messages)}) AS n_messages",
        f"aggregate({messages}, 0L, (total, item) -> total + nvl(char_length(item.content), 0)) AS n_chars",
        f"try_element_at({messages}, -1).role AS last_role",
        f"try_element_at({messages}, -1).content AS last_content",
    ]


def _replay_writes(steps: DataFrame) -> DataFrame:
    """Reconstruct thread histories by replaying the writes of the given steps."""
    explode_expr = f"posexplode(from_json(checkpoint_json, 'writes {_WRITES_TYPE}').writes) AS (place, written)"
    updates = steps.selectExpr("*", explode_expr).selectExpr(
        "thread_id", "struct(step, place) AS seq", "written.*"
    )
    merged = merge_threads(
        materialize_if_large(updates), ["role", "content", "tool_calls", "tool_call_id"]
    )
    return merged.drop("first_seq", "last_seq")


class CheckpointTable:
    """Stores one checkpoint per thread and step under ``path``, so history can be restored as of any step.

    ``checkpoint_json`` holds the step's timestamp and the messages it wrote. The other columns summarize the
    history after that step, and ``source_id`` identifies the originating update or request. A thread that
    isn't in the table yet is initialized from ``dump``, if present there.
    """

    def __init__(self, spark: SparkSession, path: str, dump: DataFrame | None = None):
        self._table = UpsertTable(
            spark,
            path,
            """thread_id STRING, step BIGINT, source_id BIGINT, ts TIMESTAMP, n_messages BIGINT, n_chars BIGINT,
               last_role STRING, last_content STRING, checkpoint_json STRING""",
            ["thread_id", "step"],
        )
        empty_dump = (
            self.read().selectExpr("thread_id", "step", "checkpoint_json").limit(0)
        )
        self._dump = empty_dump if dump is None else spread(dump)

    def read(self) -> DataFrame:
        return self._table.read()

    def record_updates(self, updates: DataFrame) -> CheckpointTable:
        """Checkpoint every step of a full update log. Saved steps are skipped unless a late update renumbered them."""
        self._save(
            build_thread_steps(updates).join(
                self.read(), ["thread_id", "step", "source_id"], "left_anti"
            )
        )
        return self

    def restore(self, targets: DataFrame) -> DataFrame:
        """Restore each ``thread_id`` in ``targets`` through its single target ``step``, as one row per message."""
        steps = lookup(
            self.read(),
            targets.selectExpr("thread_id", "step AS until"),
            "thread_id",
            "inner",
        )
        return _replay_writes(steps.filter("step <= until"))

    def unrecorded(self, requests: DataFrame) -> DataFrame:
        """Return the requests that haven't been appended to their threads yet."""
        return requests.join(
            self.read().selectExpr("source_id AS request_id"), "request_id", "left_anti"
        )

    def heads(self, requests: DataFrame) -> DataFrame:
        """Return the head (latest step and summary) of each thread in ``requests`` that has saved state.

        ``writes`` holds the full history for threads loaded from the dump, and is null otherwise.
        """
        head_expr = expr(
            "max_by(struct(step, ts, n_messages, n_chars, last_role, last_content), step) AS head"
        )
        table_heads = (
            skew_safe_semi_join(self.read(), requests, "thread_id")
            .groupBy("thread_id")
            .agg(head_expr)
        )
        dump_histories = get_latest_histories(
            skew_safe_semi_join(self._dump, requests, "thread_id")
        ).join(table_heads, "thread_id", "left_anti")
        writes_expr = f"{as_messages('history', restored=True)} AS writes"
        dump_heads = dump_histories.selectExpr(
            "thread_id", "step", "ts", *_summary_exprs("history"), writes_expr
        )
        return materialize(
            dump_heads.unionByName(
                table_heads.selectExpr("thread_id", "head.*"), allowMissingColumns=True
            )
        )

    def histories(self, heads: DataFrame) -> DataFrame:
        """Return each thread's full ``history`` up to its head, as the single array that a model call requires."""
        dump_histories = heads.filter("writes IS NOT NULL").selectExpr(
            "thread_id", "writes AS history"
        )
        if not self._table.exists():
            return dump_histories
        message_expr = message(
            "role", "content", "tool_calls", "tool_call_id", restored=True
        )
        history_expr = expr(
            f"sort_array(collect_list(struct(msg_index, {message_expr} AS item))).item AS history"
        )
        return dump_histories.unionByName(
            self.restore(heads.filter("writes IS NULL"))
            .groupBy("thread_id")
            .agg(history_expr)
        )

    def append_turns(self, turns: DataFrame, heads: DataFrame) -> None:
        """Append each request's ``writes`` as one step after its thread's head, ordered by ``received_at`` and id.

        Previously appended requests are skipped.
        """
        turn_summaries = self.unrecorded(turns).selectExpr(
            "thread_id",
            "request_id AS source_id",
            "received_at AS ts",
            *_summary_exprs("writes"),
            "writes",
        )
        new_steps = turn_summaries.selectExpr("*", "true AS is_turn", "1L AS n_steps")
        initial_states = heads.selectExpr(
            "* EXCEPT (step)", "false AS is_turn", "step + 1 AS n_steps"
        )
        running_totals = OrderedGroups(
            ["thread_id"], ["is_turn", "ts", "source_id"], like=new_steps
        ).scan(
            new_steps.unionByName(initial_states, allowMissingColumns=True),
            all_steps=running_sum("n_steps"),
            all_messages=running_sum("n_messages"),
            all_chars=running_sum("n_chars"),
            last=running_max(
                "if(n_messages > 0, struct(is_turn, ts, source_id, last_role, last_content), NULL)"
            ),
        )
        self._save(
            running_totals.filter("writes IS NOT NULL").selectExpr(
                "thread_id",
                "all_steps - 1 AS step",
                "source_id",
                "ts",
                "all_messages AS n_messages",
                "all_chars AS n_chars",
                "last.last_role",
                "last.last_content",
                "transform(writes, m -> struct(m.role, m.content, m.tool_calls, m.tool_call_id)) AS writes",
            )
        )

    def _save(self, steps: DataFrame) -> None:
        self._table.upsert(
            steps.selectExpr(
                "*",
                f"{to_json_micros('struct(2 AS v, ts, writes)')} AS checkpoint_json",
            )
        )
