"""Two minimal agents that exercise memory in isolation: an echo chat and a note-taking agent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadmill.functions.messages import as_messages, last_user_content, message
from threadmill.functions.text import sql_literal
from threadmill.models.standins import (
    ECHO_PREFIX,
    RECALL_PATTERN,
    REMEMBER_PATTERN,
    extract_clause_group,
    split_clauses,
    echo,
)
from threadmill.operators.checkpoints import CheckpointTable
from threadmill.operators.lookup import skew_safe_semi_join
from threadmill.operators.memory import MemoryStore, namespace_sql, with_hit_lines
from threadmill.operators.memory_replay import MIN_ORDER_SENTINEL, search_as_of
from threadmill.operators.ordered import OrderedGroups, running_max, running_sum
from threadmill.operators.requests import EXPLICIT_THREAD_ID
from threadmill.session import materialize

# Output templates for the note-taking agent's remember and recall tools, and the result limit per recall.
MEMORY_SAVED_TEMPLATE = "Remembered: %s = %s"
MEMORY_LINE_TEMPLATE = "- %s: {'info': '%s'}"
NO_MEMORIES_MESSAGE = "No relevant memories found."
MEMORIES_PER_RECALL = 3

_WRITER_NAME = "notes"
_TURN_COLUMNS = ("received", "request_id", "clause_index")
_STORED_INFO = "from_json(value_json, 'info STRING').info"


def run_echo_chat(requests: DataFrame, checkpoints: CheckpointTable) -> DataFrame:
    """Reply to each thread's requests in order by echoing its last message, and checkpoint the turns.

    A request without messages echoes the previous reply, so consecutive empty requests accumulate prefixes.
    A running count of them yields all replies in one scan, instead of one pass per request in the longest thread.
    """
    pending = checkpoints.unrecorded(requests)
    heads = checkpoints.heads(pending)
    initial_states = heads.selectExpr("thread_id", "nvl(last_content, '') AS last_text")
    turns = pending.selectExpr(
        "*", f"if(array_size(messages) > 0, {echo('messages')}, NULL) AS last_text"
    )
    threads = OrderedGroups(["thread_id"], ["received_at", "request_id"], like=requests)
    with_empty_counts = threads.scan(
        turns.unionByName(initial_states, allowMissingColumns=True),
        n_silent=running_sum("int(last_text IS NULL)"),
    )
    non_empty_turn = "if(last_text IS NULL, NULL, struct(received_at, request_id, n_silent, last_text))"
    reply_expr = f"concat(repeat('{ECHO_PREFIX}', int(n_silent - nvl(spoken.n_silent, 0))), nvl(spoken.last_text, ''))"
    writes_expr = f"""concat({as_messages("messages")}, array({message("'assistant'", reply_expr)})) AS writes"""
    replies = threads.scan(
        with_empty_counts, spoken=running_max(non_empty_turn)
    ).filter("request_id IS NOT NULL")
    checkpoints.append_turns(
        materialize(
            replies.selectExpr("request_id", "received_at", "thread_id", writes_expr)
        ),
        heads,
    )
    saved_replies = checkpoints.read().selectExpr(
        "source_id AS request_id", "last_content AS reply", "n_messages"
    )
    return requests.join(saved_replies, "request_id").selectExpr(
        "request_id", EXPLICIT_THREAD_ID, "reply", "n_messages"
    )


def run_memory_clauses(requests: DataFrame, store: MemoryStore) -> DataFrame:
    """Execute ``remember KEY: INFO`` and ``recall QUERY`` clauses, returning one row with ``output`` per clause.

    Each recall searches exactly the notes that the same user saved earlier, in these requests or in ``store``.
    New notes are written to ``store``.
    """
    notes, recalls = _parse_memory_clauses(requests, store.rewrite_dots)
    all_notes = notes.selectExpr("namespace", "memory_key", "info", *_TURN_COLUMNS)
    if store.exists():
        stored_notes = skew_safe_semi_join(store.memories(), recalls, "namespace")
        turn_exprs = (
            f"if(writer = '{_WRITER_NAME}', turns[writer][{i}], {MIN_ORDER_SENTINEL})"
            for i in range(len(_TURN_COLUMNS))
        )
        info_expr = f"nvl({_STORED_INFO}, value_json)"
        all_notes = all_notes.union(
            stored_notes.selectExpr("namespace", "memory_key", info_expr, *turn_exprs)
        ).distinct()
    notes_to_save = notes.selectExpr(
        "*", "to_json(map('info', info)) AS value_json", "'saved' AS status"
    )
    store.put(
        notes_to_save, _WRITER_NAME, text=f"concat(memory_key, ' ', {_STORED_INFO})"
    )
    writes = all_notes.selectExpr("*", "concat(memory_key, ' ', info) AS text")
    hits = search_as_of(
        recalls, writes, _TURN_COLUMNS, store.embedder, MEMORIES_PER_RECALL
    )
    recall_results = with_hit_lines(
        recalls,
        hits,
        f"format_string({sql_literal(MEMORY_LINE_TEMPLATE)}, memory_key, info)",
    )
    clause_columns = ["request_id", "clause_index", "user_id"]
    remember_results = notes.selectExpr(
        *clause_columns,
        f"format_string({sql_literal(MEMORY_SAVED_TEMPLATE)}, memory_key, info) AS output",
    )
    return remember_results.union(
        recall_results.selectExpr(
            *clause_columns, f"nvl(lines, {sql_literal(NO_MEMORIES_MESSAGE)}) AS output"
        )
    )


def _parse_memory_clauses(
    requests: DataFrame, rewrite_dots: bool
) -> tuple[DataFrame, DataFrame]:
    """Parse requests into remember clauses (with ``memory_key`` and ``info``) and recall clauses (with ``text``)."""
    is_remember, is_recall = (
        f"clause RLIKE r'{pattern}'" for pattern in (REMEMBER_PATTERN, RECALL_PATTERN)
    )
    clauses = materialize(
        requests.filter("user_id <> ''")
        .selectExpr(
            "*",
            f"posexplode({split_clauses(last_user_content('messages'))}) AS (clause_index, clause)",
        )
        .filter(f"{is_remember} OR {is_recall}")
        .selectExpr(
            "received_at AS updated_at",
            "request_id",
            "clause_index",
            "user_id",
            "clause",
        )
        .selectExpr(
            "*",
            "unix_micros(updated_at) AS received",
            f"{namespace_sql('user_id', rewrite_dots)} AS namespace",
        )
        .selectExpr("*", f"array({', '.join(_TURN_COLUMNS)}) AS turn")
    )
    key_expr, info_expr = (
        extract_clause_group(REMEMBER_PATTERN, group) for group in (1, 2)
    )
    return (
        clauses.filter(is_remember).selectExpr(
            "*", f"{key_expr} AS memory_key", f"{info_expr} AS info"
        ),
        clauses.filter(is_recall).selectExpr(
            "*",
            "turn AS query_id",
            f"{extract_clause_group(RECALL_PATTERN, 1)} AS text",
        ),
    )
