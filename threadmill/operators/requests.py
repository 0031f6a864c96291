"""Resolve user, thread and session IDs for chat page submissions and direct calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Headers that identify the chat page user when the request body has no user ID, in order of precedence.
USER_HEADERS = (
    "X-Forwarded-Email",
    "X-Forwarded-User",
    "X-Forwarded-Preferred-Username",
)
DEFAULT_USER = "chat_ui_user"

# The thread ID supplied by the request, or null if the ID was generated.
EXPLICIT_THREAD_ID = "if(new_thread, NULL, thread_id) AS thread_id"

# Formatted as a UUID, but derived from the request ID so it is deterministic across task retries and reruns.
_GENERATED_THREAD_ID = """regexp_replace(
    md5(concat('thread of request ', request_id)), '(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5')"""

_CONVERSATION_ID = "nullif(context.conversation_id, '')"
_DIRECT_USER = "coalesce(nullif(context.user_id, ''), custom_inputs['user_id'])"


def _header_value_sql(name: str) -> str:
    """Build SQL for a header's minimum non-empty value, matching its name case-insensitively."""
    return f"array_min(filter(map_entries(headers), h -> lower(h.key) = '{name.lower()}' AND h.value <> '').value)"


def _has_custom_input(key: str) -> str:
    return f"map_contains_key(custom_inputs, '{key}') IS TRUE"


def _custom_input_or_default(key: str, default_sql: str) -> str:
    """Build SQL for a custom input, even if null or empty, using the default only when the key is missing."""
    return f"if({_has_custom_input(key)}, custom_inputs['{key}'], {default_sql})"


_CHAT_USER = f"coalesce(nullif(user_id, ''), {', '.join(map(_header_value_sql, USER_HEADERS))}, '{DEFAULT_USER}')"
_DIRECT_THREAD = _custom_input_or_default("thread_id", _CONVERSATION_ID)
_DIRECT_SESSION = _custom_input_or_default(
    "session_id", f"coalesce({_CONVERSATION_ID}, {_DIRECT_THREAD})"
)


def normalize_submissions(requests: DataFrame) -> DataFrame:
    """Convert chat page submissions to deduplicated agent requests. Those without a thread get a ``new_thread_id``."""
    return (
        requests.filter("channel = 'chat'")
        .selectExpr(
            "request_id",
            f"{_CHAT_USER} AS user_id",
            "nullif(thread_id, '') AS thread_id",
            f"if(thread_id <> '', NULL, {_GENERATED_THREAD_ID}) AS new_thread_id",
            "messages",
            "messages IS NOT NULL AS valid",
        )
        .distinct()
    )


def resolve_identities(requests: DataFrame) -> DataFrame:
    """Resolve thread, user and session IDs for deduplicated direct calls.

    ``custom_outputs`` holds the custom inputs with the thread and user IDs merged in.

    The three precedence rules differ intentionally. Thread and session prefer the custom input whenever its key
    exists; the user prefers a non-empty value from the context.
    """
    is_new_thread = (
        f"NOT ({_has_custom_input('thread_id')}) AND {_CONVERSATION_ID} IS NULL"
    )
    resolved_df = requests.filter("channel <> 'chat'").selectExpr(
        "request_id",
        f"{_DIRECT_THREAD} AS thread_id",
        f"if({is_new_thread}, {_GENERATED_THREAD_ID}, NULL) AS new_thread_id",
        f"{_DIRECT_USER} AS user_id",
        f"{_DIRECT_SESSION} AS session_id",
        "coalesce(custom_inputs, map()) AS inputs",
    )
    outputs_sql = custom_outputs("coalesce(thread_id, new_thread_id)")
    return resolved_df.selectExpr(
        "* EXCEPT (inputs)", f"{outputs_sql} AS custom_outputs"
    ).distinct()


def custom_outputs(thread_id_sql: str) -> str:
    """Build SQL that merges the thread ID and any non-empty ``user_id`` into ``inputs`` and serializes it to JSON."""
    id_map_sql = f"map_filter(map('thread_id', {thread_id_sql}, 'user_id', user_id), (k, v) -> k = 'thread_id' OR v <> '')"
    other_inputs_sql = "map_filter(inputs, (k, v) -> k <> 'thread_id' AND (k <> 'user_id' OR nvl(user_id, '') = ''))"
    return f"to_json(map_concat({other_inputs_sql}, {id_map_sql}))"


def build_standalone_requests(
    df: DataFrame, request_id_sql: str, messages_sql: str
) -> DataFrame:
    """Convert rows to anonymous requests, each on its own thread, using SQL expressions for the ID and messages."""
    return df.selectExpr(
        f"{request_id_sql} AS request_id",
        "now() AS received_at",
        "string(NULL) AS user_id",
        f"{messages_sql} AS messages",
    )


def build_pending_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests from both channels and normalize them to the agent input schema.

    Returns ``request_id``, ``received_at``, ``user_id``, ``messages``, ``session_id``, the custom ``inputs``,
    ``thread_id`` and ``new_thread``. A request with a missing or empty thread ID gets a generated one and has
    ``new_thread`` set.
    """
    return (
        requests.selectExpr(
            "request_id",
            "received_at",
            f"if(channel = 'chat', {_CHAT_USER}, {_DIRECT_USER}) AS user_id",
            "messages",
            f"if(channel = 'chat', nullif(thread_id, ''), {_DIRECT_SESSION}) AS session_id",
            "if(channel = 'chat' OR custom_inputs IS NULL, map(), custom_inputs) AS inputs",
            f"nullif(if(channel = 'chat', thread_id, {_DIRECT_THREAD}), '') AS named",
        )
        .dropDuplicates(["request_id"])
        .selectExpr(
            "* EXCEPT (named)",
            f"coalesce(named, {_GENERATED_THREAD_ID}) AS thread_id",
            "named IS NULL AS new_thread",
        )
    )
