"""Parse captured response streams into events, displayed answers and completion statuses.

A stream *stops* at its first transport error or end marker. If its first line has an HTTP status other
than 200, the stream is an HTTP error: that line is the error body (``refusal``) and the rest is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.strict_json import with_parsed_json
from threadmill.functions.times import utc_day
from threadmill.operators.ordered import OrderedGroups, lead_value, running_min
from threadmill.session import GROUP_ROWS, spread

# Response stream wire format, and the chat page's fixed messages and truncation limits.
DATA_PREFIX = "data: "
END_MARKER = "[DONE]"
TEXT_DELTA = "response.output_text.delta"
ITEM_DONE = "response.output_item.done"
ERROR_PREFIX = "Error: "
NO_RESPONSE = "No response received."
ERROR_BODY_LENGTH = 300
TOOL_RESULT_LENGTH = 200

_EVENT_TYPE = """STRUCT<type: STRING, delta: STRING, item: STRUCT<
    type: STRING, name: STRING, arguments: STRING, output: STRING,
    content: ARRAY<STRUCT<type: STRING, text: STRING>>>>"""

_END_LINE_PATTERN = rf"(?U)\A{DATA_PREFIX}\s*\Q{END_MARKER}\E\s*\z"
# Fast path: most lines are deltas with no escape sequences, and a regex match is much cheaper than JSON parsing.
_PLAIN_DELTA_PATTERN = rf'\A{DATA_PREFIX}\{{"type": ?"\Q{TEXT_DELTA}\E", ?"delta": ?"([^"\\\x00-\x1f]++)"\}}\z'

_HAS_TEXT = "kind IN ('delta', 'message') AND text <> ''"

# Sketches of 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify each line independently.

    ``kind`` is ``delta``, ``message``, ``tool_call``, ``tool_result``, ``other_item``, or null if unrecognized, and
    ``text`` is the line's content. ``stops`` flags a transport error or end marker. ``refusal`` is the HTTP error
    body, which applies only if the line is the first in its stream.
    """
    flagged_df = lines.selectExpr(
        "*",
        f"nvl(line RLIKE r'{_END_LINE_PATTERN}', false) AS ends",
        f"regexp_extract(line, r'{_PLAIN_DELTA_PATTERN}', 1) AS plain_delta",
    )
    needs_parsing = (
        f"startswith(line, '{DATA_PREFIX}') AND NOT ends AND plain_delta = ''"
    )
    payload_sql = f"if({needs_parsing}, substr(line, {len(DATA_PREFIX) + 1}), NULL)"
    kind_sql = f"""CASE if(plain_delta <> '', '{TEXT_DELTA}', event.type)
        WHEN '{TEXT_DELTA}' THEN 'delta'
        WHEN '{ITEM_DONE}' THEN CASE event.item.type
            WHEN 'message' THEN 'message'
            WHEN 'function_call' THEN 'tool_call'
            WHEN 'function_call_output' THEN 'tool_result'
            ELSE nvl2(event.item, 'other_item', NULL) END END"""
    text_sql = f"""CASE kind
        WHEN 'delta' THEN nvl(event.delta, plain_delta)
        WHEN 'message' THEN array_join(filter(event.item.content, part -> part.type = 'output_text').text, '')
        WHEN 'tool_call' THEN event.item.arguments
        WHEN 'tool_result' THEN left(event.item.output, {TOOL_RESULT_LENGTH}) END"""
    events_df = with_parsed_json(
        flagged_df, payload_sql, "event", _EVENT_TYPE
    ).selectExpr("*", f"{kind_sql} AS kind")
    return events_df.selectExpr(
        "* EXCEPT (line, http_status, ends, event)",
        f"nvl({text_sql}, '') AS text",
        "if(kind = 'tool_call', nvl(event.item.name, ''), NULL) AS name",
        "transport_error IS NOT NULL OR ends AS stops",
        f"if(http_status <> 200, left(nvl(line, ''), {ERROR_BODY_LENGTH}), NULL) AS refusal",
    )


def decode_events(lines: DataFrame) -> DataFrame:
    """Decode each stream's chat events until it stops, appending ``done`` unless it is an HTTP error.

    A completed message is emitted as a delta only if no text precedes it, to avoid displaying the answer twice.
    """
    first_line_sql = "struct(seq, refusal, thread_id, user_id)"
    scanned_df = OrderedGroups(["request_id"], ["seq"], like=lines).scan(
        parse_lines(spread(lines.drop("captured_at"), "request_id").distinct()),
        opening=running_min(first_line_sql),
        stop_seq=running_min("if(stops, seq, NULL)"),
        text_seq=running_min(f"if({_HAS_TEXT}, seq, NULL)"),
        next_seq=lead_value("seq"),
    )

    def build_event_sql(
        event_type: str,
        content: str = "NULL",
        name: str = "NULL",
        seq: str = "seq",
        ids: str = "NULL, NULL",
    ) -> str:
        fields = "seq: BIGINT, event_type: STRING, name: STRING, content: STRING, thread_id: STRING, user_id: STRING"
        return f"CAST(struct({seq}, {event_type}, {name}, {content}, {ids}) AS STRUCT<{fields}>)"

    line_event_sql = f"""CASE
        WHEN opening.refusal IS NOT NULL THEN if(seq = opening.seq, {build_event_sql("'error'", "refusal")}, NULL)
        WHEN seq = stop_seq AND transport_error IS NOT NULL THEN {build_event_sql("'error'", "transport_error")}
        WHEN seq >= stop_seq THEN NULL
        WHEN kind = 'message' AND seq = text_seq THEN {build_event_sql("'delta'", "text")}
        WHEN kind IN ('delta', 'tool_call', 'tool_result') THEN {build_event_sql("kind", "text", "name")} END"""
    done_event_sql = build_event_sql(
        "'done'", seq="seq + 1", ids="opening.thread_id, opening.user_id"
    )
    final_event_sql = (
        f"if(next_seq IS NULL AND opening.refusal IS NULL, {done_event_sql}, NULL)"
    )
    return scanned_df.selectExpr(
        "request_id", f"inline(array({line_event_sql}, {final_event_sql}))"
    ).filter("event_type IS NOT NULL")


def summarize_streams(lines: DataFrame) -> DataFrame:
    """Return one row per request with its streamed text, collected text and stream status.

    ``streamed`` is the text displayed before the stream stopped, ``collected`` is the text of all completed messages,
    and ``answer`` is the final displayed text. ``complete`` means that every line up to the end has arrived.

    Aggregation runs in two stages: first by bounded-size chunk, then by request. Regardless of stream length,
    only the text of a whole stream is collected in a single task.
    """
    chunk_size = GROUP_ROWS.of(lines.sparkSession)
    chunks_df = (
        parse_lines(spread(lines, "request_id"))
        .groupBy("request_id", F.expr(f"seq DIV {chunk_size} AS stretch"))
        .agg(
            F.expr("min(struct(seq, refusal, thread_id, user_id)) AS opening"),
            F.expr("min(struct(seq, transport_error)) FILTER (WHERE stops) AS stop"),
            F.expr(
                f"sort_array(collect_set(struct(seq, kind, text)) FILTER (WHERE {_HAS_TEXT})) AS parts"
            ),
            F.expr("collect_set(seq) AS seqs"),
            F.expr("size(collect_set(seq) FILTER (WHERE kind <> 'delta')) AS n_items"),
            F.expr("min(captured_at) AS first_at"),
        )
        .selectExpr(
            "* EXCEPT (parts, seqs)",
            "size(seqs) AS n_lines",
            "array_max(seqs) AS last_seq",
            "get(parts, 0) AS first_text",
            """struct(
                opening.seq,
                size(filter(seqs, s -> nvl(s <= stop.seq, true))) AS n_to_stop,
                array_join(filter(parts, p -> p.kind = 'delta' AND nvl(p.seq < stop.seq, true)).text, '') AS deltas,
                array_join(filter(parts, p -> p.kind = 'message').text, '') AS messages) AS texts""",
        )
    )
    requests_df = chunks_df.groupBy("request_id").agg(
        *(
            F.expr(f"min({name}) AS {name}")
            for name in ("opening", "stop", "first_text", "first_at")
        ),
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_items) AS n_items"),
        F.expr("max(last_seq) AS last_seq"),
        F.expr("sort_array(collect_list(texts)) AS texts"),
    )
    displayed_chunks_sql = "filter(texts, t -> nvl(t.seq <= stop.seq, true))"
    leading_message_sql = "if(first_text.kind = 'message' AND nvl(first_text.seq < stop.seq, true), first_text.text, '')"
    is_complete_to_stop = f"aggregate({displayed_chunks_sql}, 0L, (n, t) -> n + t.n_to_stop) = stop.seq + 1"
    return requests_df.selectExpr(
        "request_id",
        "opening.thread_id",
        "opening.user_id",
        "first_at",
        "n_items",
        """CASE WHEN opening.refusal IS NOT NULL THEN 'http_error'
            WHEN stop.transport_error IS NOT NULL THEN 'transport_error'
            WHEN stop IS NOT NULL THEN 'finished' ELSE 'unfinished' END AS ending""",
        "coalesce(opening.refusal, stop.transport_error) AS error",
        f"concat({leading_message_sql}, array_join({displayed_chunks_sql}.deltas, '')) AS streamed",
        "array_join(texts.messages, '') AS collected",
        "n_lines <= last_seq AS has_gaps",
        f"opening.seq = 0 AND (opening.refusal IS NOT NULL OR nvl({is_complete_to_stop}, false)) AS complete",
    ).selectExpr("*", f"{displayed_answer_sql('streamed', 'collected')} AS answer")


def displayed_answer_sql(*text_exprs: str) -> str:
    """Build SQL for the displayed answer: the ``error``, else the first non-empty text, else ``NO_RESPONSE``."""
    fallbacks_sql = ", ".join(f"nullif({expr}, '')" for expr in text_exprs)
    return (
        f"coalesce(concat('{ERROR_PREFIX}', error), {fallbacks_sql}, '{NO_RESPONSE}')"
    )


def compute_daily_health(lines: DataFrame) -> DataFrame:
    """Compute daily counts of stream outcomes, streams with missing lines, and displayed/collected text mismatches."""
    return (
        summarize_streams(lines)
        .groupBy(F.expr(f"{utc_day('first_at')} AS utc_day"))
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(ending = 'http_error') AS n_http_errors"),
            F.expr("count_if(ending = 'transport_error') AS n_transport_errors"),
            F.expr("count_if(ending = 'finished') AS n_finished"),
            F.expr("count_if(ending = 'unfinished') AS n_unfinished"),
            F.expr("count_if(has_gaps) AS n_with_gaps"),
            F.expr(
                "count_if(ending = 'finished' AND collected NOT IN ('', answer)) AS n_mismatched"
            ),
        )
    )


def estimate_active_users(lines: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct requests, threads and users per day, and users over the trailing ``window_days`` days.

    A single scan builds daily HyperLogLog sketches, which are merged to get the rolling counts.
    """

    def build_sketch_sql(column: str, condition: str = "true") -> str:
        return f"hll_sketch_agg(xxhash64({column}), {_SKETCH_BITS}) FILTER (WHERE {condition})"

    daily_df = lines.groupBy(F.expr(f"{utc_day('captured_at')} AS active_day")).agg(
        F.expr(f"hll_sketch_estimate({build_sketch_sql('request_id')}) AS n_requests"),
        F.expr(f"hll_sketch_estimate({build_sketch_sql('thread_id')}) AS n_threads"),
        F.expr(build_sketch_sql("user_id", "user_id <> ''")).alias("users"),
    )
    return (
        daily_df.selectExpr(
            "*",
            f"posexplode(sequence(active_day, active_day + {window_days - 1})) AS (age, utc_day)",
        )
        .groupBy("utc_day")
        .agg(
            F.expr("max(n_requests) FILTER (WHERE age = 0) AS n_requests"),
            F.expr("max(n_threads) FILTER (WHERE age = 0) AS n_threads"),
            F.expr("max(hll_sketch_estimate(users)) FILTER (WHERE age = 0) AS n_users"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(users)) AS n_users_{window_days}d"
            ),
        )
        .filter("n_requests IS NOT NULL")
    )
