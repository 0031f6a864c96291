"""Convert agent step metadata into spans for the trace reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadmill.sources.schemas import SCHEMAS

SPANS_SCHEMA = f"{SCHEMAS['trace_spans']}, span_index INT, parent_index INT, tool STRING, n_input BIGINT"

# ``up`` is the backward offset to the parent span; if null, the parent is the root span.
_SPAN_FIELDS = {
    "span_type": "STRING",
    "tool": "STRING",
    "up": "INT",
    "started_at": "TIMESTAMP",
    "latency_ms": "BIGINT",
    "error": "STRING",
    "n_input": "BIGINT",
    "input_tokens": "BIGINT",
    "output_tokens": "BIGINT",
    "article_id": "BIGINT",
    "score": "DOUBLE",
}


def request_spans(requests: DataFrame, agent_version: int) -> DataFrame:
    """Build each finished request's spans, numbered by ``span_index``: root, model and tool calls, and formatting.

    A search span is followed by one span per hit. ``requests`` needs ``session_id``, ``status``, ``steps``, ``notes``
    and ``n_before``, the number of prompt messages preceding the steps. A span's start time is that of the iteration
    that ran it. Model calls use their measured latency; tool calls last until the iteration that sent their result
    to the model.
    """
    called_at = "get(filter(notes, earlier -> earlier.round_no = note.round_no), 0).at"
    model_span = _span_sql(
        span_type="'CHAT_MODEL'",
        started_at="note.at",
        n_input="n_before + i",
        **{
            name: f"note.usage.{name}"
            for name in ("latency_ms", "input_tokens", "output_tokens")
        },
    )
    latency = f"unix_millis(note.at) - unix_millis({called_at})"
    tool_span = _span_sql(
        span_type="'TOOL'",
        tool="note.tool",
        started_at=called_at,
        latency_ms=latency,
        error="note.error",
    )
    fetch_span = _span_sql(
        span_type="'FETCH'",
        up="place + 1",
        started_at="note.at",
        article_id="hit.id",
        score="hit.score",
    )
    step_spans = f"""flatten(transform(notes, (note, i) -> if(steps[i].role = 'tool',
        array({tool_span}) || nvl(transform(note.hits, (hit, place) -> {fetch_span}), array()), array({model_span}))))"""
    root_span = _span_sql(
        span_type="'AGENT'",
        started_at="began",
        latency_ms="unix_millis(ended) - unix_millis(began)",
        error="nullif(status, 'answered')",
    )
    parser_spans = f"""if(status = 'answered', array({_span_sql(span_type="'PARSER'", started_at="ended")}), array())"""
    all_spans = f"array({root_span}) || {step_spans} || {parser_spans}"
    ended_at = "array_max(transform(notes, note -> timestampadd(MILLISECOND, nvl(note.usage.latency_ms, 0), note.at)))"
    return (
        requests.selectExpr(
            "*",
            "nvl(array_min(notes.at), now()) AS began",
            f"nvl({ended_at}, now()) AS ended",
        )
        .selectExpr(
            "request_id", "session_id", f"posexplode({all_spans}) AS (span_index, it)"
        )
        .selectExpr(
            "* EXCEPT (it)",
            "it.* EXCEPT (latency_ms)",
            "if(span_index = 0, NULL, nvl(span_index - it.up, 0)) AS parent_index",
            "xxhash64(request_id, span_index) AS span_id",
            "nvl2(parent_index, xxhash64(request_id, parent_index), NULL) AS parent_span_id",
            f"{agent_version} AS agent_version",
            "nvl(it.tool, lower(it.span_type)) AS span_name",
            "nvl(it.latency_ms, 0) AS latency_ms",
            "nvl2(it.error, 'ERROR', 'OK') AS status",
        )
    )


def _span_sql(**exprs: str) -> str:
    fields = (
        f"CAST({exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in _SPAN_FIELDS.items()
    )
    return f"struct({', '.join(fields)})"
