"""Explicit schemas for the input tables. Schema inference is never used."""

CHAT_TURNS_TYPE = "ARRAY<STRUCT<role: STRING, content: STRING>>"
TOOL_CALLS_TYPE = "ARRAY<STRUCT<call_id: STRING, name: STRING, arguments: STRING>>"

SCHEMAS = {
    "kb_articles": "article_id BIGINT, content STRING",
    "kb_changes": """
        article_id BIGINT, commit_version BIGINT, change_type STRING, content STRING, committed_at TIMESTAMP""",
    "documents": "doc_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "sales_raw": """
        order_date STRING, product STRING, category STRING, country STRING, quantity INT, unit_price DOUBLE,
        sales_rep STRING""",
    "sales_questions": "question_id BIGINT, question STRING",
    "city_weather": "city STRING, temp_f INT, sky STRING, humidity INT",
    "eval_cases": f"""
        case_id BIGINT, inputs STRUCT<input: {CHAT_TURNS_TYPE}>, expected_response STRING, helpful_article_id BIGINT""",
    "chat_requests": f"""
        request_id BIGINT, received_at TIMESTAMP, channel STRING, messages {CHAT_TURNS_TYPE}, thread_id STRING,
        user_id STRING, headers MAP<STRING, STRING>, custom_inputs MAP<STRING, STRING>,
        context STRUCT<conversation_id: STRING, user_id: STRING>""",
    "saved_checkpoints": "thread_id STRING, step BIGINT, checkpoint_json STRING",
    "thread_messages": f"""
        seq BIGINT, logged_at TIMESTAMP, thread_id STRING, request_id BIGINT, user_id STRING, node STRING,
        message_id STRING, role STRING, content STRING, tool_calls {TOOL_CALLS_TYPE}, tool_call_id STRING,
        rated_relevant BOOLEAN, rated_safe BOOLEAN""",
    "memory_calls": """
        seq BIGINT, called_at TIMESTAMP, user_id STRING, call_type STRING, memory_key STRING,
        memory_data_json STRING, query_text STRING""",
    "response_lines": """
        request_id BIGINT, seq BIGINT, captured_at TIMESTAMP, thread_id STRING, user_id STRING, http_status INT,
        line STRING, transport_error STRING""",
    "poll_log": "conversation_id STRING, message_id STRING, attempt INT, polled_at TIMESTAMP, payload STRING",
    "trace_spans": """
        span_id BIGINT, parent_span_id BIGINT, request_id BIGINT, session_id STRING, agent_version INT,
        span_type STRING, span_name STRING, started_at TIMESTAMP, latency_ms BIGINT, status STRING,
        input_tokens BIGINT, output_tokens BIGINT, article_id BIGINT, score DOUBLE""",
}
