"""DuckDB SQL reference queries for the thread jobs."""

_MESSAGE_LOG_CTE = "WITH log AS (SELECT DISTINCT ON (seq) * FROM thread_messages)"

MERGED_THREADS_SQL = f"""{_MESSAGE_LOG_CTE},
messages AS (
    SELECT min(seq) AS first_seq, max(seq) AS last_seq FROM log
    GROUP BY thread_id, message_id, if(message_id IS NULL, seq, NULL))
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY first_seq) - 1 AS msg_index, message_id, role,
       content, coalesce(len(tool_calls), 0)::INT AS n_tool_calls, first_seq, last_seq
FROM messages JOIN log ON seq = last_seq"""

ROUTES_SQL = f"""
SELECT DISTINCT ON (thread_id) thread_id, if(role = 'assistant' AND n_tool_calls > 0, 'tools', 'final') AS route,
       role AS last_role, last_seq, n_tool_calls
FROM ({MERGED_THREADS_SQL}) ORDER BY thread_id, msg_index DESC"""

MODEL_INPUTS_SQL = f"""
SELECT thread_id, msg_index + 1 AS msg_index, role, coalesce(content, '') AS content FROM ({MERGED_THREADS_SQL})
UNION ALL SELECT DISTINCT thread_id, 0, 'system', 'You are a helpful assistant.' FROM thread_messages"""

CLIENT_ITEMS_SQL = f"""{_MESSAGE_LOG_CTE},
shown AS (FROM log WHERE node <> 'input' AND (node <> 'agent' OR role = 'assistant' AND len(tool_calls) > 0)),
items AS (
    SELECT request_id, seq, 0 AS place, 'function_call_output' AS item_type,
           tool_call_id AS call_id, NULL AS name, content
    FROM shown WHERE role = 'tool'
    UNION ALL
    SELECT request_id, seq, place, 'function_call', entry.call_id, entry.name, entry.arguments
    FROM (SELECT *, generate_subscripts(tool_calls, 1) AS place, unnest(tool_calls) AS entry
          FROM shown WHERE role <> 'tool')
    UNION ALL
    SELECT request_id, seq, 0, 'message', NULL, NULL, content
    FROM shown WHERE role <> 'tool' AND coalesce(len(tool_calls), 0) = 0 AND content <> '')
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY seq, place) - 1)::INT AS item_index,
       item_type, call_id, name, content
FROM items"""

PAIRED_CALLS_SQL = f"""{_MESSAGE_LOG_CTE},
calls AS (
    SELECT seq, request_id, logged_at, generate_subscripts(tool_calls, 1) - 1 AS call_index,
           unnest(tool_calls, recursive := true)
    FROM log),
followed AS (
    SELECT *,
        (SELECT min(r.seq) FROM log r
         WHERE r.request_id = c.request_id AND r.role = 'tool' AND r.tool_call_id = c.call_id
           AND r.seq > c.seq) AS next_result,
        (SELECT min(o.seq) FROM calls o
         WHERE o.request_id = c.request_id AND o.call_id = c.call_id AND o.seq > c.seq) AS next_call
    FROM calls c)
SELECT c.seq, call_index::INT AS call_index, c.request_id, name, arguments, r.seq AS result_seq, r.content AS output,
       floor((epoch_us(r.logged_at) - epoch_us(c.logged_at)) / 1000)::BIGINT AS wait_ms
FROM followed c LEFT JOIN log r ON r.seq = if(next_call < next_result, NULL, next_result)"""

FREQUENT_QUESTIONS_SQL = r"""
WITH firsts AS (
    SELECT DISTINCT ON (request_id) content FROM thread_messages WHERE role = 'user' ORDER BY request_id, seq),
asked AS (SELECT trim(regexp_replace(lower(content), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS question FROM firsts)
SELECT question, count(*) AS n_asked FROM asked WHERE question <> ''
GROUP BY question QUALIFY n_asked * 500 >= sum(n_asked) OVER ()"""
