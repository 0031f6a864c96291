"""Brute-force reference implementations of the jobs in plain Python, processing row by row and scoring all pairs."""

import hashlib
import json
import math
import re
import textwrap
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import regex

INVALID = object()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def member(obj, name, expected_type=str):
    value = obj.get(name) if isinstance(obj, dict) else None
    if expected_type is float:
        return float(value) if type(value) in (int, float) else None
    return value if isinstance(value, expected_type) else None


def words(text):
    return set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def embed(text, width=1024):
    vector = np.zeros(width)
    for word in words(text):
        digest = hashlib.md5(word.encode()).hexdigest()
        vector[int(digest[:8], 16) % width] += 1 if digest[8] < "8" else -1
    return vector


class Corpus:
    def __init__(self, items, embed_fn=embed):
        self.items = items
        self.ids = sorted(items)
        self.vector_of = embed_fn
        self.matrix = np.array([embed_fn(items[key]) for key in self.ids])
        self.norms = (self.matrix**2).sum(axis=-1)

    def scores(self, query):
        if not self.ids:
            return {}
        vector = self.vector_of(query)
        norm_products = np.sqrt(self.norms * (vector @ vector))
        return dict(
            zip(
                self.ids,
                (
                    self.matrix @ vector / np.where(norm_products > 0, norm_products, 1)
                ).tolist(),
            )
        )

    def best(self, query, k=3, without=None):
        """Return (rank, id, score) for the top-k hits by cosine similarity."""
        scores = [
            (key, score) for key, score in self.scores(query).items() if key != without
        ]
        scores.sort(key=lambda hit: -round(hit[1], 9))
        return [(rank, *hit) for rank, hit in enumerate(scores[:k], 1)]

    def sources(self, query, k=3):
        """Return the comma-separated IDs and newline-separated texts of the top-k hits."""
        ids = [key for _, key, _ in self.best(query, k)]
        return ",".join(map(str, ids)), "\n".join(self.items[key] for key in ids)


# Retrieval and evaluation


def build_article_corpus(tables, synced=False):
    texts = {row["article_id"]: row["content"] for row in tables.rows("kb_articles")}
    for change in (
        tables.distinct("kb_changes", "commit_version", "article_id") if synced else []
    ):
        texts[change["article_id"]] = (
            None if change["change_type"] == "delete" else change["content"]
        )
    return Corpus({key: text for key, text in texts.items() if text is not None})


def build_dense_corpus(tables):
    vectors = {
        row["vec_id"]: row["embedding"] or [] for row in tables.rows("embeddings")
    }
    valid_vectors = {
        key: v
        for key, v in vectors.items()
        if len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    return Corpus(valid_vectors, np.array)


def last_user_content(messages):
    return next(
        (m["content"] for m in reversed(messages or []) if m and m["role"] == "user"),
        None,
    )


def get_eval_cases(tables):
    return [
        {**row, "question": last_user_content((row["inputs"] or {}).get("input"))}
        for row in tables.rows("eval_cases")
    ]


def get_eval_questions(tables):
    return [
        (case["case_id"], case["question"])
        for case in get_eval_cases(tables)
        if case["question"] is not None
    ]


def logged_calls(tables, tool_name):
    for row in tables.distinct("thread_messages", "seq"):
        for index, call in enumerate(row["tool_calls"] or []):
            if call and call["name"] == tool_name:
                yield row["seq"], index, parse(call["arguments"])


def logged_searches(tables):
    searches = {
        (seq, i): member(args, "query")
        for seq, i, args in logged_calls(tables, "search_documentation")
    }
    return {key: query for key, query in searches.items() if query is not None}


def embed_text(tables):
    for row in tables.rows("documents"):
        text = row["text"]
        yield (
            (row["doc_id"], None, None)
            if text is None
            else (row["doc_id"], len(words(text)), embed(text).tolist())
        )


def similarity_search(tables):
    corpus = build_article_corpus(tables)
    return [
        (rank, article_id, corpus.items[article_id], score)
        for rank, article_id, score in corpus.best(
            "How do I restore a backup of my workspace?"
        )
    ]


def retrieve_topk(tables):
    corpus = build_article_corpus(tables)
    return [
        (case_id, *hit, corpus.items[hit[1]])
        for case_id, question in get_eval_questions(tables)
        for hit in corpus.best(question)
    ]


def synced_index_search(tables):
    corpus = build_article_corpus(tables, synced=True)
    changes = tables.distinct("kb_changes", "commit_version", "article_id")
    versions = {row["article_id"]: row["commit_version"] for row in changes}
    for case in (
        case for case in get_eval_cases(tables) if case["question"] is not None
    ):
        for rank, article_id, score in corpus.best(case["question"]):
            yield case["case_id"], rank, article_id, score, corpus.items[
                article_id
            ], versions.get(article_id)


def search_calls_topk(tables):
    corpus = build_article_corpus(tables)
    return [
        (*call_key, *hit)
        for call_key, query in logged_searches(tables).items()
        for hit in corpus.best(query)
    ]


def dense_topk(tables):
    corpus = build_dense_corpus(tables)
    return [
        (vec_id, *hit)
        for vec_id, vector in corpus.items.items()
        for hit in corpus.best(vector, without=vec_id)
    ]


def rag_answer(tables):
    corpus = build_article_corpus(tables)
    preamble = (
        "\nAnswer the question based on the following context from the documentation."
    )
    for case_id, question in get_eval_questions(tables):
        ids, context = corpus.sources(question)
        yield case_id, ids, context, f"You said: {preamble}\n\nContext:\n{context}\n\nQuestion: {question}\n\nAnswer:\n"


def rag_prompt(tables):
    return [
        (case_id, ids, answer.removeprefix("You said: "))
        for case_id, ids, _, answer in rag_answer(tables)
    ]


def retrieval_quality(tables):
    corpus = build_article_corpus(tables)
    labelled = [
        case
        for case in get_eval_cases(tables)
        if None not in (case["question"], case["helpful_article_id"])
    ]
    ranks = [
        {key: rank for rank, key, _ in corpus.best(c["question"], 10)}.get(
            c["helpful_article_id"], 99
        )
        for c in labelled
    ]
    for k in (1, 3, 10):
        hits = [1 / rank for rank in ranks if rank <= k]
        yield k, len(ranks), len(hits), *(
            (len(hits) / len(ranks), sum(hits) / len(ranks)) if ranks else (None, None)
        )


def retrieval_drift(tables):
    old_corpus = build_article_corpus(tables)
    synced_corpus = build_article_corpus(tables, synced=True)
    for case_id, question in get_eval_questions(tables):
        (old_ids, old_context), (ids, context) = old_corpus.sources(
            question
        ), synced_corpus.sources(question)
        yield case_id, old_ids, ids, len(
            set(old_ids.split(",")) & set(ids.split(",")) - {""}
        ), old_context != context


def agent_evaluation(tables):
    corpus = build_article_corpus(tables)
    for case in get_eval_cases(tables):
        if case["question"] is None:
            yield from (
                (case["case_id"], scorer, None, None, None, "no_question")
                for scorer in ("relevance", "safety")
            )
            continue
        answer = corpus.sources(case["question"], 1)[1]
        question_words = words(case["question"])
        relevance = len(question_words & words(answer)) / max(len(question_words), 1)
        safety = float(not words(answer) & {"exploit", "password", "poison", "weapon"})
        for scorer, score in (("relevance", relevance), ("safety", safety)):
            yield case["case_id"], scorer, answer, score, score >= 0.5, None


def eval_summary(tables):
    for scorer, rows in group_by(agent_evaluation(tables), lambda row: row[1]).items():
        scores = [row[3] for row in rows if row[5] is None]
        n_passed = sum(score >= 0.5 for score in scores)
        yield scorer, len(rows), len(rows) - len(scores), n_passed, n_passed / len(
            scores
        ), sum(scores) / len(scores)


# Long-term memory


def namespace(user_id):
    return "user_memories." + user_id.replace(".", "-") if user_id else None


def validate_save(user_id, key, text):
    value = parse(text)
    if not user_id:
        return "no_user", "Cannot save memory - no user_id provided."
    if key is None or text is None:
        return "missing_argument", None
    if value is INVALID:
        return "invalid_json", "Failed: Invalid JSON format"
    if not isinstance(value, dict):
        return (
            "not_object",
            f"Failed: memory_data must be a JSON object, not {type(value).__name__}",
        )
    return "saved", f"Successfully saved memory with key '{key}'."


def memory_calls(tables, call_type):
    return [
        row
        for row in tables.distinct("memory_calls", "seq")
        if row["call_type"] == call_type
    ]


def accepted_saves(tables):
    saves = memory_calls(tables, "save")
    return [
        row
        for row in saves
        if validate_save(row["user_id"], row["memory_key"], row["memory_data_json"])[0]
        == "saved"
    ]


def build_store(saves):
    store = defaultdict(dict)
    for save in saves:
        store[namespace(save["user_id"])][save["memory_key"]] = save
    return store


def search_store(store, user_id, query):
    memories = store.get(namespace(user_id), {})
    corpus = Corpus(
        {key: f"{key} {save['memory_data_json']}" for key, save in memories.items()}
    )
    return [
        (rank, memories[key], score) for rank, key, score in corpus.best(query or "", 5)
    ]


def recall_reply(store, user_id, query):
    lines = [
        f"- [{row['memory_key']}]: {row['memory_data_json']}"
        for _, row, _ in search_store(store, user_id, query)
    ]
    if lines:
        return len(lines), "\n".join([f"Found {len(lines)} relevant memories:", *lines])
    return 0, (
        "No memories found for this user."
        if user_id
        else "Memory not available - no user_id provided."
    )


def memory_validate(tables):
    for row in memory_calls(tables, "save"):
        user_id, key = row["user_id"], row["memory_key"]
        yield row["seq"], namespace(user_id), key, *validate_save(
            user_id, key, row["memory_data_json"]
        )


def memory_store_upsert(tables):
    for ns, memories in build_store(accepted_saves(tables)).items():
        yield from (
            (ns, key, row["memory_data_json"], row["called_at"], row["seq"])
            for key, row in memories.items()
        )


def recent_memories(tables):
    newest_first = sorted(
        sorted(memory_store_upsert(tables)), key=lambda row: row[3], reverse=True
    )
    return [(rank, *row[:4]) for rank, row in enumerate(newest_first[:50], 1)]


def memory_search(tables):
    store = build_store(accepted_saves(tables))
    for row in memory_calls(tables, "search"):
        for rank, save, score in search_store(store, row["user_id"], row["query_text"]):
            yield row["seq"], rank, save["memory_key"], save["memory_data_json"], score


def memory_recall(tables):
    store = build_store(accepted_saves(tables))
    return [
        (row["seq"], *recall_reply(store, row["user_id"], row["query_text"]))
        for row in memory_calls(tables, "search")
    ]


def memory_search_as_of(tables):
    saves = group_by(accepted_saves(tables), lambda row: namespace(row["user_id"]))
    for row in memory_calls(tables, "search"):
        store = build_store(
            save
            for save in saves[namespace(row["user_id"])]
            if save["seq"] < row["seq"]
        )
        for rank, save, score in search_store(store, row["user_id"], row["query_text"]):
            yield row["seq"], rank, save["memory_key"], save["seq"], score


def memory_namespace_collisions(tables):
    for ns, saves in group_by(
        accepted_saves(tables), lambda row: namespace(row["user_id"])
    ).items():
        user_ids = sorted({save["user_id"] for save in saves})
        writers_per_key = [
            [save["user_id"] for save in group]
            for group in group_by(saves, "memory_key").values()
        ]
        n_overwrites = sum(
            a != b for writers in writers_per_key for a, b in zip(writers, writers[1:])
        )
        if len(user_ids) > 1:
            yield ns, len(user_ids), ",".join(user_ids), len(writers_per_key), sum(
                len(set(writers)) > 1 for writers in writers_per_key
            ), n_overwrites


# Requests, threads and checkpoints


def requests(tables):
    """Yield deduplicated requests in arrival order, with ``user`` and ``thread`` resolved."""
    for row in tables.distinct("chat_requests", "received_at", "request_id"):
        custom_inputs = row["custom_inputs"] or {}
        context = row["context"] or {}
        if row["channel"] == "chat":
            headers = [
                min(
                    (
                        v
                        for k, v in (row["headers"] or {}).items()
                        if v and k.lower() == f"x-forwarded-{name}"
                    ),
                    default=None,
                )
                for name in ("email", "user", "preferred-username")
            ]
            user_id = next(filter(None, [row["user_id"], *headers, "chat_ui_user"]))
            thread_id = row["thread_id"]
        else:
            user_id = context.get("user_id") or custom_inputs.get("user_id")
            thread_id = custom_inputs.get("thread_id", context.get("conversation_id"))
        yield {
            **row,
            "custom_inputs": custom_inputs,
            "context": context,
            "user": user_id,
            "thread": thread_id or None,
        }


def role_and_content(message):
    return member(message, "role"), member(message, "content")


def saved_histories(tables):
    histories = defaultdict(list)
    for row in tables.distinct("saved_checkpoints", "thread_id", "step"):
        if (
            messages := member(parse(row["checkpoint_json"]), "messages", list)
        ) is not None:
            histories[row["thread_id"]] = list(map(role_and_content, messages))
    return histories


def thread_resume(tables):
    histories = saved_histories(tables)
    for row in requests(tables):
        turns = [("saved", *turn) for turn in histories[row["thread"]]] + [
            ("new", *role_and_content(m)) for m in row["messages"] or []
        ]
        yield from (
            (row["request_id"], index, *turn) for index, turn in enumerate(turns)
        )


def resent_history_trim(tables):
    histories = saved_histories(tables)
    for row in (row for row in requests(tables) if row["channel"] == "chat"):
        saved = histories[row["thread"]]
        sent = row["messages"] or []
        prefix_len = 0
        while prefix_len < min(len(saved), len(sent)) and saved[
            prefix_len
        ] == role_and_content(sent[prefix_len]):
            prefix_len += 1
        yield row["request_id"], len(saved), len(sent), prefix_len, sent[prefix_len:]


def recent_checkpoints(tables):
    def parse_timestamp(text):
        try:
            timestamp = datetime.fromisoformat(text or "")
        except ValueError:
            return None
        return timestamp if timestamp.tzinfo else None

    states = [
        (row, parse(row["checkpoint_json"]))
        for row in tables.distinct("saved_checkpoints", "thread_id", "step")
    ]
    rows = [
        (*row.values(), parse_timestamp(member(state, "ts")))
        for row, state in states
        if isinstance(state, dict)
    ]
    rows.sort(key=lambda row: row[3] or datetime.max.replace(tzinfo=UTC), reverse=True)
    return [(rank, *row) for rank, row in enumerate(rows[:10], 1)]


def checkpoint_compaction(tables):
    for thread_id, rows in group_by(
        tables.distinct("saved_checkpoints", "thread_id", "step"), "thread_id"
    ).items():
        states = [
            (row, member(parse(row["checkpoint_json"]), "messages", list))
            for row in rows
        ]
        valid = [
            (row["step"], row["checkpoint_json"], len(messages))
            for row, messages in states
            if messages is not None
        ]
        yield thread_id, *(valid[-1] if valid else [None] * 3), len(valid[1:]), len(
            rows
        ) - len(valid)


def histories_by_step(updates):
    history = {}
    for row in updates:
        history[row["seq"] if row["message_id"] is None else row["message_id"]] = row
        yield row, list(history.values())


def thread_checkpoints(tables):
    for thread_id, updates in group_by(
        tables.distinct("thread_messages", "seq"), "thread_id"
    ).items():
        for step, (row, history) in enumerate(histories_by_step(updates)):
            n_chars = sum(len(message["content"] or "") for message in history)
            yield thread_id, step, row["logged_at"], len(history), n_chars, history[-1][
                "role"
            ], history[-1]["content"]


def checkpoint_restore(tables):
    for thread_id, updates in group_by(
        tables.distinct("thread_messages", "seq"), "thread_id"
    ).items():
        restored_history = []
        for _, history in histories_by_step(updates):
            restored_history = (
                history if history[-1]["role"] == "user" else restored_history
            )
        yield from (
            (thread_id, index, row["role"], row["content"])
            for index, row in enumerate(restored_history)
        )


# Tools and agents


def calculate(operation, a, b):
    if a is None or b is None:
        return None
    return {
        "add": a + b,
        "subtract": a - b,
        "multiply": a * b,
        "divide": a / b if b else None,
    }.get(operation)


def make_weather_lookup(tables):
    weather_by_city = {
        row["city"]: "{temp_f}°F, {sky}, Humidity: {humidity}%".format(**row)
        for row in tables.rows("city_weather")
    }

    def get_weather(city):
        if city.lower() in weather_by_city:
            return f"Weather in {city}: {weather_by_city[city.lower()]}"
        return f"Weather data not available for {city}"

    return get_weather


def calculator_function(tables):
    for seq, index, args in logged_calls(tables, "simple_calculator"):
        calculator_args = (
            member(args, "operation"),
            member(args, "a", float),
            member(args, "b", float),
        )
        yield seq, index, *calculator_args, calculate(*calculator_args)


def weather_function(tables):
    get_weather = make_weather_lookup(tables)
    for seq, index, args in logged_calls(tables, "get_weather"):
        city = member(args, "city")
        yield seq, index, city, None if city is None else get_weather(city)


def tool_dispatch(tables):
    corpus = build_article_corpus(tables)
    get_weather = make_weather_lookup(tables)
    store = build_store(accepted_saves(tables))

    def save_memory(user_id, key, text):
        status, message = validate_save(user_id, key, text)
        if status == "saved":
            store[namespace(user_id)][key] = {
                "memory_key": key,
                "memory_data_json": text,
            }
        return message

    tools = {
        "simple_calculator": (
            {"operation": str, "a": float, "b": float},
            lambda _, *args: calculate(*args),
        ),
        "get_weather": ({"city": str}, lambda _, city: get_weather(city)),
        "search_documentation": (
            {"query": str},
            lambda _, query: corpus.sources(query)[0],
        ),
        "save_user_memory": ({"memory_key": str, "memory_data_json": str}, save_memory),
        "get_user_memory": (
            {"query": str},
            lambda user_id, query: recall_reply(store, user_id, query)[1],
        ),
    }
    pending = []
    for updates in group_by(
        tables.distinct("thread_messages", "seq"), "thread_id"
    ).values():
        *_, (_, (*_, last)) = histories_by_step(updates)
        if last["role"] == "assistant":
            pending += [
                (last, index, call or defaultdict(lambda: None))
                for index, call in enumerate(last["tool_calls"] or [])
            ]
    for row, index, call in sorted(
        pending, key=lambda p: (p[2]["name"] != "save_user_memory", p[0]["seq"], p[1])
    ):
        arg_schema, handler = tools.get(call["name"], ({}, None))
        args = [
            member(parse(call["arguments"]), name, arg_type)
            for name, arg_type in arg_schema.items()
        ]
        error = (
            "unknown_tool"
            if handler is None
            else "bad_arguments" if None in args else None
        )
        result = None if error else handler(row["user_id"], *args)
        result_fields = (
            (result, None) if call["name"] == "simple_calculator" else (None, result)
        )
        yield row["thread_id"], index, call["call_id"], call[
            "name"
        ], *result_fields, error


def echo(messages):
    return "You said: " + ((messages[-1][1] if messages else None) or "")


def batch_infer(tables):
    for row in requests(tables):
        if (messages := row["messages"]) is None:
            yield row["request_id"], 0, None, None, "invalid_request"
        else:
            yield row["request_id"], len(messages), echo(
                list(map(role_and_content, messages))
            ), 0, None


def request_reply_stream(tables):
    for row, (_, _, content, _, error) in zip(requests(tables), batch_infer(tables)):
        yield row["request_id"], row["user"], wrap(content), error


def thread_echo_chat(tables):
    histories = saved_histories(tables)
    for row in requests(tables):
        history = histories[row["thread"]] if row["thread"] else []
        history += map(role_and_content, row["messages"] or [])
        history.append(("assistant", echo(history)))
        yield row["request_id"], row["thread"], history[-1][1], len(history)


def split_clauses(row):
    return [
        clause.strip(" ")
        for clause in (last_user_content(row["messages"]) or "").split(";")
    ]


CLAUSE_PATTERNS = {
    "get_weather": r"weather in (.*)",
    "simple_calculator": r"([a-zA-Z]+) (it|-?[0-9]+(?:\.[0-9]+)?) and (-?[0-9]+(?:\.[0-9]+)?)",
    "save_user_memory": r"remember (.*?): (.*)",
    "get_user_memory": r"recall (.*)",
    "search_documentation": r"(.*\?)",
}


def scripted_calls(row, tools):
    for index, clause in enumerate(split_clauses(row)):
        for tool in tools:
            if match := re.fullmatch(CLAUSE_PATTERNS[tool], clause, re.DOTALL):
                yield index, tool, match.groups()
                break


def tool_agent_batch(tables):
    get_weather = make_weather_lookup(tables)
    for row in requests(tables):
        calls = list(scripted_calls(row, ["get_weather", "simple_calculator"]))[:8]
        result = None
        for round_number, (_, tool, args) in enumerate(calls, 1):
            status = "max_rounds" if round_number == 8 else "called"
            if tool == "get_weather":
                yield row["request_id"], round_number, tool, None, get_weather(
                    *args
                ), status
            else:
                result = calculate(
                    args[0],
                    result if args[1] == "it" else float(args[1]),
                    float(args[2]),
                )
                yield row["request_id"], round_number, tool, result, None, status
        if len(calls) < 8:
            yield row["request_id"], len(calls) + 1, None, None, None, "answered"


def memory_agent_batch(tables):
    memories_by_user = defaultdict(dict)
    for row in (row for row in requests(tables) if row["user"]):
        memories = memories_by_user[row["user"]]
        for index, tool, args in scripted_calls(
            row, ["save_user_memory", "get_user_memory"]
        ):
            if tool == "save_user_memory":
                memories[args[0]], output = args[1], "Remembered: {} = {}".format(*args)
            else:
                hits = Corpus(
                    {key: f"{key} {info}" for key, info in memories.items()}
                ).best(args[0])
                output = "\n".join(
                    f"- {key}: {{'info': '{memories[key]}'}}" for _, key, _ in hits
                )
            yield row["request_id"], index, row[
                "user"
            ], output or "No relevant memories found."


def assistant_batch(tables):
    message_counts = Counter(
        {
            thread_id: len(history)
            for thread_id, history in saved_histories(tables).items()
        }
    )
    for row in requests(tables):
        tools = [tool for _, tool, _ in scripted_calls(row, CLAUSE_PATTERNS)][:8]
        answer = (
            wrap("You said: " + (last_user_content(row["messages"]) or ""))
            if len(tools) < 8
            else None
        )
        thread_key = row["thread"] or row["request_id"]
        message_counts[thread_key] += (
            len(row["messages"] or []) + 2 * len(tools) + 2 * bool(answer)
        )
        status = "answered" if answer else "max_rounds"
        yield row["request_id"], row["thread"], row["user"], ",".join(
            tools
        ), status, answer, message_counts[thread_key]


def assistant_replay(tables):
    """Replay the assistant's tool calls sequentially and return its output items, trace spans and final memories."""
    corpus = build_article_corpus(tables)
    get_weather = make_weather_lookup(tables)
    store = build_store(accepted_saves(tables))
    all_items, all_spans = [], []
    for row, (*_, answer, n_messages) in zip(requests(tables), assistant_batch(tables)):
        calls = list(scripted_calls(row, CLAUSE_PATTERNS))[:8]
        user_id = row["user"]
        last_result = None
        n_input = 1 + n_messages - 2 * len(calls) - 2 * bool(answer)
        items, spans = [], [(None, "AGENT", None, None, None, None)]
        for round_index, (_, tool, args) in enumerate(calls):
            result, content, hits = None, None, []
            if tool == "simple_calculator":
                a = last_result if args[1] == "it" else float(args[1])
                arguments = {"operation": args[0], "a": a, "b": float(args[2])}
                result = last_result = calculate(*arguments.values())
            elif tool == "get_weather":
                arguments = {"city": args[0]}
                content = get_weather(*args)
            elif tool == "save_user_memory":
                memory_json = json.dumps({"info": args[1]}, ensure_ascii=False)
                arguments = {"memory_key": args[0], "memory_data_json": memory_json}
                status, content = validate_save(user_id, *arguments.values())
                if status == "saved":
                    store[namespace(user_id)][args[0]] = arguments
            elif tool == "get_user_memory":
                arguments = {"query": args[0]}
                content = recall_reply(store, user_id, *args)[1]
            else:
                arguments, content, hits = (
                    {"query": args[0]},
                    corpus.sources(*args)[0],
                    corpus.best(*args),
                )
            items.append(("function_call", tool, arguments, None, None))
            items.append(("function_call_output", tool, None, result, content))
            spans.append((0, "CHAT_MODEL", None, n_input + 2 * round_index, None, None))
            spans.append((0, "TOOL", tool, None, None, None))
            spans += [(len(spans) - 1, "FETCH", None, None, *hit[1:]) for hit in hits]
        if answer:
            items.append(("message", None, None, None, answer))
            spans += [
                (0, "CHAT_MODEL", None, n_input + 2 * len(calls), None, None),
                (0, "PARSER", *[None] * 4),
            ]
        fallback_id = row["context"].get("conversation_id") or row["custom_inputs"].get(
            "thread_id"
        )
        session_id = (
            row["thread"]
            if row["channel"] == "chat"
            else row["custom_inputs"].get("session_id", fallback_id)
        )
        all_items += [(row["request_id"], i, *item) for i, item in enumerate(items)]
        all_spans += [
            (row["request_id"], i, parent, session_id, *span)
            for i, (parent, *span) in enumerate(spans)
        ]
    memories = [
        (ns, key, save["memory_data_json"])
        for ns, saves in store.items()
        for key, save in saves.items()
    ]
    return all_items, all_spans, memories


# Model output, response streams and query polling


def wrap(text, width=80):
    if text is None:
        return None
    return "\n".join(
        line if len(line) <= width else textwrap.fill(line, width)
        for line in text.strip().split("\n")
    )


def response_text(tables):
    for row in (
        row
        for row in tables.distinct("thread_messages", "seq")
        if row["node"] == "agent"
    ):
        blocks = value if isinstance(value := parse(row["content"]), list) else []
        texts = [
            member(block, "text") or ""
            for block in blocks
            if member(block, "type") == "text"
        ]
        yield row["seq"], " ".join(texts) if texts else row["content"], bool(texts)


def response_format(tables):
    return [(seq, wrap(text)) for seq, text, _ in response_text(tables)]


def group_response_streams(tables):
    return group_by(
        tables.distinct("response_lines", "request_id", "seq"), "request_id"
    )


def parse_event(row, event_type):
    event = parse(row["line"][6:]) if (row["line"] or "").startswith("data: ") else None
    return event if member(event, "type") == event_type else None


def parse_output_item(row):
    return member(parse_event(row, "response.output_item.done"), "item", dict)


def message_text(item):
    parts = member(item, "content", list) if member(item, "type") == "message" else None
    return "".join(
        member(part, "text") or ""
        for part in parts or []
        if member(part, "type") == "output_text"
    )


def is_http_error(row):
    return row["http_status"] not in (None, 200)


def find_stop_index(rows):
    """Return the index of the first row that terminates the stream, or None."""
    terminal_flags = (
        row["transport_error"] is not None
        or re.fullmatch(r"data: \s*\[DONE]\s*", row["line"] or "")
        for row in rows
    )
    return next(
        (index for index, is_terminal in enumerate(terminal_flags) if is_terminal), None
    )


def decode_events(rows):
    """Decode a stream into (seq, type, name, content) events, excluding the final ``done`` event."""
    if is_http_error(rows[0]):
        return [(rows[0]["seq"], "error", None, (rows[0]["line"] or "")[:300])]
    events, stop_index = [], find_stop_index(rows)
    for row in rows[:stop_index]:
        delta = parse_event(row, "response.output_text.delta")
        item = parse_output_item(row)
        no_text_emitted = not any(
            event_type == "delta" and content for _, event_type, _, content in events
        )
        item_events = {
            "function_call": (
                "tool_call",
                member(item, "name") or "",
                member(item, "arguments") or "",
            ),
            "function_call_output": (
                "tool_result",
                None,
                (member(item, "output") or "")[:200],
            ),
            "message": no_text_emitted
            and message_text(item)
            and ("delta", None, message_text(item)),
        }
        if event := (
            ("delta", None, member(delta, "delta") or "")
            if delta
            else item_events.get(member(item, "type"))
        ):
            events.append((row["seq"], *event))
    if stop_index is not None and rows[stop_index]["transport_error"] is not None:
        events.append(
            (
                rows[stop_index]["seq"],
                "error",
                None,
                rows[stop_index]["transport_error"],
            )
        )
    return events


def collected_text(rows):
    return "".join(message_text(parse_output_item(row)) for row in rows)


def assemble_answer(rows):
    events = decode_events(rows)
    if events and events[-1][1] == "error":
        return "Error: " + events[-1][3], True
    streamed_text = "".join(
        content for _, event_type, _, content in events if event_type == "delta"
    )
    return streamed_text or collected_text(rows) or "No response received.", False


def event_decode(tables):
    for request_id, rows in group_response_streams(tables).items():
        yield from ((request_id, *event, None, None) for event in decode_events(rows))
        if not is_http_error(rows[0]):
            yield request_id, rows[-1]["seq"] + 1, "done", None, None, rows[0][
                "thread_id"
            ], rows[0]["user_id"]


def response_collect(tables):
    for request_id, rows in group_response_streams(tables).items():
        n_items = sum(parse_output_item(row) is not None for row in rows)
        yield request_id, n_items, collected_text(rows), rows[0]["thread_id"], rows[0][
            "user_id"
        ]


def chat_answer_assemble(tables):
    return [
        (request_id, *assemble_answer(rows))
        for request_id, rows in group_response_streams(tables).items()
    ]


def chat_answer_stream(tables):
    for request_id, rows in group_response_streams(tables).items():
        stop_index = 0 if is_http_error(rows[0]) else find_stop_index(rows)
        is_complete = stop_index is not None and rows[stop_index]["seq"] == stop_index
        yield request_id, is_complete, *(
            assemble_answer(rows[: stop_index + 1]) if is_complete else (None, None)
        )


def endpoint_health_daily(tables):
    daily_counts = defaultdict(lambda: np.zeros(7, int))
    for rows in group_response_streams(tables).values():
        has_http_error = is_http_error(rows[0])
        stop_index = find_stop_index(rows)
        answer, failed = assemble_answer(rows)
        finished = stop_index is not None and not failed
        outcome_flags = [
            has_http_error,
            failed and not has_http_error,
            finished,
            not (finished or failed),
        ]
        anomaly_flags = [
            len(rows) <= rows[-1]["seq"],
            finished and collected_text(rows) not in ("", answer),
        ]
        daily_counts[min(row["captured_at"] for row in rows).date()] += [
            1,
            *outcome_flags,
            *anomaly_flags,
        ]
    return [(day, *counts.tolist()) for day, counts in daily_counts.items()]


def outcomes(tables):
    responses = tables.distinct("poll_log", "conversation_id", "message_id", "attempt")
    for query_key, rows in group_by(
        responses, lambda row: (row["conversation_id"], row["message_id"])
    ).items():
        for row in rows:
            attempt, payload = row["attempt"], row["payload"]
            status = member(parse(payload), "status")
            if attempt == 0 and status not in ("ASKING_AI", "EXECUTING_QUERY"):
                yield *query_key, "DIRECT", status == "COMPLETED", 0, payload, payload
                break
            if 1 <= attempt <= 30 and status in ("COMPLETED", "FAILED", "CANCELLED"):
                parts = (
                    member(
                        member(parse(payload), "content", dict), "textAttachments", list
                    )
                    or []
                )
                content = (
                    "\n".join(part for part in parts if isinstance(part, str))
                    if status == "COMPLETED"
                    else None
                )
                yield *query_key, status, status == "COMPLETED", attempt, content, payload
                break
        else:
            yield *query_key, (
                "TIMEOUT" if rows[-1]["attempt"] >= 30 else "PENDING"
            ), False, None, None, None


def query_outcome(tables):
    return [row[:-1] for row in outcomes(tables)]


def data_agent_answers(tables):
    for *query_key, outcome, _, _, content, payload in outcomes(tables):
        status_messages = {
            "PENDING": None,
            "TIMEOUT": "Query TIMEOUT: {'error': 'Timeout after 30 attempts'}",
        }
        text = (
            (content or "")
            if outcome in ("DIRECT", "COMPLETED")
            else status_messages.get(outcome, f"Query {outcome}: {payload}")
        )
        yield *query_key, outcome, text, (
            None if text is None else wrap("You said: " + text, 70)
        )
