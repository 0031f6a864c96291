"""Small edge-case input tables with nulls, duplicates, ties, malformed JSON, cycles, and one hot key each.

All names, chat turns and corrupted text here are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

START = datetime(2026, 3, 1, 22, tzinfo=UTC)
WORDS = "backup restore Workspace quota the a of ÉCOLE école данные かな 42 v2 under_score weapon Password".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "\n",
    "🙂",
    "{context} %s $1 \\ 'q'",
    "a-b " * 30,
    "x" * 170,
    "\t tab\tstop " * 12,
]
USERS = ["svc", "svc", "svc", "ann.lee", "ann-lee", "Ann.lee", "bo", "", None]
CITIES = ["Oslo", "OSLO", "oslo ", "Åre", "Nowhere", "", "%s"]
OPERATIONS = ["add", "subtract", "multiply", "divide", "ADD", "recall"]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "[1]",
    "7",
    "-1.5",
    "1e3",
    "null",
    "true",
    '"text"',
    "NaN",
    "1,2",
    "{'a': 1}",
    '{"a": 1,}',
]


def generate(seed):
    return _Generator(seed).tables()


class _Generator(random.Random):
    def tables(self):
        return {
            "kb_articles": self.delivered(
                {"article_id": i, "content": self.article()} for i in range(-1, 40)
            ),
            "kb_changes": self.delivered(self.change(version) for version in range(70)),
            "documents": [
                {"doc_id": i, "text": text}
                for i, text in enumerate([*EDGE_CASE_TEXTS, *WORDS, "İSTANBUL ΟΔΟΣ é"])
            ],
            "embeddings": [
                {"vec_id": i, "embedding": self.embedding()} for i in range(50)
            ],
            "sales_raw": self.delivered(self.sale() for _ in range(400)),
            "city_weather": [
                {"city": city, "temp_f": -4, "sky": "Snow", "humidity": 80}
                for city in ("oslo", "åre")
            ],
            "eval_cases": [self.case(i) for i in range(50)],
            "chat_requests": self.delivered(self.request(i) for i in range(120)),
            "saved_checkpoints": [self.checkpoint(step) for step in range(40)],
            "thread_messages": self.delivered(self.update(seq) for seq in range(500)),
            "memory_calls": self.delivered(
                self.memory_call(seq) for seq in range(1000, 1250)
            ),
            "response_lines": self.delivered(
                line for i in range(80) for line in self.stream(i)
            ),
            "poll_log": self.delivered(
                reply for i in range(70) for reply in self.polls(i)
            ),
            "trace_spans": self.delivered(self.span(i) for i in range(240)),
        }

    def one(self, *options):
        return self.choice(options)

    def sometimes(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def delivered(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def time(self):
        return START + timedelta(
            hours=self.one(0, 1, 2, 3, 30, 170, 400),
            microseconds=self.one(0, 0, 1, 1500),
        )

    def sentence(self):
        return " ".join(self.choices(WORDS, k=self.randint(1, 6)))

    def text(self):
        return self.sometimes(self.sentence(), *EDGE_CASE_TEXTS)

    def article(self):
        return self.one("the same backup text", self.text(), self.text())

    def thread(self):
        return self.one("hot", f"t{self.randrange(12)}")

    def document(self, value):
        """Serialize an object to JSON, occasionally adding whitespace or duplicate keys, or corrupting it."""
        text = json.dumps(value, ensure_ascii=self.one(True, False))
        with_duplicate_keys = (
            "{"
            + "".join(f'"{name}": {{"x": 1, "x": 2}}, ' for name in value)
            + text[1:]
        )
        malformed = [
            text[:-2],
            text + " x",
            text + "]",
            text + text,
            text.replace('"', "'"),
            self.choice(INVALID_JSON_OBJECTS),
        ]
        return self.sometimes(
            self.sometimes(text, f" {text}\n", with_duplicate_keys), *malformed
        )

    def member(self, value):
        return self.sometimes(value, None, 5, "5", True, [value], {"text": "nested"})

    def change(self, version):
        return {
            "article_id": self.one(3, self.randrange(50), self.randrange(50)),
            "commit_version": version * 10,
            "change_type": self.one("insert", "update", "update", "delete"),
            "content": self.article(),
            "committed_at": self.time(),
        }

    def embedding(self):
        vector = [self.gauss(0, 3) for _ in range(64)]
        invalid_vectors = [
            None,
            [],
            vector[1:],
            [None, *vector[1:]],
            [float("nan")] * 64,
            [float("-inf"), *vector[1:]],
        ]
        return self.sometimes(
            self.sometimes(vector, [0.0] * 64, [1.0] * 64, [2.0] * 64), *invalid_vectors
        )

    def sale(self):
        day = f"{self.one(2024, 2025)}-{self.one(1, 2, 4, 11, 12):02}-15"
        return {
            "order_date": self.sometimes(
                day,
                None,
                "",
                "2025-02-30",
                "2025-1-5",
                day + "\n",
                " " + day,
                "0000-01-01",
            ),
            "product": self.one(*"abcdefÉ", "", None),
            "category": self.one(
                "Tools", "tools", "", self.sometimes("Toys", None, "Rare")
            ),
            "country": self.one(
                "Aland",
                "Aland",
                "ALAND",
                " Aland",
                "",
                self.sometimes("Borduria", None),
            ),
            "quantity": self.sometimes(self.one(1, 1, -1, 3), 0, None),
            "unit_price": self.sometimes(
                self.one(1.005, 2.675, 10.0),
                None,
                0.0,
                -0.0,
                float("nan"),
                float("inf"),
                1e12,
            ),
            "sales_rep": self.sometimes(f"rep {self.randrange(30)}", None, ""),
        }

    def turns(self, content):
        turns = [
            self.sometimes(
                {"role": self.one("user", "assistant", None), "content": self.text()},
                None,
            )
            for _ in "ab"
        ]
        return self.one(
            None,
            [],
            turns,
            *[[*turns[: self.randrange(2)], {"role": "user", "content": content}]] * 6,
        )

    def case(self, case_id):
        inputs = self.sometimes(
            {"input": self.turns(self.text())}, None, {"input": self.turns("backup?")}
        )
        return {
            "case_id": case_id,
            "inputs": inputs,
            "helpful_article_id": self.sometimes(self.randrange(45), None),
        }

    def clause(self):
        number = self.one("0", "3", "-2.5", "007", "12345678901234567890")
        return self.one(
            f"{self.choice(OPERATIONS)} {self.one('it', '8', '-0.1')} and {number}",
            f"weather in {self.choice(CITIES)}",
            f"remember {self.one('pet', 'Pet', 'city', 'é', 'a:b')}: {self.sentence()}{self.one('', ': more', ' "x"')}",
            f"recall {self.sentence()}",
            f"{self.sentence()}?",
            self.one(
                "",
                "Weather in Oslo",
                "add 1. and 2",
                "\tadd 1 and 2",
                "add 1 and 2\n",
                "remember x",
                "recall a\nb",
            ),
        )

    def request(self, request_id):
        content = self.sometimes(
            " ; ".join(self.clause() for _ in range(self.one(1, 1, 2, 3))),
            None,
            "add it and 1;" * 9,
        )
        custom_inputs = {
            "thread_id": self.thread(),
            "user_id": self.choice(USERS),
            "session_id": "s",
            "other": '"',
        }
        header_names = [
            "X-Forwarded-Email",
            "x-forwarded-email",
            "X-FORWARDED-USER",
            "X-Forwarded-Preferred-Username",
            "Host",
        ]
        context = {
            "conversation_id": self.sometimes(self.thread(), None, ""),
            "user_id": self.choice(USERS),
        }
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "channel": self.one("chat", "chat", "api", "Chat"),
            "messages": self.sometimes(
                self.turns(content), [{"role": "user", "content": "hi"}, None, None]
            ),
            "thread_id": self.sometimes(self.thread(), None, "", "unknown"),
            "user_id": self.choice(USERS),
            "headers": self.sometimes(
                {name: self.choice(USERS) for name in self.sample(header_names, 2)},
                None,
            ),
            "custom_inputs": self.sometimes(
                {
                    k: self.sometimes(v, None, "")
                    for k, v in custom_inputs.items()
                    if self.one(0, 1)
                },
                None,
            ),
            "context": self.sometimes(context, None),
        }

    def checkpoint(self, step):
        replies = [
            self.member(
                {"role": self.member("assistant"), "content": self.member(self.text())}
            )
            for _ in range(3)
        ]
        messages = [{"role": "user", "content": "hi"}, *replies][: self.randrange(5)]
        fraction = self.one("", ".5", ".1234567")
        utc_offset = self.one("Z", "+05:30", "-08:00")
        timestamp = f"2026-03-0{self.randint(1, 3)}T12:00:00{fraction}{utc_offset}"
        state = {
            "ts": self.sometimes(
                timestamp, 7, "2026-03-09T00:00:00", "2026-02-30T00:00:00Z"
            ),
            "messages": self.member(messages),
        }
        return {
            "thread_id": self.sometimes(self.thread(), ""),
            "step": step * 2,
            "checkpoint_json": self.document(state) or "",
        }

    def call(self):
        name, arguments = self.one(
            (
                "simple_calculator",
                {
                    "operation": self.choice(OPERATIONS),
                    "a": self.one(7, 0.1, 1e308),
                    "b": self.one(0, 6, 2e-3),
                },
            ),
            ("get_weather", {"city": self.choice(CITIES)}),
            ("search_documentation", {"query": self.one(self.text(), "backup")}),
            ("get_user_memory", {"query": self.text()}),
            (
                "save_user_memory",
                {
                    "memory_key": self.choice(WORDS),
                    "memory_data_json": self.document({"a": self.text()}),
                },
            ),
        )
        arguments = self.document(
            {key: self.member(value) for key, value in arguments.items()}
        )
        call = {
            "call_id": self.one("c1", "c1", "c2", None),
            "name": self.sometimes(name, "other", None),
            "arguments": arguments,
        }
        return self.one(*[call] * 20, None)

    def update(self, seq):
        blocks = [
            self.member(
                {
                    "type": self.one("text", "text", "reasoning"),
                    "text": self.member(self.text()),
                }
            )
            for _ in "ab"
        ]
        node = self.one("input", "agent", "agent", "tools", "format_response")
        role = {"input": "user", "tools": "tool"}.get(node, "assistant")
        calls = [self.call() for _ in range(self.randrange(5))]
        return {
            "seq": seq,
            "logged_at": self.time(),
            "thread_id": self.one(self.thread(), self.thread(), f"own{seq}"),
            "request_id": self.one(1, self.randrange(60), self.randrange(60)),
            "user_id": self.choice(USERS),
            "node": node,
            "message_id": self.one(None, "", "m", f"m{seq}", f"seq:{seq - 1}"),
            "role": self.sometimes(role, "system", "tool", "Assistant"),
            "content": (
                self.one(self.text(), json.dumps(blocks) + self.sometimes("", " ", "x"))
                if node == "agent"
                else self.text()
            ),
            "tool_calls": calls if node == "agent" else self.sometimes(None, calls),
            "tool_call_id": self.one("c1", "c2", None),
            "rated_relevant": self.one(True, False, None),
            "rated_safe": self.one(True, True, False, None),
        }

    def memory_call(self, seq):
        return {
            "seq": seq,
            "called_at": self.time(),
            "user_id": self.sometimes(self.choice(USERS), f"user{seq}"),
            "call_type": self.one("save", "save", "save", "search", "search", "SAVE"),
            "memory_key": self.sometimes(
                self.one("hot", self.choice(WORDS)), None, "", "🙂", "￮"
            ),
            "memory_data_json": self.sometimes(
                self.document({"info": self.text()}), "{}", *INVALID_JSON_OBJECTS
            ),
            "query_text": self.text(),
        }

    def line(self):
        parts = [
            self.member(
                {
                    "type": self.one("output_text", "refusal"),
                    "text": self.member(self.text()),
                }
            )
            for _ in "abc"
        ]
        item = self.one(
            {"type": "message", "content": self.member(parts)},
            {"type": "message", "content": parts},
            {
                "type": "function_call",
                "name": self.member("f"),
                "arguments": self.member("{}"),
            },
            {"type": "function_call_output", "output": self.member("🙂" * 250)},
        )
        event = self.one(
            {"type": "response.output_text.delta", "delta": self.member(self.text())},
            {
                "type": self.member("response.output_item.done"),
                "item": self.member(item),
            },
        )
        data = f"data: {self.document(event)}"
        return self.sometimes(
            data,
            None,
            "",
            ": ping",
            data.replace(" ", "", 1),
            "data:[DONE]",
            "data: [DONE]x",
        )

    def stream(self, request_id):
        length = 200 if request_id == 0 else self.randint(1, 12)
        end_seq = self.one(length - 1, self.randrange(length // 2, length + 2))
        for seq in range(length):
            if request_id == 0 or self.random() > 0.04:
                end_line = self.one("data: [DONE]", "data:  [DONE]\r", self.line())
                yield {
                    "request_id": request_id,
                    "seq": seq,
                    "captured_at": self.time(),
                    "thread_id": self.thread(),
                    "user_id": self.choice(USERS),
                    "http_status": (
                        self.sometimes(200, None, 500) if request_id else 200
                    ),
                    "line": end_line if seq == end_seq else self.line(),
                    "transport_error": (
                        self.one(None, None, None, "reset", "")
                        if seq >= end_seq
                        else None
                    ),
                }

    def polls(self, question_id):
        for attempt in self.sample([0, 1, 2, 3, 29, 30, 31], self.randint(1, 4)):
            status = self.one(
                *["ASKING_AI", "EXECUTING_QUERY"] * 3,
                "COMPLETED",
                "COMPLETED",
                "FAILED",
                "CANCELLED",
                "failed",
            )
            content = {
                "textAttachments": self.member(
                    [self.member(self.text()) for _ in range(self.randrange(3))]
                )
            }
            yield {
                "conversation_id": f"c{question_id % 9}",
                "message_id": f"q{question_id // 9}",
                "attempt": attempt,
                "polled_at": self.time(),
                "payload": self.document(
                    {"status": self.member(status), "content": self.member(content)}
                ),
            }

    def span(self, span_id):
        in_deep_trace = span_id < 80
        parent_id = (
            span_id - self.one(1, 1, 2)
            if in_deep_trace
            else self.one(None, span_id - 1, span_id - 1, span_id + self.randint(-3, 2))
        )
        return {
            "span_id": span_id,
            "parent_span_id": parent_id if span_id else None,
            "request_id": (
                0 if in_deep_trace else span_id // (4 if span_id < 160 else 8)
            ),
            "session_id": self.sometimes(self.thread(), None, ""),
            "agent_version": self.randint(1, 3),
            "span_type": self.one("AGENT", "CHAT_MODEL", "TOOL", "FETCH", "FETCH"),
            "span_name": self.one("a", "A", "b/c", ""),
            "started_at": self.time(),
            "latency_ms": self.sometimes(self.randrange(1000), None),
            "status": self.one("OK", "OK", "ERROR", None),
            "input_tokens": self.one(None, 10),
            "output_tokens": self.one(None, 3),
            "article_id": self.one(
                3, self.randrange(55), self.sometimes(self.randrange(55), None)
            ),
            "score": self.sometimes(self.random(), None, float("nan"), float("inf")),
        }
