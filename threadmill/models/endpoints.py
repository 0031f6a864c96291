"""HTTP client for model endpoints that use the common chat-completions or embeddings JSON format."""

from __future__ import annotations

import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from threadmill.models.chat import PythonModel, ToolSpec
from threadmill.models.embedders import ModelEmbedder

_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}
_USAGE_FIELD_MAP = {
    "prompt_tokens": "input_tokens",
    "completion_tokens": "output_tokens",
}


@dataclass(frozen=True)
class Endpoint:
    """Client for a model serving endpoint.

    ``token_variable`` is the name of the executor environment variable that holds a bearer token, so the token
    itself is never serialized with a task or exposed in a query plan.
    """

    url: str
    model: str
    token_variable: str | None = None
    timeout_seconds: float = 180
    retries: int = 4
    backoff_seconds: float = 1

    def chat_model(self, concurrency: int = 4) -> PythonModel:
        """Return a chat model backed by this endpoint, with up to ``concurrency`` concurrent requests per task."""
        return PythonModel(lambda: self.chat, concurrency)

    def embedder(self, width: int) -> ModelEmbedder:
        """Return an embedder backed by this endpoint."""
        return ModelEmbedder(self.model, width, lambda: self.encode)

    def chat(
        self, messages: list[dict[str, Any]], tools: Sequence[ToolSpec]
    ) -> dict[str, Any]:
        body: dict[str, Any] = {
            "messages": [_serialize_message(message) for message in messages]
        }
        if tools:
            body["tools"] = [{"type": "function", "function": tool} for tool in tools]
        response = self._post(body)
        reply = response["choices"][0]["message"]
        usage = response.get("usage") or {}
        tool_calls = [
            {"call_id": call["id"], **call["function"]}
            for call in reply.get("tool_calls") or ()
        ]
        token_counts = {
            name: usage[api_field]
            for api_field, name in _USAGE_FIELD_MAP.items()
            if api_field in usage
        }
        return {
            "content": reply.get("content"),
            "tool_calls": tool_calls,
            **token_counts,
        }

    def encode(self, texts: list[str]) -> list[list[float]]:
        # Many servers reject empty strings, so send a space instead.
        results = self._post({"input": [text or " " for text in texts]})["data"]
        return [
            item["embedding"]
            for item in sorted(results, key=lambda item: item["index"])
        ]

    def _post(self, body: Mapping[str, Any]) -> Any:
        payload = json.dumps({"model": self.model, **body}).encode()
        request = urllib.request.Request(
            self.url, payload, {"Content-Type": "application/json"}
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except OSError as error:
                non_retryable = (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in _RETRYABLE_STATUS_CODES
                )
                if non_retryable or attempt == self.retries:
                    raise
                time.sleep(self.backoff_seconds * 2**attempt * random.uniform(0.5, 1.5))


def _serialize_message(message: Mapping[str, Any]) -> dict[str, Any]:
    payload = {"role": message["role"], "content": message["content"] or ""}
    if message["tool_call_id"] is not None:
        payload["tool_call_id"] = message["tool_call_id"]
    for call in message["tool_calls"] or ():
        function = {"name": call["name"], "arguments": call["arguments"]}
        payload.setdefault("tool_calls", []).append(
            {"id": call["call_id"], "type": "function", "function": function}
        )
    return payload
