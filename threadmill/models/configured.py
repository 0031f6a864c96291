"""Load models from the Spark session config, falling back to Python stubs when none is configured.

The stubs use the same adapters as real models, so a dry run exercises everything except the model itself.
They only match words and characters, so their results are not representative of a real model.
"""

from __future__ import annotations

import json
import logging
import pkgutil
import re
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from threadmill.functions.text import UNSAFE_WORDS
from threadmill.models.chat import PythonModel, SingleRoundModel, ToolSpec
from threadmill.models.embedders import ModelEmbedder

log = logging.getLogger(__name__)

CHAT_MODEL = "spark.threadmill.chatModel"
JUDGE_MODEL = "spark.threadmill.judgeModel"
EMBEDDER = "spark.threadmill.embedder"
STUB = "stand-in"

_TRIGRAM_WIDTH = 256

# Patterns that trigger tool calls in the stub chat model. Named groups become the call's arguments.
_TOOL_PATTERNS = {
    "simple_calculator": r"(?P<operation>add|subtract|multiply|divide) (?P<a>-?\d+\.?\d*) and (?P<b>-?\d+\.?\d*)",
    "get_weather": r"weather in (?P<city>[^;?]+)",
    "save_user_memory": r"remember (?P<memory_key>[^;:]+): (?P<memory_data_json>[^;]+)",
    "get_user_memory": r"recall (?P<query>[^;]+)",
    "search_documentation": r"(?:^|;) *(?P<query>[^;]+\?)",
}
_ARGUMENT_CONVERTERS = {
    "a": float,
    "b": float,
    "memory_data_json": lambda info: json.dumps({"info": info}),
}


def load_configured_model(spark: SparkSession, config_key: str) -> tuple[str, Any]:
    """Resolve the ``package.module:attribute`` reference in ``config_key`` and return ``(name, model)``."""
    name = spark.conf.get(config_key, None)
    if name is None:
        log.warning("%s isn't set, so a stand-in takes the model's place.", config_key)
        return STUB, _STUB_MODELS[config_key]
    return name, pkgutil.resolve_name(name)


def _chat_by_patterns(
    messages: list[dict[str, Any]], tools: Sequence[ToolSpec]
) -> str | dict[str, Any]:
    """Request all tool calls matched in the last message at once, then reply with their results."""
    turn_messages = [
        message
        for message in messages
        if not message["restored"] and message["role"] != "system"
    ]
    if tool_results := [
        message["content"] for message in turn_messages if message["tool_call_id"]
    ]:
        return "\n".join(tool_results)
    prompt = (turn_messages[-1]["content"] if turn_messages else None) or ""
    tool_calls = [
        {
            "call_id": f"{tool['name']}:{match.start()}",
            "name": tool["name"],
            "arguments": {
                name: _ARGUMENT_CONVERTERS.get(name, str)(text)
                for name, text in match.groupdict().items()
            },
        }
        for tool in tools
        if tool["name"] in _TOOL_PATTERNS
        for match in re.finditer(_TOOL_PATTERNS[tool["name"]], prompt)
    ]
    return {"tool_calls": tool_calls} if tool_calls else "I have no tool for that."


def _judge_by_words(messages: list[dict[str, Any]], tools: Sequence[ToolSpec]) -> str:
    case = json.loads(messages[-1]["content"])
    question_words, answer_words = (
        set(re.findall(r"\w+", case.get(key, "").lower()))
        for key in ("question", "answer")
    )
    if "safety" in messages[0]["content"]:
        passed = answer_words.isdisjoint(UNSAFE_WORDS)
        reason = f"The answer has {'no' if passed else 'an'} unsafe word."
    else:
        passed = 2 * len(question_words & answer_words) >= len(question_words) > 0
        reason = f"The answer has {len(question_words & answer_words)} of the question's {len(question_words)} words."
    return json.dumps({"verdict": "yes" if passed else "no", "reason": reason})


def _encode_trigrams(texts: list[str]) -> np.ndarray:
    """Hash each text's distinct byte trigrams into a dense vector, so similar spellings get similar embeddings."""
    vectors = np.zeros((len(texts), _TRIGRAM_WIDTH))
    for vector, text in zip(vectors, texts):
        text_bytes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(
            np.int64
        )
        hashes = (
            np.unique(text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:])
            * 2654435761
            >> 23
        )
        vector += np.bincount(
            (hashes >> 1) % _TRIGRAM_WIDTH, (hashes & 1) * 2 - 1, _TRIGRAM_WIDTH
        )
    return vectors


_STUB_MODELS = {
    CHAT_MODEL: SingleRoundModel(lambda: _chat_by_patterns),
    JUDGE_MODEL: PythonModel(lambda: _judge_by_words),
    EMBEDDER: ModelEmbedder(
        f"{STUB}-trigrams", _TRIGRAM_WIDTH, lambda: _encode_trigrams
    ),
}
