"""Tests for the custom model adapters. The replies, auth token and minimal model are synthetic."""

import io
import json
import urllib.error
import urllib.parse

import numpy as np
import pytest
from tests.support.compare import assert_rows
from threadmill.models.endpoints import Endpoint
from threadmill.models.onnx import onnx_embedder
from threadmill.operators.evaluation import apply_scorers
from threadmill.plans import agents, responses


@pytest.fixture
def server(monkeypatch):
    """Mock ``urlopen`` to record requests and serve queued replies or HTTP error codes."""
    replies, requests = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        reply = replies.pop(0)
        if isinstance(reply, int):
            raise urllib.error.HTTPError(request.full_url, reply, "refused", {}, None)
        return io.StringIO(json.dumps(reply))

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    return (
        Endpoint(
            "https://models.invalid/v1",
            "small",
            "MODEL_TOKEN",
            retries=2,
            backoff_seconds=0,
        ),
        replies,
        requests,
    )


def test_endpoint_sends_history_and_tools_and_retries_transient_errors(server):
    endpoint, replies, requests = server
    tool_call = {"call_id": "1", "name": "f", "arguments": "{}"}
    wire_call = {"id": "1", "type": "function"}
    wire_call["function"] = {"name": "f", "arguments": "{}"}
    replies += [
        429,
        503,
        {"choices": [{"message": {"content": None, "tool_calls": [wire_call]}}]},
    ]
    history = [
        {
            "role": "assistant",
            "content": None,
            "tool_calls": [tool_call],
            "tool_call_id": None,
        },
        {"role": "tool", "content": "7", "tool_calls": None, "tool_call_id": "1"},
    ]
    assert endpoint.chat(history, [{"name": "f"}]) == {
        "content": None,
        "tool_calls": [tool_call],
    }
    assert requests[-1].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[-1].data) == {
        "model": "small",
        "messages": [
            {"role": "assistant", "content": "", "tool_calls": [wire_call]},
            {"role": "tool", "content": "7", "tool_call_id": "1"},
        ],
        "tools": [{"type": "function", "function": {"name": "f"}}],
    }


def test_endpoint_does_not_retry_auth_errors(server):
    endpoint, replies, _ = server
    replies += [
        401,
        {"data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]},
    ]
    with pytest.raises(urllib.error.HTTPError):
        endpoint.encode(["a"])
    assert endpoint.encode(["a", "b"]) == [[1], [2]]


def test_endpoints_can_be_called_from_spark_tasks(spark, odd):
    def make_endpoint(reply):
        return Endpoint(
            f"data:application/json,{urllib.parse.quote(json.dumps(reply))}", "fixed"
        )

    replies_df = agents.batch_infer(
        spark,
        odd.folder,
        make_endpoint({"choices": [{"message": {"content": "hi"}}]}).chat_model(),
    )
    assert_rows(
        replies_df.select("content", "error").distinct(),
        [("hi", None), (None, "invalid_request")],
    )
    embedder = make_endpoint({"data": [{"index": 0, "embedding": [3, 4]}]}).embedder(
        width=2
    )
    assert spark.sql("SELECT 'a' AS text").select(
        embedder.embed("text").weights
    ).first()[0] == [3, 4]


def build_onnx_lookup_model(table):
    """Return an ONNX model that looks up each token ID in ``table``, encoded as raw protobuf bytes."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    def encode_field(number, value):
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value

    def encode_tensor_info(name, element_type):
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, element_type))
        )

    node = (
        encode_field(1, b"table")
        + encode_field(1, b"input_ids")
        + encode_field(2, b"states")
        + encode_field(4, b"Gather")
    )
    weights = (
        b"".join(encode_field(1, n) for n in table.shape)
        + encode_field(2, 1)
        + encode_field(8, b"table")
        + encode_field(9, table.tobytes())
    )
    graph = (
        encode_field(1, node) + encode_field(2, b"lookup") + encode_field(5, weights)
    )
    graph += encode_field(11, encode_tensor_info(b"input_ids", 7)) + encode_field(
        12, encode_tensor_info(b"states", 1)
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


@pytest.fixture
def word_counter(tmp_path):
    """Return a factory for ONNX embedders that output the relative frequencies of unknown words and two known words."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")

    def make_embedder(first, second):
        tokenizer = tokenizers.Tokenizer(
            tokenizers.models.WordLevel({"?": 0, first: 1, second: 2}, unk_token="?")
        )
        tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
        tokenizer.save(f"{tmp_path}/tokenizer.json")
        (tmp_path / "model.onnx").write_bytes(
            build_onnx_lookup_model(np.eye(3, dtype=np.float32))
        )
        return onnx_embedder(
            "lookup",
            f"{tmp_path}/model.onnx",
            f"{tmp_path}/tokenizer.json",
            width=3,
            window=3,
        )

    return make_embedder


@pytest.fixture
def configure(spark, monkeypatch):
    """Yield a function that registers a model in the Spark session config, as a user would."""
    model_names = {}

    def register_model(config_key, model):
        model_names[config_key] = f"MODEL_{len(model_names)}"
        monkeypatch.setitem(globals(), model_names[config_key], model)
        spark.conf.set(config_key, f"{__name__}:{model_names[config_key]}")

    yield register_model
    for config_key in model_names:
        spark.conf.unset(config_key)


def test_onnx_model_embeds_texts_without_truncation(spark, word_counter):
    embedder = word_counter("cat", "dog")
    expected = [
        ("cat", [0, 1, 0]),
        ("cat " * 7 + "dog", [0, 0.875, 0.125]),
        ("", [0, 0, 0]),
        (None, None),
    ]
    texts_df = spark.createDataFrame(
        [row[:1] for row in expected], "text STRING"
    ).coalesce(1)
    assert_rows(texts_df.select("text", embedder.embed("text").weights), expected)
