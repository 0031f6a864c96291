"""The similarity join returns the same hits under every execution strategy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.support.brute_force import Corpus
from tests.support.compare import assert_rows
from threadmill.functions import similarity
from threadmill.functions.batches import in_blocks
from threadmill.functions.vectors import VectorBlock
from threadmill.models.embedders import DEFAULT_EMBEDDER
from threadmill.operators.nearest import nearest, nearest_in_cells

VECTORS = dict(
    enumerate(np.random.default_rng(0).integers(-1, 2, (60, 4)).astype(float).tolist())
) | {60: [0.0] * 4}


def create_vectors_df(spark, sparse):
    def to_struct(vector):
        return (
            ([i for i, x in enumerate(vector) if x], [x for x in vector if x])
            if sparse
            else (None, vector)
        )

    rows = [(key, to_struct(vector)) for key, vector in VECTORS.items()]
    return spark.createDataFrame(
        rows, "id BIGINT, vector STRUCT<positions: ARRAY<INT>, weights: ARRAY<FLOAT>>"
    )


def dense_block(matrix):
    return VectorBlock(
        np.arange(len(matrix) + 1) * matrix.shape[1], None, matrix.ravel()
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def long_texts():
    return pa.array(
        [
            None,
            "",
            *(" ".join(f"w{word}" for word in range(i, i + 1_000)) for i in range(198)),
        ]
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("sparse", [True, False])
@pytest.mark.parametrize("tiled", [True, False])
def test_top_k_includes_tied_zero_and_negative_scores(
    spark, request, tiny_batches, sparse, tiled
):
    if tiled:
        request.getfixturevalue("tight_limits")
    corpus_df = create_vectors_df(spark, sparse)
    hits_df = nearest(corpus_df.withColumnRenamed("id", "query_id"), corpus_df, k=50)
    expected = [
        (key, *hit)
        for key, vector in VECTORS.items()
        for hit in Corpus(VECTORS, np.array).best(vector, 50)
    ]
    assert_rows(hits_df.select("query_id", "hit_rank", "id", "score"), expected)


def test_task_emits_k_hits_per_query_regardless_of_batch_count(
    spark, tiny_batches, monkeypatch
):
    monkeypatch.setattr(
        "threadmill.operators.nearest._ranked", lambda candidates_df, *_: candidates_df
    )
    corpus_df = create_vectors_df(spark, sparse=True).coalesce(1)
    assert nearest(
        corpus_df.withColumnRenamed("id", "query_id"), corpus_df, k=3
    ).count() == 3 * len(VECTORS)


@pytest.mark.parametrize("sparse", [True, False])
def test_ties_across_batches_are_broken_by_lowest_id(spark, tiny_batches, sparse):
    corpus_df = (
        create_vectors_df(spark, sparse)
        .coalesce(1)
        .sortWithinPartitions("id", ascending=False)
    )
    hits_df = nearest(corpus_df.withColumnRenamed("id", "query_id"), corpus_df, k=3)
    expected = [
        (key, *hit)
        for key, vector in VECTORS.items()
        for hit in Corpus(VECTORS, np.array).best(vector, 3)
    ]
    assert_rows(hits_df.select("query_id", "hit_rank", "id", "score"), expected)


def test_hits_are_restricted_to_query_cell(spark, tight_limits, tiny_batches):
    corpus_df = create_vectors_df(spark, sparse=True).selectExpr(
        "*", "if(id < 30, 0, id % 7) AS cell"
    )
    hits_df = nearest_in_cells(
        corpus_df.withColumnRenamed("id", "query_id"),
        corpus_df.filter("cell <> 1"),
        k=5,
    )
    cells = {key: 0 if key < 30 else key % 7 for key in VECTORS}
    expected = [
        (key, *hit)
        for key, vector in VECTORS.items()
        for hit in Corpus(
            {k: v for k, v in VECTORS.items() if cells[k] == cells[key] != 1}, np.array
        ).best(vector, 5)
    ]
    assert_rows(hits_df.select("query_id", "hit_rank", "id", "score"), expected)


def test_shuffled_row_count_scales_linearly_with_input(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(
        "threadmill.operators.nearest._match_tiles", lambda tiles_df, *_: tiles_df
    )
    monkeypatch.setattr(
        "threadmill.operators.nearest._ranked", lambda tiles_df, *_: tiles_df
    )

    def count_shuffled_rows(n_rows):
        corpus_df = spark.range(n_rows).crossJoin(
            create_vectors_df(spark, sparse=False).filter("id = 0").drop("id")
        )
        return nearest(
            corpus_df.withColumnRenamed("id", "query_id"), corpus_df, k=1
        ).count()

    assert count_shuffled_rows(2_000) == 4 * count_shuffled_rows(500)


def test_blocks_have_requested_size_regardless_of_input_batch_sizes():
    batch = pa.record_batch({"id": range(20)})
    blocks = in_blocks([batch[:2], batch[2:2], batch[2:18], batch[18:]], 6)
    assert [block["id"].to_pylist() for block in blocks] == [
        list(range(20))[i : i + 6] for i in (0, 6, 12, 18)
    ]


def test_few_dense_pairs_are_scored_in_double_precision(monkeypatch):
    original_admit = similarity._admit
    pair_counts = []
    monkeypatch.setattr(
        similarity,
        "_admit",
        lambda scores, *args: (
            pair_counts.append(scores.size),
            original_admit(scores, *args),
        ),
    )
    queries, corpus = np.split(np.random.default_rng(1).normal(size=(5_600, 32)), [600])
    _, hit_indices, _ = similarity.top_k_matches(
        dense_block(queries), dense_block(corpus), k=3, cosine=False
    )
    assert (
        hit_indices.tolist() == np.argsort(-queries @ corpus.T)[:, :3].ravel().tolist()
    )
    assert sum(pair_counts) < 0.05 * len(queries) * len(corpus)


@pytest.mark.parametrize(
    ("cosine", "scale"),
    [(True, 1), (True, 1e30), (False, 1), (False, 1e-5), (False, 0)],
)
def test_prefilter_preserves_ties_and_score_differences_below_float32_precision(
    cosine, scale
):
    rng = np.random.default_rng(2)
    near_duplicates = rng.normal(size=32) + 1e-7 * rng.normal(size=(1_500, 32))
    queries = scale * np.vstack([np.zeros(32), rng.normal(size=(99, 32))])
    corpus = scale * np.vstack([near_duplicates] * 2)
    query_block = dense_block(queries)
    corpus_block = dense_block(corpus)
    scores = (
        queries
        @ corpus.T
        / (
            np.sqrt(np.outer(query_block.norms_sq(), corpus_block.norms_sq()))
            if cosine
            else 1
        )
    )
    _, hit_indices, _ = similarity.top_k_matches(query_block, corpus_block, 3, cosine)
    assert (
        hit_indices.tolist()
        == np.argsort(-np.rint(scores * 1e9), kind="stable")[:, :3].ravel().tolist()
    )


def test_embedding_memory_overhead_stays_bounded_as_batch_grows(long_texts):
    small_vectors, small_peak = measure_peak_memory(
        lambda: DEFAULT_EMBEDDER._vectors(long_texts)
    )
    large_vectors, large_peak = measure_peak_memory(
        lambda: DEFAULT_EMBEDDER._vectors(pa.concat_arrays([long_texts] * 8))
    )
    assert large_vectors.equals(pa.concat_arrays([small_vectors] * 8))
    assert large_peak < 2 * small_peak + large_vectors.nbytes


def test_scan_peak_memory_stays_bounded_as_batch_grows(spark, long_texts, monkeypatch):
    corpus_df = create_vectors_df(spark, sparse=True)
    monkeypatch.setattr(type(corpus_df), "mapInArrow", lambda _, task, schema: task)
    monkeypatch.setattr("threadmill.operators.nearest._ranked", lambda task, *_: task)
    task = nearest(corpus_df.withColumnRenamed("id", "query_id"), corpus_df, k=1)
    vectors = DEFAULT_EMBEDDER._vectors(long_texts)

    def profile_scan(copies):
        batch = pa.record_batch(
            {
                "id": range(copies * len(vectors)),
                "vector": pa.concat_arrays([vectors] * copies),
            }
        )
        return measure_peak_memory(lambda: list(task([batch])))

    (small_hits, small_peak), (large_hits, large_peak) = profile_scan(2), profile_scan(
        16
    )
    assert large_hits == small_hits and len(small_hits[0]) == len(VECTORS)
    assert large_peak < 2 * small_peak


def test_rejects_k_less_than_one(spark):
    corpus_df = create_vectors_df(spark, sparse=True)
    with pytest.raises(ValueError, match="at least 1"):
        nearest(corpus_df.withColumnRenamed("id", "query_id"), corpus_df, k=0)
