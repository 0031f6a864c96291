import math

import numpy as np
import pytest

from tests.llm.corpora import Corpus, create_df, with_conflicting_columns
from tests.support.compare import assert_rows
from threadmill.llm import jobs, jobs_sql
from threadmill.llm.adaptive_scan import AdaptiveIndex
from threadmill.llm.voronoi_join import VoronoiJoin

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.5, -0.25]),
    (20, None),
    (100, [0.0, 0.0, 0.0]),
    (200, [1.0, None, 1.0]),
    (300, [math.nan, 1.0, 1.0]),
    (400, [-math.inf, 1.0, 1.0]),
    (500, [-1e-4, 3.0, 1000.0]),
    (7, [1.0, 0.5, -0.25]),
    (3, [1.0, 0.5, -0.25]),
    (9, [-2.0, 0.1]),
]


def make_clustered_vectors(n_rows, seed):
    """Generate tightly clustered vectors with varying norms; about a third are duplicates of one vector."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(25, 40)) * rng.uniform(0.5, 2, (25, 1))
    vectors = centroids[rng.integers(0, 25, n_rows)] + rng.normal(0, 0.15, (n_rows, 40))
    vectors[rng.random(n_rows) < 1 / 3] = vectors[0]
    return vectors


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, scores[i].item()) for rank, i in enumerate(top_ids, 1)
        )


def recall(actual, expected):
    ground_truth = {(query_id, i): score for query_id, _, i, score in expected}
    assert len(actual) == len(ground_truth)
    assert all(
        row.score
        == pytest.approx(ground_truth.get((row[0], row[2]), row.score), rel=1e-12)
        for row in actual
    )
    return sum((row[0], row[2]) in ground_truth for row in actual) / len(ground_truth)


def test_exact_neighbours_matches_sql(spark, large_corpus):
    assert_rows(
        jobs.exact_neighbours(spark, large_corpus.folder),
        large_corpus.sql(jobs_sql.BEST_INTEGER_PRODUCTS_SQL),
    )


def test_approximate_neighbours_reaches_90_percent_recall(spark, large_corpus):
    actual = jobs.approximate_neighbours(spark, large_corpus.folder).collect()
    assert (
        actual[0].sample_recall
        == recall(actual, large_corpus.sql(jobs_sql.BEST_INNER_PRODUCTS_SQL))
        >= 0.9
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_neighbours, jobs_sql.BEST_INTEGER_PRODUCTS_SQL),
        (jobs.approximate_neighbours, jobs_sql.BEST_INNER_PRODUCTS_SQL),
    ],
    ids=["exact", "approximate"],
)
def test_handles_edge_case_vectors_ties_duplicates_and_null_ids(
    spark, tmp_path_factory, job, sql
):
    clean = Corpus.write(tmp_path_factory.mktemp("clean"), embeddings=EDGE_CASE_VECTORS)
    dirty = Corpus.write(
        tmp_path_factory.mktemp("repeated"),
        embeddings=[*EDGE_CASE_VECTORS * 2, (None, [9.0, 9.0, 9.0])],
    )
    assert_rows(job(spark, dirty.folder).drop("sample_recall"), clean.sql(sql))


def test_voronoi_join_is_exact_and_limits_replication_of_clustered_data(spark):
    vectors = np.floor(make_clustered_vectors(3_000, 10) * 100).astype(int)
    df = create_df(spark, enumerate(vectors.tolist()), "id BIGINT, vector ARRAY<INT>")
    df = with_conflicting_columns(df, "cell", "score", "group")
    queries_df = df.filter("id % 10 = 0")
    join = VoronoiJoin(k=5, group_rows=20, shard_rows=300)
    assert_rows(
        join.search(queries_df, df, exclude_self=True),
        brute_force(vectors, range(0, 3_000, 10), 5),
    )
    tasks = (
        join.replicate(queries_df, df, exclude_self=True)[1]
        .groupBy("group", "shard")
        .count()
        .collect()
    )
    assert sum(task["count"] for task in tasks) < 0.5 * len(vectors) * len(
        {task.group for task in tasks}
    )
    assert max(task["count"] for task in tasks) < 3 * 300


def test_voronoi_join_prunes_most_loosely_clustered_unit_vectors(spark):
    rng = np.random.default_rng(15)
    vectors = rng.normal(size=(20, 64))[rng.integers(0, 20, 4_000)] + rng.normal(
        0, 0.5, (4_000, 64)
    )
    vectors = np.floor(
        1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(int)
    df = create_df(spark, enumerate(vectors.tolist()), "id BIGINT, vector ARRAY<INT>")
    queries_df = df.filter("id % 10 = 0")
    join = VoronoiJoin(k=5, group_rows=20)
    replica_counts = (
        join.replicate(queries_df, df, exclude_self=True)[1]
        .groupBy("group")
        .count()
        .collect()
    )
    assert np.mean([group["count"] for group in replica_counts]) < 0.4 * len(vectors)
    assert_rows(
        join.search(queries_df, df, exclude_self=True),
        brute_force(vectors, range(0, 4_000, 10), 5),
    )


def test_pruning_keeps_neighbours_exactly_on_the_bound(spark):
    # A small grid produces many ties, parallel vectors and zeros, and each group holds roughly one query.
    vectors = np.random.default_rng(16).integers(-3, 4, (600, 2))
    df = create_df(spark, enumerate(vectors.tolist()), "id BIGINT, vector ARRAY<INT>")
    result_df = VoronoiJoin(k=4, group_rows=1).search(
        df.filter("id % 4 = 0"), df, exclude_self=True
    )
    assert_rows(result_df, brute_force(vectors, range(0, 600, 4), 4))


def test_inner_products_beyond_double_precision_are_exact_or_raise(spark):
    df = create_df(
        spark,
        [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])],
        "id BIGINT, vector ARRAY<BIGINT>",
    )
    assert_rows(
        VoronoiJoin(k=1).search(df.filter("id = 1"), df), [(1, 1, 3, 2**60 + 3)]
    )
    with pytest.raises(Exception, match="exceed 64 bits"):
        VoronoiJoin(k=1).search(
            df.selectExpr("id", "array(shiftleft(1L, 40)) AS vector"), df
        ).collect()
    with pytest.raises(TypeError, match="integers"):
        VoronoiJoin().search(df, df.selectExpr("id", "array(0.5D) AS vector"))


def test_few_probes_reach_high_recall_on_skewed_clusters(spark):
    vectors = make_clustered_vectors(3_000, 11)
    df = create_df(
        spark, enumerate(vectors.tolist()), "id BIGINT, vector ARRAY<DOUBLE>"
    )
    df = with_conflicting_columns(df, "cell", "score", "bar")
    index = AdaptiveIndex.build(df, sample_rows=600, block_dims=8, shard_rows=300)
    queries_df = df.filter("id % 10 = 0")
    n_lists = len(index.layout.centres)
    expected = list(brute_force(vectors, range(0, 3_000, 10), 8))
    n_probes = index.exact_sample(queries_df, 8, 100, exclude_self=True).probes_for(
        0.97
    )
    assert n_probes < n_lists / 3 and index.rows.count() == len(vectors)
    assert (
        recall(
            index.search(
                queries_df, 8, n_probes, exclude_self=True, task_queries=40
            ).collect(),
            expected,
        )
        >= 0.9
    )
    assert_rows(
        index.search(queries_df, 8, n_lists, exclude_self=True, significance=0),
        expected,
    )


def test_higher_significance_prunes_more_candidates(spark, corpus):
    df = jobs.read_table(spark, corpus.folder, "embeddings").toDF("id", "vector")
    index = AdaptiveIndex.build(df)
    expected = corpus.sql(jobs_sql.BEST_INNER_PRODUCTS_SQL)
    results = (
        index.search(df.filter("id % 20 = 0"), 20, 10**6, True, alpha).collect()
        for alpha in (0.002, 0.5)
    )
    low_alpha_recall, high_alpha_recall = (
        recall(actual, expected) for actual in results
    )
    assert high_alpha_recall < 0.95 < low_alpha_recall


def test_reloaded_index_returns_same_results(spark, tmp_path):
    df = create_df(
        spark,
        enumerate(make_clustered_vectors(400, 14).tolist()),
        "id BIGINT, vector ARRAY<DOUBLE>",
    )
    index = AdaptiveIndex.build(df)
    queries_df = df.filter("id % 10 = 0")
    index.save(tmp_path)
    assert_rows(
        AdaptiveIndex.load(spark, tmp_path).search(queries_df, 5, 3),
        index.search(queries_df, 5, 3).collect(),
    )
