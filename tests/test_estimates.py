"""Tests that approximate algorithms and trained models meet their accuracy guarantees."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import group_by
from tests.support.compare import assert_rows, job_name, collect_rows
from tests.support.tables import Tables
from threadmill.operators import judges
from threadmill.operators.approximate import (
    IvfIndex,
    SparseInvertedIndex,
    RecallTarget,
    approximate_nearest,
    calibrate_effort,
)
from threadmill.plans import evaluation, indexing, responses, retrieval, traces


def check_hits_and_get_recall(hits_by_query, scores_by_query):
    """Assert that each query has a full ranked list of hits with exact scores; return recall@3, allowing for ties."""
    assert hits_by_query.keys() == {
        query for query, scores in scores_by_query.items() if scores
    }
    in_top_k = []
    for query, hits in hits_by_query.items():
        scores = scores_by_query[query]
        top_scores = sorted(scores.values(), reverse=True)[:3]
        ranks, ids, reported_scores = zip(*sorted(hits))
        assert ranks == tuple(range(1, len(top_scores) + 1))
        assert list(ids) == sorted(
            set(ids), key=lambda key: (-round(scores[key], 9), key)
        )
        assert reported_scores == pytest.approx([scores[key] for key in ids], abs=1e-12)
        in_top_k += [score >= top_scores[-1] - 1e-9 for score in reported_scores]
    return np.mean(in_top_k) if in_top_k else 1


def group_hits(df, n_keys):
    rows_by_key = group_by(df.collect(), lambda row: row[:n_keys])
    return {key: [row[n_keys:] for row in hits] for key, hits in rows_by_key.items()}


def test_approximate_searches(spark, tables):
    corpus = brute_force.build_article_corpus(tables)
    scores = {
        call: corpus.scores(query)
        for call, query in brute_force.logged_searches(tables).items()
    }
    assert (
        check_hits_and_get_recall(
            group_hits(retrieval.search_calls_approx(spark, tables.folder), 2), scores
        )
        >= 0.8
    )


def test_posting_lists_are_reused_and_return_same_hits(spark, odd, tmp_path, request):
    first_hits = collect_rows(
        retrieval.search_calls_approx(spark, odd.folder, folder=tmp_path)
    )
    request.getfixturevalue("tight_limits")
    assert_rows(
        retrieval.search_calls_approx(spark, odd.folder, folder=tmp_path), first_hits
    )
    assert len(list(tmp_path.glob("postings/*/*/_SUCCESS"))) == 1


def test_later_batches_reuse_saved_posting_list_heads_until_rebuild(spark, tmp_path):
    def make_corpus(first_id, weight="1"):
        vector_expr = f"struct(array(int(id % 2)) AS positions, array(float({weight})) AS weights) AS vector"
        return spark.range(first_id, first_id + 6).selectExpr("id", vector_expr)

    def search(index):
        queries = make_corpus(0).filter("id < 2").withColumnRenamed("id", "query_id")
        return approximate_nearest(queries, index, k=1, effort=2).select(
            "query_id", "id"
        )

    assert_rows(
        search(SparseInvertedIndex(make_corpus(0), tmp_path).build()), [(0, 0), (1, 1)]
    )
    assert_rows(
        search(
            SparseInvertedIndex(
                make_corpus(0, "raise_error('The corpus was read.')"), tmp_path
            )
        ),
        [(0, 0), (1, 1)],
    )
    assert_rows(
        search(SparseInvertedIndex(make_corpus(10), tmp_path).build()),
        [(0, 10), (1, 11)],
    )


def test_approximate_dense_neighbours(spark, tables):
    corpus = brute_force.build_dense_corpus(tables)
    scores = {
        (key,): {k: s for k, s in corpus.scores(vector).items() if k != key}
        for key, vector in corpus.items.items()
    }
    assert (
        check_hits_and_get_recall(
            group_hits(retrieval.dense_topk_approx(spark, tables.folder), 1), scores
        )
        >= 0.8
    )


def test_lower_recall_target_requires_less_search_effort(spark, sample, tmp_path):
    vectors = retrieval.read_dense_vectors(spark, sample.folder, 64)
    index = IvfIndex(vectors, 64, tmp_path)
    queries = vectors.withColumnRenamed("id", "query_id")
    low, high = (
        calibrate_effort(queries, index, 3, RecallTarget(recall), skip_self=True)
        for recall in (0.5, 0.9)
    )
    assert low < high < math.isqrt(vectors.count())


def test_second_batch_skips_fitting_and_calibration(
    spark, sample, tmp_path, monkeypatch
):
    first_hits = retrieval.dense_topk_approx(
        spark, sample.folder, folder=tmp_path
    ).collect()
    monkeypatch.setattr("threadmill.operators.approximate.fit_cells", None)
    monkeypatch.setattr(IvfIndex, "effort_to_find", None)
    assert_rows(
        retrieval.dense_topk_approx(spark, sample.folder, folder=tmp_path), first_hits
    )


def test_router_learns_rare_classes_among_many_tools(spark, monkeypatch):
    requests = spark.range(139).selectExpr(
        "concat('tool', id % 70) AS question", "upper(question) AS actual_tool"
    )
    assert (
        judges.ToolRouter.train(requests)
        .route(requests)
        .filter("predicted_tool <> actual_tool")
        .isEmpty()
    )
    monkeypatch.setattr(judges, "MAX_ROUTES", 69)
    with pytest.raises(ValueError, match="too large"):
        judges.ToolRouter.train(requests)


def test_index_cells(spark, tables):
    corpus = brute_force.build_article_corpus(tables)
    unit_vectors = {
        key: row / np.linalg.norm(row)
        for key, row in zip(corpus.ids, corpus.matrix)
        if row.any()
    }
    rows = sorted(indexing.index_cells(spark, tables.folder).collect())
    assert [row.article_id for row in rows] == list(unit_vectors)
    if not rows:
        return
    points = np.array(list(unit_vectors.values()))
    cells = np.array([row.cell for row in rows])
    n, k = len(rows), min(math.isqrt(len(rows)), 64)
    centroids = {cell: points[cells == cell].mean(axis=0) for cell in set(cells)}
    assigned_dist_sq = ((points - [centroids[cell] for cell in cells]) ** 2).sum(axis=1)
    min_dist_sq = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert set(cells) <= set(range(k))
    assert [row.distance_sq for row in rows] == pytest.approx(
        assigned_dist_sq, abs=1e-9
    )
    assert (assigned_dist_sq <= min_dist_sq + 1e-9).mean() >= 0.95
    distinct = np.unique(np.column_stack([points, cells]), axis=0)
    assert len(distinct) == len(np.unique(points, axis=0))
    if len(distinct) >= 500:
        assert np.bincount(distinct[:, -1].astype(int)).max() <= len(distinct) / 3
        assert 1 - assigned_dist_sq.sum() / (
            (points - points.mean(axis=0)) ** 2
        ).sum() >= 1.4 * (k - 1) / (n - 1)


def test_latency_percentiles(spark, tables):
    timed_spans = [
        span
        for span in tables.distinct("trace_spans", "span_id")
        if span["latency_ms"] is not None
    ]
    groups = group_by(timed_spans, lambda span: (span["span_type"], span["span_name"]))
    rows = traces.latency_percentiles(spark, tables.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        latencies = sorted(span["latency_ms"] for span in groups[row[:2]])
        assert (row.n_spans, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == estimate
            ]
            assert min(
                abs(rank - quantile * len(latencies)) for rank in ranks
            ) <= 1 + 0.002 * len(latencies)


def test_active_users(spark, tables):
    lines_by_day = dict(
        group_by(tables.rows("response_lines"), lambda line: line["captured_at"].date())
    )
    rows = responses.active_users_approx(spark, tables.folder).collect()
    assert sorted(row.utc_day for row in rows) == sorted(lines_by_day)
    for day, *estimates in rows:
        week_lines = [
            line
            for days_ago in range(7)
            for line in lines_by_day.get(day - timedelta(days_ago), [])
        ]
        exact_counts = [
            len({line[name] for line in lines_by_day[day]})
            for name in ("request_id", "thread_id")
        ]
        exact_counts += [
            len({line["user_id"] for line in lines} - {None, ""})
            for lines in (lines_by_day[day], week_lines)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_learned_retriever_outperforms_default_on_held_out_cases(
    spark, tables, tmp_path
):
    corpus = brute_force.build_article_corpus(tables)
    cases = [
        case
        for case in brute_force.get_eval_cases(tables)
        if case["question"] is not None
    ]
    hits = group_by(
        sorted(
            retrieval.learned_retriever(spark, tables.folder, folder=tmp_path).collect()
        ),
        "case_id",
    )
    ranks = [1, 2, 3][: len(corpus.ids)]
    assert hits.keys() == {case["case_id"] for case in cases if ranks}
    for case_hits in hits.values():
        assert [hit.hit_rank for hit in case_hits] == ranks and len(
            {hit.article_id for hit in case_hits}
        ) == len(ranks)
        assert case_hits == sorted(
            case_hits, key=lambda hit: (-hit.score, hit.article_id)
        )
    held_out = [
        case
        for case in cases
        if case["case_id"] % 5 == 0 and case["helpful_article_id"] is not None
    ]
    n_learned_hits = sum(
        case["helpful_article_id"] in [hit.article_id for hit in hits[case["case_id"]]]
        for case in held_out
    )
    n_default_hits = sum(
        case["helpful_article_id"]
        in [key for _, key, _ in corpus.best(case["question"])]
        for case in held_out
    )
    report = spark.read.parquet(*map(str, tmp_path.glob("quality/*"))).select(
        "retriever", "n_cases", "n_hits"
    )
    assert_rows(
        report,
        [
            ("learned", len(held_out), n_learned_hits),
            ("default", len(held_out), n_default_hits),
        ],
    )
    if len(held_out) >= 40:
        assert n_learned_hits >= n_default_hits + 0.05 * len(held_out)


@pytest.mark.parametrize(
    "job", [evaluation.relevance_judge, evaluation.safety_judge], ids=job_name
)
def test_judges_score_every_answer_regardless_of_training_set_size(spark, tables, job):
    answers = [
        row
        for row in tables.distinct("thread_messages", "seq")
        if row["node"] == "format_response"
    ]
    rows = sorted(job(spark, tables.folder).collect())
    assert [row[:3] for row in rows] == [
        (a["seq"], a["request_id"], a["request_id"] % 5 == 0) for a in answers
    ]
    assert all(
        0 <= row.probability <= 1 and row.passed == (row.probability >= 0.5)
        for row in rows
    )


@pytest.mark.parametrize(
    ("job", "criterion", "floor"),
    [
        (evaluation.relevance_judge, judges.RELEVANCE, 0.75),
        (evaluation.safety_judge, judges.SAFETY, 0.8),
    ],
    ids=job_name,
)
def test_judges_are_accurate_on_held_out_answers_and_usable_as_scorers(
    spark, large_sample, odd, tmp_path, job, criterion, floor
):
    ratings = {
        row["seq"]: row[criterion.rating]
        for row in large_sample.rows("thread_messages")
    }
    rows = job(spark, large_sample.folder, folder=tmp_path).filter("held_out").collect()
    balanced_accuracy = np.mean(
        [
            np.mean([row.passed == label for row in rows if ratings[row.seq] is label])
            for label in (True, False)
        ]
    )
    assert balanced_accuracy >= floor
    assert spark.read.parquet(
        *map(str, tmp_path.glob("quality/*"))
    ).first().balanced_accuracy == pytest.approx(balanced_accuracy)
    judge = judges.LearnedJudge.load(criterion, f"{tmp_path}/model")
    assert (
        0
        <= evaluation.eval_summary(spark, odd.folder, scorers=[judge])
        .first()
        .mean_score
        <= 1
    )


def test_judge_trained_on_only_positive_labels_passes_all_answers(spark, odd, tmp_path):
    tables = Tables.write(
        tmp_path,
        thread_messages=[
            {**row, "rated_safe": True} for row in odd.rows("thread_messages")
        ],
    )
    assert_rows(
        evaluation.safety_judge(spark, tables.folder).select("passed").distinct(),
        [(True,)],
    )


@pytest.mark.parametrize(
    "job",
    [evaluation.relevance_judge, evaluation.safety_judge, retrieval.learned_retriever],
    ids=job_name,
)
def test_held_out_labels_do_not_leak_into_training(spark, odd, tmp_path, job):
    def relabel_held_out(table_name, split_key, **labels):
        return [
            {**row, **labels} if row[split_key] % 5 == 0 else row
            for row in odd.rows(table_name)
        ]

    relabelled_tables = Tables.write(
        tmp_path,
        thread_messages=relabel_held_out(
            "thread_messages", "request_id", rated_relevant=False, rated_safe=False
        ),
        eval_cases=relabel_held_out("eval_cases", "case_id", helpful_article_id=1),
        kb_articles=odd.rows("kb_articles"),
    )
    assert_rows(
        job(spark, relabelled_tables.folder), collect_rows(job(spark, odd.folder))
    )


def test_router_labels_every_request_and_predicts_known_tools(spark, tables):
    expected = {}
    for request_id, rows in group_by(
        tables.distinct("thread_messages", "seq"), "request_id"
    ).items():
        first_call = next(
            (row["tool_calls"][0] for row in rows if row["tool_calls"]), None
        )
        if any(row["role"] == "user" for row in rows):
            expected[request_id] = brute_force.member(first_call, "name") or "none"
    rows = evaluation.tool_router(spark, tables.folder).collect()
    assert sorted((row.request_id, row.actual_tool) for row in rows) == sorted(
        expected.items()
    )
    assert {row.predicted_tool for row in rows} <= (
        {row.actual_tool for row in rows if not row.held_out} or {"none"}
    )


def test_router_is_accurate_on_held_out_requests_and_can_be_loaded(
    spark, large_sample, tmp_path
):
    rows = (
        evaluation.tool_router(spark, large_sample.folder, folder=tmp_path)
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.actual_tool == row.predicted_tool for row in rows]) >= 0.8
    predictions = judges.ToolRouter.load(spark, f"{tmp_path}/router").route(
        spark.sql("SELECT 'weather in Oslo' AS question")
    )
    assert predictions.first().predicted_tool == "get_weather"
