"""Jobs for knowledge base search and retrieval-augmented generation (RAG)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.vectors import dense_vector, is_valid_vector
from threadmill.models.chat import ChatModel
from threadmill.models.standins import EchoModel
from threadmill.operators import retrieval
from threadmill.operators.approximate import (
    DEFAULT_EFFORT,
    IvfIndex,
    SearchEffort,
    SparseInvertedIndex,
    approximate_nearest,
)
from threadmill.operators.judges import held_out
from threadmill.operators.learned_retrieval import LearnedRetriever
from threadmill.operators.nearest import nearest
from threadmill.operators.retrieval import (
    DOCUMENTS_PER_SEARCH,
    RAG_TEMPLATE,
    Retriever,
    id_list_sql,
)
from threadmill.operators.threads import extract_logged_calls
from threadmill.operators.tools import SEARCH_PARAMETERS, SEARCH_TOOL, with_arguments
from threadmill.plans.indexing import (
    load_article_changes,
    get_or_build_article_index,
    build_article_retriever,
    load_articles,
    load_current_articles,
)
from threadmill.session import materialize, make_temp_path, spread, run_concurrently
from threadmill.sources.saved import save_report
from threadmill.sources.tables import read_table

SAMPLE_QUERY = "How do I restore a backup of my workspace?"
REASONING_ECHO_MODEL = EchoModel(blocks=True)

_SEARCH_HIT_COLUMNS = ("seq", "call_index", "hit_rank", "id AS article_id", "score")
_DENSE_HIT_COLUMNS = ("query_id", "hit_rank", "id AS vec_id", "score")


def _read_eval_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = retrieval.with_question(read_table(spark, data_dir, "eval_cases"))
    return cases.filter("question IS NOT NULL").selectExpr(
        "case_id", "question", "helpful_article_id"
    )


def _read_logged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = with_arguments(
        extract_logged_calls(
            read_table(spark, data_dir, "thread_messages"), SEARCH_TOOL
        ),
        SEARCH_PARAMETERS,
    )
    return materialize(
        calls.filter("query IS NOT NULL").selectExpr(
            "seq", "call_index", "query AS question"
        )
    )


def read_dense_vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    """Read the model embeddings that have exactly ``width`` finite components, as ``id`` and ``vector`` columns."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding", width)
    )
    return valid_embeddings.selectExpr(
        "vec_id AS id", f"{dense_vector('embedding')} AS vector"
    )


def similarity_search(
    spark: SparkSession,
    data_dir: str,
    query: str = SAMPLE_QUERY,
    columns: Sequence[str] = ("content",),
    k: int = DOCUMENTS_PER_SEARCH,
    folder: str | None = None,
) -> DataFrame:
    """Return the ``k`` articles most similar to ``query``.

    Fails unless the index matches the article snapshot or, once synced, the snapshot with all changes applied.
    """
    index = get_or_build_article_index(spark, data_dir, folder)
    load_source = (
        load_current_articles if folder and index.is_synced() else load_articles
    )
    hits = index.retriever(load_source(spark, data_dir)).search_text(query, k, columns)
    return hits.selectExpr("hit_rank", "id AS article_id", *columns, "score")


def synced_index_search(
    spark: SparkSession,
    data_dir: str,
    k: int = DOCUMENTS_PER_SEARCH,
    columns: Sequence[str] = ("content", "commit_version"),
    folder: str | None = None,
) -> DataFrame:
    """Sync the saved index with the change feed, validate it, and search it for every evaluation question."""
    index = get_or_build_article_index(spark, data_dir, folder).sync(
        load_article_changes(spark, data_dir)
    )
    hits = index.retriever(load_current_articles(spark, data_dir)).search(
        _read_eval_questions(spark, data_dir), k, columns
    )
    return hits.selectExpr("case_id", "hit_rank", "id AS article_id", "score", *columns)


def retrieve_topk(
    spark: SparkSession,
    data_dir: str,
    k: int = DOCUMENTS_PER_SEARCH,
    columns: Sequence[str] = ("content",),
    folder: str | None = None,
) -> DataFrame:
    """Return the exact top-k articles for every evaluation question, using the index in ``folder`` if given."""
    hits = build_article_retriever(spark, data_dir, folder).search(
        _read_eval_questions(spark, data_dir), k, columns
    )
    return hits.selectExpr("case_id", "hit_rank", "id AS article_id", "score", *columns)


def search_calls_topk(
    spark: SparkSession,
    data_dir: str,
    k: int = DOCUMENTS_PER_SEARCH,
    folder: str | None = None,
) -> DataFrame:
    """Return the exact top-k articles for every logged documentation search, using the index in ``folder`` if given."""
    hits = build_article_retriever(spark, data_dir, folder).search(
        _read_logged_searches(spark, data_dir), k
    )
    return hits.selectExpr(*_SEARCH_HIT_COLUMNS)


def search_calls_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = DOCUMENTS_PER_SEARCH,
    effort: SearchEffort = DEFAULT_EFFORT,
    folder: str | None = None,
) -> DataFrame:
    """Return the approximate top-k articles for every logged search, using an inverted index.

    The posting lists are saved with the vector index for reuse by later batches. ``effort`` is the scan depth
    per posting list, or a target recall from which the depth is calibrated once.
    """
    index = get_or_build_article_index(spark, data_dir, folder)
    retriever = index.retriever()
    inverted_index = SparseInvertedIndex(
        retriever.entries, f"{index.path}/postings/{index.version()}"
    )
    if not inverted_index.exists():
        inverted_index.build()

    def find_nearest(questions: DataFrame) -> DataFrame:
        return approximate_nearest(
            retriever.embed(questions), inverted_index, k, effort
        )

    return retrieval.search_distinct_questions(
        _read_logged_searches(spark, data_dir), find_nearest
    ).selectExpr(*_SEARCH_HIT_COLUMNS)


def dense_topk(
    spark: SparkSession, data_dir: str, k: int = 3, width: int = 64
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of every dense embedding, excluding self-matches."""
    vectors = read_dense_vectors(spark, data_dir, width)
    return nearest(
        vectors.withColumnRenamed("id", "query_id"), vectors, k, skip_self=True
    ).selectExpr(*_DENSE_HIT_COLUMNS)


def dense_topk_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    width: int = 64,
    effort: SearchEffort = DEFAULT_EFFORT,
    n_cells: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of every dense embedding, excluding self-matches.

    Uses an IVF index with ``n_cells`` cells whose centroids are saved in ``folder``. ``effort`` is the number of
    cells probed per query, or a target recall from which that number is calibrated once.
    """
    vectors = read_dense_vectors(spark, data_dir, width)
    index = IvfIndex(vectors, width, folder or make_temp_path(spark, "cells"), n_cells)
    hits = approximate_nearest(
        spread(vectors).withColumnRenamed("id", "query_id"),
        index,
        k,
        effort,
        skip_self=True,
    )
    return hits.selectExpr(*_DENSE_HIT_COLUMNS)


def rag_prompt(
    spark: SparkSession,
    data_dir: str,
    template: str = RAG_TEMPLATE,
    folder: str | None = None,
) -> DataFrame:
    """Render every question's RAG prompt for an external model, using the index in ``folder`` if given."""
    retriever = build_article_retriever(spark, data_dir, folder)
    prompts = retrieval.with_rag_prompt(
        _read_eval_questions(spark, data_dir), retriever, template
    )
    return prompts.selectExpr(
        "case_id", f"{id_list_sql('source_ids')} AS source_ids", "prompt_text AS prompt"
    )


def rag_answer(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel = REASONING_ECHO_MODEL,
    template: str = RAG_TEMPLATE,
    folder: str | None = None,
) -> DataFrame:
    """Answer every question from the saved index: retrieve, render the prompt, call the model, extract its text.

    The answers are saved with the index, along with the model's ``error`` for any missing answer.
    """
    index = get_or_build_article_index(spark, data_dir, folder)
    answers = retrieval.answer_from_documents(
        _read_eval_questions(spark, data_dir), index.retriever(), model, template
    )
    answers = answers.selectExpr(
        "case_id",
        f"{id_list_sql('source_ids')} AS source_ids",
        "context",
        "answer",
        "error",
    )
    return save_report(answers, f"{index.path}/answers").drop("error")


def retrieval_quality(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = (1, 3, 10),
    folder: str | None = None,
) -> DataFrame:
    """Compute the hit rate at each cutoff for articles labelled helpful, using the index in ``folder`` if given."""
    labelled_cases = _read_eval_questions(spark, data_dir).filter(
        "helpful_article_id IS NOT NULL"
    )
    hits = build_article_retriever(spark, data_dir, folder).search(
        labelled_cases, max(cutoffs)
    )
    return retrieval.compute_hit_rates(labelled_cases, hits, cutoffs)


def retrieval_drift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sync the index and compare each question's retrieved sources and context before and after."""
    index = get_or_build_article_index(spark, data_dir, folder)
    old_retriever = index.retriever()
    new_retriever = index.sync(load_article_changes(spark, data_dir)).retriever()
    return retrieval.compute_source_drift(
        _read_eval_questions(spark, data_dir), old_retriever, new_retriever
    ).selectExpr(
        "case_id",
        *(f"{id_list_sql(name)} AS {name}" for name in ("ids_before", "ids_after")),
        "n_kept",
        "context_changed",
    )


def learned_retriever(
    spark: SparkSession,
    data_dir: str,
    k: int = DOCUMENTS_PER_SEARCH,
    folder: str | None = None,
) -> DataFrame:
    """Fit a retriever on the articles and relevance labels, and return its top-k articles for every question.

    The weights are saved in ``folder``, with a report comparing the held-out hit rate to the default embedder's.
    """
    folder = folder or make_temp_path(spark, "retriever")
    documents = load_articles(spark, data_dir)
    cases = _read_eval_questions(spark, data_dir).selectExpr("*", held_out("case_id"))
    test_cases = cases.filter("held_out AND helpful_article_id IS NOT NULL")
    retriever = LearnedRetriever(documents, f"{folder}/weights")
    learned_hits, baseline_hits = run_concurrently(
        spark,
        lambda: materialize(
            retriever.fit(cases.filter("NOT held_out")).search(cases, k)
        ),
        lambda: materialize(Retriever.over(documents).search(test_cases, k)),
    )
    reports = [
        retrieval.compute_hit_rates(test_cases, hits, [k]).selectExpr(
            f"'{name}' AS retriever", "*"
        )
        for name, hits in [("learned", learned_hits), ("default", baseline_hits)]
    ]
    save_report(reports[0].union(reports[1]), f"{folder}/quality")
    return learned_hits.selectExpr(
        "case_id", "hit_rank", "held_out", "id AS article_id", "score"
    )
