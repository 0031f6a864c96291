"""A retriever trained on the corpus and on questions labelled with their relevant article.

Articles are scored by BM25 (Robertson and Zaragoza, 2009) plus a popularity prior. The corpus provides the inverse
document frequency (IDF) of each term. The labels provide the prior and are used for document expansion: a
question's terms are indexed as terms of its article, even those that don't appear in the article's text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.functions.similarity import TIE_DECIMALS
from threadmill.functions.text import tokens
from threadmill.functions.vectors import VECTOR
from threadmill.operators.nearest import nearest
from threadmill.operators.retrieval import Searcher
from threadmill.session import materialize, run_concurrently
from threadmill.sources.saved import AppendOnlyTable

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75
# Terms are hashed into this many buckets, which also bounds the size of an article's vector.
_NUM_HASH_BUCKETS = 1 << 22
# Vector index reserved for the prior. Every query has weight 1 here, so an article's weight is added to its score.
_PRIOR = -1


def _word_buckets_sql(text_expr: str) -> str:
    return f"array_distinct(transform({tokens(text_expr)}, word -> pmod(hash(word), {_NUM_HASH_BUCKETS})))"


class LearnedRetriever(Searcher):
    """Searches ``documents`` using the weights stored under ``path``: a vector per article and an IDF per term."""

    def __init__(self, documents: DataFrame, path: str):
        self._documents = documents
        self._articles = AppendOnlyTable(
            documents.sparkSession, f"{path}/articles", f"id BIGINT, vector {VECTOR}"
        )
        self._words = AppendOnlyTable(
            documents.sparkSession, f"{path}/words", "position INT, rarity DOUBLE"
        )

    def fit(self, labelled_df: DataFrame) -> LearnedRetriever:
        """Fit the weights on the documents and on rows with a ``question`` and its ``helpful_article_id``."""
        question_terms = (
            labelled_df.selectExpr(
                "helpful_article_id AS id",
                f"posexplode({_word_buckets_sql('question')}) AS (place, position)",
            )
            .groupBy("id")
            .agg(
                expr("collect_set(position) AS asked"),
                expr("count_if(place = 0) AS n_labels"),
            )
        )
        positions = f"sort_array(array_union({_word_buckets_sql('content')}, nvl(asked, array()))) AS positions"
        joined = self._documents.join(question_terms, "id", "left")
        articles = materialize(
            joined.selectExpr("id", positions, "nvl(n_labels, 0) AS n_labels")
        )
        corpus_stats = articles.selectExpr(
            "count(*)", "avg(size(positions))", "avg(n_labels)"
        )
        n_articles, mean_length, mean_labels = corpus_stats.first()
        term_weight = f"{_K1 + 1} / (1 + {_K1} * ({1 - _B} + {_B} * size(positions) / {mean_length or 1}D))"
        weights = f"array_prepend(array_repeat({term_weight}, size(positions)), log1p(n_labels / {mean_labels or 1}D))"
        vector = f"CAST(struct(array_prepend(positions, {_PRIOR}), {weights}) AS {VECTOR}) AS vector"
        idf = f"log1p(({n_articles} - count + 0.5D) / (count + 0.5D)) AS rarity"
        doc_frequencies = (
            articles.selectExpr("explode(positions) AS position")
            .groupBy("position")
            .count()
        )
        run_concurrently(
            articles.sparkSession,
            lambda: self._articles.replace(articles.selectExpr("id", vector)),
            lambda: self._words.replace(doc_frequencies.selectExpr("position", idf)),
        )
        return self

    def hits(
        self, queries: DataFrame, k: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        # Only the prior's index and out-of-vocabulary terms have no IDF.
        terms = "sort_array(collect_list(struct(position, nvl(rarity, 1) AS weight))) AS terms"
        query_vectors = (
            queries.selectExpr(
                "query_id",
                f"explode(array_prepend({_word_buckets_sql('question')}, {_PRIOR})) AS position",
            )
            .join(self._words.read(), "position", "left")
            .groupBy("query_id")
            .agg(expr(terms))
            .selectExpr(
                "query_id",
                f"CAST(struct(terms.position, terms.weight) AS {VECTOR}) AS vector",
            )
        )
        rounded_score = expr(f"rint(score * 1e{TIE_DECIMALS}) / 1e{TIE_DECIMALS}")
        hits = nearest(
            query_vectors, self._articles.read(), k, cosine=False
        ).withColumn("score", rounded_score)
        return (
            hits.join(self._documents.selectExpr("id", *columns), "id")
            if columns
            else hits
        )
