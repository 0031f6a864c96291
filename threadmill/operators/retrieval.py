"""Retrieve documents for text queries and build model context from the hits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from threadmill.functions.messages import last_user_content, message, with_plain_text
from threadmill.functions.text import fill_template, ordered_string_agg
from threadmill.models.chat import ChatModel, ask
from threadmill.models.embedders import DEFAULT_EMBEDDER, Embedder
from threadmill.operators.lookup import lookup
from threadmill.operators.nearest import nearest

DOCUMENTS_PER_SEARCH = 3

# The default prompt for answering from retrieved context.
RAG_TEMPLATE = """
Answer the question based on the following context from the documentation.

Context:
{context}

Question: {question}

Answer:
"""

_QUESTION_DIGEST = "unhex(sha2(question, 256)) AS query_id"


def with_question(cases: DataFrame) -> DataFrame:
    """Add ``question`` to evaluation cases: the content of the last user message, or null."""
    return cases.selectExpr("*", f"{last_user_content('inputs.input')} AS question")


def search_distinct_questions(
    questions: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Search each distinct ``question`` once and join the results back to the input rows.

    ``search_fn`` receives the distinct non-null questions with a ``query_id`` and returns rows keyed by that ID.
    """
    distinct_df = (
        questions.selectExpr("question").filter("question IS NOT NULL").distinct()
    )
    results_df = search_fn(distinct_df.selectExpr(_QUESTION_DIGEST, "question"))
    return lookup(
        questions.selectExpr("*", _QUESTION_DIGEST), results_df, "query_id", how
    ).drop("query_id")


class Searcher(ABC):
    """Base class for top-k document search. There is no score threshold: ``k`` hits are returned if available."""

    @abstractmethod
    def hits(
        self, queries: DataFrame, k: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the top ``k`` hits per query. Rows must have a unique ``query_id`` and a non-null ``question``."""

    def search(
        self,
        questions: DataFrame,
        k: int = DOCUMENTS_PER_SEARCH,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Join each row to the hits for its ``question``, adding ``hit_rank``, ``id``, ``score`` and ``columns``."""
        return search_distinct_questions(
            questions, lambda queries: self.hits(queries, k, columns)
        )

    def with_sources(
        self, questions: DataFrame, k: int = DOCUMENTS_PER_SEARCH, context: bool = True
    ) -> DataFrame:
        """Add ranked ``hits`` (ID and score), their ``source_ids`` and, optionally, newline-joined ``context``.

        All input rows are preserved; the added columns are empty for rows with no hits.
        """
        agg_specs = {
            "hits": (
                "sort_array(collect_list(struct(hit_rank, struct(id, score) AS hit))).hit",
                "array()",
            )
        }
        if context:
            agg_specs["context"] = (
                ordered_string_agg("content", "hit_rank", "\n"),
                "''",
            )

        def retrieve_sources(queries: DataFrame) -> DataFrame:
            hits_df = self.hits(queries, k, ["content"] if context else [])
            return hits_df.groupBy("query_id").agg(
                *(expr(f"{sql} AS {name}") for name, (sql, _) in agg_specs.items())
            )

        defaults = {
            name: expr(f"coalesce({name}, {default_sql})")
            for name, (_, default_sql) in agg_specs.items()
        }
        source_ids = col("hits.id")
        return (
            search_distinct_questions(questions, retrieve_sources, "left")
            .withColumns(defaults)
            .withColumn("source_ids", source_ids)
        )


@dataclass(frozen=True)
class Retriever(Searcher):
    """Exact cosine similarity search over ``entries`` (``id``, ``vector``, ``content``) embedded with ``embedder``."""

    entries: DataFrame
    embedder: Embedder = DEFAULT_EMBEDDER

    @classmethod
    def over(
        cls, documents: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
    ) -> Retriever:
        """Create a retriever that embeds documents at scan time instead of using a persisted index."""
        return cls(documents.withColumn("vector", embedder.embed("content")), embedder)

    def embed(self, questions: DataFrame) -> DataFrame:
        """Replace ``question`` with its embedding ``vector``."""
        return questions.withColumn("vector", self.embedder.embed("question")).drop(
            "question"
        )

    def hits(
        self, queries: DataFrame, k: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        return nearest(self.embed(queries), self.entries, k, fetch=columns)

    def search_text(
        self, text: str, k: int = DOCUMENTS_PER_SEARCH, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the top ``k`` hits for a single query string."""
        query_df = self.entries.sparkSession.sql("SELECT 0 AS query_id").withColumn(
            "question", lit(text)
        )
        return self.hits(query_df, k, columns).drop("query_id")


def with_rag_prompt(
    questions: DataFrame, retriever: Searcher, template: str = RAG_TEMPLATE
) -> DataFrame:
    """Add ``source_ids``, ``context`` and ``prompt_text``, the template rendered with the context and question."""
    prompt_text = fill_template(
        template, {"context": col("context"), "question": col("question")}
    )
    return retriever.with_sources(questions).withColumn("prompt_text", prompt_text)


def answer_from_documents(
    questions: DataFrame,
    retriever: Searcher,
    model: ChatModel,
    template: str = RAG_TEMPLATE,
) -> DataFrame:
    """Retrieve context and call the model once per row. Adds ``source_ids``, ``context``, ``answer`` and ``error``."""
    message_sql = message("'user'", "prompt_text")
    prompts_df = with_rag_prompt(questions, retriever, template).selectExpr(
        "* EXCEPT (prompt_text)",
        f"if(question IS NULL, NULL, array({message_sql})) AS prompt",
    )
    return with_plain_text(ask(model, prompts_df), "reply.content").selectExpr(
        "* EXCEPT (reply, plain_text, extracted)",
        "plain_text AS answer",
        "reply.error AS error",
    )


def compute_hit_rates(
    cases: DataFrame, hits: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank at each cutoff, using ``helpful_article_id`` as ground truth."""
    relevant_hits_df = hits.filter("id = helpful_article_id").selectExpr(
        "case_id", "hit_rank AS place"
    )
    metric_exprs = [
        f"""struct(
            {k} AS k, count(*) AS n_cases, count_if(place <= {k}) AS n_hits,
            avg(if(place <= {k}, 1D, 0D)) AS hit_rate, avg(if(place <= {k}, 1D / place, 0D)) AS mrr)"""
        for k in cutoffs
    ]
    return (
        cases.join(relevant_hits_df, "case_id", "left")
        .selectExpr(f"array({', '.join(metric_exprs)}) AS measures")
        .selectExpr("inline(measures)")
    )


def compute_source_drift(
    questions: DataFrame, before: Retriever, after: Retriever
) -> DataFrame:
    """Compare each question's retrieved sources and context between two versions of an index."""
    before_df = before.with_sources(questions).withColumnsRenamed(
        {"source_ids": "old_ids", "context": "old_context"}
    )
    after_df = after.with_sources(questions.selectExpr("question").distinct())
    return lookup(before_df, after_df, "question", "inner", like=questions).selectExpr(
        *questions.columns,
        "old_ids AS ids_before",
        "source_ids AS ids_after",
        "size(array_intersect(old_ids, source_ids)) AS n_kept",
        "old_context <> context AS context_changed",
    )


def id_list_sql(ids_sql: str) -> str:
    """Build SQL that formats an array of IDs as a comma-separated string."""
    return f"array_join(CAST({ids_sql} AS ARRAY<STRING>), ',')"
