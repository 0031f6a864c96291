"""Jobs that apply each corpus operator, with its production settings, to a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from threadmill.llm.adaptive_scan import AdaptiveIndex
from threadmill.llm.language_id import LanguageModel
from threadmill.llm.line_dedup import dedup_lines
from threadmill.llm.line_quality import QualityModel
from threadmill.llm.mixing import Mix
from threadmill.llm.secret_scan import SECRET_PATTERNS, NOVEL, scan_secrets
from threadmill.llm.token_counts import count_tokens, read_word_pieces
from threadmill.llm.unigram import UnigramTokenizer
from threadmill.llm.vocabulary import Vocabulary
from threadmill.llm.voronoi_join import VoronoiJoin, quantize
from threadmill.llm.weighted_minhash import NearDuplicates
from threadmill.session import materialize, spread
from threadmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TRAINING_MIX = Mix(weights=(5, 2, 1), volume=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_sentencepiece_path(path: str | None = None) -> str:
    """Return ``path``, defaulting to ``SENTENCEPIECE_MODEL`` under ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line, and return each document's ``text`` and line counts."""
    return dedup_lines(_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of known-pattern spans."""

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(
        format_spans(F.filter("secrets", lambda s: s["kind"] != NOVEL)), 256
    ).alias("base_sha256")
    scanned_df = scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        digest,
        format_spans("secrets").alias("spans"),
        count_secrets(NOVEL),
    )


def approximate_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    recall: float = 0.97,
    sample_queries: int = 256,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours by inner product for every twentieth vector, excluding self-matches.

    A brute-force search on ``sample_queries`` queries determines how many lists to probe for the target ``recall``.
    ``sample_recall`` is the recall of the final search on that sample.
    """
    vectors_df = read_table(spark, data_dir, "embeddings").toDF("id", "vector")
    index = AdaptiveIndex.build(vectors_df)
    queries_df = vectors_df.filter("id % 20 = 0")
    ground_truth = index.exact_sample(queries_df, k, sample_queries, exclude_self=True)
    hits_df = materialize(
        index.search(queries_df, k, ground_truth.probes_for(recall), exclude_self=True)
    )
    return hits_df.withColumnRenamed("id", "vec_id").withColumn(
        "sample_recall", lit(ground_truth.recall(hits_df))
    )


def exact_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact top ``k`` neighbours of every hundredth vector, excluding self-matches.

    Neighbours are ranked by inner product after quantizing each component to floor(1024 x).
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        col("vec_id").alias("id"), quantize("embedding", 1024).alias("vector")
    )
    return (
        VoronoiJoin(k)
        .search(vectors_df.filter("id % 100 = 0"), vectors_df, exclude_self=True)
        .withColumnRenamed("id", "vec_id")
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words, word-piece tokens and unknown words in each document."""
    counts_df = count_tokens(
        _documents(spark, data_dir),
        read_word_pieces(resolve_sentencepiece_path(vocabulary)),
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def piece_encoding(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and whether the ids decode to the original text."""
    return encode_and_verify(_documents(spark, data_dir), model).select(
        "doc_id", "token_ids", "n_tokens", "round_trips"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on labels from two of three folds. The third is ``held_out``."""
    docs_df = _documents(spark, data_dir)
    is_held_out = _fold(3) == 1
    scored_df = QualityModel.fit(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs_df)
    return scored_df.withColumn("held_out", is_held_out).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(line_scores) AS n_lines",
        "size(filter(line_scores, good -> good < 0.5)) AS n_bad_lines",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    return TRAINING_MIX.account(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``class_id`` (the lowest id among its exact and near duplicates) and a ``keep`` flag."""
    return (
        NearDuplicates()
        .classes(_documents(spark, data_dir))
        .withColumn("keep", expr("doc_id = class_id"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds. The fifth is ``held_out``."""
    docs_df = _documents(spark, data_dir)
    predictions_df = train_language_model(docs_df).identify(docs_df)
    return predictions_df.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train a language identification model on four of the five folds of ``docs_df``."""
    return LanguageModel.fit(docs_df.filter(_fold(5) != 0))


def encode_and_verify(docs_df: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips``, which is true if the ids decode to the original text."""
    encoded_df = UnigramTokenizer(
        Vocabulary.read(resolve_sentencepiece_path(model))
    ).round_trip(docs_df)
    check_columns = {
        "n_tokens": expr("nvl(array_size(token_ids), 0)"),
        "round_trips": expr("decoded <=> text"),
    }
    return encoded_df.withColumns(check_columns).drop("decoded")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` as a string. A null id is hashed as the empty string."""
    return crc32(concat_ws("", "doc_id")) % n_folds
