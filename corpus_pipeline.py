"""Five-stage pipeline that turns raw documents into a tokenized training mix, persisting each stage's output.

Every stage handles nulls in any column, texts of any length and empty tables, and drops extra columns. Duplicate rows
are treated identically by the first two stages and deduplicated in the third. See the operator docstrings for details.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from threadmill.llm import jobs
from threadmill.llm.line_dedup import NON_WHITESPACE_PATTERN, dedup_lines
from threadmill.llm.weighted_minhash import NearDuplicates
from threadmill.session import make_temp_path, spread
from threadmill.sources.saved import AppendOnlyTable

log = logging.getLogger(__name__)

DOCUMENTS_SCHEMA = jobs.SCHEMAS["documents"]
ENCODED_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, token_ids ARRAY<INT>, n_tokens INT, round_trips BOOLEAN"
)
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Keep a document only if its predicted language is more likely than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or a low language score. Fill null ``lang`` with the prediction.

    If there are no ``lang`` labels to train on, skip scoring and keep every document containing a letter unchanged.
    """
    docs = spread(docs)
    model = jobs.train_language_model(docs)
    if not model.languages:
        log.warning(
            "No document has a lang to learn from, so only those without a letter are dropped."
        )
        return docs.filter(col("text").rlike(r"\p{L}")).select(COLUMNS)
    identified_df = model.identify(docs).filter(col("score") > MIN_LANGUAGE_SCORE)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents whose resulting text is null or blank, and recompute ``n_chars``."""
    deduped_df = dedup_lines(spread(docs)).filter(
        col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return NearDuplicates().drop(spread(docs)).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight. Upsampled copies keep their ``doc_id``."""
    return jobs.TRAINING_MIX.apply(spread(docs)).select(COLUMNS)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and a flag for whether the ids decode back to the original text."""
    return jobs.encode_and_verify(spread(docs).select(COLUMNS))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_duplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``folder`` (by default a new directory in the session's shared folder), which the
    next stage reads. A rerun with the same folder and unchanged input files resumes after the last completed stage;
    different input uses a separate subdirectory. Input columns outside the ``documents`` schema are dropped, and an
    empty table produces an empty result.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    folder = (
        f"{folder}/{_table_fingerprint(docs)}"
        if folder
        else make_temp_path(spark, "corpus")
    )
    for name, stage in STAGES:
        stage_table = AppendOnlyTable(
            spark,
            f"{folder}/{name}",
            ENCODED_SCHEMA if stage is tokenize_documents else DOCUMENTS_SCHEMA,
        )
        docs = (
            stage_table.read()
            if stage_table.exists()
            else stage_table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _table_fingerprint(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading any data columns."""
    files_df = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files_df.selectExpr("hex(nvl(bit_xor(xxhash64(*)), 0))").first()[0]
