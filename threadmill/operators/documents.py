"""The knowledge base as a keyed table of ``id`` and ``content``, and its change history.

A *change log* has ``id``, ``commit_version`` and ``content`` columns. Null content marks a delete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadmill.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_sum,
)
from threadmill.operators.validation import get_rejected_rows, filter_valid_rows
from threadmill.session import spread

CONTENT_HASH = "sha2(content, 256)"


def _select_document_columns(export: DataFrame) -> DataFrame:
    return export.selectExpr("article_id AS id", "content")


def extract_valid_documents(export: DataFrame) -> DataFrame:
    """Return the valid documents in an article export, deduplicated by id."""
    return deduplicate_documents(
        spread(filter_valid_rows(_select_document_columns(export)), "id")
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Drop exact duplicates. Conflicting content for the same id raises an error when the result is evaluated."""
    hashes_match = "min(xxhash64(content)) = max(xxhash64(content))"
    duplicate_key_error = "raise_error(concat('The primary key is not unique: ', id))"
    return documents.groupBy("id").agg(
        expr(f"if({hashes_match}, first(content), {duplicate_key_error}) AS content")
    )


def get_rejected_documents(export: DataFrame) -> DataFrame:
    """Return the article export rows that are missing a required field, with their rejection ``reasons``."""
    return get_rejected_rows(_select_document_columns(export)).distinct()


def parse_change_feed(feed: DataFrame) -> DataFrame:
    """Convert a raw feed of inserts, updates and deletes to a change log with ``committed_at``."""
    return feed.selectExpr(
        "article_id AS id",
        "commit_version",
        "if(change_type = 'delete', NULL, content) AS content",
        "committed_at",
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest version for each document, regardless of arrival order."""
    return changes.groupBy("id").agg(
        expr("max(commit_version) AS commit_version"),
        expr("max_by(content, commit_version) AS content"),
    )


def apply_change_log(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the documents after applying the full change log."""
    latest = get_latest_changes(changes).drop("commit_version")
    return documents.join(latest, "id", "left_anti").unionByName(
        latest.filter("content IS NOT NULL")
    )


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the inserts, updates and deletes between two versions of a table with unique, non-null keys.

    Returns the keys, ``change_type``, and each non-key column as ``old_<name>`` and ``<name>``.
    """
    value_columns = [name for name in new.columns if name not in keys]
    value_struct = f"struct({', '.join(value_columns)})"
    return (
        old.selectExpr(*keys, f"{value_struct} AS _old")
        .join(new.selectExpr(*keys, f"{value_struct} AS _new"), list(keys), "full")
        .filter("NOT _old <=> _new")
        .selectExpr(
            *keys,
            "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            *(f"_old.{name} AS old_{name}" for name in value_columns),
            *(f"_new.{name} AS {name}" for name in value_columns),
        )
    )


def compute_net_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net effect of a change log by diffing the documents before and after it is applied."""
    latest = get_latest_changes(changes)
    before = documents.join(latest, "id", "left_semi")
    after = latest.filter("content IS NOT NULL").drop("commit_version")
    return diff_tables(before, after, ["id"]).join(latest.drop("content"), "id")


def build_hashed_states(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every historical state of each document, with content replaced by its hash to reduce shuffle size.

    States from the export have a null ``commit_version`` and ``committed_at``. Duplicate rows are kept.
    """
    states = _select_document_columns(export).unionByName(
        changes, allowMissingColumns=True
    )
    return states.selectExpr("* EXCEPT (content)", f"{CONTENT_HASH} AS content_hash")


def build_revision_history(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version range in which a document existed with unchanged content.

    ``from_version`` is null for content from the export, and ``to_version`` is null for the current revision.
    """
    states = build_hashed_states(export, changes).selectExpr(
        "id", "commit_version", "content_hash"
    )
    versions = OrderedGroups(["id"], ["commit_version"], like=states)
    content_changes = versions.scan(
        states.distinct(), before=lag_value("content_hash")
    ).filter("NOT before <=> content_hash")
    version_ranges = versions.scan(
        content_changes,
        revision=running_sum("int(content_hash IS NOT NULL)"),
        to_version=lead_value("commit_version"),
    )
    return version_ranges.filter("content_hash IS NOT NULL").selectExpr(
        "id", "revision", "commit_version AS from_version", "to_version", "content_hash"
    )
