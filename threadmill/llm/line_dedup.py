"""Deduplicate lines across a corpus, matching exactly or within an edit distance of one.

Two lines are one edit apart only if deleting at most one character from each makes them equal (Bocek, Hunt
and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Each line's deletion variants are hashed into
join keys, and an equi-join finds the near duplicates. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    lit,
    md5,
    posexplode,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from threadmill.llm.id_masks import prefilter_by_ids
from threadmill.llm.joins import (
    join_lookup,
    document_key,
    materialize_for_join,
    repeated,
)
from threadmill.operators.lookup import lookup
from threadmill.session import materialize

NON_WHITESPACE_PATTERN = r"(?U)\S"

# Special slots of a variant. Slots 1, 2, ... group the lines that produce it by a deletion at that position.
_UNCHANGED, _ANY_DELETION = 0, -1


def dedup_lines(
    docs_df: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove from ``text`` every line that is within ``max_edits`` (0 or 1) of an earlier line in any document.

    Lines are split on line feeds and ordered by ``doc_id`` and position. An edit inserts, deletes or replaces
    one code point. The earlier line counts even if it is itself removed. Lines shorter than ``min_chars`` match
    only exact duplicates, since one character can change their meaning. Blank lines are always kept.

    All rows are preserved, with ``text`` rewritten and ``n_lines`` and ``n_removed`` added or overwritten.
    Null text stays null and has no lines; text becomes empty if all its lines are removed. Null ids sort last,
    and texts sharing an id are ordered by hash. Rows with the same id and text are treated as one document and
    get the same result. There is no limit on line or text length, and empty input produces empty output.
    """
    if max_edits not in (0, 1) or min_chars < 1:
        raise ValueError("max_edits must be 0 or 1, and min_chars positive.")
    half_hashes = when(col("n_chars") >= min_chars, _prefix_suffix_hashes())
    distinct_lines_df = materialize(
        _explode_lines(docs_df)
        .select(
            unhex(md5("line")).alias("digest"), "place", half_hashes.alias("halves")
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), first("halves").alias("halves"))
        .drop("digest")
    )
    retained_df = distinct_lines_df.select("place")
    if max_edits:
        positions_df = _find_candidate_lines(distinct_lines_df)
        candidates_df = _explode_lines(
            prefilter_by_ids(
                docs_df, document_key()["id"], positions_df.select("place.doc.id")
            )
        ).join(positions_df, "place")
        retained_df = retained_df.join(
            materialize_for_join(_find_near_duplicate_lines(candidates_df)),
            "place",
            "left_anti",
        )
    retained_by_doc_df = retained_df.groupBy("place.doc").agg(
        collect_list("place.line_no").alias("kept")
    )
    joined_df, lookup_col = join_lookup(docs_df, document_key(), retained_by_doc_df)
    return joined_df.withColumns(
        _rebuild_document_columns(col(lookup_col)["kept"])
    ).drop(lookup_col)


def _explode_lines(docs_df: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus position (``place``) and length (``n_chars``)."""
    keyed_df = docs_df.select(document_key().alias("doc"), "text")
    lines_df = keyed_df.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    non_blank_df = lines_df.filter(col("line").rlike(NON_WHITESPACE_PATTERN))
    return non_blank_df.selectExpr(
        "struct(doc, line_no) AS place", "line", "length(line) AS n_chars"
    )


def _prefix_suffix_hashes() -> Column:
    """Hash a line's prefix and suffix, first as the shorter line of a pair and then as the longer one.

    Each hash covers one byte per character of half the line, since bytes can be sliced without decoding.
    """
    lengths = ("n_chars", "(n_chars - 1)")
    hash_args = (
        f"{n}, substr(binary(line), {start}, {n} >> 1)"
        for n in lengths
        for start in (1, f"-({n} >> 1)")
    )
    return array(*(expr(f"xxhash64({args})") for args in hash_args))


def _find_candidate_lines(distinct_lines_df: DataFrame) -> DataFrame:
    """Return the positions of distinct lines that share a prefix or suffix with another line of similar length.

    A single edit leaves one half of a line unchanged, so no other line can have a matching variant.
    """
    halves_df = distinct_lines_df.select(
        "place", posexplode("halves").alias("side", "half")
    )
    shared_halves_df = halves_df.join(repeated(halves_df, "half"), "half", "left_semi")
    match_flags = expr("any(side % 2 = 0) AS same_start"), expr(
        "any(side % 2 = 1) AS same_end"
    )
    return materialize_for_join(
        shared_halves_df.groupBy("place").agg(*match_flags), row_bytes=128
    )


def _blocks(candidates_df: DataFrame) -> DataFrame:
    """Split lines into blocks, each with a deletion count (``deleted``, 0 or 1) and a digest of the line's ``rest``.

    A variant is hashed from its ``block`` and that digest, so a line of n characters costs O(n^1.5) instead of O(n^2).
    Blocks that cannot contain the edit are skipped.
    """
    return (
        candidates_df.selectExpr("*", "explode(array(0, 1)) AS deleted")
        .selectExpr(
            "*", "n_chars - deleted AS n", "greatest(32, int(sqrt(n))) AS width"
        )
        .selectExpr("*", "explode(sequence(0, n, width)) AS start")
        .filter(
            "same_start AND start + width > n DIV 2 OR same_end AND start < n DIV 2"
        )
        .selectExpr(
            "place",
            "deleted",
            "substr(line, start + 1, width + deleted) AS block",
            r"unhex(md5(left(line, start) || '\n' || substr(line, start + width + deleted + 1))) AS rest",
        )
    )


def _deletion_variants(blocks_df: DataFrame) -> DataFrame:
    """Return one row per hashed ``variant`` of a ``line``, with the deletion position in ``at`` (0 if unchanged)."""
    deletions_sql = "transform(sequence(1, length(block)), at -> overlay(block PLACING '' FROM at FOR 1))"
    return blocks_df.selectExpr(
        "*", f"posexplode(if(deleted = 0, array(block), {deletions_sql})) AS (at, text)"
    ).selectExpr(
        "xxhash64(rest, text) AS variant",
        "(at + 1) * deleted AS at",
        "struct(place, block, rest) AS line",
    )


def _find_near_duplicate_lines(candidates_df: DataFrame) -> DataFrame:
    """Return the positions of lines that are one edit away from an earlier line.

    Lines that produce a variant by deleting the same position are within one edit of each other and of the variant
    itself. Each line is therefore compared only with the earliest line in a slot, regardless of the slot's size.
    """
    blocks_df = materialize(_blocks(candidates_df))
    variants_df = _deletion_variants(
        blocks_df.join(repeated(blocks_df, "rest"), "rest", "left_semi")
    )
    shared_variants_df = materialize(
        variants_df.join(repeated(variants_df, "variant"), "variant", "left_semi")
    )

    def assign_slots(slot_if_unchanged: int, slot_if_deleted: int) -> DataFrame:
        slots_sql = f"explode(if(at = {_UNCHANGED}, array({slot_if_unchanged}), array(at, {slot_if_deleted}))) AS slot"
        return shared_variants_df.selectExpr("*", slots_sql).selectExpr(
            "struct(variant, slot) AS slot", "line", "hash(line) AS salt"
        )

    earliest_df = (
        assign_slots(_UNCHANGED, _ANY_DELETION)
        .groupBy("slot")
        .agg(F.min("line").alias("earlier"))
    )
    pairs_df = lookup(
        assign_slots(_ANY_DELETION, _UNCHANGED), earliest_df, "slot", "inner"
    )
    # A common prefix and suffix do not affect edit distance, so it is enough to compare the blocks.
    match_sql = (
        "earlier.rest = line.rest AND levenshtein(earlier.block, line.block, 1) >= 0"
    )
    return (
        pairs_df.filter(f"earlier.place < line.place AND {match_sql}")
        .select("line.place")
        .distinct()
    )


def _rebuild_document_columns(retained_indices: Column) -> dict[str, Column]:
    """Build a document's text and line count columns, keeping blank lines and the lines at ``retained_indices``."""

    def filter_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(
                lines, lambda line, i: when(~line.rlike(NON_WHITESPACE_PATTERN), i)
            )
        )
        return transform(
            sort_array(concat(blank_indices, coalesce(retained_indices, array()))),
            lambda i: lines[i],
        )

    original_lines = split("text", "\n")
    # Passing the lines through a lambda evaluates the split once; inlining it would split the text again per line.
    retained_lines = transform(array(original_lines), filter_lines)[0]
    return {
        "text": array_join(retained_lines, "\n"),
        "n_lines": coalesce(array_size(original_lines), lit(0)),
        "n_removed": coalesce(
            array_size(original_lines) - array_size(retained_lines), lit(0)
        ),
    }
