from os.path import commonprefix
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, get_physical_plan
from threadmill.llm import jobs
from threadmill.llm.line_dedup import dedup_lines


def is_within_one_edit(a, b):
    prefix_len = len(commonprefix([a, b]))
    return (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def brute_force(docs, max_edits=1, min_chars=20):
    seen_by_length = {}
    for doc_id, text in sorted(docs):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            lengths = [
                n
                for n in range(len(line) - 1, len(line) + 2)
                if max_edits and min(n, len(line)) >= min_chars
            ]
            is_near_duplicate = any(
                is_within_one_edit(line, other)
                for n in lengths
                for other in seen_by_length.get(n, ())
            )
            if not line.strip() or not (
                is_near_duplicate or line in seen_by_length.get(len(line), ())
            ):
                retained_lines.append(line)
            if line.strip():
                seen_by_length.setdefault(len(line), set()).add(line)
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


def apply_random_edit(rng, line):
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "a", "🙂", " "]) + line[pos + rng.randint(0, 1) :]
    )


def test_job_matches_brute_force(spark, corpus):
    result = jobs.line_dedup(spark, corpus.folder)
    assert_rows(result, brute_force(corpus.texts().items()))
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_detects_near_duplicates_at_any_edit_position_and_line_length(
    spark, either_plans
):
    rng = Random(1)
    lines = [
        random_text(rng, n_words) for n_words in [1, 2, 3, 6, 7, 8, 13, 14, 40, 300] * 2
    ] + ["a" * 64, "ab" * 16]
    for _ in range(900):
        lines.append(apply_random_edit(rng, rng.choice(lines)))
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i::60])) for i in range(40)]
    assert_rows(
        dedup_lines(create_df(spark, docs), min_chars=4), brute_force(docs, min_chars=4)
    )


def test_keeps_first_of_many_lines_differing_at_one_position(spark):
    docs = [
        (i, f"Page {chr(0x4E00 + i)} of the same long footer") for i in range(3_000)
    ]
    assert_rows(
        dedup_lines(create_df(spark, docs)).filter("text != ''"), [(*docs[0], 1, 0)]
    )


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    docs = [
        (1, "a line of some length\nshort"),
        (2, "a line of some length!\n\nshort\n \na line of some length"),
    ]
    expected = [(*docs[0], 2, 0), (2, "a line of some length!\n\n ", 5, 2)]
    assert_rows(dedup_lines(create_df(spark, docs), max_edits=0), expected)
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(create_df(spark, docs), max_edits=2)


def test_handles_edge_case_and_very_long_texts(spark):
    many_lines = "\n".join(map(str, range(30_000)))
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                many_lines,
                *EDGE_CASE_TEXTS,
                EDGE_CASE_TEXTS[-1] + "!",
                "y" + EDGE_CASE_TEXTS[-2],
            ]
        )
    )
    assert_rows(dedup_lines(create_df(spark, docs)), brute_force(docs))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = create_df(
        spark,
        [(None, "one\nthree"), (5, "one\ntwo\none"), (5, "one\ntwo\none"), (6, "two")],
    )
    result = dedup_lines(
        with_conflicting_columns(docs, "place", "line", "kept", "doc", "n_lines")
    )
    assert result.columns == [
        "doc_id",
        "text",
        "place",
        "line",
        "kept",
        "doc",
        "n_lines",
        "odd.name",
        "n_removed",
    ]
    expected = [(None, "three", 2), (5, "one\ntwo", 3), (5, "one\ntwo", 3), (6, "", 1)]
    assert_rows(
        result.filter("kept = 'clutter'").select("doc_id", "text", "n_lines"), expected
    )
