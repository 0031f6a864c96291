import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.compare import assert_rows
from threadmill.llm import jobs
from threadmill.llm.mixing import Mix

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def count_words(text):
    return len(re.findall(r"[^ \t\n\v\f\r]+", text or ""))


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in uncapped_weights
        if budget * uncapped_weights[source] / sum(uncapped_weights.values())
        > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source], budget = 2.0 * sizes[source], budget - 2 * sizes[source]
            del uncapped_weights[source]
    return targets | {
        source: budget * weight / sum(uncapped_weights.values())
        for source, weight in uncapped_weights.items()
    }


def assert_mix_matches_targets(allocation_df, docs):
    rows_by_id = {row.doc_id: row for row in allocation_df.collect()}
    sizes = Counter()
    by_source = defaultdict(list)
    assert len(rows_by_id) == len(docs)
    for doc_id, text, source in docs:
        assert rows_by_id[doc_id].size == count_words(text)
        sizes[source] += count_words(text)
        by_source[source].append(rows_by_id[doc_id])
    for source, target in brute_force_targets(sizes).items():
        rate = target / sizes[source] if sizes[source] else 0
        for row in by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row.n_copies in (math.floor(rate), math.ceil(rate))
                and row.taken == row.n_copies * row.size
            )
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row.size**2 for row in by_source[source])
        )
        assert (
            abs(sum(row.taken for row in by_source[source]) - target)
            <= 4 * stddev + 1e-6
        )


@pytest.fixture(scope="module")
def skewed():
    rng = Random(5)
    sources = rng.choices(
        ["B", "a", "é", "🙂", "ｚ", "", None, "z"], [60, 1, 3, 10, 2, 5, 15, 4], k=4_000
    )
    docs = [
        (i, "w w " * rng.randint(0, 20), source) for i, source in enumerate(sources)
    ]
    return [
        *docs,
        *((-1 - i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (-99, None, "wordless"),
    ]


def test_job_meets_source_targets(spark, corpus):
    docs = [
        (row["doc_id"], row["text"], row["source"]) for row in corpus.rows("documents")
    ]
    assert_mix_matches_targets(jobs.source_mix(spark, corpus.folder), docs)


def test_handles_skewed_null_and_zero_word_sources(spark, skewed, either_plans):
    assert_mix_matches_targets(
        jobs.TRAINING_MIX.account(create_df(spark, skewed, DOCS_SCHEMA)), skewed
    )


def test_mixed_corpus_matches_allocation_regardless_of_partitioning(spark, skewed):
    docs = create_df(spark, skewed, DOCS_SCHEMA)
    expected = [
        (row.doc_id, copy_index)
        for row in jobs.TRAINING_MIX.account(docs).collect()
        for copy_index in range(row.n_copies)
    ]
    assert_rows(
        jobs.TRAINING_MIX.apply(docs.repartition(5)).select("doc_id", "copy"), expected
    )


def test_handles_named_weights_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "web"),
        (None, "c d", None),
        (2, "e f", "unnamed"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "size", "target", "copy", "weight", "draw"
    )
    mix = Mix({"web": 1, None: 1})
    expected = [
        (1, 0, "clutter"),
        (1, 0, "clutter"),
        (None, 0, "clutter"),
        (None, 1, "clutter"),
    ]
    assert_rows(mix.apply(docs).select("doc_id", "copy", "size"), expected)
    assert_rows(
        mix.account(docs),
        [(1, 2, 4, 4.0, 2, 1)] * 2 + [(None, 2, 2, 4.0, 4, 2), (2, 2, 2, 0.0, 0, 0)],
    )
    assert Mix([1], volume=10, max_repeats=3).apply(docs).count() == 12


@pytest.mark.parametrize("weights", [[], {"web": -1}])
def test_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mix(weights)
