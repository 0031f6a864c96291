import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, get_physical_plan
from threadmill.llm import jobs
from threadmill.llm.components import connected_components
from threadmill.llm.packed_shuffle import PACKED_SCHEMA, PackedShuffle
from threadmill.llm.shingles import mix64, shingle_vectors
from threadmill.llm.weighted_minhash import NearDuplicates, consistent_samples


def min_id_by_component(ids, edges):
    components = {i: {i} for i in ids}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {i: min(component) for i, component in components.items()}


def brute_force(docs):
    """Cluster documents by computing the weighted Jaccard similarity of every pair of texts that share a shingle."""
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(docs, reverse=True) if text is not None
    }
    counts, inverted_index = {}, defaultdict(list)
    for text, doc_id in min_id_by_text.items():
        words = text.lower().split()
        counts[doc_id] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for shingle in counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    smoothing = 1 + 0.01 * len(min_id_by_text)
    totals = Counter()
    intersections = Counter()
    for shingle, ids in inverted_index.items():
        idf = 1 + math.log((len(min_id_by_text) + smoothing) / (len(ids) + smoothing))
        totals.update({i: counts[i][shingle] * idf for i in ids})
        intersections.update(
            {
                (a, b): min(counts[a][shingle], counts[b][shingle]) * idf
                for a, b in combinations(ids, 2)
            }
        )
    edges = [
        (a, b)
        for (a, b), intersection in intersections.items()
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8 - 1e-12
    ]
    cluster_ids = min_id_by_component(min_id_by_text.values(), edges)
    return [
        (doc_id, doc_id if text is None else cluster_ids[min_id_by_text[text]])
        for doc_id, text in docs
    ]


def mutate_words(rng, text, n_changes):
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(6)
    shingles = rng.integers(-(2**63), 2**63, 900)
    weights = rng.uniform(0.5, 30, 900)
    for noise in (0.05, 0.3, 1.5):
        noisy_weights = weights * np.exp(rng.normal(0, noise, 900))
        samples = consistent_samples(shingles[:50:-1], noisy_weights[:50:-1], 4_000)
        noisy_weights[:51] = 0
        similarity = (
            np.minimum(weights, noisy_weights).sum()
            / np.maximum(weights, noisy_weights).sum()
        )
        assert np.mean(
            samples == consistent_samples(shingles, weights, 4_000)
        ) == pytest.approx(similarity, abs=0.025)


def test_document_frequencies_include_texts_without_vectors(spark, either_plans):
    rng = Random(14)
    footer = "one two three four five"
    texts = [
        f"{footer} six",
        f"{footer} SIX",
        *(f"{random_text(rng, 30)} {footer}" for _ in range(48)),
    ]
    vectors, tf_idf = shingle_vectors(
        create_df(spark, enumerate(texts), "id BIGINT, text STRING"),
        50,
        10**5,
        5,
        0,
        0.8,
    )
    expected = [1 + math.log(51 / (1 + frequency)) for frequency in (50, 50, 2, 2)]
    assert sorted(tf_idf.of(vectors.toArrow())[1]) == pytest.approx(expected)


@pytest.mark.parametrize(("fan_out", "n_hops"), [(3, 3), (20, 1)])
def test_packed_shuffle_routes_records_to_buckets_with_one_exchange_per_hop(
    spark, fan_out, n_hops
):
    shuffle = PackedShuffle(1, lambda records: mix64(records[0]), 20, fan_out)

    def pack_batches(batches):
        for batch in batches:
            packed = shuffle.send(batch["id"].to_numpy()[None] % 100)
            assert len(packed) <= fan_out
            yield from packed.to_batches()

    def count_by_key(records):
        return pa.table(list(np.unique(records, return_counts=True)), ["key", "n"])

    counts = shuffle.receive(
        spark.range(0, 1_000, 1, 7).mapInArrow(pack_batches, PACKED_SCHEMA),
        count_by_key,
        "key BIGINT, n BIGINT",
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(counts), re.MULTILINE))
        == n_hops
    )
    assert_rows(counts, [(key, 10) for key in range(100)])


def test_connected_components_handles_long_paths_stars_and_self_loops(spark):
    shuffled_ids = Random(7).sample(range(200), 200)
    edges = [
        *pairwise(shuffled_ids),
        *pairwise(range(300, 400)),
        *((900, i) for i in range(500, 600)),
        (7, 7),
        (950, 950),
    ]
    roots = min_id_by_component({i for edge in edges for i in edge}, edges)
    components_df = connected_components(
        create_df(spark, edges * 2, "a BIGINT, b BIGINT")
    )
    assert_rows(components_df, [(i, root) for i, root in roots.items() if i != root])


def test_job_matches_brute_force(spark, corpus):
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force(corpus.texts().items())
    ]
    assert_rows(jobs.near_duplicates(spark, corpus.folder), expected)


def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, either_plans
):
    rng = Random(8)
    duplicated_text = random_text(rng, 200)
    passage = random_text(rng, 70)
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(mutate_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *[duplicated_text] * 20,
        duplicated_text.upper(),
        *(mutate_words(rng, duplicated_text, i % 8) for i in range(90)),
    ]
    texts += [f"{passage} {random_text(rng, i)}" for i in range(4, 30)] + [
        "ab " * n for n in (30, 33, 60)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows(NearDuplicates().classes(create_df(spark, docs)), brute_force(docs))


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = random_text(Random(9), 40_000)
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "Two words",
                "two\nWORDS",
                "two words more",
                long_text,
                long_text + " more",
            ]
        )
    )
    assert_rows(NearDuplicates().classes(create_df(spark, docs)), brute_force(docs))


def test_handles_duplicate_rows_shared_and_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "id", "class_id", "key", "stays", "version"
    )
    assert_rows(
        NearDuplicates().classes(docs), [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)]
    )
    deduped_df = NearDuplicates().drop(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "class_id"),
        [(doc_id, "clutter") for doc_id in (1, 3, None, 4, 5)],
    )
