import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Corpus,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows
from threadmill.llm import jobs
from threadmill.llm.crf import SequenceFeatures
from threadmill.llm.line_quality import QualityModel


@pytest.fixture(scope="module")
def model(spark, corpus):
    return QualityModel.fit(
        *(
            jobs.read_table(spark, corpus.folder, name)
            for name in ("documents", "labels")
        )
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(4)
    offsets = np.array([0, 1, 6, 9])
    sequences = SequenceFeatures(
        rng.normal(size=(9, 3)), rng.normal(size=(9, 2)), offsets
    )
    sequences.edges[offsets[:-1]] = 0
    weights = rng.normal(size=5)
    labels = rng.integers(0, 2, 9)
    marginals, loss = [], 0.0
    for start, end in pairwise(offsets):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        transition_scores = (
            (labellings[:, 1:] == labellings[:, :-1])
            @ sequences.edges[start + 1 : end]
            @ weights[3:]
        )
        potentials = np.exp(
            labellings @ sequences.nodes[start:end] @ weights[:3] + transition_scores
        )
        marginals.extend(potentials @ labellings / potentials.sum())
        loss -= np.log(
            potentials[(labellings == labels[start:end]).all(axis=1)][0]
            / potentials.sum()
        )
    numerical_gradient = [
        (sequences.loss(weights + step, labels)[0] - loss) / 1e-7
        for step in np.eye(5) * 1e-7
    ]
    assert sequences.marginals(weights) == pytest.approx(marginals)
    assert sequences.loss(weights, labels) == (
        pytest.approx(loss),
        pytest.approx(numerical_gradient, abs=1e-4),
    )
    fitted_weights = sequences.fit(labels, l2=1.0)
    assert sequences.loss(fitted_weights, labels)[1] + fitted_weights == pytest.approx(
        0, abs=0.02
    )


def test_classifies_held_out_documents_accurately(spark, large_corpus):
    rows = jobs.quality_scores(spark, large_corpus.folder).collect()
    labels = {row["doc_id"]: row["quality"] for row in large_corpus.rows("labels")}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, corpus, tmp_path
):
    baseline = jobs.quality_scores(spark, corpus.folder).collect()
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in corpus.rows("labels")
    ]
    modified_corpus = Corpus.write(
        tmp_path, documents=corpus.texts().items(), labels=labels
    )
    assert_rows(jobs.quality_scores(spark, modified_corpus.folder), baseline)


def test_low_quality_lines_reduce_score_in_proportion_to_length(spark, corpus, model):
    high_quality_ids = {
        row["doc_id"] for row in corpus.rows("labels") if row["quality"]
    }
    clean_lines = [
        line
        for i in sorted(high_quality_ids)
        for line in corpus.texts()[i].split("\n")[:1]
        if 200 < len(line) < 400
    ][:3]
    # Deliberately corrupted for the test.
    lines = [
        *clean_lines,
        *(line.upper().replace(" ", "!! ") for line in clean_lines),
        *clean_lines,
    ]
    row = model.score(create_df(spark, [(1, "\n".join(lines))])).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 3 + [False] * 3 + [
        True
    ] * 3
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_conflicting_columns(
    spark, model
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "Line.\n" * 20_000]),
        (None, "Twice."),
        (None, "Twice."),
    ]
    scores = [
        row.score
        for row in model.score(
            with_conflicting_columns(create_df(spark, docs), "score", "line_scores")
        ).collect()
    ]
    assert len(scores) == len(docs) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[-1] == pytest.approx(
        scores[-2]
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0),
        ([(0, None), (None, 1), (99, 1)], 0),
        ([(0, 1), (4, 1)], 1),
        ([(0, 0), (4, 1), (4, 0), (4, 0)], -1),
    ],
)
def test_handles_missing_single_class_and_conflicting_labels(spark, labels, expected):
    docs = with_conflicting_columns(
        create_df(spark, [(0, None), (4, "Some text."), (4, "Some text.")]),
        "label",
        "quality",
    )
    fitted_model = QualityModel.fit(
        docs, create_df(spark, labels, "doc_id BIGINT, quality INT")
    )
    assert [np.sign(row.score - 0.5) for row in fitted_model.score(docs).collect()] == [
        expected
    ] * 3


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = create_df(spark, enumerate(EDGE_CASE_TEXTS))
    with pytest.raises(FileNotFoundError):
        QualityModel.load(spark, tmp_path)
    model.save(spark, tmp_path)
    assert (
        QualityModel.load(spark, tmp_path).score(docs).collect()
        == model.score(docs).collect()
    )
