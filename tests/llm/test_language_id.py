import math
import zlib
from collections import Counter

import numpy as np
import regex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Corpus,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, get_physical_plan
from threadmill.llm import jobs
from threadmill.llm.language_id import UNSEEN_FACTOR, LanguageModel

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic test data.
SENTENCES = [
    (1, "The children are walking to the station, and the weather is nice.", "en"),
    (2, "Die Kinder gehen zum Bahnhof, und das Wetter ist schön.", "de"),
    (3, "Дети идут на станцию, и погода хорошая.", "ru"),
    (None, "It's the end.", "en"),
    (4, None, "de"),
    (5, "ignored words", None),
]


def features(word, order):
    return (
        [word]
        if not order
        else [
            f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
        ]
    )


def words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def brute_force(training_rows, texts):
    languages = sorted({lang for _, _, lang in training_rows if lang})
    frequencies = {}
    for order in (0, 5, 4, 3, 2, 1):
        for language in languages:
            language_words = (
                word
                for _, text, lang in training_rows
                if lang == language
                for word in words(text)
            )
            counts = Counter(
                feature for word in language_words for feature in features(word, order)
            )
            for feature, n in counts.items():
                frequencies.setdefault(order, {}).setdefault(feature, {})[language] = (
                    n / counts.total()
                )
    unseen_probs = {
        order: min(min(by_language.values()) for by_language in table.values())
        * UNSEEN_FACTOR
        for order, table in frequencies.items()
    }

    def score_word(word):
        for order, table in frequencies.items():
            if matches := [
                table[feature] for feature in features(word, order) if feature in table
            ]:
                return [
                    np.mean(
                        [
                            math.log(by_language.get(language, unseen_probs[order]))
                            for by_language in matches
                        ]
                    )
                    for language in languages
                ]
        return [0.0] * len(languages)

    for text in texts:
        counts = Counter(words(text))
        if not counts:
            yield "und", 0.0
            continue
        likelihoods = np.exp(
            np.average(
                [score_word(word) for word in counts],
                axis=0,
                weights=list(counts.values()),
            )
        )
        yield languages[likelihoods.argmax()], likelihoods.max() / likelihoods.sum()


def test_known_words_and_backoff_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "the WEATHER",
        "Wetterstation",
        "погодка",
        "und the",
        "東京",
        "q",
        "\u0301",
        "\u0301the",
    ]
    model = LanguageModel.fit(
        with_conflicting_columns(
            create_df(spark, SENTENCES * 2, LABELLED_SCHEMA),
            "language",
            "word",
            "count",
        )
    )
    docs = with_conflicting_columns(
        create_df(spark, enumerate(texts)), "score", "lang_pred"
    )
    rows = model.identify(docs).orderBy("doc_id").collect()
    languages, scores = zip(*brute_force(SENTENCES, texts))
    assert tuple(row.lang_pred for row in rows) == languages
    assert np.allclose([row.score for row in rows], scores, atol=1e-4)
    assert languages[:5] == ("und",) * 5 and languages[len(EDGE_CASE_TEXTS) + 2] == "ru"


def test_predicts_language_of_held_out_documents(spark, corpus):
    rows = jobs.language_id(spark, corpus.folder).collect()
    ground_truth = corpus.rows("documents")
    languages = {row["doc_id"]: row["lang"] for row in ground_truth}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert len(rows) == len(ground_truth)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_and_other_columns_do_not_affect_predictions(
    spark, corpus, tmp_path
):
    baseline = jobs.language_id(spark, corpus.folder).collect()
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    rows = corpus.rows("documents")
    docs = [
        (
            row["doc_id"],
            row["text"],
            "xx" if row["doc_id"] in held_out_ids else row["lang"],
        )
        for row in rows
    ]
    assert_rows(
        jobs.language_id(spark, Corpus.write(tmp_path, documents=docs).folder), baseline
    )


def test_stays_accurate_with_limited_sample_and_model_size(spark, corpus):
    docs = jobs.read_table(spark, corpus.folder, "documents")
    model = LanguageModel.fit(docs, docs_per_language=20, max_entries=2_000)
    assert sum(len(level.features) for level in model.levels) <= 2_000
    assert (
        model.identify(docs).selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95
    )


def test_empty_model_predicts_undetermined_and_filter_does_not_rerun_udf(spark):
    docs = create_df(spark, [(None, "words", None)] * 2, LABELLED_SCHEMA)
    low_confidence_df = LanguageModel.fit(docs).identify(docs).filter("score < 0.5")
    assert get_physical_plan(low_confidence_df).count(") ArrowEvalPython") == 1
    assert_rows(low_confidence_df.select("lang_pred", "score"), [("und", 0.0)] * 2)


def test_save_and_load_preserves_predictions_and_replaces_previous_model(
    spark, tmp_path
):
    docs = create_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "the weather", "Wetterstation", "погодка"])
    )
    for model in (
        LanguageModel([], []),
        LanguageModel.fit(create_df(spark, SENTENCES, LABELLED_SCHEMA)),
    ):
        model.save(spark, tmp_path)
        assert (
            LanguageModel.load(spark, tmp_path).identify(docs).collect()
            == model.identify(docs).collect()
        )
