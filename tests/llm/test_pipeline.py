from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Corpus,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import job_name
from threadmill.llm import jobs

JOBS = [
    jobs.line_dedup,
    jobs.secret_scan,
    jobs.approximate_neighbours,
    jobs.token_counts,
    jobs.exact_neighbours,
    jobs.piece_encoding,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.language_id,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, Corpus.write(tmp_path).folder).collect() == []


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, tmp_path, monkeypatch
):
    docs = [tuple(row.values()) for row in corpus.rows("documents")]
    english_words = " ".join(text for _, text, lang, *_ in docs if lang == "en").split()
    original_text = " ".join(Random(12).sample(english_words, 300))
    # Synthetic documents: no letters, an unknown script, an original, an exact duplicate and a near duplicate.
    synthetic_docs = [
        (-1, "12345"),
        (-2, "東京タワー"),
        (-5, original_text),
        (-4, original_text),
        (-3, f"{original_text} and more"),
    ]
    input_corpus = Corpus.write(
        tmp_path,
        documents=[
            *docs,
            *((i, text, None, "src0", len(text)) for i, text in synthetic_docs),
        ],
    )
    encoded = corpus_pipeline.run(
        spark, input_corpus.folder, f"{tmp_path}/out"
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/*/{name}/*")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_table(spark, input_corpus.folder, "documents").dtypes
        for df in stage_dfs
    )
    filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert [
        {i for i in ids if i < 0}
        for ids in (filtered_ids, line_deduped_ids, doc_deduped_ids)
    ] == [{-5, -4, -3}, {-5, -3}, {-5}]
    assert len(filtered_ids) > 0.99 * len(docs) and set(filtered_ids) > set(
        line_deduped_ids
    ) > set(doc_deduped_ids) >= set(mixed_ids)
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    assert len(mixed_ids) > len(doc_deduped_ids) and sorted(
        row.doc_id for row in encoded
    ) == sorted(mixed_ids)
    assert all(row.round_trips and row.n_tokens > 0 for row in encoded)
    monkeypatch.setattr(corpus_pipeline, "spread", None)
    assert corpus_pipeline.run(
        spark, input_corpus.folder, f"{tmp_path}/out"
    ).count() == len(encoded)


def test_saved_output_is_not_reused_when_input_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", lambda spark, docs, sf_dir: docs)]
    )
    for text in ("first", "later"):
        docs = create_df(spark, [(1, text, "en", "web", 5)], jobs.SCHEMAS["documents"])
        docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        assert [
            row.text
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        ] == [text]


def test_language_filter_without_labels_keeps_documents_with_letters(spark):
    rows = [
        (i, text, None, "web", 0)
        for i, text in enumerate(["some words", "東京", "123", "", None])
    ]
    filtered_df = corpus_pipeline.filter_by_language(
        spark, create_df(spark, rows, jobs.SCHEMAS["documents"]), ""
    )
    assert sorted(filtered_df.collect()) == rows[:2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=job_name)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    text = random_text(Random(13), 50)
    rows = [
        *(
            (i, edge_case, None, None, None)
            for i, edge_case in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(50, text, "xx", "s", 1)] * 2,
    ]
    docs = create_df(spark, [*rows, (None,) * 5], jobs.SCHEMAS["documents"])
    result = stage(
        spark,
        with_conflicting_columns(
            docs, "score", "lang_pred", "n_lines", "class_id", "copy", "token_ids"
        ),
        "",
    )
    ids = [row.doc_id for row in result.collect()]
    assert result.columns[:5] == corpus_pipeline.COLUMNS
    assert ids.count(50) == {"near_duplicates": 1, "source_mix": 4}.get(name, 2)
    assert ({0, 1, 2, 3, None} & set(ids) == set()) == (
        name in ("language_id", "line_dedup")
    )
