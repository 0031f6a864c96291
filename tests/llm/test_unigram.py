from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.compare import assert_rows
from threadmill.llm import jobs
from threadmill.llm.double_array import DoubleArrayTrie
from threadmill.llm.unigram import FALLBACK_PENALTY, UnigramTokenizer
from threadmill.llm.vocabulary import SPACE_MARKER, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(jobs.resolve_sentencepiece_path())


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return UnigramTokenizer(vocabulary)


def brute_force_viterbi(docs, vocabulary):
    """Yield the highest-scoring token ids for each full text, checking every substring against the vocabulary."""
    piece_to_id = {
        piece.replace(SPACE_MARKER, " "): i for i, piece in vocabulary.pieces.items()
    }
    fallback_score = min(vocabulary.scores.values()) - FALLBACK_PENALTY
    max_piece_len = max(map(len, piece_to_id))
    for doc_id, text in docs:
        prefixed_text = " " + text if text else ""
        best = [(0.0, 0, [])]
        for end in range(1, len(prefixed_text) + 1):
            matches = [
                (start, piece_to_id.get(prefixed_text[start:end]))
                for start in range(max(0, end - max_piece_len), end)
            ]
            candidates = [
                (best[start][0] + vocabulary.scores[i], start, [i])
                for start, i in matches
                if i is not None
            ]
            byte_ids = [
                vocabulary.byte_ids[byte] for byte in prefixed_text[end - 1].encode()
            ]
            best.append(
                max(
                    [*candidates, (best[-1][0] + fallback_score, end - 1, byte_ids)],
                    key=lambda candidate: candidate[0],
                )
            )
        path, end = [], len(prefixed_text)
        while end:
            _, end, token_ids = best[end]
            path += reversed(token_ids)
        yield doc_id, None if text is None else path[::-1]


@settings(max_examples=200, database=None, deadline=None)
@given(
    st.sets(st.text("\0abÿ", min_size=1, max_size=4).map(str.encode)),
    st.text("\0abÿ", min_size=1).map(str.encode),
)
def test_trie_finds_all_key_occurrences(keys, data):
    values = {key: i for i, key in enumerate(keys)}
    starts = np.arange(len(data))
    matches = DoubleArrayTrie(values).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    expected = {
        (start, start + len(key), values[key])
        for start in starts
        for key in keys
        if data.startswith(key, start)
    }
    assert set(zip(*np.hstack(list(matches)))) == expected


def test_token_ids_match_brute_force_viterbi_including_ties(spark):
    rng = Random(3)
    piece_strings = {
        SPACE_MARKER * rng.randint(0, 2) + "".join(rng.choices("abé", k=n % 5))
        for n in range(80)
    }
    pieces = dict(enumerate(sorted(piece_strings - {""}), 256))
    scores = {i: -rng.randint(2, 8) / 2 for i in pieces}
    vocabulary = Vocabulary(pieces, scores, list(range(256)), 256 + len(pieces))
    docs = [(i, "".join(rng.choices("aabbéé  🙂\n", k=i % 40))) for i in range(400)]
    assert_rows(
        UnigramTokenizer(vocabulary).encode(create_df(spark, docs)).drop("text"),
        brute_force_viterbi(docs, vocabulary),
    )


def test_job_finds_optimal_segmentation_and_round_trips_through_sentencepiece(
    spark, corpus, vocabulary
):
    texts = corpus.texts()
    rows = jobs.piece_encoding(spark, corpus.folder).collect()
    token_ids_by_doc = {row.doc_id: row.token_ids for row in rows}
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert SentencePieceProcessor(model_file=jobs.resolve_sentencepiece_path()).decode(
        [token_ids_by_doc[i] for i in texts]
    ) == list(texts.values())
    for doc_id, best_path in brute_force_viterbi(list(texts.items())[::10], vocabulary):
        actual, expected = (
            sum(vocabulary.scores.get(i, -100) for i in path)
            for path in (token_ids_by_doc[doc_id], best_path)
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_edge_case_texts_round_trip(spark, tokenizer):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded = tokenizer.encode(
        with_conflicting_columns(create_df(spark, docs), "token_ids")
    )
    assert_rows(
        tokenizer.decode(with_conflicting_columns(encoded, "text")).select(
            "doc_id", "text"
        ),
        docs,
    )
    assert_rows(encoded.filter("doc_id < 2").select("token_ids"), [(None,), ([],)])


def test_decode_skips_control_and_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, vocabulary
):
    token_id = next(
        i for i, piece in vocabulary.pieces.items() if piece == f"{SPACE_MARKER}the"
    )
    df = create_df(
        spark,
        [([1, token_id, None, -5, 10**6, token_id, vocabulary.byte_ids[0xC3], 2],)],
        "token_ids ARRAY<INT>",
    )
    assert tokenizer.decode(df).first().text == "the the\N{REPLACEMENT CHARACTER}"


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="every byte"):
        UnigramTokenizer(Vocabulary({0: "a"}, {0: -1.0}, [], 1))
