from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support.compare import assert_rows
from threadmill.llm import jobs
from threadmill.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)


def greedy_token_count(word, pieces):
    count, prefix = 0, ""
    while word:
        length = max(
            (n for n in range(1, len(word) + 1) if prefix + word[:n] in pieces),
            default=0,
        )
        if not length:
            return 0
        count, prefix, word = count + 1, "##", word[length:]
    return count


def reference_token_counts(docs, pieces):
    piece_to_id = {piece: i for i, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    for doc_id, text in docs:
        encoded = tokenizer.encode(text or "")
        yield doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[abc]{1,4}", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=12),
)
def test_automaton_count_matches_greedy_tokenization(pieces, word):
    for vocabulary in (pieces, pieces | {"a", "b", "c", "##a", "##b"}):
        assert LongestMatchAutomaton(vocabulary).count(word) == greedy_token_count(
            word, vocabulary
        )


def test_job_matches_reference_tokenizer(spark, corpus):
    expected = reference_token_counts(
        corpus.texts().items(), read_word_pieces(jobs.resolve_sentencepiece_path())
    )
    assert_rows(jobs.token_counts(spark, corpus.folder), expected)


def test_handles_edge_case_texts(spark):
    pieces = read_word_pieces(jobs.resolve_sentencepiece_path())
    docs = [doc for doc in enumerate(EDGE_CASE_TEXTS) if doc[1] != "x" * 30_000]
    assert_rows(
        count_tokens(create_df(spark, docs), pieces).drop("text"),
        reference_token_counts(docs, pieces),
    )


def test_handles_long_words_duplicate_rows_null_ids_and_conflicting_columns(
    spark, tmp_path
):
    (tmp_path / "vocab.txt").write_text("x\n##x\n##xxx\n")
    docs = create_df(spark, [(None, "x" * 300_002), (1, "xx y,"), (1, "xx y,")])
    counts_df = count_tokens(
        with_conflicting_columns(docs, "n_tokens"),
        read_word_pieces(tmp_path / "vocab.txt"),
    )
    expected = [(None, 1, 100_002, 0), (1, 3, 4, 2), (1, 3, 4, 2)]
    assert_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"), expected
    )
