"""Count WordPiece tokens in linear time, without materializing the tokens.

Greedy longest-match backtracks after every piece. Here each trie node stores a precomputed failure link and the
number of pieces emitted when following it, so no character is read twice (Song et al., "Fast WordPiece
Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from threadmill.llm.texts import Words, make_struct_array, with_fields
from threadmill.llm.vocabulary import SPACE_MARKER, Vocabulary

CONTINUATION = "##"

# Each punctuation mark or ASCII symbol is a separate word.
_WORD_PATTERN = r"[^\p{P}!-/:-@\[-`{-~]+|."
_WORD_START, _WORD_INSIDE, _NO_LINK = 0, 1, -1


class LongestMatchAutomaton:
    """A trie of word pieces with failure links. Pieces that continue a word start with ``##``."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.links = [_NO_LINK] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                self.links[node], self.popped[node] = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else self._fail(parent, char)
                )
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word`` under greedy longest-match, or 0 if it cannot be tokenized."""
        children = self.children
        node = _WORD_START
        total = 0
        for char in word:
            child = children[node].get(char)
            if child is None:
                child, n_popped = self._fail(node, char)
                if child == _NO_LINK:
                    return 0
                total += n_popped
            node = child
        while node > _WORD_INSIDE:
            node, total = self.links[node], total + self.popped[node]
        return total if node == _WORD_INSIDE else 0

    def _insert(self, piece: str) -> int:
        node = _WORD_INSIDE if piece.startswith(CONTINUATION) else _WORD_START
        for char in piece.removeprefix(CONTINUATION):
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _fail(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links until ``char`` matches. Return the next node and the number of pieces popped."""
        n_popped = 0
        while self.links[node] != _NO_LINK:
            node, n_popped = self.links[node], n_popped + self.popped[node]
            if char in self.children[node]:
                return self.children[node][char], n_popped
        return _NO_LINK, 0


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    For SentencePiece, pieces with the space marker start a word and the rest continue one. Single characters do both.
    """
    if not str(path).endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    pieces = Vocabulary.read(path).pieces.values()
    word_pieces = [
        piece[1:] if piece.startswith(SPACE_MARKER) else CONTINUATION + piece
        for piece in pieces
    ]
    return sorted(
        {*word_pieces, *(piece for piece in pieces if len(piece) == 1)} - {""}
    )


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the full ``text``, using the vocabulary ``pieces``.

    Words are split on whitespace, and each punctuation mark is a word. Matching is case-sensitive and word length
    is unlimited. A word that greedy matching cannot tokenize is unknown and counts as one token.

    All rows are preserved, including duplicates, and existing columns with those three names are overwritten. Null
    and empty texts have zero counts, and empty input returns no rows. Only ``text`` is read.
    """
    count_batch = partial(_count, automaton=LongestMatchAutomaton(pieces))
    return with_fields(
        docs, count_batch, "n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT"
    )


def _count(texts: pa.Array, automaton: LongestMatchAutomaton) -> pa.StructArray:
    chunks = Words.split(texts)
    split_words = regex.compile(_WORD_PATTERN).findall
    word_lists = [
        [chunk] if chunk.isalnum() else split_words(chunk)
        for chunk in chunks.distinct.to_numpy(zero_copy_only=False)
    ]
    words = Words.of(pa.array(word_lists, pa.list_(pa.string())))
    piece_counts = np.fromiter(
        map(automaton.count, words.distinct.to_numpy(zero_copy_only=False)), np.int64
    )
    word_stats = np.column_stack(
        [np.ones_like(piece_counts), np.maximum(piece_counts, 1), piece_counts == 0]
    )
    n_words, n_tokens, n_unknown = chunks.total(words.total(word_stats)).T
    return make_struct_array(n_words=n_words, n_tokens=n_tokens, n_unknown=n_unknown)
