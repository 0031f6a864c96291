"""Read the pieces and scores of a SentencePiece model file."""

from __future__ import annotations

import math
from dataclasses import dataclass

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Non-special pieces and their log scores by id, the byte-fallback ids (0 to 255), and the vocabulary size."""

    pieces: dict[int, str]
    scores: dict[int, float]
    byte_ids: list[int]
    size: int

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load the vocabulary from a SentencePiece model of any type.

        Unigram scores are already log probabilities. BPE scores are integers that encode the merge order, so
        they are replaced with Zipfian log probabilities based on each piece's position in the file.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=str(path))
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        byte_ids = [
            i
            for byte in range(256)
            if model.is_byte(i := model.piece_to_id(f"<0x{byte:02X}>"))
        ]
        return cls(
            dict(zip(ids, model.id_to_piece(ids))),
            dict(zip(ids, scores)),
            byte_ids,
            len(model),
        )
