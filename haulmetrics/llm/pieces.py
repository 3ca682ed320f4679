"""The piece table of a SentencePiece model file, and the words that pieces never reach beyond."""

from __future__ import annotations

import re
from dataclasses import dataclass

import sentencepiece

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
WORDS = re.compile(rf"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")


@dataclass(frozen=True)
class Pieces:
    """Scores by piece, ids by piece, bytes by id, and the id of the piece for byte 0."""

    scores: dict[str, float]
    ids: dict[str, int]
    spelled: list[bytes]
    first_byte: int

    @property
    def unknown_score(self) -> float:
        """What a character without a piece costs, so that it is spelled in bytes only if it must be."""
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @property
    def longest(self) -> int:
        return max(map(len, self.scores))


def load_pieces(model_file: str) -> Pieces:
    """Reads a model that has a piece for every byte.

    Text is encoded word by word, so a model with pieces that reach from one word into the next
    is refused. Control pieces match no text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores, ids, spelled, first_byte = {}, {}, [], None
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            first_byte = k if first_byte is None else first_byte
            spelled.append(bytes([k - first_byte]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            spelled.append(b"")
        else:
            spelled.append(piece.replace(BLANK, " ").encode())
            if WORDS.fullmatch(piece) is None:
                raise ValueError(f"{model_file} has the piece {piece!r}, which doesn't lie in one word")
            scores[piece], ids[piece] = model.get_score(k), k
    if first_byte is None:
        raise ValueError(f"{model_file} has no byte pieces, so not every text can be encoded")
    return Pieces(scores, ids, spelled, first_byte)


def words_of(text: str | None) -> list[str]:
    """The words of a text as the pieces spell them, each with all blanks before it; a line break is a word.

    A blank goes in front of the text, as in the model's own encoding, so the first word is
    spelled like any other. An empty or missing text has no words.
    """
    return WORDS.findall(BLANK + text.replace(" ", BLANK)) if text else []
