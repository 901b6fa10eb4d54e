"""A unigram language model over the pieces of a SentencePiece vocabulary."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import sentencepiece as spm

SPACE = "▁"


@dataclass
class PieceModel:
    """Pieces and their log probabilities; ``bytes_from`` is the id of <0x00>.

    Characters that no piece has are spelled in byte pieces, and so is a literal
    U+2581, which stands for the space.
    """

    pieces: list[str]  # by id; empty where the piece is no text
    scores: list[float]
    bytes_from: int
    ids: dict[str, int] = field(init=False, repr=False)
    content: list[bytes] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.ids = {x: i for i, x in enumerate(self.pieces) if x}
        self.content = [x.replace(SPACE, " ").encode() for x in self.pieces]
        self.content[self.bytes_from : self.bytes_from + 256] = [bytes([x]) for x in range(256)]

    @property
    def unknown_score(self) -> float:
        """Of a character without a piece: ten below the least likely piece."""
        return min(self.scores[i] for i in self.ids.values()) - 10

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made of, without the space put before it."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def load_pieces(model: bytes) -> PieceModel:
    """Read a SentencePiece model file's content.

    A unigram model's scores are log probabilities.  A BPE model has only the
    order of its merges, which follows frequency, so the piece of rank r gets a
    probability in proportion to 1 / (r + 1), after Zipf's law.  Pieces with a
    space inside are left out: a piece then never reaches over two words.
    """
    reader = spm.SentencePieceProcessor(model_proto=model)
    n = reader.get_piece_size()
    pieces = [reader.id_to_piece(i) for i in range(n)]
    scores = [reader.get_score(i) for i in range(n)]
    plain = [
        not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i)) and SPACE not in x[1:]
        for i, x in enumerate(pieces)
    ]
    if all(x == int(x) for x in scores):
        total = math.log(sum(1 / (1 - x) for x, y in zip(scores, plain) if y))
        scores = [-math.log(1 - x) - total for x in scores]
    return PieceModel([x if y else "" for x, y in zip(pieces, plain)], scores, pieces.index("<0x00>"))
