"""Exact token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word.  Dynamic
programming carries only the best score and its number of pieces to each
character.  Ties go to the longest piece, as in the ``tokenizers`` library.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from lendstar.llm.pieces import SPACE, PieceModel, load_pieces
from lendstar.llm.texts import map_texts


class PieceCounts(dict):
    """Maps a word, without the space before it, to its number of pieces."""

    def __init__(self, model: PieceModel, most_words: int = 500_000):
        self.found = ahocorasick.Automaton()
        for piece, i in model.ids.items():
            self.found.add_word(piece, (len(piece), model.scores[i]))
        self.found.make_automaton()
        self.unknown, self.most = model.unknown_score, most_words

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.count(SPACE + word)
        return found

    def count(self, word: str) -> int:
        """Pieces in the most likely segmentation of the word; a character without
        a piece is spelled in one piece per UTF-8 byte."""
        scores, counts = [0.0], [0]
        end, best, number, single = 1, None, 0, False

        def close() -> None:
            # Only a character without a piece of its own may stand as unknown.
            nonlocal best, number
            if not single and (best is None or scores[-1] + self.unknown > best):
                best = scores[-1] + self.unknown
                number = counts[-1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(number)

        for last, (length, score) in self.found.iter(word):
            while end <= last:
                close()
                end, best, number, single = end + 1, None, 0, False
            start = end - length
            if best is None or scores[start] + score > best:
                best, number = scores[start] + score, counts[start] + 1
            single |= length == 1
        while end <= len(word):
            close()
            end, best, number, single = end + 1, None, 0, False
        return counts[-1]

    def of_text(self, text: str) -> int:
        marked = text.replace(" ", SPACE)
        words = marked.split(SPACE)
        return sum(map(self.__getitem__, words[1:] if marked.startswith(SPACE) else words))


@lru_cache(maxsize=2)
def _counts(model: bytes) -> PieceCounts:
    return PieceCounts(load_pieces(model))


def count_pieces(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and n_pieces of each row, by the unigram model over the pieces of
    ``model``, the content of a SentencePiece model file.

    A space is put before a text that doesn't start with one.  NULL counts as
    empty; an empty text has no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> dict[str, np.ndarray]:
        count = _counts(shared.value).of_text
        return {"n_pieces": np.array([count(x) if x else 0 for x in texts], np.int64)}

    return map_texts(documents, key, text, run, "n_pieces bigint")
