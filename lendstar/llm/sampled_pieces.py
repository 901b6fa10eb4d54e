"""Sampled SentencePiece segmentations that decode to the exact text.

Forward filtering sums the probability of all ways to reach each character over
the lattice of matching pieces.  Backward sampling then picks, from the end of
each word, the last piece in proportion to its share of that sum.  The draws
come from the row's key, so a row is always segmented alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.pieces import SPACE, PieceModel, load_pieces
from lendstar.llm.texts import slices

LITERAL_SPACE_MARK = 0x110000  # beyond all characters, so no piece has it


class PieceTrie:
    """Finds the pieces that start at many characters at once."""

    def __init__(self, model: PieceModel):
        children: dict[tuple[int, int], int] = {}
        piece_at = [-1]
        for piece, i in model.ids.items():
            node = 0
            for char in piece:
                node = children.setdefault((node, ord(char)), len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = i
        self.piece_at = np.array(piece_at)
        self.longest = max(map(len, model.ids))
        self.bits = (4 * len(children)).bit_length()
        self.keys = np.full(1 << self.bits, -1)
        self.nodes = np.zeros(1 << self.bits, np.int64)
        for (node, char), child in children.items():
            key = node << 21 | char
            slot = int(self._slots(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.nodes[slot] = key, child

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The child of each node by each character, 0 if there is none."""
        keys = nodes << 21 | chars
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.nodes[slots], 0)
        other = np.flatnonzero((found != keys) & (found >= 0))
        while len(other):
            slots[other] = (slots[other] + 1) % len(self.keys)
            found = self.keys[slots[other]]
            hit = found == keys[other]
            out[other[hit]] = self.nodes[slots[other[hit]]]
            other = other[~hit & (found >= 0)]
        return out

    def lattice(self, chars: np.ndarray, room: np.ndarray) -> np.ndarray:
        """(longest, characters) one more than the ids of the pieces that end at each
        character, by length from 1, or 0.  room: characters to the end of the
        word, from each."""
        found = np.zeros((self.longest, len(chars)), np.int32)
        starts, nodes = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        for length in range(self.longest):
            nodes = self.step(nodes, chars[starts + length])
            on = nodes > 0
            starts, nodes = starts[on], nodes[on]
            found[length, starts + length] = self.piece_at[nodes] + 1
            on = room[starts] > length + 1
            starts, nodes = starts[on], nodes[on]
        return found


def uniform_draws(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for each seed and place, by the SplitMix64 generator."""
    x = seeds.view(np.uint64) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(11)) / float(1 << 53)


def uncrossed_parts(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of a lattice start and end that no piece crosses.

    Every segmentation has a break there, so the parts are sampled side by side.
    Words are such parts; so are most characters of a script without spaces.
    """
    crossing = np.zeros(pieces.shape[1] + 1, np.int64)
    for more in range(1, len(pieces)):
        last = np.flatnonzero(pieces[more])
        np.add.at(crossing, last - more + 1, 1)
        np.add.at(crossing, last + 1, -1)
    starts = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
    return starts, np.append(starts[1:], pieces.shape[1])[: len(starts)]


class PieceSampler:
    def __init__(self, model: PieceModel, sharpness: float):
        """sharpness: exponent of the probabilities; below 1 samples are more varied."""
        self.model, self.trie = model, PieceTrie(model)
        # One more than a piece's id is its place here; 0 is no piece, the last an unknown character.
        self.weights = np.append(0, np.exp(sharpness * np.array([*model.scores, model.unknown_score])))

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in a row, and where each text's ids start, with the end."""
        sizes = np.array([len(x) + 1 for x in texts])
        text_starts = np.append(0, np.cumsum(sizes))
        chars = np.frombuffer((" " + " ".join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        spaces = chars == ord(" ")
        chars = np.where(chars == ord(SPACE), LITERAL_SPACE_MARK, np.where(spaces, ord(SPACE), chars))
        words = np.append(np.flatnonzero(spaces), len(chars))
        pieces = self.trie.lattice(chars, np.repeat(words[1:], np.diff(words)) - np.arange(len(chars)))
        starts, ends = uncrossed_parts(pieces)
        pieces[0, pieces[0] == 0] = len(self.weights) - 1
        draws = uniform_draws(np.repeat(seeds, sizes), np.arange(len(chars)) - np.repeat(text_starts[:-1], sizes))
        back = self._filter(pieces, draws, starts, ends)

        is_end = np.zeros(len(chars), bool)
        at, first = ends - 1, starts
        while len(at):
            is_end[at] = True
            at = at - back[at]
            on = at >= first
            at, first = at[on], first[on]
        ends = np.flatnonzero(is_end)
        return self._spell(pieces[back[ends] - 1, ends] - 1, chars[ends], np.searchsorted(ends, text_starts))

    def _filter(self, pieces: np.ndarray, draws: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The sampled length of the piece before each place, were a piece to end there."""
        back = np.ones(len(draws), np.int8)
        order = np.argsort(starts - ends, kind="stable")  # longest words first
        starts, sizes = starts[order], (ends - starts)[order]
        # sums[k]: weight of all ways to the place k characters back, for each word
        sums = [np.ones(len(starts))]
        for offset in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -offset, side="left"))
            at, ways, total = starts[:n] + offset, [], 0.0
            for length, before in enumerate(sums):
                total = total + before[:n] * self.weights[pieces[length, at]]
                ways.append(total)
            share = draws[at] * total
            back[at] = 1 + sum((x <= share).astype(np.int8) for x in ways[:-1])
            sums = [total, *(x[:n] for x in sums[: len(pieces) - 1])]
            if offset % 8 == 7:  # keeps the numbers in range; only their ratio counts
                sums = [x / total for x in sums]
        return back

    def _spell(self, ids: np.ndarray, chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in the place of characters without a piece."""
        unknown = np.flatnonzero(ids == len(self.weights) - 2)
        if not len(unknown):
            return ids, starts
        marks = {x: chr(ord(SPACE) if x == LITERAL_SPACE_MARK else x).encode("utf-8", "surrogatepass") for x in set(chars[unknown].tolist())}
        spelled = [marks[x] for x in chars[unknown].tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = [len(x) for x in spelled]
        places = np.append(0, np.cumsum(counts))
        out = np.repeat(ids, counts)
        out[np.repeat(ids == len(self.weights) - 2, counts)] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + self.model.bytes_from
        return out, places[starts]


@lru_cache(maxsize=2)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    return PieceSampler(load_pieces(model), sharpness)


def encode_sampled(
    documents: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0, check: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key, piece_ids and n_pieces of each row.

    ``model`` is the content of a SentencePiece model file.  Rows with the same
    key and text get the same pieces; a NULL text counts as empty, and an empty
    text is the piece of the space that is put before every text.  With ``check``,
    column exact tells whether the pieces decode to the text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(shared.value, sharpness)
        for part in slices(batches, size=300_000):
            texts = [x or "" for x in part.column("text").to_pylist()]
            ids, starts = sampler.sample(texts, part.column("seed").to_numpy())
            columns = [part.column("key"), pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int32)), pa.array(np.diff(starts))]
            if check:
                all_ids, decode = ids.tolist(), sampler.model.decode
                columns.append(pa.array([decode(all_ids[a:b]) == x for x, a, b in zip(texts, starts.tolist(), starts[1:].tolist())]))
            yield pa.RecordBatch.from_arrays(columns, names=[key, "piece_ids", "n_pieces", "exact"][: len(columns)])

    rows = documents.select(
        documents[key].alias("key"), documents[text].alias("text"), F.xxhash64(F.lit(seed), documents[key]).alias("seed")
    )
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, piece_ids array<int>, n_pieces bigint" + ", exact boolean" * check)


def decode_pieces(encoded: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """The key and the exact text of each row of :func:`encode_sampled`."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _sampler(shared.value, 1.0).model.decode
        for batch in batches:
            texts = [decode(x or []) for x in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=[key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(encoded[key].alias("key"), "piece_ids").mapInArrow(run, f"`{key}` {kind}, text string")
