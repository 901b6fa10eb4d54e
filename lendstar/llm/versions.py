"""Fingerprints that tell how far two versions of a text differ.

A text's sentences, a line being one at least, are hashed into an invertible
Bloom lookup sketch: each digest is added to three cells.  Subtracting the
sketches of two versions leaves only the digests of one side, which peeling
recovers from cells that hold a single one.  Where a sketch is too small for
all of them, a larger one is tried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.texts import slices

CELLS = 96
GROWTH = 4
HASHES = 3
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
GROUP_ROWS = 50_000


def sentence_digests(text: str) -> np.ndarray:
    """A 64-bit digest per sentence; repeats differ by their number."""
    seen: dict[str, int] = {}
    digests, numbers = [], []
    for line in text.split("\n"):
        for sentence in line.split(". "):
            seen[sentence] = number = seen.get(sentence, -1) + 1
            numbers.append(number)
            digests.append(xxhash.xxh3_64_intdigest(sentence.encode("utf-8", "surrogatepass")))
    return np.array(digests, np.uint64) + np.array(numbers, np.uint64) * MIX[0]


def mixed(keys: np.ndarray, which: int) -> np.ndarray:
    x = keys * MIX[which]
    return (x ^ x >> np.uint64(29)) * MIX[(which + 1) % 4] >> np.uint64(16)


class Sketches:
    """One sketch per text: counts, sums of digests and sums of check values, all wrapping."""

    def __init__(self, n_texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(n_texts * cells, np.int64)
        self.keys, self.checks = (np.zeros(n_texts * cells, np.uint64) for _ in range(2))

    def add(self, owners: np.ndarray, keys: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Add each digest to its text's sketch, or take it out where times is -1."""
        times = np.broadcast_to(np.asarray(times, np.int64), keys.shape)
        third = self.cells // HASHES
        for which in range(HASHES):
            cells = owners * self.cells + which * third + (mixed(keys, which) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, cells, times)
            np.add.at(self.keys, cells, keys * times.view(np.uint64))
            np.add.at(self.checks, cells, mixed(keys, 3) * times.view(np.uint64))

    def dump(self) -> list[bytes]:
        """Each text's sketch as bytes, from which :meth:`load` restores it."""
        table = np.stack([self.count.view(np.uint64), self.keys, self.checks], axis=1).reshape(-1, self.cells * 3)
        return [x.tobytes() for x in table]

    @classmethod
    def load(cls, dumped: list[bytes]) -> Sketches:
        out = cls(0, len(dumped[0]) // 24)
        table = np.frombuffer(b"".join(dumped), np.uint64).reshape(-1, 3)
        out.count, out.keys, out.checks = table[:, 0].astype(np.int64), table[:, 1].copy(), table[:, 2].copy()
        return out

    def __sub__(self, other: Sketches) -> Sketches:
        out = Sketches(0, self.cells)
        out.count, out.keys, out.checks = self.count - other.count, self.keys - other.keys, self.checks - other.checks
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover all digests: their owners, the digests, and 1 or -1 for their side.
        What can't be recovered stays in the sketch."""
        found = []
        while True:
            cells = np.flatnonzero(np.abs(self.count) == 1)
            side = self.count[cells]
            keys = self.keys[cells] * side.view(np.uint64)
            pure = mixed(keys, 3) * side.view(np.uint64) == self.checks[cells]
            if not pure.any():
                return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
            owners, keys, side = cells[pure] // self.cells, keys[pure], side[pure]
            order = np.lexsort((keys, owners))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owners[order]) > 0) | (keys[order][1:] != keys[order][:-1])
            owners, keys, side = (x[order][new] for x in (owners, keys, side))
            found.append((owners, keys, side))
            self.add(owners, keys, -side)

    def unfinished(self) -> np.ndarray:
        """Marks the texts whose sketch still holds something."""
        return ((self.count != 0) | (self.keys != 0)).reshape(-1, self.cells).any(axis=1)


def sketch(digests: list[np.ndarray], cells: int = CELLS) -> Sketches:
    out = Sketches(len(digests), cells)
    if digests:
        out.add(np.repeat(np.arange(len(digests)), [len(x) for x in digests]), np.concatenate(digests))
    return out


def differing(left: list[np.ndarray], right: list[np.ndarray], cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that one text of a pair has more than the other: the pair's
    place, the digest, and 1 for the left or -1 for the right text.

    Sketches grow until all differences are recovered, at most to a hundred cells
    per sentence: only sentences with equal digests could still hide there.
    """
    rest = sketch(left, cells) - sketch(right, cells)
    found = rest.peel()
    again = np.flatnonzero(rest.unfinished())
    if len(again) and cells < 100 * max(len(a) + len(b) for a, b in zip(left, right)):
        owners, keys, sides = differing([left[i] for i in again], [right[i] for i in again], cells * GROWTH)
        done = ~np.isin(found[0], again)
        found = tuple(np.concatenate([x[done], y]) for x, y in zip(found, (again[owners], keys, sides)))
    return found


def likeness(left: list[np.ndarray], right: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """Twice the shared sentences by all sentences of both, for each pair of texts."""
    size = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    return 1 - np.bincount(differing(left, right, cells)[0], minlength=len(left)) / np.maximum(size, 1)


def by_side(found: tuple[np.ndarray, np.ndarray, np.ndarray], n_pairs: int) -> list[pa.Array]:
    """For each pair, the digests of the left text alone and those of the right one alone."""
    out = []
    for side in (1, -1):
        owners, keys = (x[found[2] == side] for x in found[:2])
        order = np.lexsort((keys, owners))
        starts = np.searchsorted(owners[order], np.arange(n_pairs + 1))
        out.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(keys[order].view(np.int64))))
    return out


def compare(left: list[np.ndarray], right: list[np.ndarray]) -> dict[str, pa.Array]:
    """The columns of :func:`compare_versions` for pairs of texts, given their digests."""
    only_left, only_right = by_side(differing(left, right), len(left))
    size = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    apart = np.diff(only_left.offsets.to_numpy()) + np.diff(only_right.offsets.to_numpy())
    return {
        "left_sketch": pa.array(sketch(left).dump(), pa.binary()),
        "right_sketch": pa.array(sketch(right).dump(), pa.binary()),
        "only_left": only_left,
        "only_right": only_right,
        "likeness": pa.array(1 - apart / np.maximum(size, 1)),
    }


def compare_versions(pairs: DataFrame, left: str, right: str, key: str = "doc_id") -> DataFrame:
    """How the two texts of each row differ; NULL counts as empty.

    Columns: the key; left_sketch and right_sketch, which can be stored and
    compared later by :func:`compare_sketches`; only_left and only_right, the
    digests of sentences that one text alone has; likeness.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "left"), "right"):
            digests = ([sentence_digests(x or "") for x in part.column(side).to_pylist()] for side in ("left", "right"))
            found = compare(*digests)
            yield pa.RecordBatch.from_arrays([part.column("key"), *found.values()], names=[key, *found])

    kind = pairs.schema[key].dataType.simpleString()
    return pairs.select(pairs[key].alias("key"), pairs[left].alias("left"), pairs[right].alias("right")).mapInArrow(
        run,
        f"`{key}` {kind}, left_sketch binary, right_sketch binary, only_left array<bigint>, only_right array<bigint>, likeness double",
    )


def compare_sketches(pairs: DataFrame, left: str, right: str, key: str = "doc_id") -> DataFrame:
    """only_left and only_right (see :func:`compare_versions`) from two stored
    sketches, and whether they are complete: a sketch holds some 70 differences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "left"):
            one, other = (Sketches.load(part.column(side).to_pylist()) for side in ("left", "right"))
            rest = one - other
            columns = by_side(rest.peel(), part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *columns, pa.array(~rest.unfinished())], names=[key, "only_left", "only_right", "complete"]
            )

    kind = pairs.schema[key].dataType.simpleString()
    return pairs.select(pairs[key].alias("key"), pairs[left].alias("left"), pairs[right].alias("right")).mapInArrow(
        run, f"`{key}` {kind}, only_left array<bigint>, only_right array<bigint>, complete boolean"
    )


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(documents: DataFrame) -> DataFrame:
    """The rows in groups by rising doc_id, so that within its group each row stands
    before the one that follows it, and the first row of all follows the last.

    Groups begin at doc_ids that exist, so the row to add at the end of a group
    (``added`` is true) is that with the next group's first doc_id.  NULL ids come
    first; rows with the same id are ordered by text.
    """
    spark = documents.sparkSession
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    n_rows = documents.count()
    n_groups = max(2 * spark.sparkContext.defaultParallelism, n_rows // GROUP_ROWS)
    shares = [i / n_groups for i in range(n_groups)]
    firsts = documents.select(rank.alias("rank")).agg(F.min("rank"), F.percentile_approx("rank", shares, max(10_000, 10 * n_groups))).first()
    cuts = np.unique(np.array([firsts[0], *(firsts[1] or [])] if n_rows else [], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch.column("rank").to_numpy()
            own = np.searchsorted(cuts, ranks, side="right") - 1
            first = np.flatnonzero(cuts[own] == ranks)
            rows = np.concatenate([np.arange(len(ranks)), first])
            groups = np.concatenate([own, (own[first] - 1) % len(cuts)])
            out = batch.take(pa.array(rows))
            yield out.append_column("group", pa.array(groups, pa.int32())).append_column("added", pa.array(np.arange(len(rows)) >= len(ranks)))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", rank.alias("rank"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(deal, f"doc_id {kind}, rank bigint, text string, group int, added boolean")
        .repartitionById(max(1, len(cuts)), F.col("group"))
        .sortWithinPartitions("group", "added", "rank", "text")
    )


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version (see :func:`edited`).

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and
    near_edited and near_next, the likeness to the edited and the next text.
    NULL counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for part in slices(batches, size=2_000_000):
            rows = held + list(zip(*(part.column(x).to_pylist() for x in ("group", "added", "doc_id", "text"))))
            held = rows[-1:]
            digests = [sentence_digests(x[3]) for x in rows]
            own = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if not a[1] and a[0] == b[0]]
            if not own:
                continue
            texts = [edited(rows[i][3], rows[i + 1][3]) for i in own]
            plain, changed, following = [digests[i] for i in own], [sentence_digests(x) for x in texts], [digests[i + 1] for i in own]
            to_edited, to_next = compare(plain, changed), compare(plain, following)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows[i][2] for i in own], part.schema.field("doc_id").type),
                    pa.array([len(rows[i][3]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in texts]),
                    *(pa.array([xxhash.xxh3_128_hexdigest(x) for x in to_edited[side].to_pylist()]) for side in ("left_sketch", "right_sketch")),
                    to_edited["likeness"],
                    to_next["likeness"],
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return with_following(documents).mapInArrow(
        run,
        f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
