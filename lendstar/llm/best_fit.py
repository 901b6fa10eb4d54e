"""Packing documents into fixed-length training sequences by sum of squares.

Each piece goes where the sum, over all gap sizes, of the squared number of
open sequences with that gap becomes smallest.  That keeps gaps of every size
at hand, so later pieces find one that they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.byte_bpe import shared_bpe
from lendstar.llm.texts import slices
from lendstar.sources.tables import materialize

GROUP_PIECES = 100_000
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def piece_starts(n_ids: int, length: int) -> list[int]:
    """Where the pieces of a document start: all have ``length`` ids, but for
    the first, which holds what is left over."""
    return [0, *range(n_ids % length or length, n_ids, length)]


def cut_documents(documents: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it where it is longer than ``length``.

    One row per piece: doc_id, piece, start, length and the CRC-32 of its ids.
    A NULL or empty text is the end id alone; repeated rows have pieces each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(shared.value)
        for part in slices(batches):
            rows = []
            for i, text in enumerate(part.column("text").to_pylist()):
                ids = bpe.ids(text or "") + end
                starts = piece_starts(len(ids) // 4, length)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((i, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            owner, piece, start, size, crc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), *map(pa.array, (start, size, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECES}")


def place_by_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """A bin for each size, in the given order, and the number of bins."""
    open_bins = np.zeros(capacity + 1)  # by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, n = np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # Moving a bin from gap g to g - size changes the sum of squares by
        # 2 * (open[g - size] - open[g] + 1); a full bin leaves the sum.
        change = np.where(open_bins[size:] > 0, open_bins[: capacity + 1 - size] - open_bins[size:] + 1, np.inf)
        if open_bins[size]:
            change[0] = 0.5 - open_bins[size]
        best = int(change.argmin())
        if change[best] <= open_bins[capacity - size] + 0.5:
            open_bins[size + best] -= 1
            bins[i], gap = waiting[size + best].pop(), best
        else:
            bins[i], gap, n = n, capacity - size, n + 1
        if gap:
            open_bins[gap] += 1
            waiting[gap].append(int(bins[i]))
    return bins, n


def pack_by_squares(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each size, in few bins.

    Pieces over half a bin, which need one each, come first, and the others in
    mixed order.  Pieces in bins that stay open are then packed again in other
    orders, where that saves bins.
    """
    bins = np.empty(len(sizes), np.int64)
    mixed = np.random.default_rng(0).permutation(len(sizes))
    left, done, tries = mixed[np.argsort(2 * sizes[mixed] <= capacity, kind="stable")], 0, 0
    found, n = place_by_squares(sizes[left], capacity)
    while tries < 4:
        full = np.bincount(found, sizes[left], n) >= capacity
        closed = full[found]
        bins[left[closed]] = done + (np.cumsum(full) - 1)[found[closed]]
        done, n = done + int(full.sum()), n - int(full.sum())
        left, found = left[~closed], (np.cumsum(~full) - 1)[found[~closed]]
        order = np.argsort(-sizes[left] * (1 - 0.5 * (tries % 2) * np.random.default_rng(tries).random(len(left))), kind="stable")
        again, m = place_by_squares(sizes[left][order], capacity)
        tries += 1
        if m < n:
            left, found, n = left[order], again, m
    bins[left] = done + found
    return bins


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces.

    Full-length pieces are sequences by themselves.  The others are dealt by
    hash into groups of about ``GROUP_PIECES``, which are packed in parallel;
    a group leaves less than one sequence in a hundred unfilled.
    """
    short = F.col("length") < length
    groups = 1 + pieces.where(short).count() // GROUP_PIECES
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sizes = table["length"].to_numpy()
        bins = pack_by_squares(sizes, length)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offsets = np.empty(len(sizes), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        ids = (table["group"][0].as_py() << 32) + bins
        return table.drop_columns("group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    packed = (
        pieces.where(short)
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(run, f"{schema}, sequence_id bigint, offset bigint")
    )
    full = pieces.where(~short).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    return packed.unionByName(full)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` ids as the method finds.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file.  Columns:
    doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack(materialize(cut_documents(documents, tokenizer, length, end_id), "document-pieces"), length)
