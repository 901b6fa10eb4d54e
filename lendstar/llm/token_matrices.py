"""Token ids as packed binary rows for training, by best fit decreasing.

Documents are packed where they are read: each task takes blocks of a few
million ids, sorts the pieces of a block by falling length and puts each into
the fullest row that still has room, which a segment tree over the remaining
room finds.  No ids are shuffled, and memory is bounded by the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from lendstar.llm.byte_bpe import shared_bpe
from lendstar.llm.texts import slices

BLOCK_IDS = 4_000_000


class RoomTree:
    """Finds the open row with the least room that still holds a piece."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = self.leaves + room
        while node:
            self.open[node] += 1
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) for the least room of ``size`` or more."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # a right child: what follows lies above
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        while node:
            self.open[node] -= 1
            node //= 2
        return room, self.rows[room].pop()


def fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of the sizes in each row of ``length``, by best fit decreasing."""
    tree, rows = RoomTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, row = tree.take(sizes[i]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > sizes[i]:
            tree.add(room - sizes[i], row)
    return rows


def token_matrix_rows(
    documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 50256, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows of exactly ``length`` ids that hold every id of every document once.

    Each text ends with ``end_id``; one longer than a row is cut into pieces.
    Columns: row_id; ids, ``length`` little-endian unsigned integers of
    ``id_bytes`` bytes, filled up with ``end_id``; cu_seqlens, the cumulative
    piece lengths from 0, where positions start anew; documents and starts, the
    key of each piece and its place among its document's ids; last, whether the
    piece is its document's last one.  Only the final id of such a piece ends a
    document: any other ``end_id`` within a piece stands in the text itself.  A
    NULL or empty text is the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(block: list[tuple[object, int, np.ndarray, bool]], first: int) -> pa.RecordBatch:
        rows = fit_decreasing([len(x[2]) for x in block], length)
        out = []
        for members in rows:
            pieces = [block[i] for i in members]
            ids = np.concatenate([x[2] for x in pieces])
            filled = np.full(length, end_id, ids.dtype)
            filled[: len(ids)] = ids
            owners, places, _, closing = zip(*pieces)
            out.append((filled.tobytes(), np.cumsum([0, *(len(x[2]) for x in pieces)]), owners, places, closing))
        ids, ends, keys, starts, last = zip(*out)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(range(first, first + len(rows)), pa.int64()),
                pa.array([len(ids[0]) // length] * len(rows), pa.int32()),
                pa.array(ids, pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array(keys, pa.list_(key_type[0])),
                pa.array(starts, pa.list_(pa.int64())),
                pa.array(last, pa.list_(pa.bool_())),
            ],
            names=["row_id", "id_bytes", "ids", "cu_seqlens", "documents", "starts", "last"],
        )

    key_type: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(shared.value)
        row_id, held, block = TaskContext.get().partitionId() << 40, 0, []
        for part in slices(batches):
            key_type[:] = [part.schema.field("key").type]
            for owner, content in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                ids = np.append(np.frombuffer(bpe.ids(content or ""), np.uint32), np.uint32(end_id)).astype(bpe.id_type)
                block += [(owner, a, ids[a : a + length], a + length >= len(ids)) for a in range(0, len(ids), length)]
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield (packed := pack(block, row_id))
                    row_id, held, block = row_id + packed.num_rows, 0, []
        if block:
            yield pack(block, row_id)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(documents[key].alias("key"), documents[text].alias("text")).mapInArrow(
        run,
        f"row_id bigint, id_bytes int, ids binary, cu_seqlens array<int>, documents array<{kind}>, starts array<bigint>, last array<boolean>",
    )


def read_matrix(rows: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Collected rows as an id matrix and the matrix of positions, which start
    from 0 with each piece and in the filling."""
    ids = np.stack([np.frombuffer(x.ids, f"<u{x.id_bytes}") for x in rows])
    positions = np.tile(np.arange(ids.shape[1]), (len(rows), 1))
    for line, row in zip(positions, rows):
        for start, end in zip(row.cu_seqlens, [*row.cu_seqlens[1:], len(line)]):
            line[start:end] = np.arange(end - start)
    return ids, positions
