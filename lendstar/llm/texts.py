"""Helpers for numpy and Arrow code that runs over the texts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of about ``size`` text bytes, so that
    memory doesn't follow the batch size; a longer text is a part of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(
    table: DataFrame, key: str, text: str, function: Callable[[list[str]], dict[str, object]], schema: str
) -> DataFrame:
    """One row per row of ``table``: its key and what ``function`` finds in its text.

    ``function`` gets the texts of a slice (NULL as empty) and returns a column
    per field of ``schema``.  Only the key and text columns are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = function([x or "" for x in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(x if isinstance(x, pa.Array) else pa.array(x) for x in found.values())],
                names=[key, *found],
            )

    kind = table.schema[key].dataType.simpleString()
    return table.select(table[key].alias("key"), table[text].alias("text")).mapInArrow(run, f"`{key}` {kind}, {schema}")


def keep_texts(table: DataFrame, text: str, wanted: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``table``, all columns unchanged, whose text ``wanted`` marks true."""

    place = table.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.rename_columns([f"c{i}" for i in range(batch.num_columns)])
            for part in slices([named], f"c{place}"):
                kept = part.filter(pa.array(wanted(part.column(place).to_pylist()), pa.bool_()))
                yield kept.rename_columns(batch.schema.names)

    return table.mapInArrow(run, table.schema)


def joined_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts, with the end."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) for x in texts], out=starts[1:])
    return np.frombuffer(b"".join(texts), np.uint8), starts


def count_between(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many marks are true between each start and the next."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[starts])
