"""What each of five document filters removes, in every order they could run in.

Each text gets a mask of the filters that it fails.  Four depend on the text
alone.  The fifth removes repeated texts: counting Bloom sketches of all tasks,
merged, clear the texts that are unique for certain, and only possible repeats
are shuffled to find the first document with each text.  All orders then follow
from the number of documents per mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendstar.llm.texts import slices
from lendstar.sources.tables import materialize

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
LEAST_WORDS = 200
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

BLOCK = 1 << 16  # counters of a sketch that are merged together
MOST_SLOTS = 1 << 28  # two bits each, so a merged sketch has 64 MB at most


def failed_filters(text: bytes) -> int:
    """The mask of the filters A to D that a text fails.

    A: under 200 words.  B: distinct words are less than half of all.  C: over 2
    percent of the characters are A-Z.  D: it holds one of ``#$%&*|``.
    """
    words = text.split()
    characters = len(text.decode("utf-8", "surrogatepass"))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < LEAST_WORDS, 2 * len(set(words)) < len(words), 100 * capitals > 2 * characters, len(text.translate(None, SYMBOLS)) < len(text))
    return sum(1 << i for i, x in enumerate(failed) if x)


def text_masks(documents: DataFrame) -> DataFrame:
    """doc_id, source, mask (filters A to D) and the text's 128-bit digest; NULL counts as empty."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [(x or "").encode("utf-8", "surrogatepass") for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.array([failed_filters(x) for x in texts], pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(x) for x in texts], pa.binary())],
                names=["doc_id", "source", "mask", "digest"],
            )

    chosen = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    return chosen.mapInArrow(run, f"doc_id {kind}, source string, mask int, digest binary")


def slots_of(digests: pa.Array, size: int) -> np.ndarray:
    """(n, 2) counters of each digest in a sketch of ``size`` counters, a power of two."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves & np.uint64(size - 1)).astype(np.int64)


def repeat_sketch(masks: DataFrame, size: int) -> np.ndarray:
    """Counters up to 3 of all digests, four to a byte.

    Each task sends the counters that it has touched.  They are merged block by
    block, so no task holds all of them, and the driver gets ``size`` / 4 bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, times = np.unique(slots_of(batch.column(0), size), return_counts=True)
            ends = np.flatnonzero(np.diff(slots // BLOCK)) + 1
            places = [x.tobytes() for x in np.split((slots % BLOCK).astype(np.uint16), ends)] if len(slots) else []
            counts = [x.tobytes() for x in np.split(np.minimum(times, 3).astype(np.uint8), ends)] if len(slots) else []
            blocks = slots[np.append(0, ends)] // BLOCK if len(slots) else slots
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(places, pa.binary()), pa.array(counts, pa.binary())], names=["block", "places", "counts"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.int64)
        for places, counts in zip(parts["places"], parts["counts"]):
            total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint8)
        four = np.minimum(total, 3).astype(np.uint8).reshape(-1, 4)
        packed = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
        return pd.DataFrame({"block": [parts["block"].iloc[0]], "packed": [packed.tobytes()]})

    sparse = masks.select("digest").mapInArrow(count, "block bigint, places binary, counts binary")
    sketch = np.zeros((max(1, size // BLOCK), BLOCK // 4), np.uint8)
    for row in sparse.groupBy("block").applyInPandas(merge, "block bigint, packed binary").toLocalIterator():
        sketch[row["block"]] = np.frombuffer(row["packed"], np.uint8)
    return sketch.ravel()


def mark_possible_repeats(masks: DataFrame) -> DataFrame:
    """``masks`` with the column possible: false only if no other row has the same text.

    The sketch has 4 to 8 counters a row, up to ``MOST_SLOTS``.  Beyond that it
    clears fewer texts, which costs time but changes no result.
    """
    size = min(MOST_SLOTS, max(BLOCK, 1 << (4 * masks.count()).bit_length()))
    sketch = masks.sparkSession.sparkContext.broadcast(repeat_sketch(masks, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = slots_of(batch.column("digest"), size)
            counts = sketch.value[slots // 4] >> (slots % 4 * 2).astype(np.uint8) & 3
            # Should both halves share a counter, one text raises it twice and passes as a possible repeat.
            yield batch.append_column("possible", pa.array(counts.min(axis=1) > 1))

    return masks.mapInArrow(run, T.StructType([*masks.schema, T.StructField("possible", T.BooleanType())]))


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """source, mask, and how many documents, good ones and toxic ones have it.

    Possible repeats count as repeated at first; the first document of each text is
    then taken back by a row of weight -1.  So no row is joined to its copies, of
    which one text may have very many.
    """
    marked = materialize(mark_possible_repeats(materialize(text_masks(documents), "text-masks")), "possible-repeats")
    possible = marked.where("possible")
    firsts = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = possible.join(firsts, ["digest", "doc_id"], "left_semi").unionByName(possible.where("doc_id is null"))
    repeated = F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask")
    rows = (
        marked.select("doc_id", "source", F.when(F.col("possible"), repeated).otherwise(F.col("mask")).alias("mask"), F.lit(1).alias("weight"))
        .union(first.select("doc_id", "source", repeated, F.lit(-1)))
        .union(first.select("doc_id", "source", "mask", F.lit(1)))
    )
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    weight = F.col("weight").cast("bigint")
    return rows.join(known, "doc_id", "left").groupBy("source", "mask").agg(
        F.sum(weight).alias("documents"),
        *[F.sum(weight * F.coalesce(F.col(x), F.lit(0))).alias(x) for x in ("good", "toxic")],
    )


def order_table() -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """All orders and steps, and which masks each step keeps, removes or finds removed already."""
    masks = np.arange(1 << len(FILTERS))
    steps, found = [], {x: [] for x in ("kept", "removed", "redundant", "unique_fails")}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            fails, gone = masks >> number & 1 == 1, masks & before != 0
            before |= 1 << number
            steps.append(("".join(FILTERS[x] for x in order), step))
            for name, x in (("kept", masks & before == 0), ("removed", fails & ~gone), ("redundant", fails & gone), ("unique_fails", masks == 1 << number)):
                found[name].append(x)
    return pd.DataFrame(steps, columns=["filter_order", "step"]), {name: np.array(x, np.int64) for name, x in found.items()}


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters and step, what the step's filter does.

    Columns: part (the source, NULL as empty), filter_order, step; documents kept
    after the step, removed by it, redundant (failing, but removed before) and
    unique_fails (failing no other filter); good_lost and toxic_lost, the removed
    ones labelled so; shapley, what the filter removes over all orders.  A text is
    repeated if a smaller doc_id has the same; rows with a NULL doc_id never are.
    Of several labels of a document the greatest counts.
    """
    table, at = order_table()
    number = np.array([FILTERS.index(order[step - 1]) for order, step in zip(table["filter_order"], table["step"])])

    def expand(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
        counts[:, rows["mask"]] = rows[["documents", "good", "toxic"]].to_numpy().T
        found = {name: x @ counts[0] for name, x in at.items()}
        over_all = np.array([found["removed"][number == x].sum() for x in range(len(FILTERS))])
        return table.assign(
            part=rows["source"].iloc[0], **found, good_lost=at["removed"] @ counts[1], toxic_lost=at["removed"] @ counts[2], shapley=over_all[number],
        )[["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]]

    numbers = ", ".join(f"{x} bigint" for x in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return mask_counts(documents, labels).groupBy("source").applyInPandas(expand, f"part string, filter_order string, step int, {numbers}")
