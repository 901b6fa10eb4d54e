"""Near-duplicate texts by SimHash, found through Golay codes.

Fingerprints of 64 bits link when at most four bits differ.  They are split
into three segments.  With four errors over three segments, either one segment
has none and another at most two, or two have one each and the third at most
two.  So two linked fingerprints share at least one of these keys:

* a whole segment and a codeword near another segment;
* halves of two segments, as a single error spares one half, and a codeword
  near the third.

Each fingerprint has about 96 keys of 31 bits or more, so the rows that meet
under a key are few, and their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendstar.operators.components import smallest_members
from lendstar.llm.golay import nearby_codewords
from lendstar.llm.texts import map_texts
from lendstar.sources.tables import materialize

SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4


def simhash(text: str, shingle: int) -> int:
    """The text's fingerprint: a bit is set if over half its shingles' hashes have it.

    Words are split at ASCII white space and A-Z lowered.  A text with fewer
    words than a shingle is one shingle; without words it has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]).tolist()
    starts = [0, *ends][: max(1, len(words) - shingle + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """(n, 108) keys, some repeated; fingerprints within four bits share one at least."""
    parts = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [nearby_codewords(x) for x in parts]
    exact = [(parts[i], near[j]) for i, j in permutations(range(3), 2)]
    for k in range(3):
        halves = [(x >> 11, x & 0x7FF) for i, x in enumerate(parts) if i != k]
        exact += [(a << 11 | b, near[k]) for a, b in product(*halves)]
    return np.concatenate([(kind << 23 | x)[:, None] << 12 | codes for kind, (x, codes) in enumerate(exact)], axis=1)


def spanning_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join the given fingerprints into the same components as all
    pairs within ``most_bits`` would, without naming all those pairs."""
    links, prints = [], prints.view(np.uint64)  # bits of negative numbers would be counted without their sign
    while len(prints) > 1:
        front, prints = [prints[0]], prints[1:]
        while front and len(prints):
            one = np.uint64(front.pop())
            close = np.bitwise_count(prints ^ one) <= most_bits
            front += (found := prints[close]).tolist()
            links += [(int(one), x) for x in found.tolist()]
            prints = prints[~close]
    return links


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between the distinct values of column ``print`` that differ in at
    most ``most_bits`` bits, enough of them to join each component."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find differences of up to {MOST_BITS} bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                values = batch.column(0)[start : start + 5000].to_numpy()
                keys = np.sort(golay_keys(values), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                owners = np.broadcast_to(values[:, None], keys.shape)
                yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(owners[new])], names=["key", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys, values = np.append(keys, batch.column(0).to_numpy()), np.append(values, batch.column(1).to_numpy())
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield linked(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield linked(keys, values)

    def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
        starts = np.append(0, ends[:-1])
        shared = ends > starts + 1
        links = {x for a, b in zip(starts[shared], ends[shared]) for x in spanning_links(values[a:b], most_bits)}
        sides = np.array([*links], np.uint64).reshape(-1, 2).view(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(x) for x in sides], names=["a", "b"])

    return (
        prints.select("print")
        .mapInArrow(spread, "key bigint, print bigint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(meet, "a bigint, b bigint")
        .distinct()
    )


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, print (the fingerprint as a signed 64-bit integer) and content (the text's
    ``xxhash64`` as Spark has it, NULL as empty) of each row."""
    return map_texts(
        documents, "doc_id", "text",
        lambda texts: {
            "print": np.array([simhash(x, shingle) for x in texts], np.int64),
            "content": np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass"), 42) for x in texts], np.uint64).view(np.int64),
        },
        "print bigint, content bigint",
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Each row's doc_id, print, content, root (one number per component) and
    component_id, the smallest doc_id that links reach.

    A NULL text counts as empty, and all texts without words link to each
    other.  A NULL doc_id never names a component while another id is there.
    """
    rows = materialize(fingerprints(documents, shingle), "fingerprints")
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = materialize(near_links(prints, most_bits), "fingerprint-links")
    roots = smallest_members(links)
    members = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    named = members.join(members.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return rows.join(named.select("print", "root", "component_id"), "print").select(
        "doc_id", "print", "content", "root", "component_id"
    )


def keep_first(documents: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, with one row of each group
    of near duplicates: that with the smallest doc_id (NULL first), and one of
    repeated rows.
    """
    names = [f"{x}_{len(documents.columns)}_{'_'.join(documents.columns)}" for x in ("id", "content", "turn")]
    ident, content, turn = names
    # A stand-in for NULL ids lets the join and the window share one shuffle.
    known = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    first = (
        near_duplicates(documents, shingle, most_bits)
        .groupBy("root")
        .agg(F.min(F.struct(known.alias(ident), F.col("content").alias(content))).alias("first"))
        .select("first.*")
    )
    rows = documents.withColumn(ident, known).withColumn(content, F.xxhash64(F.coalesce("text", F.lit(""))))
    repeats = Window.partitionBy(ident, content).orderBy(ident, content)
    kept = rows.join(first, [ident, content], "left_semi").withColumn(turn, F.row_number().over(repeats))
    return kept.where(F.col(turn) == 1).select(*documents.columns)
