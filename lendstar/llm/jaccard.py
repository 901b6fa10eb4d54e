"""Groups of texts whose sets of word shingles are nearly equal, without loss.

Two sets are linked when their Jaccard similarity is at least ``least`` percent.
A pair is compared only if it passes several filters that no linked pair fails:

1. Equal sets are one row from here on.
2. Linked sets differ in few shingles.  If all possible shingles are dealt into more
   parts than that, one part at least is the same in both.  Sets that agree in a part,
   directly or through others, are a family.
3. A small family is compared in one go, so each of its sets is sent there once.
4. A large one, such as pages with one template, is put in blocks of bounded size,
   similar sets together.  If the shingles are put in any one order, linked sets must
   share one of the first few that each has in it.  Only blocks with sets that share
   one of their rarest shingles are compared.
5. Between two sets, leading shingles must agree in two orders before the overlap
   is counted.

Blocks are compared in two turns: each with itself and the first one of its kind,
then those that still have sets in different groups.  So a large group of near
copies isn't compared pair by pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendstar.llm.texts import map_texts, slices
from lendstar.operators.components import smallest_members
from lendstar.sources.tables import materialize

SHINGLE, LEAST = 3, 90
WEAK = 3  # a part with fewer shingles may well be the same in unlike sets
LEVELS = [9]  # the largest set of each level; sets of one level have as many parts
while LEVELS[-1] < 1 << 40:
    LEVELS.append(LEVELS[-1] * 5 // 4 + 1)
BLOCK_SHINGLES, BLOCK_SETS = 1 << 18, 256
HELD_WORDS = 1_000_000
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """The 64-bit hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(x: np.ndarray, turn: int = 0) -> np.ndarray:
    """Well-spread 64-bit numbers, one to one, from 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX[turn])
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words.

    A-Z are lowered and words parted at ASCII white space.  Fewer words are one
    shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    total = np.full(n if words else 0, len(words) if len(words) < size else size, np.uint64)
    for i in range(min(size, len(words))):
        total = mixed(total + values[i : i + n])
    return np.unique(total)


def spare(n, least: int):
    """How many shingles of a set of ``n`` may be missing from a linked one."""
    return n - -(-n * least // 100)


def part_keys(shingles: np.ndarray, least: int) -> np.ndarray:
    """Keys of the parts of a sorted set; linked sets have a key in common.

    Linked sets meet at the level of the larger one, so a set has parts at each level
    that a linked one may lie on.  Some parts more than needed allow to leave out as
    many with few shingles.  A set that has too many of those keeps all: if two linked
    sets are equal only in such parts, both have too many.
    """
    n, found = len(shingles), [np.zeros(0, np.uint64)]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mixed(shingles, 1), out=sums[1:])
    for level in range(bisect_left(LEVELS, n), bisect_left(LEVELS, n * 100 // least) + 1) if n else ():
        most = 2 * LEVELS[level] * (100 - least) // (100 + least)  # shingles that only one of two linked sets has
        parts = np.arange(most + 1 + most // 10, dtype=np.uint64)
        ends = np.append(np.searchsorted(shingles, parts * np.uint64(((1 << 64) - 1) // len(parts))), n)
        ends[0] = 0
        keys = mixed(mixed(np.diff(sums[ends])) + parts + np.uint64(level << 40))
        strong = np.diff(ends) >= WEAK
        found.append(keys[strong] if len(parts) - strong.sum() <= most // 10 else keys)
    return np.concatenate(found)


def set_digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def set_digests(documents: DataFrame, size: int = SHINGLE, least: int = LEAST) -> DataFrame:
    """doc_id, n_shingles, digest (equal for equal sets) and the keys of the parts of each text's set."""

    def run(texts: list[str]) -> dict[str, object]:
        hashes = WordHashes()
        sets = [shingle_set(x, hashes, size) for x in texts]
        return {
            "n_shingles": np.array([len(x) for x in sets], np.int64),
            "digest": np.array([set_digest(x) for x in sets], np.uint64).view(np.int64),
            "keys": pa.array([part_keys(x, least).view(np.int64) for x in sets], pa.list_(pa.int64())),
        }

    return map_texts(documents, "doc_id", "text", run, "n_shingles bigint, digest bigint, keys array<bigint>")


def in_families(rows: DataFrame) -> DataFrame:
    """digest, n_shingles, doc_id of one of its texts, and family of each distinct set
    that agrees with another one in a part; ``large`` if its family exceeds a block."""
    keys = rows.where("n_shingles > 0").select("digest", "keys").dropDuplicates(["digest"]).select("digest", F.explode("keys").alias("key"))
    first = keys.select("digest", F.min("digest").over(Window.partitionBy("key")).alias("first"))
    links = materialize(first.where("digest != first").distinct(), "equal-parts")
    roots = smallest_members(links)
    members = roots.union(roots.select("root", "root").distinct()).toDF("digest", "family")
    sets = rows.groupBy("digest").agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id")).join(members, "digest")
    large = sets.groupBy("family").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).where((F.col("sets") > BLOCK_SETS) | (F.col("shingles") > BLOCK_SHINGLES))
    return sets.join(large.select("family", F.lit(True).alias("large")), "family", "left").withColumn("large", F.coalesce("large", F.lit(False)))


def with_shingles(documents: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """``chosen`` sets with their shingles, read from the texts again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes = WordHashes()
            sets = [shingle_set(x or "", hashes, size) for x in part.column("text").to_pylist()]
            digests = np.array([set_digest(x) for x in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], names=["digest", "shingles"])

    # An id may stand for several texts; the digest tells which ones were chosen.
    ids = chosen.select(F.col("doc_id").alias("chosen")).distinct()
    texts = documents.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    sets = texts.select("text").mapInArrow(run, "digest bigint, shingles array<bigint>")
    return sets.join(chosen.drop("doc_id"), "digest").dropDuplicates(["digest"])


def ranked_sets(sets: DataFrame, least: int) -> DataFrame:
    """digest, n_shingles and, rarest first, the shingles that other sets have too;
    without the sets that have too few of those."""
    single = sets.select("digest", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = single.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = single.join(shared, "shingle").groupBy("digest", "n_shingles").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
    return ranked.select("digest", "n_shingles", F.col("ranked")["shingle"].alias("shared")).where(F.size("shared") >= F.ceil(F.col("n_shingles") * least / 100))


def in_blocks(ranked: DataFrame) -> DataFrame:
    """``ranked`` sets (with their family) with a block number, and that of the first block of the same key.

    The smallest shingle of a set under some hash is likely that of a similar set
    too.  Of three such keys a set takes the one that most sets have.  Blocks hold
    sets of like size, and a bounded number of shingles.  A key that most of a block
    or more have gets blocks of its own; other keys of a family share blocks.
    """
    least = [F.array_min(F.transform("shared", lambda x, i=i: F.xxhash64(x, F.lit(i)))) for i in range(3)]
    keys = ranked.select("digest", F.explode(F.array(*least)).alias("key"))
    held = keys.join(keys.groupBy("key").agg(F.count("*").alias("held")), "key")
    best = held.groupBy("digest").agg(F.max(F.struct("held", "key")).alias("best")).select("digest", "best.*")
    sized = ranked.withColumn("kind", F.floor(F.log2("n_shingles")).cast("int"))
    alike = sized.groupBy("family", "kind").agg(F.count("*").alias("alike"))
    fit = F.greatest(F.lit(1), F.least(F.lit(BLOCK_SETS), F.floor(F.lit(BLOCK_SHINGLES) / F.pow(F.lit(2), "kind"))))
    own = F.col("held") > fit / 2
    chunk = F.pmod(F.xxhash64("digest"), F.ceil(F.col("held") / fit))
    common = F.xxhash64("family", "kind", F.pmod(F.xxhash64("key"), F.ceil(F.col("alike") / fit)))
    block = lambda part: F.when(own, F.xxhash64("key", "kind", part)).otherwise(common)
    placed = sized.join(best, "digest").join(alike, ["family", "kind"])
    return placed.select("digest", "n_shingles", "shared", block(F.lit(0).cast("bigint")).alias("first_block"), block(chunk).alias("block"))


def groups_within(sets: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray, least: int) -> np.ndarray:
    """The group of each set: the place of one of the sets that links reach from it.

    ``sets`` are their shingles, those that no other set has left out or not, and
    ``sizes`` the full sizes of the sets.  If ``sides`` has two values, only sets of
    different sides are compared.  The two orders put shingles that one set alone has
    first, then the rarest, or those with the smallest hash.
    """
    places = np.arange(len(sets))
    owners = np.repeat(places, [len(x) for x in sets])
    shingles, local, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    first = spare(sizes, least) + 1 - (sizes - np.bincount(owners, minlength=len(sets)))  # listed shingles among the leading ones
    starts = np.searchsorted(owners, places)
    held = holders[local]
    orders = []
    for by in (np.lexsort((local, held, owners)), np.lexsort((mixed(shingles.view(np.uint64), 1)[local], held > 1, owners)), None):
        leads = np.arange(len(owners)) if by is None else by[np.arange(len(by)) - starts[owners] < first[owners]]
        leads = leads[held[leads] > 1]
        orders.append((local[leads], owners[leads], np.searchsorted(owners[leads], np.arange(len(sets) + 1))))
    group, mark = places.copy(), np.zeros(len(shingles), bool)
    one_side = sides.min() == sides.max()
    for i in places[:-1]:
        likely = (places > i) & (group != group[i]) & (one_side | (sides != sides[i]))
        likely &= 100 * np.minimum(sizes, sizes[i]) >= least * np.maximum(sizes, sizes[i])
        common = np.zeros(len(sets))
        for values, holders, ends in orders:  # two filters, then the overlap itself
            if not likely.any():
                break
            own = values[ends[i] : ends[i + 1]]
            mark[own] = True
            common = np.bincount(holders, mark[values], len(sets))
            mark[own] = False
            likely &= common > 0
        linked = likely & (100 * common >= least * (sizes + sizes[i] - common))
        group[np.isin(group, group[linked])] = group[i]
    return group


def compare_blocks(sets: DataFrame, least: int) -> DataFrame:
    """Links (node, root) that join the sets of each pair of blocks (low, high) into groups.

    ``sets`` has a row for each pair and set of it.  Sets of one block are compared
    only if it is paired with itself.
    """

    def run(table: pa.Table) -> pa.Table:
        digests, sizes, blocks = (table.column(x).to_numpy() for x in ("digest", "n_shingles", "block"))
        lists = table.column("shared").combine_chunks()
        ends, inner = lists.offsets.to_numpy(), lists.flatten()
        group = groups_within(np.split(inner.to_numpy(), ends[1:-1] - ends[0]), sizes, blocks, least)
        roots = digests.copy()
        np.minimum.at(roots, group, digests)
        moved = roots[group] != digests
        return pa.table({"node": digests[moved], "root": roots[group][moved]})

    return sets.groupBy("low", "high").applyInArrow(run, "node bigint, root bigint")


def group_sets(placed: DataFrame, least: int) -> DataFrame:
    """node and root: the sets that are linked to another one, and the first set of their group."""
    blocks = placed.groupBy("block").agg(F.first("first_block").alias("low"), F.count("*").alias("sets"))
    alone = blocks.where("sets > 1").select(F.col("block").alias("low"), F.col("block").alias("high"))
    first = alone.union(blocks.where("low != block").select("low", "block"))
    sides = first.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    links = materialize(compare_blocks(sides.join(placed, "block"), least), "first-links")
    roots = smallest_members(links)

    # Blocks whose sets share a leading shingle though they still lie in different groups.
    spares = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * least / 100)).cast("int")
    leads = F.slice("shared", 1, spares + 1 - (F.col("n_shingles").cast("int") - F.size("shared")))
    leading = placed.select("digest", "n_shingles", "block", "first_block", F.explode(leads).alias("shingle"))
    rooted = leading.join(roots, leading["digest"] == roots["node"], "left").withColumn("root", F.coalesce("root", "digest"))
    places = rooted.groupBy("shingle", "block", "first_block").agg(
        F.min("root").alias("root"), F.max("root").alias("last"), F.min("n_shingles").alias("small"), F.max("n_shingles").alias("large")
    )
    places = materialize(places, "leading-shingles")
    apart = places.groupBy("shingle").agg(F.min("root").alias("root"), F.max("last").alias("last"), F.count("*").alias("blocks")).where("root != last and blocks > 1")
    places = places.join(apart.select("shingle"), "shingle")
    low, high = (places.select("shingle", *[F.col(x).alias(f"{side}_{x}") for x in places.columns[1:]]) for side in ("low", "high"))
    second = (
        low.join(high, "shingle")
        .where("low_block < high_block and not (low_root = high_last and low_last = high_root)")
        # These pairs have been compared already.
        .where("not (low_first_block = high_first_block and low_first_block in (low_block, high_block))")
        .where(f"100 * low_large >= {least} * high_small and 100 * high_large >= {least} * low_small")
    )
    pairs = second.select(F.col("low_block").alias("low"), F.col("high_block").alias("high")).distinct()
    sides = pairs.select("low", "high", F.explode(F.array("low", "high")).alias("block"))
    more = materialize(compare_blocks(sides.join(placed, "block"), least), "second-links")
    return roots if more.isEmpty() else smallest_members(roots.union(more))


def similar_sets(documents: DataFrame, size: int = SHINGLE, least: int = LEAST) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``least`` percent or more.

    Columns: doc_id, n_shingles and component_id, the smallest doc_id that links
    reach.  Texts with equal sets are linked; a NULL text and one without words have
    no shingles and are linked with nothing.  Repeated rows stay.  A NULL doc_id
    names a group only if it has no other.  Sets are told apart by a digest of 64 bits.
    """
    rows = materialize(set_digests(documents, size, least), "set-digests")
    chosen = materialize(in_families(rows), "set-families")
    together = materialize(with_shingles(documents, chosen, size), "shingle-sets")
    family = [F.col("family").alias(x) for x in ("low", "high", "block")]
    roots = materialize(compare_blocks(together.where("not large").select(*family, "digest", "n_shingles", F.col("shingles").alias("shared")), least), "family-links")
    if not chosen.where("large").isEmpty():
        ranked = materialize(ranked_sets(together.where("large"), least), "ranked-sets")
        placed = in_blocks(ranked.join(chosen.select("digest", "family"), "digest"))
        roots = roots.union(group_sets(materialize(placed, "set-blocks"), least))
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least_id"))
    rooted = sets.join(roots, sets["digest"] == roots["node"], "left").select("digest", "least_id", F.coalesce("root", "digest").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("digest", "component_id")
    found = rows.where("n_shingles > 0").join(named, "digest").select("doc_id", "n_shingles", "component_id")
    return found.union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
