"""How far the wording of each source lies from its language and from other sources.

Terms are counted per language and source.  Millions of terms share few pairs of
counts, so every measure is computed once per cell, a pair of counts with the
number of terms that have it.  Cells are ranked by their cumulative number of
terms, and only those that reach the report are expanded into terms again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.llm.texts import slices
from lendstar.sources.tables import materialize

SCALE = 1_000_000_000
LEAST_DOCUMENTS, TOP_TERMS = 3, 200
HELD_TERMS = 400_000  # terms that a task counts before it passes them on

# A-Z lowered; ASCII characters other than letters part terms.
TERM_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x >= 128 else 32 for x in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, count and docs (documents that hold the term) of each term.

    NULL counts as empty in text, lang and source.  Each source also has a row for
    the empty term, so that sources without any term are known.
    """

    def emit(groups: dict) -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), (counts, docs) in groups.items():
            terms = pa.array(counts, pa.binary(), size=len(counts)).cast(pa.string())
            numbers = (np.fromiter(x, np.int64, len(counts)) for x in (counts.values(), map(docs.__getitem__, counts)))
            for column, x in zip(columns, (pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, *map(pa.array, numbers))):
                column.append(x)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in columns], names=["lang", "source", "term", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for part in slices(batches):
            for text, lang, source in zip(*(part.column(x).to_pylist() for x in ("text", "lang", "source"))):
                key = lang or "", source or ""
                if key not in groups:
                    groups[key] = Counter({b"": 0}), Counter({b"": 0})
                terms = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
                counts, docs = groups[key]
                counts.update(terms)
                docs.update(set(terms))
            if sum(len(x) for x, _ in groups.values()) > HELD_TERMS:
                yield emit(groups)
                groups = {}
        if groups:
            yield emit(groups)

    counted = documents.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, count bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str | Column, total: str, vocabulary: str = "vocabulary") -> Column:
    """A term's smoothed share of all terms in whole billionths, 1 at least."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")
    return F.call_function("div", scaled, (F.col(total) + F.col(vocabulary)).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    """The squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Each source's distance to the other sources of its language, and the terms it uses most beyond that language.

    Columns: lang, source, part, item, value and rank.  Part ``pair`` has a row for
    each other source of the language; its value sums the gaps of all terms that
    ``least_documents`` documents of the language hold.  Part ``term`` has the ``top``
    terms with a greater share in the source than in the language.  Equal values
    rank by item, in the order of their UTF-8 bytes.  A source without terms has
    pairs but no terms; a language with one source has no pairs.
    """
    counts = materialize(count_terms(documents), "term-counts")
    term = Window.partitionBy("lang", "term")
    kept = materialize(
        counts.where("term != ''")
        .withColumns(
            {"in_docs": F.sum("docs").over(term), "in_lang": F.sum("count").over(term), "once": F.col("source") == F.min("source").over(term)}
        )
        .where(F.col("in_docs") >= least_documents)
        .select("lang", "source", "term", "count", "in_lang", "once"),
        "kept-terms",
    )
    languages = kept.groupBy("lang").agg(F.count_if("once").alias("vocabulary"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = materialize(
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0),
        "source-totals",
    )
    return _top_terms(kept, sources, top).unionByName(_pairs(kept, sources))


def _top_terms(kept: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    group = ["lang", "source"]
    p, q = share("count", "total"), share("in_lang", "lang_total")
    cells = (
        kept.groupBy(*group, "count", "in_lang").agg(F.count("*").alias("terms"))
        .join(sources, group)
        .where(p > q)
        .select(*group, "count", "in_lang", "terms", gap(p, q).alias("value"))
    )
    # Cells of equal value form one step; steps count while fewer than ``top`` terms lie before them.
    before = Window.partitionBy(*group).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
        .withColumn("before", F.coalesce(F.sum("terms").over(before), F.lit(0)))
        .where(F.col("before") < top)
    )
    chosen = cells.join(steps.select(*group, "value"), [*group, "value"]).select(*group, "count", "in_lang", "value")
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "term")
    return (
        kept.join(chosen, [*group, "count", "in_lang"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """All ordered pairs of sources of a language, from cells of terms that both have and of terms that one has.

    A sum over all terms is that of a pair without common terms, corrected by the
    cells in which both counts are above 0.
    """
    one, other = (sources.select("lang", F.col("source").alias(x), F.col("total").alias(f"{x}_total"), "vocabulary") for x in ("a", "b"))
    pairs = one.join(other.drop("vocabulary"), "lang").where("a != b")
    p, q = (lambda x: share(x, "a_total")), (lambda x: share(x, "b_total"))
    none = F.lit(0).cast("bigint")
    at = lambda x, y: gap(p(x), q(y)).cast("decimal(20,0)")
    cell, x, y = ["lang", "a", "b"], F.col("x"), F.col("y")

    mine = kept.select("lang", "term", F.col("source").alias("a"), F.col("count").alias("x"))
    theirs = kept.select("lang", "term", F.col("source").alias("b"), F.col("count").alias("y"))
    common = mine.join(theirs, ["lang", "term"]).where("a < b").groupBy(*cell, "x", "y").agg(F.count("*").alias("terms"))
    common = materialize(common, "common-cells")
    turned = common.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), F.col("y").alias("x"), F.col("x").alias("y"), "terms")
    single = kept.groupBy("lang", "source", "count").agg(F.count("*").alias("terms"))
    parts = [
        pairs.select(*cell, (at(none, none) * F.col("vocabulary")).alias("part")),
        pairs.join(single.select("lang", F.col("source").alias("a"), F.col("count").alias("x"), "terms"), ["lang", "a"])
        .select(*cell, ((at(x, none) - at(none, none)) * F.col("terms")).alias("part")),
        pairs.join(single.select("lang", F.col("source").alias("b"), F.col("count").alias("y"), "terms"), ["lang", "b"])
        .select(*cell, ((at(none, y) - at(none, none)) * F.col("terms")).alias("part")),
        pairs.join(common.union(turned), cell)
        .select(*cell, ((at(x, y) - at(x, none) - at(none, y) + at(none, none)) * F.col("terms")).alias("part")),
    ]
    sums = None
    for part in parts:
        part = part.select(*cell, F.col("part").cast("decimal(38,0)").alias("part"))
        sums = part if sums is None else sums.union(part)
    values = sums.groupBy(*cell).agg(F.coalesce(F.sum("part"), F.lit(0)).cast("bigint").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "a").orderBy(F.desc("value"), "b"))
    return values.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value", rank.alias("rank"))
