"""Similar texts, source divergence and the filter audit against brute force, on
texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from lendstar.llm import divergence, filter_audit, jaccard

ODD = [None, "", " \n\t ", "one", "One", "two words", "two words", "a b c", "a b c a b c a b c", "  Äb   x", "日本語 😀 x y", "long " * 3000]


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# Similar texts


def brute_sets(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    if len(words) < 3:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 3]) for i in range(len(words) - 2))


def brute_groups(texts: list, least: int) -> list[int]:
    sets = [brute_sets(x) for x in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= least * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    return group


def near_copies(seed: int) -> list[str]:
    """Texts with copies that differ by a few words, in chains and around one original,
    and a passage that many otherwise different texts share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    draw = lambda n: rng.choices(words, k=n)
    passage, texts = draw(60), []
    for size in (12, 40, 100, 400):
        original = draw(size)
        texts.append(original)
        chain = original
        for _ in range(25):
            copy = list(original)
            for at in rng.sample(range(size), rng.randint(1, max(1, size // 30))):
                copy[at] = rng.choice(words)
            chain = [*chain[1:], rng.choice(words)]
            texts += [copy, chain]
    texts += [[*draw(rng.randint(1, 60)), *passage] for _ in range(60)]
    return [" ".join(x) for x in texts]


@pytest.mark.parametrize("least, block_sets", [(90, 256), (90, 4), (80, 7)])
def test_similar_sets_match_all_pairs(spark, monkeypatch, least, block_sets):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    texts = [*ODD, *near_copies(block_sets)]
    rows = [(i, x, "clash", 1) for i, x in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, n_shingles int")
    found = {x.doc_id: x for x in jaccard.similar_sets(table, least=least).collect()}
    expected = brute_groups(texts, least)
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert [found[i].n_shingles for i in range(len(texts))] == [len(brute_sets(x)) for x in texts]
    assert 5 < len(set(expected)) < len(texts) - 50


def test_similar_sets_of_odd_tables(spark):
    kind = "doc_id bigint, text string"
    assert jaccard.similar_sets(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (7, "other words are here"), (3, None), (None, None)]
    found = [tuple(x) for x in jaccard.similar_sets(spark.createDataFrame(rows, kind)).collect()]
    assert Counter(found) == Counter({(None, 2, 7): 2, (7, 2, 7): 3, (3, 0, 3): 1, (None, 0, None): 1})


def test_small_families_need_no_ranked_shingles(spark, monkeypatch):
    """Ranking moves every shingle three times, so only large families may take that way."""
    monkeypatch.setattr(jaccard, "ranked_sets", lambda *_: pytest.fail("ranked"))
    texts = near_copies(5)[:60]
    found = jaccard.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [x.component_id for x in sorted(found)] == brute_groups(texts, 90)


@pytest.mark.parametrize("least", [50, 80, 90, 100])
def test_linked_sets_share_a_part(least):
    rng = np.random.default_rng(least)
    for n in np.exp(rng.uniform(0, 7, 500)).astype(int):
        a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        kept = rng.permutation(a)[: len(a) - rng.integers(0, jaccard.spare(len(a), least) + 1)]
        more = rng.integers(0, 1 << 64, 100 * len(kept) // least - len(a), np.uint64)  # as many as a link allows
        b = np.unique(np.concatenate([kept, more]))
        assert len(np.intersect1d(jaccard.part_keys(a, least), jaccard.part_keys(b, least)))


# Source divergence


def brute_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in {x[0] for x in counts}:
        kept = [x for x, n in docs[lang].items() if n >= least]
        sources = {source: count for (its, source), count in counts.items() if its == lang}
        whole = sum(sources.values(), Counter())
        total = lambda count: sum(count[x] for x in kept)
        share = lambda count: {x: 1 + 10**9 * (count[x] + 1) // (total(count) + len(kept)) for x in kept}
        q, shares = share(whole), {source: share(count) for source, count in sources.items()}
        for source, p in shares.items():
            gaps = [(sum((p[x] - other[x]) ** 2 // other[x] for x in kept), name) for name, other in shares.items() if name != source]
            terms = [((p[x] - q[x]) ** 2 // q[x], x) for x in kept if sources[source][x] and p[x] > q[x]]
            for part, found, most in (("pair", gaps, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("least, top, held", [(3, 200, 400_000), (2, 5, 50)])
def test_divergence_matches_brute_force(spark, monkeypatch, least, top, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rng = random.Random(top)
    words = [*(f"{a}{b}" for a in "aBcdE" for b in "xyzäß"), "Ünder", "x-ray", "😀", "don't"]
    rows = []
    for i in range(150):
        weights = [1 + (i % 4 == j % 4) * 3 for j in range(len(words))]
        rows.append((" ".join(rng.choices(words, weights, k=rng.randint(0, 60))), ("en", "de", None)[i % 3], ("a", "b", "c", None)[i % 4]))
    rows += [("123 456", "en", "no terms"), (None, "xx", None), *[(x, "en", "odd") for x in ODD]]
    table = spark.createDataFrame([(*x, "clash", 5) for x in rows], "text string, lang string, source string, term string, count int")
    found = [tuple(x) for x in divergence.divergence(table, least, top).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_divergence(rows, least, top)


def test_divergence_of_an_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_stay_exact_beyond_64_bits(spark):
    row = spark.createDataFrame([(10**15, 10**16, 10**6)], "count bigint, total bigint, vocabulary bigint")
    assert row.select(divergence.share("count", "total")).first()[0] == 1 + 10**9 * (10**15 + 1) // (10**16 + 10**6)


# Filter audit


def brute_audit(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        marks = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id,
        }
        fails.append((source or "", {x for x, failed in marks.items() if failed}, *labels.get(doc_id, (0, 0))))
    out, removed = {}, Counter()
    for order in permutations("ABCDE"):
        for step, name in enumerate(order, 1):
            before = set(order[: step - 1])
            for source in {x[0] for x in fails}:
                own = [x for x in fails if x[0] == source]
                gone = [x for x in own if name in x[1] and not before & x[1]]
                removed[source, name] += len(gone)
                out[source, "".join(order), step] = (
                    sum(not (before | {name}) & x[1] for x in own), len(gone), sum(name in x[1] and bool(before & x[1]) for x in own),
                    sum(x[1] == {name} for x in own), sum(x[2] == 1 for x in gone), sum(x[3] == 1 for x in gone),
                )
    return {(*key, *x, removed[key[0], key[1][key[2] - 1]]) for key, x in out.items()}


def test_filter_audit_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD, "A B C", "# $", "fine " * 250, " ".join(f"w{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)) + " |", "Word%d " * 220]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(200)]
    rows += [(None, "A B C", "a"), (None, "A B C", "a"), (3, *rows[3][1:]), (500, "unique text", "b")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 200, 2)}
    table = spark.createDataFrame([(*x, "clash", 1) for x in rows], "doc_id bigint, text string, source string, digest string, mask int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id bigint, quality int, toxic int")
    found = [tuple(x) for x in filter_audit.audit_filters(table, marks).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_audit(rows, labels)


def test_filter_audit_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string, quality int, toxic int")
    assert filter_audit.audit_filters(none, none).count() == 0


def test_a_full_sketch_clears_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_SLOTS", 1 << 16)
    rows = [(i, f"text {i % 3000}", "a") for i in range(6000)] + [(i, f"text {i}", "a") for i in range(6000, 9000)]
    masks = filter_audit.text_masks(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    marked = filter_audit.mark_possible_repeats(masks).where("possible").select("doc_id").collect()
    assert set(range(6000)) <= {x.doc_id for x in marked} and len(marked) < 7000
