"""Text operators on small tables against brute force and held-out labels.  All
texts, insults, languages and near copies here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lendstar.llm import boosting, golay, language, licenses, quality, simhash, toxicity, versions
from lendstar.operators.components import smallest_members

ODD = [None, "", " \n\t ", "a", "same text here", "same text here", "Two  spaces\nand\nand\nlines", "日本語 😀", "one two three one two three", "long " * 5000]
EXTRA = "doc_id bigint, text string, score string, print string, root string"


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, x, "clash", None, "clash") for i, x in zip(ids, texts)], EXTRA)


def sentences(words: str, n: int, seed: int, size: int = 40) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=size)) for _ in range(n)]


# Near duplicates


def test_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 20_000)
    near = words ^ (1 << rng.integers(0, 23, 20_000)) ^ (1 << rng.integers(0, 23, 20_000))
    one, other = golay.nearby_codewords(words), golay.nearby_codewords(near)
    assert (one[:, :, None] == other[:, None, :]).any((1, 2)).all()


@settings(max_examples=300, deadline=None)
@given(st.integers(0, (1 << 64) - 1), st.lists(st.integers(0, 63), max_size=4))
def test_fingerprints_within_four_bits_share_a_key(one, flips):
    other = one
    for bit in flips:
        other ^= 1 << bit
    keys = simhash.golay_keys(np.array([one, other], np.uint64).view(np.int64))
    assert set(keys[0]) & set(keys[1])


def brute_simhash(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = sentences("alpha beta gamma delta epsilon zeta eta theta", 40, 1, 300)
    for i in range(30):  # near copies with a word changed, in chains
        words = texts[-1 if i % 3 else i].split()
        words[i] = f"new{i}"
        texts.append(" ".join(words))
    texts = [*ODD, *texts]
    found = {x.doc_id: x for x in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [brute_simhash(x or "") for x in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [found[i]["print"] % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == least
    assert len(set(least)) < len(texts) - 5


def test_one_row_of_each_group_stays(spark):
    ids = [5, 5, 3, 3, None, 9, None]
    texts = ["same text here"] * 4 + ["other words stand in this one"] + [None, "quite another row"]
    rows = table(spark, texts, ids)
    kept = simhash.keep_first(rows)
    assert kept.schema == rows.schema
    assert sorted((x.doc_id or -1, x.text or "") for x in kept.collect()) == [
        (-1, "other words stand in this one"), (-1, "quite another row"), (3, "same text here"), (9, ""),
    ]
    assert simhash.keep_first(rows.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(90, 100)] + [(7, 7)]
    found = smallest_members(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {x.node: x.root for x in found} == {i: 0 for i in range(1, 41)} | {i: 90 for i in range(91, 101)}


# Quality, toxicity and language


def test_text_counts_match_brute_force():
    texts = [x or "" for x in ODD] + sentences("a b c #x d|e", 30, 2, 25) + ["l m\nl m\n\n \nl m"]
    found = quality.statistics(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [int(found[x][i]) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == expected


def test_trees_learn_and_keep_to_monotonic_features():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 3))
    labels = (rows[:, 0] + np.sin(3 * rows[:, 1]) + 0.3 * rng.normal(size=4000) > 0).astype(float)
    model = boosting.fit_trees(rows[:3000], labels[:3000], {0: 1})
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    grid = np.repeat(rng.normal(size=(50, 3)), 100, axis=0)
    grid[:, 0] = np.tile(np.linspace(-3, 3, 100), 50)
    assert (np.diff(model.raw(grid).reshape(50, 100), axis=1) >= -1e-9).all()


def test_quality_verdicts(spark):
    good = sentences("the rain fell on hills and quiet towns while people slept in their houses", 60, 3, 70)
    bad = [" ".join(f"{w}|##" for w in x.split()) for x in sentences("buy now cheap pills click here win prize " + " ".join(map(chr, range(97, 123))), 60, 4, 70)]
    texts = [*good, *bad, *ODD]
    rows = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120) if i % 4], "doc_id bigint, quality int")
    found = {x.doc_id: x for x in quality.judge_quality(rows, quality.fit_quality(rows, labels)).collect()}
    assert len(found) == len(texts)
    unseen = range(0, 120, 4)
    assert all(found[i].kept == (i < 60 and not found[i].base_failed) for i in unseen)
    assert all(found[i].base_failed and not found[i].kept for i in range(120, len(texts)))
    assert quality.fit_quality(rows.limit(0), labels) is None


def test_toxicity_is_found_in_words_learned_from_labels(spark):
    plain = sentences("we walked along the river and talked about books and music with old friends", 200, 5)
    toxic = [f"{x} you zorgling{'s' * (i % 3)} and zorglinger" if i % 2 else f"{x} you are an idiot" for i, x in enumerate(plain[:80])]
    texts = [*toxic, *plain[80:], *ODD]
    rows = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(200) if i % 5], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(rows, labels)
    found = {x.doc_id: x for x in toxicity.score_toxicity(rows, model).collect()}
    assert len(found) == len(texts) and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.3) for x in found.values())
    assert all(found[i].predicted == (i < 80) for i in range(0, 200, 5))
    kept = toxicity.keep_civil(rows, model)
    assert kept.schema == rows.schema
    assert {x.doc_id for x in kept.collect()} == {i for i, x in found.items() if not x.predicted}
    assert toxicity.fit_toxicity(rows.limit(0), labels) is None


def test_isotonic_shares_only_rise():
    scores, labels = np.arange(8.0), np.array([0, 1, 0, 0, 1, 0, 1, 1.0])
    _, share = toxicity.rising_fit(scores, labels)
    assert share.tolist() == [0, 1 / 3, 0.5, 1, 1] or share.tolist() == [0, 1 / 3, 0.5, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = {f"in_{x}": rng.normal(size=(256, language.UNITS)) for x in ("update", "reset", "new")}
    weights |= {x: rng.normal(size=(language.UNITS, language.UNITS)) / 3 for x in ("update", "reset", "new")}
    chars, target = rng.integers(97, 100, (5, 4)), rng.normal(size=(5, 4, language.UNITS))
    loss = lambda: float(sum((s * t).sum() for s, t in zip(language.run_gates(weights, chars), target)))
    kept: list = []
    language.run_gates(weights, chars, kept)
    slopes = language.gate_gradients(weights, kept, list(target))
    for name, row in (("in_update", 98), ("in_reset", 97), ("in_new", 99), ("update", 3), ("reset", 2), ("new", 1)):
        before = weights[name][row, 4]
        weights[name][row, 4] = before + 1e-5
        high = loss()
        weights[name][row, 4] = before - 1e-5
        low = loss()
        weights[name][row, 4] = before
        assert slopes[name][row, 4] == pytest.approx((high - low) / 2e-5, rel=1e-3, abs=1e-4)


def test_languages_of_unseen_texts(spark):
    words = {"en": "the and with from house river would people", "de": "und der nicht häuser straße würde menschen zwischen", "es": "los señores niños mañana también porque ciudad pueblo"}
    cases = [(x, lang) for k, (lang, w) in enumerate(words.items()) for x in sentences(w, 60, k, 15)]
    rows = spark.createDataFrame([(i, x, lang) for i, (x, lang) in enumerate(cases)], "doc_id bigint, text string, lang string")
    model = language.fit_language(rows.where("doc_id % 3 != 0"), steps=80)
    found = {x.doc_id: x for x in language.identify_language(rows, model).collect()}
    assert np.mean([found[i].lang_pred == cases[i][1] for i in range(0, len(cases), 3)]) > 0.95
    odd = {x.doc_id: x for x in language.identify_language(table(spark, ODD), model).collect()}
    assert len(odd) == len(ODD) and all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in range(3))
    kept = language.keep_identified(table(spark, ODD), model, 0.0001)
    assert {x.doc_id for x in kept.collect()} == set(range(3, len(ODD)))
    unlearned = language.fit_language(rows.limit(0))
    assert unlearned.identify(["text"])[0] == ["und"]
    kept = language.keep_identified(table(spark, [*ODD, "12 ... 3"]), unlearned)
    assert {x.doc_id for x in kept.collect()} == set(range(3, len(ODD)))


# Licenses and versions


def test_license_phrases_and_notices(spark):
    texts = [
        "See the MIT-License. Again: mit license!", "Released undr the MIT Licence, 2020.", "emit license; mit licenses",
        "Apache License and GNU General Public License", "Redistribution and use in sorce and binary forms, with changes", *ODD,
    ]
    found = {x.doc_id: x for x in licenses.scan_licenses(table(spark, texts)).collect()}
    assert [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) for i in range(5)] == [
        (2, 2, 5, "mit"), (0, None, None, ""), (0, None, None, ""), (2, 0, 4, "apache,gpl"), (0, None, None, ""),
    ]
    assert [found[i].labels for i in range(5)] == ["mit", "mit", "", "apache,gpl", "bsd"]
    assert (found[1].notices[0].first_word, found[1].notices[0].end_word, found[1].notices[0].edits) == (0, 5, 2)
    assert 0 < found[1].score < 1 == found[0].score and found[2].score == 0
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    assert all(found[i + 5].n_words == len(word.findall((x or "").lower())) for i, x in enumerate(ODD))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab.", max_size=3), max_size=60), st.lists(st.text("ab.", max_size=3), max_size=60))
def test_likeness_is_that_of_the_sentences(left, right):
    split = lambda lines: Counter(s for line in "\n".join(lines).split("\n") for s in line.split(". "))
    a, b = split(left), split(right)
    one, other = (versions.sentence_digests("\n".join(x)) for x in (left, right))
    expected = 2 * sum((a & b).values()) / (sum(a.values()) + sum(b.values()))
    assert versions.likeness([one], [other], cells=6)[0] == pytest.approx(expected)


def test_versions_give_their_differing_digests_by_side(spark):
    long = [". ".join(f"{word} {i}" for i in range(500)) for word in ("old", "new")]
    pairs = [("a. b. c", "a. c. d. c"), (None, "x"), ("same", "same"), tuple(long)]
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(pairs)], "doc_id bigint, old string, new string")
    compared = versions.compare_versions(rows, "old", "new")
    stored = {x.doc_id: x for x in versions.compare_sketches(compared, "left_sketch", "right_sketch").collect()}
    for x in compared.collect():
        one, other = (set(versions.sentence_digests(t or "").view(np.int64).tolist()) for t in pairs[x.doc_id])
        assert (set(x.only_left), set(x.only_right)) == (one - other, other - one)
        assert stored[x.doc_id].complete == (x.doc_id != 3)
        if x.doc_id != 3:
            assert (stored[x.doc_id].only_left, stored[x.doc_id].only_right) == (x.only_left, x.only_right)


def test_version_fingerprints_follow_the_order_of_ids(spark):
    texts = [*ODD, *sentences("some words that stand here. And there", 50, 6, 30)]
    ids = random.Random(7).sample(range(-500, 10_000), len(texts))
    rows = {x.doc_id: x for x in versions.fingerprint_versions(table(spark, texts, ids).repartition(5)).collect()}
    order = sorted(zip(ids, [x or "" for x in texts]))
    assert len(rows) == len(texts)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert (rows[i].edited_fingerprint == rows[i].fingerprint) == (changed == text)
        assert (rows[i].near_next == 1) == (following == text)
    odd = versions.fingerprint_versions(table(spark, ["a", "a", None, "b"], [None, None, 4, 4]))
    assert odd.count() == 4
    assert versions.fingerprint_versions(table(spark, ["alone"])).first().near_next == 1
    assert versions.fingerprint_versions(table(spark, []).limit(0)).count() == 0
