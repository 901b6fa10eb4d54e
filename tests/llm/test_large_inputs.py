"""Language training over many tasks, and time and results on very long texts, all made up for the tests."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import time

import numpy as np
import pytest

from lendstar.llm import language, licenses, sampled_pieces

TRAINING = """
from lendstar.llm import language
from lendstar.session import build_session
from pyspark.sql import functions as F

spark = build_session("local[4]", **{"spark.ui.enabled": "false", "spark.driver.maxResultSize": "3m", "spark.sql.shuffle.partitions": "8"})
lang = F.when(F.col("id") % 2 == 0, "en").otherwise("de")
words = F.when(F.col("id") % 2 == 0, "the river and the house ").otherwise("der fluss und das haus ")
rows = spark.range(0, 96_000, numPartitions=96).select(F.col("id").alias("doc_id"), F.repeat(words, F.lit(20)).alias("text"), lang.alias("lang"))
model = language.fit_language(rows, steps=60)
print(model.identify(["das haus und der fluss"])[0])
"""


def test_language_training_sends_the_driver_only_chosen_texts():
    """96 tasks with 1,000 texts each, when the driver takes 3 MB: all texts a task could choose from would be 38 MB."""
    run = subprocess.run([sys.executable, "-c", TRAINING], capture_output=True, text=True, timeout=300, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert "['de']" in run.stdout, run.stderr[-2000:]


def test_number_signs_are_no_letters():
    model = language.train(["the river"] * 5 + ["der fluss"] * 5, ["en"] * 5 + ["de"] * 5, steps=5)
    names, score = model.identify(["½", "²³", "①", "Ⅷ 12", "_", None, "ª", "字"])
    assert [x == "und" for x in names] == [True] * 6 + [False] * 2 and not score[:6].any()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_notices_and_phrases_match_brute_force():
    rng = random.Random(5)
    notices = list(licenses.NOTICES.items())
    for _ in range(150):
        words = rng.choice(notices)[0].split()
        text = list(" ".join([*rng.choices(["some", "license", "mit", "the", "gnu"], k=3), *words, *rng.choices(["license", "mit", "s", "now"], k=3)]))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(text))
            text[at] = rng.choice([text[at] + rng.choice("aes "), "", rng.choice("xyz")])
        plain = " ".join("".join(text).split())
        split = plain.split(" ")
        expected = set()
        for notice, label in notices:
            most, size = len(notice) // licenses.LETTERS_PER_EDIT - 1, len(notice.split())
            spans = [" ".join(split[i:j]) for i in range(len(split)) for j in range(max(i + 1, i + size - most), i + size + most + 1)]
            if any(abs(len(x) - len(notice)) <= most and edit_distance(x, notice) <= most for x in spans):
                expected.add(label)
        assert {x[0] for x in licenses.find_notices(plain)} == expected, plain
        places = [(label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(split)) if split[i : i + len(phrase.split())] == phrase.split()]
        assert sorted(licenses.find_phrases(plain)) == sorted(places)


def test_notices_end_with_a_word():
    assert not licenses.find_notices("all rights reservedness") and not licenses.find_notices("overall rights reserved")
    assert licenses.find_notices("x all rights reserved") == [("proprietary", 1, 4, 0)]


@pytest.mark.parametrize("scan, text", [(licenses.find_phrases, "mit license "), (licenses.find_notices, "all rights reserved ")])
def test_a_text_full_of_mentions_takes_seconds(scan, text):
    start = time.perf_counter()
    assert len(scan(" ".join((text * 100_000).split()))) == 100_000
    assert time.perf_counter() - start < 20


def test_a_million_characters_without_spaces_take_seconds():
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    sampler = sampled_pieces._sampler(model, 1.0)
    rng = random.Random(0)
    text = "".join(rng.choices("日本語の長い文章には空白がない。また漢字と仮名が混ざる", k=1_000_000))
    start = time.perf_counter()
    ids, _ = sampler.sample([text], np.array([7]))
    assert time.perf_counter() - start < 30
    assert sampler.model.decode(ids.tolist()) == text
