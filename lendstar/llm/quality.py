"""Quality rules: fixed limits on repetition and length, then boosted trees over
document statistics, which may only count against a text as symbols, repeated
lines and repeated phrases grow."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendstar.llm.boosting import BoostedTrees, features_and_labels, fit_trees, labelled_sample
from lendstar.llm.texts import count_between, joined_bytes, map_texts

FEATURES = [
    "symbols", "duplicate_lines", "repeated_words", "capitals", "digits", "punctuation", "word_length", "line_words", "distinct_words",
]
FALLING = {0: -1, 1: -1, 2: -1}
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
SAMPLE_ROWS = 10_000


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACES, SYMBOLS = byte_table(b" \t\n\v\f\r"), byte_table(b"#*$%&|<>")
CAPITALS, DIGITS = byte_table(bytes(range(65, 91))), byte_table(bytes(range(48, 58)))
PUNCTUATION = byte_table(b"!\"'(),-./:;?[]_`{}~")


def repeated_in(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Marks the words that stand in three-word windows found twice or more in their text."""
    marks = np.zeros(len(words), bool)
    starts = np.flatnonzero(owners[2:] == owners[:-2]) if len(words) > 2 else np.empty(0, np.int64)
    if len(starts):
        spread = int(words.max()) + 1
        windows = pd.factorize(words[starts] * spread + words[starts + 1])[0]
        windows = pd.factorize(windows * spread + words[starts + 2])[0]
        windows = pd.factorize(windows * (int(owners[-1]) + 1) + owners[starts])[0]
        again = starts[np.bincount(windows)[windows] > 1]
        for place in range(3):
            marks[again + place] = True
    return marks


def statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """The counts and features of each text; all are 0 for a text without words."""
    encoded = [x.encode("utf-8", "surrogatepass") for x in texts]
    data, starts = joined_bytes(encoded)
    count = {name: count_between(table[data], starts) for name, table in (("symbols", SYMBOLS), ("capitals", CAPITALS), ("digits", DIGITS), ("punctuation", PUNCTUATION))}
    word_chars = count_between(~SPACES[data] & (data & 0xC0 != 0x80), starts)
    lines = [[line for line in x.split(b"\n") if not line.isspace() and line] for x in encoded]
    n_lines = np.array([len(x) for x in lines])
    duplicate = n_lines - np.array([len(set(x)) for x in lines])
    split = pc.ascii_split_whitespace(pa.array(encoded, pa.binary()).view(pa.string()))
    owners, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    owners, words = owners[real.to_numpy(zero_copy_only=False)], words.filter(real)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    n_words = np.bincount(owners, minlength=len(texts))
    repeated = np.bincount(owners, repeated_in(codes, owners), len(texts)).astype(np.int64)
    distinct = np.bincount(pd.unique(codes * len(texts) + owners) % max(1, len(texts)), minlength=len(texts))
    per_word, per_char = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": count["symbols"], "n_dup_lines": duplicate, "n_repeat_words": repeated,
        "symbols": count["symbols"] / per_char, "duplicate_lines": duplicate / np.maximum(n_lines, 1), "repeated_words": repeated / per_word,
        "capitals": count["capitals"] / per_char, "digits": count["digits"] / per_char, "punctuation": count["punctuation"] / per_char,
        "word_length": word_chars / per_word, "line_words": n_words / np.maximum(n_lines, 1), "distinct_words": distinct / np.sqrt(per_word),
    }


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> BoostedTrees | None:
    """Learn from the ``quality`` labels of at most ``most_rows`` documents; None without both classes."""
    sample = labelled_sample(documents, labels, "quality", most_rows)
    kinds = ", ".join(f"{x} double" for x in FEATURES)

    def run(texts: list[str]) -> dict[str, np.ndarray]:
        found = statistics(texts)
        return {x: found[x] for x in FEATURES}

    by_id = map_texts(sample, "label", "text", run, kinds)
    rows, marks = features_and_labels(by_id, FEATURES)
    return fit_trees(rows, marks, FALLING) if 0 < marks.sum() < len(marks) else None


def judge_quality(documents: DataFrame, model: BoostedTrees | None, threshold: float = 0.5) -> DataFrame:
    """doc_id, the counts, base_failed, kept and score of each row.

    base_failed: fewer than 50 words, or over half of them in repeated windows.
    kept: not so, and the trees give a chance of good quality of ``threshold`` or
    more.  Without a model all texts score 1.  NULL counts as empty.
    """

    def run(texts: list[str]) -> dict[str, np.ndarray]:
        found = statistics(texts)
        score = model.probability(np.stack([found[x] for x in FEATURES], axis=1)) if model else np.ones(len(texts))
        failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        counts = {x.split()[0]: found[x.split()[0]] for x in COUNTS.split(", ")}
        return counts | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}

    return map_texts(documents, "doc_id", "text", run, f"{COUNTS}, base_failed boolean, kept boolean, score double")
