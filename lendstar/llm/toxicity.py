"""Toxicity scores: boosted trees over a few dense features, calibrated so that
a score is the share of toxic texts among those that score alike."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.boosting import BoostedTrees, features_and_labels, fit_trees, labelled_sample
from lendstar.llm.quality import CAPITALS, PUNCTUATION, SPACES, byte_table
from lendstar.llm.texts import count_between, joined_bytes, keep_texts, map_texts, slices
from lendstar.sources.tables import materialize

# Words that demean a person, and coarse words and threats.  Words of other
# languages and newer ones are learned from the labels.
INSULTS = frozenset(
    """idiot idiots stupid moron morons loser losers pathetic disgusting worthless trash scum clown clowns dumb fool fools
    imbecile jerk coward liar filthy garbage vermin ugly creep retard retarded degenerate parasite""".split()
)
COARSE = frozenset(
    """damn crap bastard bastards bitch shit bullshit fuck fucking asshole arse dickhead whore slut kill die hate""".split()
)
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta vous votre tú ti te usted ustedes".split())
NEAR = 5

# All ASCII but letters, and digits and signs that stand for letters.
NO_LETTERS = {x: " " for x in range(128) if not chr(x).isalpha()}
DISGUISES = NO_LETTERS | dict(zip(map(ord, "013457@$"), "oieastas")) | dict.fromkeys(map(ord, ".-_*'"))
STEM_SIZES = range(3, 9)
SHOUTS = byte_table(b"!?")

FEATURES = ["insults", "insult_density", "learned", "learned_density", "coarse_density", "near_you", "disguised_density", "capitals", "punctuation", "shouts"]
RISING = dict.fromkeys(range(7), 1)
SAMPLE_ROWS = 10_000


class StemLexicon(dict):
    """Maps a word to whether it begins with a learned stem."""

    def __init__(self, stems: frozenset[str], most_words: int = 400_000):
        self.stems, self.most = stems, most_words

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = any(word[:n] in self.stems for n in STEM_SIZES)
        return found

    def __reduce__(self):
        return StemLexicon, (self.stems, self.most)


def split_words(text: str) -> list[str]:
    return text.lower().translate(NO_LETTERS).split()


def word_features(text: str, learned: StemLexicon) -> list[float]:
    words = split_words(text)
    scale = 100 / max(1, len(words))
    places = [] if INSULTS.isdisjoint(words) else [i for i, x in enumerate(words) if x in INSULTS]
    stems = list(map(learned.__getitem__, words)) if learned.stems else []
    n_stems = sum(stems)
    coarse = 0 if COARSE.isdisjoint(words) else sum(map(COARSE.__contains__, words))
    bad = places + [i for i, x in enumerate(stems) if x] if n_stems else places
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in bad)
    plain = text.lower().translate(DISGUISES).split()
    disguised = 0 if INSULTS.isdisjoint(plain) else max(0, sum(map(INSULTS.__contains__, plain)) - len(places))
    return [len(places), len(places) * scale, n_stems, n_stems * scale, coarse * scale, near / max(1, len(bad)), disguised * scale]


def toxicity_features(texts: list[str], learned: StemLexicon) -> np.ndarray:
    """(texts, features); all are 0 for a text without words."""
    data, starts = joined_bytes([x.encode("utf-8", "surrogatepass") for x in texts])
    chars = np.maximum(1, count_between(~SPACES[data], starts))
    signs = [count_between(x[data], starts) / chars for x in (CAPITALS, PUNCTUATION, SHOUTS)]
    return np.column_stack([np.array([word_features(x, learned) for x in texts], np.float64).reshape(-1, 7), *signs])


def learn_stems(sample: DataFrame, surprise: float = 15.0, most: int = 2000) -> frozenset[str]:
    """Beginnings of words that toxic texts of the sample have far more often.

    A stem counts if the share of toxic texts among those that have it is half
    or more, and ``surprise``, the log likelihood ratio of that share against
    the common one, is reached.  At most the ``most`` strongest are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = (Counter(), Counter())
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                counts[label].update({x[:n] for x in set(split_words(text or "")) for n in STEM_SIZES if n <= len(x)})
            stems = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([x[s] for s in stems], pa.int64()) for x in counts)], names=["stem", "clean", "toxic"]
            )

    rows = sample.groupBy("label").count().collect()
    total = {x["label"]: x["count"] for x in rows}
    common = total.get(1, 0) / max(1, sum(total.values()))
    if not 0 < common < 1:
        return frozenset()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = F.col("toxic") * F.log(share / common) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - common))
    ).otherwise(0)
    found = (
        sample.select("text", "label")
        .mapInArrow(run, "stem string, clean bigint, toxic bigint")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") > F.col("clean"))
        .withColumn("ratio", ratio)
        .where(F.col("ratio") >= surprise)
        .orderBy(F.desc("ratio"), "stem")
        .limit(most)
    )
    return frozenset(x["stem"] for x in found.collect())


def rising_fit(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression by pooling adjacent violators: the mean score of each
    block and its share of label 1, which only rises."""
    blocks: list[list[float]] = []  # share, rows, sum of scores
    for score, label in sorted(zip(scores.tolist(), labels.tolist())):
        blocks.append([label, 1, score])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, n, x), (b, m, y) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, x + y]]
    return np.array([x / n for _, n, x in blocks]), np.array([share for share, _, _ in blocks])


@dataclass
class ToxicityModel:
    learned: StemLexicon
    trees: BoostedTrees
    raw: np.ndarray
    share: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return np.interp(self.trees.raw(toxicity_features(texts, self.learned)), self.raw, self.share)


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn from the ``toxic`` labels of at most ``most_rows`` documents; None without both classes.

    Scores are calibrated on rows that the trees behind them did not see: each
    half of the sample is scored by trees grown on the other.
    """

    sample = materialize(labelled_sample(documents, labels, "toxic", most_rows), "toxicity-sample")
    learned = StemLexicon(learn_stems(sample))

    def run(texts: list[str]) -> dict[str, np.ndarray]:
        return dict(zip(FEATURES, toxicity_features(texts, learned).T))

    rows, marks = features_and_labels(
        map_texts(sample, "label", "text", run, ", ".join(f"{x} double" for x in FEATURES)), FEATURES
    )
    if not 0 < marks.sum() < len(marks):
        return None
    half, raw = np.arange(len(marks)) % 2, np.zeros(len(marks))
    for side in (0, 1):
        raw[half == side] = fit_trees(rows[half != side], marks[half != side], RISING).raw(rows[half == side])
    return ToxicityModel(learned, fit_trees(rows, marks, RISING), *rising_fit(raw, marks))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted (1 from ``threshold`` on) of each row.

    Without a model all scores are 0.  NULL counts as empty.
    """

    def run(texts: list[str]) -> dict[str, np.ndarray]:
        score = model.score(texts) if model else np.zeros(len(texts))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(documents, "doc_id", "text", run, "score double, predicted int")


def keep_civil(documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """The rows, all columns unchanged, that score below ``threshold``."""
    return keep_texts(
        documents, "text", lambda texts: model.score([x or "" for x in texts]) < threshold if model else np.ones(len(texts), bool)
    )
