"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read in chunks of bytes, from both ends.  The network gives every
position a probability of each language, and a document gets the mean over all
its positions.  It is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.texts import keep_texts, map_texts

UNDETERMINED = "und"
CHUNK = 96
UNITS = 8
BLOCK = 4096  # chunks that run through the network together
SAMPLE_ROWS, EXCERPT = 6_000, 400
LETTER = regex.compile(r"\p{L}")


def sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def run_gates(weights: dict[str, np.ndarray], chars: np.ndarray, keep: list | None = None) -> list[np.ndarray]:
    """The state after each row of ``chars`` (steps, chunks); keep: gets what
    backpropagation needs."""
    state = np.zeros((chars.shape[1], UNITS), np.float32)
    states = []
    for row in chars:
        update = sigmoid(weights["in_update"][row] + state @ weights["update"])
        reset = sigmoid(weights["in_reset"][row] + state @ weights["reset"])
        inner = state @ weights["new"]
        new = np.tanh(weights["in_new"][row] + reset * inner)
        before, state = state, new + update * (state - new)
        if keep is not None:
            keep.append((row, before, update, reset, inner, new))
        states.append(state)
    return states


def gate_gradients(weights: dict[str, np.ndarray], kept: list, slopes: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Backpropagation through time, from the slope of the loss at each state."""
    out = {k: np.zeros_like(v) for k, v in weights.items()}
    carried = np.zeros_like(slopes[0])
    for (row, before, update, reset, inner, new), slope in zip(reversed(kept), reversed(slopes)):
        at = slope + carried
        d_update = at * (before - new) * update * (1 - update)
        d_new = at * (1 - update) * (1 - new * new)
        d_reset = d_new * inner * reset * (1 - reset)
        d_inner = d_new * reset
        for name, d in (("update", d_update), ("reset", d_reset), ("new", d_inner)):
            out[name] += before.T @ d
        for name, d in (("in_update", d_update), ("in_reset", d_reset), ("in_new", d_new)):
            np.add.at(out[name], row, d)
        carried = at * update + d_update @ weights["update"].T + d_reset @ weights["reset"].T + d_inner @ weights["new"].T
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    head: dict[str, np.ndarray]  # from both states to a score per language

    def label_positions(self, chars: np.ndarray) -> np.ndarray:
        """(steps, chunks, languages) probabilities for ``chars`` (steps, chunks)."""
        ahead, back = run_gates(self.forward, chars), run_gates(self.backward, chars[::-1])[::-1]
        scores = np.stack(ahead) @ self.head["forward"] + np.stack(back) @ self.head["backward"] + self.head["bias"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """(texts, languages) means over all positions; 0 for empty texts."""
        encoded = [x.encode("utf-8", "surrogatepass") for x in texts]
        sizes = np.array([len(x) for x in encoded])
        chunks = -(-sizes // CHUNK)
        owners = np.repeat(np.arange(len(texts)), chunks)
        padded = b"".join(x.ljust(n * CHUNK, b" ") for x, n in zip(encoded, chunks.tolist()))
        chars = np.frombuffer(padded, np.uint8).reshape(-1, CHUNK)
        last = np.cumsum(chunks)[sizes > 0] - 1
        real = np.full(len(chars), CHUNK)
        real[last] = (sizes[sizes > 0] - 1) % CHUNK + 1
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(chars), BLOCK):
            block, size = np.ascontiguousarray(chars[start : start + BLOCK].T), real[start : start + BLOCK]
            found = self.label_positions(block)
            found *= (np.arange(CHUNK)[:, None] < size)[:, :, None]
            np.add.at(total, owners[start : start + BLOCK], found.sum(axis=0))
        return total / np.maximum(sizes, 1)[:, None]

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its probability; ``und`` and 0 for NULL or no letter."""
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = np.array([bool(x and LETTER.search(x)) for x in texts])
        found = self.probabilities([x or "" for x in texts])
        best = found.argmax(axis=1)
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(best.tolist(), known.tolist())]
        return names, np.where(known, found[np.arange(len(texts)), best], 0)


def train(texts: list[str], marks: list[str], steps: int = 400, rows: int = 256, length: int = 64, rate: float = 0.01) -> LanguageModel:
    """Train on random pieces of the texts by Adam; every position is a case."""
    languages = sorted(set(marks))
    rng = np.random.default_rng(0)
    table = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    gates = lambda: {f"in_{x}": table(256, UNITS) for x in ("update", "reset", "new")} | {x: table(UNITS, UNITS) for x in ("update", "reset", "new")}
    head = {x: table(UNITS, len(languages)) for x in ("forward", "backward")} | {"bias": np.zeros(len(languages), np.float32)}
    model = LanguageModel(languages, gates(), gates(), head)
    if len(languages) < 2:
        return model
    encoded = [x.encode("utf-8", "surrogatepass").ljust(length, b" ") for x in texts]
    by_language = [np.flatnonzero(np.array(marks) == x) for x in languages]
    sides = (model.forward, model.backward, model.head)
    means = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in x.items()} for x in sides]
    for step in range(1, steps + 1):
        truth = rng.integers(0, len(languages), rows)  # languages weigh alike
        chosen = [encoded[rng.choice(by_language[x])] for x in truth]
        places = [int(rng.integers(0, len(x) - length + 1)) for x in chosen]
        chars = np.frombuffer(b"".join(x[a : a + length] for x, a in zip(chosen, places)), np.uint8).reshape(rows, length).T
        kept: tuple[list, list] = ([], [])
        ahead = np.stack(run_gates(model.forward, chars, kept[0]))
        back = np.stack(run_gates(model.backward, chars[::-1], kept[1])[::-1])
        slope = softmax(ahead @ head["forward"] + back @ head["backward"] + head["bias"])
        slope[:, np.arange(rows), truth] -= 1
        slope /= rows * length
        slopes = (
            gate_gradients(model.forward, kept[0], list(slope @ head["forward"].T)),
            gate_gradients(model.backward, kept[1], list(slope @ head["backward"].T)[::-1]),
            {"forward": np.einsum("tnu,tnl->ul", ahead, slope), "backward": np.einsum("tnu,tnl->ul", back, slope), "bias": slope.sum((0, 1))},
        )
        for weights, found, mean in zip(sides, slopes, means):
            for name, x in found.items():
                first, second = mean[name]
                first += 0.1 * (x - first)
                second += 0.01 * (x * x - second)
                weights[name] -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language(documents: DataFrame, most_rows: int = SAMPLE_ROWS, steps: int = 400) -> LanguageModel:
    """Learn from text and lang of at most ``most_rows`` ids, chosen by a hash of the
    id; of each, an excerpt of 400 characters from a random place.

    Only ids are sorted, in tasks, and only the chosen texts reach the driver,
    however many tasks read the table.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).distinct()
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    excerpt = F.struct(F.substring("text", place, F.lit(EXCERPT)).alias("text"), "lang")
    rows = usable.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(excerpt).alias("one")).select(F.xxhash64("doc_id").alias("turn"), "one.*")
    found: pd.DataFrame = rows.toPandas().sort_values(["turn", "text"], ignore_index=True)
    return train(found["text"].tolist(), found["lang"].tolist(), steps)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of each row, from the text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> dict[str, object]:
        names, score = shared.value.identify(texts)
        return {"lang_pred": names, "score": score}

    return map_texts(documents, "doc_id", "text", run, "lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows, all columns unchanged, whose language is found with a score of ``least`` or more.

    A model that has learned no language can't score texts; then only rows whose
    text is NULL or has no letter are dropped.
    """
    if not model.languages:
        return keep_texts(documents, "text", lambda texts: np.array([bool(x and LETTER.search(x)) for x in texts]))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return keep_texts(documents, "text", lambda texts: shared.value.identify(texts)[1] >= least)
