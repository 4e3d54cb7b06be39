"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label.  Every
passage is encoded, a gated attention unit learns how much each passage
matters, and the weighted sum of the encodings is scored.

The model is fitted with NumPy on a bounded sample of labelled documents and
then sent to the tasks, where Spark scores every whole text.

Edge cases: a null or empty text is one empty passage and gets a score too;
labels other than 0 and 1 don't train; with one label only, or none, every
document gets that label's share (0.5 for none); an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 1024
PAIR_BINS = 128
FEATURES = 256 + PAIR_BINS + 3
SAMPLE = 6000              # labelled documents that the model is fitted on
SAMPLE_BYTES = 200_000     # longer documents are scored but not fitted on
ENCODING, GATE = 24, 12
STEPS, BATCH, RATE, DECAY = 600, 256, 0.01, 1e-4
SEED = 11


def passage_features(text: bytes | None) -> np.ndarray:
    """One row per passage: how often each byte and hashed byte pair occurs,
    and the passage's word length, repeated words and size."""
    data = np.frombuffer(text or b"\0", np.uint8)
    count = -(-len(data) // PASSAGE_BYTES)
    passage = np.arange(len(data)) // PASSAGE_BYTES
    size = np.bincount(passage, minlength=count)[:, None]
    singles = np.bincount(passage * 256 + data, minlength=count * 256).reshape(count, 256)
    pair = (data[:-1].astype(np.int64) * 31 + data[1:]) % PAIR_BINS
    pairs = np.bincount(passage[1:] * PAIR_BINS + pair,
                        minlength=count * PAIR_BINS).reshape(count, PAIR_BINS)
    words = []
    for at in range(0, len(data), PASSAGE_BYTES):
        found = (text or b"")[at:at + PASSAGE_BYTES].lower().split()
        words.append((len(found), len(set(found))))
    total, distinct = np.array(words, np.float64).reshape(-1, 2).T
    return np.column_stack([np.sqrt(singles / size), np.sqrt(pairs / size),
                            np.log1p(size[:, 0] / (total + 1)), distinct / (total + 1),
                            size[:, 0] / PASSAGE_BYTES]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Weights of the passage encoder, the gated attention and the score."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray) -> None:
        rng = np.random.default_rng(SEED)
        self.mean, self.scale = mean, scale
        self.weights = {
            "encode": rng.normal(0, len(mean) ** -0.5, (len(mean), ENCODING)),
            "shift": np.zeros(ENCODING),
            "value": rng.normal(0, ENCODING ** -0.5, (ENCODING, GATE)),
            "gate": rng.normal(0, ENCODING ** -0.5, (ENCODING, GATE)),
            "attend": rng.normal(0, GATE ** -0.5, GATE),
            "score": np.zeros(ENCODING), "base": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``x``: standardised passages; ``starts``: each document's first."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
        e = (value * gate) @ w["attend"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return {"h": h, "value": value, "gate": gate, "a": a, "z": z,
                "p": sigmoid(z @ w["score"] + w["base"]), "sizes": sizes}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        h, a, sizes = f["h"], f["a"], f["sizes"]
        off = (f["p"] - y) / len(y)
        dz = np.repeat(off[:, None] * w["score"], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dvalue = de[:, None] * w["attend"] * f["gate"] * (1 - f["value"] ** 2)
        dgate = de[:, None] * w["attend"] * f["value"] * f["gate"] * (1 - f["gate"])
        dh = (a[:, None] * dz + dvalue @ w["value"].T + dgate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ dh, "shift": dh.sum(axis=0), "value": h.T @ dvalue,
                "gate": h.T @ dgate, "attend": (f["value"] * f["gate"]).T @ de,
                "score": f["z"].T @ off, "base": off.sum(keepdims=True)}

    def standardised(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scores of documents given as passage features."""
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        return self.forward(self.standardised(np.concatenate(texts)), starts)["p"]


def fit(texts: list[np.ndarray], y: np.ndarray) -> AttentionModel:
    """Adam on the log loss of random batches of documents."""
    every = np.concatenate(texts)
    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 1e-3)
    texts = [model.standardised(t) for t in texts]
    rng = np.random.default_rng(SEED)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(texts), min(BATCH, len(texts)))
        batch = [texts[i] for i in chosen]
        starts = np.cumsum([0, *map(len, batch)])[:-1]
        for k, g in model.gradients(np.concatenate(batch), starts, y[chosen]).items():
            g = g + DECAY * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            move = (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
            model.weights[k] = (model.weights[k] - RATE * (1 - step / (STEPS + 1)) * move).astype(np.float32)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str = "text",
                    label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """(text, label) of the documents that :func:`fit_quality` would choose:
    each distinct text counts once a label, so copies can't fill the sample.

    Documents meet their labels by key, hash and size alone.  Only the at most
    ``sample`` chosen keys are broadcast to fetch texts, so no text is shuffled.
    Rows that repeat a chosen key and text all come back.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("hash"))
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"),
                                                         F.col(label).alias("label"))
    chosen = (texts.where(F.octet_length(F.coalesce("text", F.lit(""))) <= SAMPLE_BYTES)
              .select("key", "hash").join(marks, "key")
              .groupBy("hash", "label").agg(F.min("key").alias("key"))
              .orderBy("hash", "label").limit(sample))
    return texts.join(F.broadcast(chosen), ["key", "hash"]).select(
        F.col("text").alias(text), F.col("label").alias(label))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality",
                sample: int = SAMPLE) -> AttentionModel | float:
    """Fit on at most ``sample`` distinct rows of ``labelled``, chosen by a hash
    of the text.  Returns a constant score if there is nothing to tell apart."""
    chosen = (labelled.where(F.col(label).isin(0, 1))
              .where(F.octet_length(F.coalesce(F.col(text), F.lit(""))) <= SAMPLE_BYTES)
              .select(F.col(text).cast("binary").alias("text"), F.col(label).cast("int").alias("y"))
              .distinct().orderBy(F.xxhash64("text"), "y").limit(sample))
    texts, y = [], []
    for row in chosen.toLocalIterator():
        texts.append(passage_features(row["text"]))
        y.append(row["y"])
    if len(set(y)) < 2:
        return float(y[0]) if y else 0.5
    return fit(texts, np.array(y, np.float32))


def quality_score(text: Column, model: AttentionModel | float) -> Column:
    """The chance, 0 to 1, that a whole text has label 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if isinstance(model, float):
                yield pd.Series(model, index=range(len(texts)), dtype="float64")
                continue
            scores = [float(model.predict([passage_features(t)])[0]) for t in texts]
            yield pd.Series(scores, dtype="float64")

    return score(text.cast("binary"))
