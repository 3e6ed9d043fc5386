"""Language identification with averaged hashed subwords and a linear softmax.

A text is the average of the embeddings of its subwords: the byte trigrams of the text in
lower case, hashed into a table. A linear layer and a softmax turn the average into
probabilities. Both are trained by stochastic gradient descent in numpy. A temperature
fitted on texts kept out of training makes the probabilities match how often they are
right, and a prediction below ``least_score`` is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Bytes as they are hashed: A-Z in lower case, everything up to a digit as one separator.
_FOLD = np.array([32 if b < 65 or 90 < b < 97 or 122 < b < 128 else b | 32 if b < 128 else b for b in range(256)], np.uint32)


def subwords(text: bytes) -> np.ndarray:
    """The hashes of all byte trigrams of a text, with a separator at either end."""
    b = _FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    return ((b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(9)) % np.uint32(BUCKETS)


@dataclass(frozen=True)
class Model:
    labels: tuple[str, ...]
    scores: np.ndarray  # subword -> score of each label: the embedding table times the linear layer
    bias: np.ndarray
    temperature: float

    def logits(self, text: bytes) -> np.ndarray:
        counts = np.bincount(subwords(text), minlength=BUCKETS)
        return counts @ self.scores / max(1, counts.sum()) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        p = softmax(self.logits(text) / self.temperature)
        best = int(np.argmax(p))
        return self.labels[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: Sequence[str], labels: Sequence[str], dims: int = 16, rounds: int = 6, rate: float = 2.0, seed: int = 7) -> Model:
    """Fit a model on labelled texts; every fifth text is kept out and used for the temperature.

    With no texts the model knows no label and predicts ``und``.
    """
    names = tuple(sorted(set(labels)))
    if not names:
        return Model((UNKNOWN,), np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    rng = np.random.default_rng(seed)
    target = np.array([names.index(x) for x in labels])
    grams = [np.unique(subwords(t.encode()), return_counts=True) for t in texts]
    table, layer, bias = rng.normal(0, 0.1, (BUCKETS, dims)), rng.normal(0, 0.1, (dims, len(names))), np.zeros(len(names))
    held = np.arange(len(texts)) % 5 == 4
    for step in range(rounds):
        for i in rng.permutation(np.flatnonzero(~held)):
            ids, n = grams[i]
            if not len(ids):
                continue
            share = n / n.sum()
            mean = share @ table[ids]
            error = softmax(mean @ layer + bias)
            error[target[i]] -= 1
            slope = rate / (1 + step)
            pull = layer @ error
            layer -= slope * 0.1 * np.outer(mean, error)
            bias -= slope * 0.01 * error
            table[ids] -= slope * len(ids) ** 0.5 * np.outer(share, pull)
    model = Model(names, table @ layer, bias, 1.0)
    kept_out = np.flatnonzero(held)
    if not len(kept_out):
        return model
    logits = np.array([model.logits(texts[i].encode()) for i in kept_out])

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(kept_out)), target[kept_out]] + 1e-12).mean()

    return Model(names, model.scores, bias, float(min(np.geomspace(0.05, 20, 60), key=loss)))


def identify(text: Column, model: Model, least_score: float = 0.5) -> Column:
    """A struct (lang, score, rejected) for every text.

    NULL and texts without a letter are ``und`` with score 0 and rejected. A low score is
    only marked as rejected; ``lang`` still names the likeliest language.
    """
    result = T.StructType.fromDDL("lang string, score double")

    @F.arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict((t.as_py() or "").encode()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    lettered = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    found = predict(text)
    return F.when(lettered, F.struct(found["lang"].alias("lang"), found["score"].alias("score"), (found["score"] < least_score).alias("rejected"))) \
        .otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")))
