"""Toxicity scores from subword embeddings, so that misspellings resemble what they misspell.

A word is the bag of its character n-grams, each with a trained vector. The
vectors of a passage are averaged and go into a linear softmax; vectors and
softmax are trained together. A few words make a long text toxic, so texts are
scored by their most toxic passage, and each toxic training text teaches
through that passage too.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
BUCKETS = 1 << 16
SIZE = 4
PASSAGE = 12
#: Distinct training texts at most, of each label; their first words by hash order are not cut.
SAMPLE = 1500
KEPT_WORDS = 1 << 18


def subwords(word: str) -> np.ndarray:
    """Buckets of a word and its n-grams of 3 to 5 characters, with marks at its ends."""
    marked = f"<{word}>"
    grams = {marked, *(marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1))}
    return np.array([crc32(g.encode()) % BUCKETS for g in sorted(grams)], dtype=np.int64)


class SubwordModel:
    """Vectors of subword buckets, and softmax weights for two classes."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (BUCKETS, SIZE))
        self.weights = rng.normal(0, 0.1, (SIZE, 2))
        self.bias = np.zeros(2)

    def train(self, texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.5, batch: int = 256) -> SubwordModel:
        rng = np.random.default_rng(2)
        words: dict[str, np.ndarray] = {}
        passages, owner = [], []
        for i, text in enumerate(texts):
            found = WORD.findall(text.lower())
            for at in range(0, len(found), PASSAGE):
                passages.append(np.concatenate([words[w] if w in words else words.setdefault(w, subwords(w)) for w in found[at : at + PASSAGE]]))
                owner.append(i)
        target, owner = np.array(labels)[owner] if owner else np.zeros(0, int), np.array(owner, dtype=int)
        use = np.arange(len(passages))
        squares = np.full(BUCKETS, 1e-8)
        for epoch in range(epochs):
            if epoch >= 2:
                # From here on a toxic text teaches by its most toxic passage only.
                score = np.concatenate([self._odds(passages[i : i + 4096]) for i in range(0, len(passages), 4096)] or [np.zeros(0)])
                order = np.lexsort((-score, owner))
                top = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
                use = np.concatenate([np.flatnonzero(target == 0), np.repeat(top[target[top] == 1], 4)])
            for part in np.array_split(rng.permutation(use), max(1, len(use) // batch)):
                if not len(part):
                    continue
                ids = np.concatenate([passages[i] for i in part])
                sizes = np.array([len(passages[i]) for i in part])
                mean = np.add.reduceat(self.vectors[ids], np.cumsum(sizes) - sizes) / sizes[:, None]
                logits = mean @ self.weights + self.bias
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                error = p / p.sum(axis=1, keepdims=True) - np.eye(2)[target[part]]
                step = np.repeat(error @ self.weights.T / sizes[:, None], sizes, axis=0)
                self.weights -= rate * mean.T @ error / len(part)
                self.bias -= rate * error.mean(axis=0)
                np.add.at(squares, ids, (step**2).mean(axis=1))
                np.add.at(self.vectors, ids, -0.1 * step / np.sqrt(squares[ids])[:, None])
        return self

    def _odds(self, passages: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(p) for p in passages])
        each = (self.vectors @ (self.weights[:, 1] - self.weights[:, 0]))[np.concatenate(passages)]
        return np.add.reduceat(each, np.cumsum(sizes) - sizes) / sizes + self.bias[1] - self.bias[0]


class Scorer(dict):
    """Each word's share of a passage's log odds; the model is linear, so shares add up."""

    def __init__(self, odds: np.ndarray, start: float):
        super().__init__()
        self.odds, self.start = odds, start

    def __missing__(self, word: str) -> tuple[float, int]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = subwords(word)
        self[word] = share = (float(self.odds[ids].sum()), len(ids))
        return share

    def score(self, text: str) -> float:
        """The highest probability among all passages of a text; overlapping by half, so none is split."""
        shares = np.array([self[w] for w in WORD.findall(text.lower())] or [(0.0, 1)])
        sums = np.concatenate([[[0.0, 0.0]], np.cumsum(shares, axis=0)])
        first = np.arange(0, max(1, len(shares) - PASSAGE // 2), PASSAGE // 2)
        total = sums[np.minimum(first + PASSAGE, len(shares))] - sums[first]
        odds = float((total[:, 0] / total[:, 1]).max()) + self.start
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def learned(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> SubwordModel:
    """Train on at most ``SAMPLE`` distinct texts of each label, chosen by hash.

    ``docs`` has ``id_col`` and ``text``, ``labels`` has ``id_col`` and ``toxic``.
    Texts are chosen by their hashes alone; only the chosen ones are moved.
    """
    hashed = docs.select(id_col, F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    first = hashed.select(id_col, "hash").join(labels.select(id_col, "toxic"), id_col).groupBy("toxic", "hash").agg(F.min(id_col).alias(id_col))
    lowest = lambda label: first.where(F.col("toxic") == label).orderBy("hash").limit(SAMPLE)
    # At most SAMPLE rows of each label, so any executor can hold them.
    chosen = F.broadcast(lowest(0).unionByName(lowest(1)))
    rows = hashed.join(chosen, [id_col, "hash"]).groupBy("toxic", "hash").agg(F.min("text").alias("text")).orderBy("toxic", "hash").collect()
    return SubwordModel().train([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity(text: Column, model: SubwordModel) -> Column:
    """The probability, 0 to 1, that a whole text is toxic; NULL counts as empty."""
    odds = (model.vectors @ (model.weights[:, 1] - model.weights[:, 0])).astype(np.float32)
    start = float(model.bias[1] - model.bias[0])
    scorers: list[Scorer] = []

    def scores(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(odds, start))
        return pa.array([scorers[0].score(t.as_py() or "") for t in texts], pa.float64())

    return F.arrow_udf(scores, "double")(text)
