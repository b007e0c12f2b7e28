"""Toxicity of texts from subword embeddings.

A passage of a few dozen words is the average of the embeddings of its character n-grams,
with a linear softmax on top; embeddings and softmax are learned together. Misspelt and
inflected words share n-grams with the words seen in training. A document is as toxic as
its worst passage, so that a few insults count as much in a long text as in a short one.
As labels tell only about whole documents, training goes by rounds: it fits the passages
that score highest in each document so far, then scores all passages anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibitz.llm.hashing import IS_SPACE, LOWER, RangeHashes, mix, text_bytes

BUCKET_BITS = 17
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 8


def passage_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of every passage of a text, and where each passage
    starts among them. An n-gram lies within a word and the white space on either side."""
    raw = LOWER[text_bytes(text)]
    data = np.concatenate([[32], raw, [32]]).astype(np.uint8)
    space = IS_SPACE[data]
    data[space] = 32
    word = np.cumsum(space[:-1] & ~space[1:])  # number of the word that a byte belongs to, from 1
    hashes, edges = RangeHashes(data), np.cumsum(np.concatenate([[0], space]))
    found, owner = [], []
    for k in GRAMS:
        n = len(data) - k + 1
        if n <= 0:
            continue
        inner = edges[k - 1:k - 1 + n] - edges[1:1 + n]  # white space other than at the ends
        at = np.flatnonzero(inner == 0)
        found.append(mix(hashes.of(at, at + k)) >> np.uint64(64 - BUCKET_BITS))
        owner.append((np.maximum(word[at], 1) - 1) // PASSAGE_WORDS)
    grams, owner = np.concatenate(found or [np.empty(0, np.uint64)]), np.concatenate(owner or [np.empty(0, int)])
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return grams[order].astype(np.int32), starts


@dataclass
class SubwordModel:
    embeddings: np.ndarray
    weights: np.ndarray
    bias: float

    def passage_logits(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.array([self.bias])
        per_gram = self.embeddings @ self.weights
        return self.average(per_gram, grams, starts) + self.bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How toxic the worst passage of each text is, from 0 to 1."""
        logits = [max(self.passage_logits(*passage_grams(part)).max() for part in _parts(t or "")) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, dtype=np.float64), -500, 500)))

    def folded(self) -> SubwordModel:
        """The same model with one number for each n-gram."""
        return SubwordModel((self.embeddings @ self.weights)[:, None], np.ones(1), self.bias)

    @staticmethod
    def average(per_gram, grams, starts):
        sizes = np.diff(np.append(starts, len(grams)))
        return np.add.reduceat(per_gram[grams], starts) / sizes


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 8,
          rounds: int = 10, steps: int = 30, rate: float = 0.05, decay: float = 1e-6, seed: int = 5) -> SubwordModel:
    """Embeddings and softmax weights for documents given as ``passage_grams``."""
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    params = [rng.normal(0, 0.1, (size, dimensions)), rng.normal(0, 1, dimensions), np.zeros(1)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    doc = np.repeat(np.arange(len(features)), [len(s) for _, s in features])
    firsts = np.flatnonzero(np.diff(doc, prepend=-1))
    within = np.arange(len(doc)) - np.repeat(firsts, np.diff(np.append(firsts, len(doc))))
    balance = np.full(len(features), 1 / max(1, len(features)))
    step = 0
    for round_ in range(rounds):
        if round_ == 0:
            logits = rng.random(len(doc))
        else:
            per_gram = params[0] @ params[1]
            logits = np.concatenate([SubwordModel.average(per_gram, *f) for f in features])
        order = np.lexsort((-logits, doc))
        most = np.where(labels[doc] == 1, 1, 3) if round_ else 24
        chosen = np.sort(order[within < most])
        y, per_doc = labels[doc[chosen]], np.bincount(doc[chosen], minlength=len(features))
        share = balance[doc[chosen]] / per_doc[doc[chosen]]
        passages = [features[d][0][slice(*np.append(features[d][1], len(features[d][0]))[k:k + 2])]
                    for d, k in zip(doc[chosen].tolist(), within[chosen].tolist())]
        n = np.array([len(p) for p in passages])
        own, cuts = np.concatenate(passages), np.cumsum(n) - n
        for _ in range(steps if round_ else 5):
            step += 1
            # Averages enter the softmax linearly, so each n-gram's share of it is one number.
            logits = np.add.reduceat((params[0] @ params[1])[own], cuts) / n + params[2][0]
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) * share
            pull = np.bincount(own, weights=np.repeat(error / n, n), minlength=size)
            gradients = [pull[:, None] * params[1] + decay * params[0], pull @ params[0], np.array([error.sum()])]
            for p, g, m, v in zip(params, gradients, means, squares):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return SubwordModel(params[0], params[1], float(params[2][0]))


#: Longer texts are scored in parts, cut at white space.
PART_CHARS = 1 << 20


def _parts(text: str) -> Iterator[str]:
    while len(text) > PART_CHARS:
        cut = text.rfind(" ", PART_CHARS // 2, PART_CHARS)
        cut = cut if cut > 0 else PART_CHARS
        yield text[:cut]
        text = text[cut:]
    yield text


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 1_000, max_clean: int = 3_000,
                 seed: int = 5) -> SubwordModel:
    """A model fitted to ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    At most ``max_toxic`` and ``max_clean`` labelled rows are used, chosen by a seeded hash of
    their ids. One task trains, and only the finished model comes to the driver. Rows
    without a label or a text are left out; without rows of both labels, the model gives
    every text the share of toxic labels (one half if there are none at all).
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    order = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    sample = (known.where("toxic = 1").orderBy(*order).limit(max_toxic)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(max_clean)))
    texts = (docs.select("doc_id", "text").where("text IS NOT NULL")
             .join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))})
        features = [passage_grams(text) for _, _, text in rows]
        rows = [r for r, (_, starts) in zip(rows, features) if len(starts)]
        features = [f for f in features if len(f[1])]
        toxic = np.array([r[1] for r in rows], dtype=np.int64)
        if len(set(toxic.tolist())) == 2:
            model = train(features, toxic, seed=seed)
        else:
            share = (toxic.sum() + 0.5) / (len(toxic) + 1)
            model = SubwordModel(np.zeros((1 << BUCKET_BITS, 1)), np.zeros(1), float(np.log(share / (1 - share))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.embeddings.astype(np.float32).tobytes()], pa.binary()),
             pa.array([model.weights.astype(np.float64).tobytes()], pa.binary()), pa.array([model.bias])],
            names=["embeddings", "weights", "bias"])

    row = texts.repartition(1).mapInArrow(fit, "embeddings binary, weights binary, bias double").first()
    if row is None:
        return SubwordModel(np.zeros((1 << BUCKET_BITS, 1)), np.zeros(1), 0.0)
    weights = np.frombuffer(row.weights)
    return SubwordModel(np.frombuffer(row.embeddings, np.float32).reshape(-1, len(weights)), weights, row.bias)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """doc_id, score (0 to 1, of the worst passage) and predicted (1 from a score of 0.5) of
    every row of ``docs`` (doc_id, text). A null or empty text gets the model's base score;
    other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model.folded())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = own.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32), pa.int32())],
                names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, predicted int")


def without_toxic(docs: DataFrame, model: SubwordModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text, any others) whose score is below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model.folded())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return docs.where(score("text") < limit)
