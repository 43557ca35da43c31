"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams, so an unseen misspelling shares most
of its vectors with the word it hides.  The vectors of a passage's words are
averaged and a linear softmax tells toxic from other passages.  Embeddings and
softmax are trained together with numpy.  A document is as toxic as its worst
passage; since labels only mark whole documents, training looks at all passages
first and then, step by step, at the passage that scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import mix64, small_batches

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE_WORDS = 20
# Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 1500
STEPS_ON_ALL, STEPS_ON_WORST = 50, 200
RATE, SOFTMAX_RATE = 3.0, 0.1
THRESHOLD = 0.7
# Distinct words whose contribution one Python worker remembers; beyond it, it starts afresh.
MAX_REMEMBERED = 600_000
_EDGES = ".,;:!?\"'()[]"


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word number) of every character n-gram of ``<word>`` in lower case without edge punctuation."""
    marked = [f"<{w.lower().strip(_EDGES)}>" for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(m) for m in marked], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    buckets, owners = [], []
    for n in NGRAMS:
        key = np.zeros(max(len(points) - n + 1, 0), np.uint64)
        for k in range(n):
            key = key * np.uint64(0x100000001B3) + points[k : k + len(key)]
        whole = owner[: len(key)] == owner[n - 1 : n - 1 + len(key)]
        buckets.append((mix64(key[whole], n) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[: len(key)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class Model:
    """``weight`` is every bucket's embedding times the softmax's toxic-minus-other direction."""

    weight: np.ndarray
    bias: float

    def contributions(self, words: list[str]) -> np.ndarray:
        """What each word adds to the score of its passage."""
        bucket, owner = subwords(words)
        size = np.maximum(np.bincount(owner, minlength=len(words)), 1)
        return np.bincount(owner, self.weight[bucket], len(words)) / size / PASSAGE_WORDS

    def score(self, contributions: np.ndarray) -> float:
        """Softmax probability of the worst passage of a text, given its words' contributions in order."""
        starts = np.arange(0, max(len(contributions), 1), PASSAGE_WORDS)
        worst = np.add.reduceat(contributions, starts).max() if len(contributions) else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50))))


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit embeddings and softmax on labelled texts; without examples of both classes nothing scores as toxic."""
    label = np.array(toxic, float)
    if not 0 < label.sum() < len(label):
        return Model(np.zeros(BUCKETS), -2.0)
    index: dict[str, int] = {}
    word, passage, document = [], [], []
    for number, text in enumerate(texts):
        words = text.split() or [""]
        word.append(np.array([index.setdefault(w, len(index)) for w in words], np.int64))
        part = np.arange(len(words)) // PASSAGE_WORDS
        passage.append(part + len(document))
        document.extend([number] * (int(part[-1]) + 1))
    word, passage, document = np.concatenate(word), np.concatenate(passage), np.array(document)
    bucket, owner = subwords(list(index))
    share = 1.0 / np.maximum(np.bincount(owner, minlength=len(index)), 1) / PASSAGE_WORDS

    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(2)
    seen_vectors, seen_softmax, seen_bias = np.full((BUCKETS, 1), 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)
    balance = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
    per_document = np.bincount(document)
    for step in range(STEPS_ON_ALL + STEPS_ON_WORST):
        direction = softmax[:, 1] - softmax[:, 0]
        added = np.bincount(owner, (vectors @ direction)[bucket], len(index)) * share
        logit = np.bincount(passage, added[word], len(document)) + bias[1] - bias[0]
        if step < STEPS_ON_ALL:
            weight = balance[document] / per_document[document]
        else:
            order = np.lexsort((logit, document))
            worst = order[np.append(document[order][1:] != document[order][:-1], True)]
            weight = np.zeros(len(document))
            weight[worst] = balance[document[worst]]
        error = weight * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - label[document])
        by_word = np.bincount(word, error[passage], len(index)) * share
        by_bucket = np.bincount(bucket, by_word[owner], BUCKETS)
        to_softmax = by_bucket @ vectors
        to_softmax = np.stack([-to_softmax, to_softmax], 1)
        to_vectors = by_bucket[:, None] * direction
        to_bias = np.array([-error.sum(), error.sum()])
        seen_vectors += (to_vectors**2).mean(1, keepdims=True)
        seen_softmax += to_softmax**2
        seen_bias += to_bias**2
        vectors -= RATE * to_vectors / np.sqrt(seen_vectors.max())
        softmax -= SOFTMAX_RATE * to_softmax / np.sqrt(seen_softmax)
        bias -= SOFTMAX_RATE * to_bias / np.sqrt(seen_bias)
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Train on at most ``per_class`` labelled documents of each class, drawn by a hash of their id."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    draw = lambda label: known.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
    sample = F.broadcast(draw(0).unionByName(draw(1)).dropDuplicates(["_id"]))
    rows = docs.join(sample, F.col("doc_id") == F.col("_id")).select("_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["_id", "text"])
    return train(rows["text"].fillna("").tolist(), rows["toxic"].tolist())


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    Null and empty texts score by the model's bias alone.  Rows are scored one by one.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = shared.value, {}
        for batch in small_batches(batches):
            texts = [(t or "").split() for t in batch.column("text").to_pylist()]
            fresh = list({w for words in texts for w in words if w not in known})
            if len(known) + len(fresh) > MAX_REMEMBERED:
                known.clear()
                fresh = list({w for words in texts for w in words})
            if fresh:
                known.update(zip(fresh, fitted.contributions(fresh).tolist()))
            scores = np.array([fitted.score(np.array(list(map(known.__getitem__, words)), float)) for words in texts])
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")
