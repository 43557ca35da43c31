"""A text encoder that matches by meaning as well as by words.

Words that appear among the same other words get similar vectors, even if they
never appear together.  The vectors come from co-occurrence counts: for every word
of the vocabulary, how much more often than by chance each context word stands
near it, reduced to few dimensions by principal components.  A text is the average
of its words' vectors, rare words weighing more, beside the hashed words
themselves, so that exact terms still count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed, ship_package
from .retrieval import EMBEDDING_DIM

# Most frequent words that get a vector, and those of them that count as context.
VOCABULARY = 50_000
CONTEXTS = 1024
# Words whose counts of all contexts one task holds at a time.
PROFILES = 500
# Words on either side that belong to a word's context.
WINDOW = 6
# Dimensions of the word vectors, and their share in the similarity of two texts.
MEANING_DIM = 128
MEANING_SHARE = 0.5


def words(text: str | Column) -> Column:
    """Lower-case words (letters and digits) of a text in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _near(words_: str, at: str) -> Column:
    """The words within the window around position ``at``, without the word there."""
    before = F.slice(words_, F.greatest(F.col(at) - WINDOW, F.lit(0)) + 1, F.least(F.col(at), F.lit(WINDOW)))
    return F.concat(before, F.slice(words_, F.col(at) + 2, F.lit(WINDOW)))


class MeaningEncoder:
    """Learns word vectors from a corpus; encodes texts as ``dim`` floats of length 1 (0 for a text without known words)."""

    def __init__(self, dim: int = EMBEDDING_DIM, meaning_dim: int = MEANING_DIM, share: float = MEANING_SHARE):
        self.exact_dim, self.meaning_dim, self.share = dim - meaning_dim, meaning_dim, share
        # How much each word of the vocabulary weighs, how much any other word does, and the vectors.
        self.rarity: dict[str, float] = {}
        self.other = 0.0
        self.vectors: dict[str, np.ndarray] = {}

    def fit(self, corpus: DataFrame, col: str) -> "MeaningEncoder":
        texts = corpus.select(words(col).alias("words"))
        held = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("word").alias("texts"))
        # At most VOCABULARY rows reach the driver and the tasks.
        known = held.orderBy(F.desc("texts"), "word").limit(VOCABULARY).toPandas()
        known["rarity"] = np.log((texts.count() + 1) / (known["texts"] + 1)) + 0.1
        self.rarity = dict(zip(known["word"], known["rarity"]))
        # Words that the corpus lacks can match nothing; those beyond a full vocabulary are rare.
        self.other = float(known["rarity"].max()) if len(known) == VOCABULARY else 0.0
        if len(known) < 2:
            return self
        spark = corpus.sparkSession
        contexts = known.head(CONTEXTS).reset_index()[["index", "word"]]
        context = F.broadcast(spark.createDataFrame(contexts, "context int, near string"))
        vocabulary = F.broadcast(spark.createDataFrame(known[["word"]], "word string"))
        placed = texts.select("words", F.posexplode("words").alias("at", "word"))
        pairs = placed.select("word", F.explode(_near("words", "at")).alias("near")).groupBy("word", "near").agg(F.count("near").alias("n"))
        pairs = checkpointed(pairs.join(vocabulary, "word").join(context, "near").select("word", "context", "n"))
        size = len(contexts)
        near = pairs.groupBy("context").agg(F.sum("n").alias("n")).toPandas()
        # Frequent context words are damped, so that rare ones do not dominate.
        chance = np.zeros(size)
        chance[near["context"]] = near["n"] ** 0.75
        chance /= chance.sum() or 1.0

        def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Profiles are long, so only some are held at once.
                for start in range(0, batch.num_rows, PROFILES):
                    part, rows = batch.slice(start, PROFILES).to_pandas(), []
                    for at, n in zip(part["context"], part["n"]):
                        row = np.zeros(size)
                        row[at] = np.maximum(np.log(n / n.sum() / chance[at]), 0)
                        rows.append(row)
                    yield pa.RecordBatch.from_pydict({"word": part["word"].to_numpy(), "profile": rows})

        profiles = pairs.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("p")).select("word", "p.context", "p.n")
        profiles = profiles.mapInArrow(profile, "word string, profile array<double>")
        profiles = checkpointed(profiles.select("word", array_to_vector("profile").alias("profile")))
        if profiles.limit(2).count() < 2:
            return self
        dims = min(self.meaning_dim, size)
        reduced = PCA(k=dims, inputCol="profile", outputCol="v").fit(profiles).transform(profiles)
        reduced = reduced.select("word", vector_to_array("v").alias("v")).toPandas()
        v = np.zeros((len(reduced), self.meaning_dim))
        v[:, :dims] = np.stack(reduced["v"].to_numpy())
        v -= v.mean(0)
        v /= np.maximum(np.linalg.norm(v, axis=1), 1e-9)[:, None]
        self.vectors = dict(zip(reduced["word"], v.astype("float32")))
        return self

    def transform(self, df: DataFrame, col: str, out: str = "embedding") -> DataFrame:
        """``df`` with the vector of each text of ``col``; chunks and questions share one encoder."""
        ship_package(df.sparkSession)
        model = df.sparkSession.sparkContext.broadcast((self.rarity, self.other, self.vectors))
        exact_dim, meaning_dim, share = self.exact_dim, self.meaning_dim, self.share

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield _text_vectors(texts, *model.value, exact_dim, meaning_dim, share)

        return df.withColumn(out, encode(words(col)))


def _unit(v: np.ndarray) -> np.ndarray:
    return v / (np.linalg.norm(v) or 1.0)


def _text_vectors(
    texts: pa.Array, rarity: dict[str, float], other: float, vectors: dict[str, np.ndarray], exact_dim: int, meaning_dim: int, share: float
) -> pa.Array:
    """The vector of each text, given as a list of words; words become Python objects for one text at a time."""
    rows = np.zeros((len(texts), exact_dim + meaning_dim), "float32")
    for i, text in enumerate(texts):
        exact, meaning = np.zeros(exact_dim), np.zeros(meaning_dim)
        for word, n in Counter(text.as_py()).items():
            weight = n * rarity.get(word, other)
            place = zlib.crc32(word.encode())
            # Half of the words count negative, so that words that share a place do not add up.
            exact[place // 2 % exact_dim] += weight if place % 2 else -weight
            if word in vectors:
                meaning += weight * vectors[word]
        rows[i] = _unit(np.concatenate([(1 - share) ** 0.5 * _unit(exact), share**0.5 * _unit(meaning)]))
    ends = np.arange(len(rows) + 1, dtype="int32") * rows.shape[1]
    return pa.ListArray.from_arrays(ends, rows.ravel())
