"""Quality scores from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse random vector, and a word's
meaning is the sum of the vectors of its neighbours over a sample of texts.
Words are hashed into a table of fixed size, so unseen words have a vector too.
A document's vector pools those of its words: their mean, and the mean of the
products of neighbouring words' vectors, which tells repetition from variety.
A network with one hidden layer, written in numpy, scores the pooled vector; a
temperature fitted on texts it has not seen calibrates its probabilities.

Results: NULL and empty texts pool to a zero vector and get its score.  A NULL
doc_id belongs to no held-out fold and is never learned from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.llm.common import hash_sample

N_WORDS = 1 << 15
N_DIMS = 48
_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_BLOCK = 1 << 16


def word_ids(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Rows of the vector table for the words, numbers and runs of marks of a
    text, in order.  Runs of capitals keep their case as one common form."""
    ids = []
    for token in _TOKEN.findall(text or ""):
        i = known.get(token)
        if i is None:
            form = "*" + token.lower() if len(token) > 1 and token.isupper() else token.lower()
            i = zlib.crc32(form.encode("utf-8", "replace")) % N_WORDS
            if len(known) < 1 << 18:
                known[token] = i
        ids.append(i)
    return np.array(ids, dtype=np.int32)


def index_vectors() -> np.ndarray:
    """A sparse random vector of length 1 for each row of the table."""
    draw = np.random.default_rng(17)
    signs = draw.choice([-1.0, 0.0, 1.0], p=[1 / 12, 10 / 12, 1 / 12], size=(N_WORDS, N_DIMS))
    signs[np.arange(N_WORDS), draw.integers(0, N_DIMS, N_WORDS)] = 1.0
    return (signs / np.linalg.norm(signs, axis=1, keepdims=True)).astype(np.float32)


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Index vectors plus the summed index vectors of the two neighbours on
    either side over the sample, each scaled to length 1."""
    base = index_vectors()
    context = np.zeros_like(base)
    for ids in texts:
        for gap in (1, 2):
            np.add.at(context, ids[gap:], base[ids[:-gap]])
            np.add.at(context, ids[:-gap], base[ids[gap:]])
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return base + context / np.maximum(length, 1e-6)


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One vector for a document: mean word and mean product of neighbours."""
    total = np.zeros(2 * N_DIMS)
    for start in range(0, len(ids), _BLOCK):
        block = vectors[ids[start : start + _BLOCK + 1]]
        total[:N_DIMS] += block[:_BLOCK].sum(axis=0)
        total[N_DIMS:] += (block[:-1] * block[1:]).sum(axis=0)
    return total / max(len(ids), 1)


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def margin(self, pooled: np.ndarray) -> np.ndarray:
        x = np.clip((pooled - self.mean) / self.scale, -8, 8)
        h = np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.hidden)
        return np.column_stack([h, np.ones(len(h))]) @ self.output

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(pooled) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, width: int = 24, steps: int = 600) -> QualityModel:
    """Train on four fifths of the rows; fit the temperature on the others."""
    draw = np.random.default_rng(3)
    rest = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.zeros(len(x), dtype=bool)
    model = QualityModel(
        vectors,
        x.mean(axis=0),
        x.std(axis=0) + 1e-3,
        draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1] + 1, width)),
        np.zeros(width + 1),
    )
    z = np.clip((x[~rest] - model.mean) / model.scale, -8, 8)
    z, t = np.column_stack([z, np.ones(len(z))]), y[~rest]
    moments = [np.zeros_like(p) for p in (model.hidden, model.output) for _ in range(2)]
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(z), min(len(z), 512))
        h = np.tanh(z[chosen] @ model.hidden)
        h1 = np.column_stack([h, np.ones(len(h))])
        error = (1 / (1 + np.exp(-np.clip(h1 @ model.output, -30, 30))) - t[chosen]) / len(chosen)
        slope_out = h1.T @ error + 1e-4 * model.output
        slope_hidden = z[chosen].T @ (np.outer(error, model.output[:-1]) * (1 - h**2)) + 1e-4 * model.hidden
        for i, (weights, slope) in enumerate(((model.hidden, slope_hidden), (model.output, slope_out))):
            first, second = moments[2 * i], moments[2 * i + 1]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    if rest.any():
        margin, truth = model.margin(x[rest]), y[rest]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -margin, margin) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, max_context: int = 3000) -> QualityModel:
    """Fit from ``labels`` (doc_id, label 0 or 1): at most ``max_labelled``
    texts, of which the first ``max_context`` also teach the word vectors."""
    one_each = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))

    @F.pandas_udf("array<int>")
    def ids_of(texts: pd.Series) -> pd.Series:
        known: dict[str, int] = {}
        return pd.Series([word_ids(t, known) for t in texts])

    def sampled(limit: int) -> DataFrame:
        # Bounded by the parameters above.
        return docs.select("doc_id", "text").join(F.broadcast(hash_sample(one_each, limit)), "doc_id")

    contexts = sampled(max_context).select(ids_of("text").alias("ids")).toPandas()["ids"]
    vectors = word_vectors([np.asarray(i, dtype=np.int32) for i in contexts])
    rows = sampled(max_labelled).select("doc_id", "label", pooled_vector(docs.sparkSession, F.col("text"), vectors).alias("x"))
    rows = rows.orderBy("doc_id").toPandas()
    if rows.empty:
        return QualityModel(vectors, *(np.zeros(2 * N_DIMS), np.ones(2 * N_DIMS)), np.zeros((2 * N_DIMS + 1, 1)), np.zeros(2))
    return fit_network(np.stack(rows["x"]), rows["label"].to_numpy(dtype=float), vectors)


def pooled_vector(spark: SparkSession, text: Column, vectors: np.ndarray) -> Column:
    shared = spark.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def pooled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            yield pd.Series([pool(word_ids(t, known), shared.value) for t in texts])

    return pooled(text)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Probability that a text is labelled 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            model = shared.value
            pooled = [pool(word_ids(t, known), model.vectors) for t in texts]
            yield pd.Series(model.score(np.stack(pooled)) if pooled else [], dtype="float64")

    return scores(text)
