"""Toxicity scores by non-negative positive-unlabelled learning.

Toxic texts are confirmed one by one, while nobody lists harmless ones.  The
classifier therefore learns from confirmed toxic texts and from unlabelled text,
which holds some toxic texts itself.  With the share of toxic texts (the class
prior), the risk on harmless texts is that on unlabelled text less the share
that toxic texts add to it.  Where a flexible model drives that difference below
zero it overfits, and the step goes the other way (the non-negative estimator).

The model is linear over which words, and which beginnings of longer words, a
text has, of those whose share differs clearly between the two samples.  It is fitted with numpy on the driver from samples of bounded size;
scoring runs over whole texts, wherever they lie.

Results: NULL and empty texts get the score of a text without known words.  A
NULL doc_id belongs to no held-out fold and is never learned from.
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

N_FEATURES = 1 << 18
STEMS = (4, 6)
_LETTERS = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> np.ndarray:
    """Distinct features of a text, as sorted numbers below N_FEATURES."""
    words = set(_LETTERS.findall((text or "").lower()))
    words |= {w[:n] + "*" for w in words for n in STEMS if len(w) > n}
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % N_FEATURES for w in words), dtype=np.int32, count=len(words)))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        margin = self.bias + float(self.weights[features(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, clear: float = 4.0, decay: float = 1e-5
) -> ToxicityModel:
    """Fit by Adam on the whole sample.  Features whose shares among both kinds
    of text differ by fewer than ``clear`` standard errors keep the weight 0."""
    n_pos, n_unl = max(len(positive), 1), max(len(unlabelled), 1)
    among_pos, among_unl = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    for counts, sample in ((among_pos, positive), (among_unl, unlabelled)):
        for row in sample:
            counts[row] += 1
    share = (among_pos + among_unl) / (n_pos + n_unl)
    error = np.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_unl)) + 1e-9
    chosen = np.abs(among_pos / n_pos - among_unl / n_unl) > clear * error
    rows = [row[chosen[row]] for row in [*positive, *unlabelled]]
    flat = np.concatenate([*rows, np.empty(0, np.int32)])
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    is_pos = np.arange(len(rows)) < len(positive)
    weights = np.zeros(N_FEATURES + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = weights[-1] + np.bincount(text, weights[flat], minlength=len(rows))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_harmless = np.logaddexp(0, margin)
        harmless_risk = as_harmless[~is_pos].sum() / n_unl - prior * as_harmless[is_pos].sum() / n_pos
        harmless = np.where(is_pos, -prior * p / n_pos, p / n_unl)
        toxic = np.where(is_pos, prior * (p - 1) / n_pos, 0.0)
        slope = toxic + harmless if harmless_risk >= 0 else -harmless
        gradient = np.append(np.bincount(flat, slope[text], minlength=N_FEATURES), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    # Shift the scores so that unlabelled text has the toxic share it should.
    margin = np.bincount(text, weights[flat], minlength=len(rows))[~is_pos]
    low, high = -60.0, 60.0
    for _ in range(50):
        bias = (low + high) / 2
        too_many = len(margin) and (1 / (1 + np.exp(-np.clip(margin + bias, -30, 30)))).mean() > prior
        low, high = (low, bias) if too_many else (bias, high)
    return ToxicityModel(weights[:-1].astype(np.float32), float(bias if len(margin) else weights[-1]))


def _sampled_features(docs: DataFrame, ids: DataFrame, limit: int) -> list[np.ndarray]:
    @F.pandas_udf("array<int>")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    # The sample's ids are bounded by the parameter ``limit``.
    chosen = F.broadcast(hash_sample(ids, limit).select("doc_id"))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(extract("text").alias("f"))
    return [np.asarray(f, dtype=np.int32) for f in rows.toPandas()["f"]]


def train(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, held_out: Column | None = None, max_toxic: int = 2000, max_unlabelled: int = 8000
) -> ToxicityModel:
    """Fit from the texts named by ``toxic_ids`` and from documents in general,
    at most ``max_toxic`` and ``max_unlabelled`` of them, without those for
    which ``held_out`` (a condition on doc_id) is true."""
    if held_out is not None:
        docs, toxic_ids = docs.where(~held_out), toxic_ids.where(~held_out)
    positive = _sampled_features(docs, toxic_ids.select("doc_id").distinct(), max_toxic)
    unlabelled = _sampled_features(docs, docs.select("doc_id").distinct(), max_unlabelled)
    return fit_positive_unlabelled(positive, unlabelled, min(max(prior, 1e-4), 0.99))


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return scores(text)


def prior_of(labels: DataFrame, held_out: Column) -> float:
    """Share of toxic texts among the reviewed ones outside the held-out fold."""
    return labels.where(~held_out).agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.01
