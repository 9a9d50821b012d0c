"""The classifiers' formulas, written out plainly."""

import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from variantlab.llm import quality, toxicity


def soft(x):
    return max(x, 0) + math.log1p(math.exp(-abs(x)))


def risks(weights, bias, positive, unlabelled, prior):
    """Risk on toxic texts, and that on harmless ones as unlabelled text shows it."""

    def margins(rows):
        return [bias + sum(weights[f] for f in row) for row in rows]

    pos, unl = margins(positive), margins(unlabelled)
    as_toxic = prior * sum(soft(-m) for m in pos) / len(pos)
    harmless = sum(soft(m) for m in unl) / len(unl) - prior * sum(soft(m) for m in pos) / len(pos)
    return as_toxic, harmless


def drawn(draw, shares, n):
    return [np.array([f for f, share in enumerate(shares) if draw.random() < share], dtype=np.int32) for _ in range(n)]


def test_no_small_change_lowers_the_positive_unlabelled_risk():
    draw, prior = random.Random(2), 0.3
    toxic, harmless = [0.7, 0.6, 0.3, 0.5, 0.2], [0.2, 0.3, 0.6, 0.5, 0.5]
    positive = drawn(draw, toxic, 600)
    unlabelled = drawn(draw, toxic, 600) + drawn(draw, harmless, 1400)
    model = toxicity.fit_positive_unlabelled(positive, unlabelled, prior, steps=1500, clear=0.0)
    weights = [float(w) for w in model.weights[:5]]
    best = sum(risks(weights, model.bias, positive, unlabelled, prior))
    assert best < soft(0) * 0.9
    for i in range(6):
        for change in (-0.2, 0.2):
            moved = [*weights, model.bias]
            moved[i] += change
            assert sum(risks(moved[:5], moved[5], positive, unlabelled, prior)) > best


def test_weights_stay_small_where_plain_subtraction_has_no_minimum():
    # Unlabelled text holds half of the toxic texts that the prior claims.
    draw, prior = random.Random(5), 0.4
    positive = [np.array([0], dtype=np.int32)] * 300
    unlabelled = [np.array([0], dtype=np.int32)] * 200 + drawn(draw, [0, 0.5], 800)
    subtracted = [sum(risks([w, -2.0], 0.0, positive, unlabelled, prior)) for w in (5, 20, 50)]
    assert subtracted[0] > subtracted[1] > subtracted[2]
    # Steps of 0.05 could reach 50.
    model = toxicity.fit_positive_unlabelled(positive, unlabelled, prior, steps=1000)
    assert 1 < model.weights[0] < 5


def test_toxicity_score_sums_the_weights_of_distinct_words():
    draw = np.random.default_rng(1)
    model = toxicity.ToxicityModel(draw.normal(size=toxicity.N_FEATURES), -0.5)
    parts = ["some", "words", "word*", "repeated", "repe*", "repeat*"]
    margin = -0.5 + sum(model.weights[zlib.crc32(p.encode()) % toxicity.N_FEATURES] for p in parts)
    assert model.score("Some words, REPEATED repeated 12") == pytest.approx(1 / (1 + math.exp(-margin)))


def test_quality_score_of_a_plain_network(make_docs, spark):
    draw = np.random.default_rng(6)
    d, width = quality.N_DIMS, 3
    model = quality.QualityModel(
        quality.index_vectors(), draw.normal(size=2 * d) / 50, draw.uniform(0.05, 0.2, 2 * d),
        draw.normal(size=(2 * d + 1, width)) / 5, draw.normal(size=width + 1), 1.7,
    )

    def plain(text):
        tokens = re.findall(r"[a-zA-Z]+|[0-9]+|[^\sa-zA-Z0-9_]+", text or "")
        forms = ["*" + t.lower() if len(t) > 1 and t.isupper() else t.lower() for t in tokens]
        rows = [model.vectors[zlib.crc32(f.encode()) % quality.N_WORDS] for f in forms]
        n = max(len(rows), 1)
        x = [sum(float(r[k]) for r in rows) / n for k in range(d)]
        x += [sum(float(a[k]) * float(b[k]) for a, b in zip(rows, rows[1:])) / n for k in range(d)]
        z = [min(8, max(-8, (v - m) / s)) for v, m, s in zip(x, model.mean, model.scale, strict=True)] + [1]
        h = [math.tanh(sum(v * model.hidden[i, j] for i, v in enumerate(z))) for j in range(width)] + [1]
        return 1 / (1 + math.exp(-sum(v * w for v, w in zip(h, model.output, strict=True)) / 1.7))

    texts = ["Two words, TWO words 22!", "x", "", None, "a b " * 300]
    docs = make_docs(texts)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(spark, F.col("text"), model).alias("s")).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx([plain(t) for t in texts], rel=1e-4)


def test_temperature_is_the_one_that_fits_unseen_rows_best():
    draw = np.random.default_rng(8)
    x = draw.normal(size=(400, 6))
    y = (x[:, 0] + draw.normal(size=400) > 0).astype(float)
    model = quality.fit_network(x, y, np.zeros((1, 1)))
    unseen = range(4, 400, 5)
    margins = model.margin(x[4::5])

    def loss(temperature):
        return sum(soft(-m / temperature if y[i] else m / temperature) for i, m in zip(unseen, margins, strict=True))

    assert model.temperature > 1  # 600 steps on 320 noisy rows make it too sure
    assert all(loss(model.temperature) <= loss(model.temperature * f) for f in (0.7, 0.9, 1.1, 1.4))
