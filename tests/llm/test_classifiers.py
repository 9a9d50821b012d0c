"""The classifiers learn from made-up texts: invented insults and noise."""

import random

import pytest
from pyspark.sql import functions as F

from variantlab.llm import quality, toxicity
from variantlab.llm.common import fold


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    plain = [draw.choices(words, k=draw.randint(20, 200)) for _ in range(900)]
    for i in range(0, 900, 6):
        for _ in range(1 + len(plain[i]) // 40):
            plain[i][draw.randrange(len(plain[i]))] = draw.choice(["zorgface", "zorghead", "quxbrain"])
    for i in range(1, 900, 6):
        plain[i] = [w + "%%%" for w in plain[i]] if i % 4 == 1 else [w for w in plain[i][:15] for _ in range(8)]
    return [" ".join(t) for t in plain]


def test_fold(spark):
    import zlib

    rows = spark.range(50).select("id", fold(F.col("id"), 4).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 4 for r in rows)


def test_toxic_texts_score_high_without_harmless_labels(make_docs, spark, texts):
    docs = make_docs([*texts, None, ""])
    held = F.col("doc_id") % 3 == 0
    toxic = spark.range(0, 900, 12).withColumnRenamed("id", "doc_id").union(spark.range(6, 900, 24).withColumnRenamed("id", "doc_id"))
    model = toxicity.train(docs, toxic, prior=1 / 6, held_out=held & (F.col("doc_id") % 5 == 0))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(spark, docs["text"], model).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 6 == 0) for i in range(900) if i % 6 != 1)
    assert 0 <= scores[900] == scores[901] < 0.3


def test_quality_is_learned_and_calibrated(make_docs, spark, texts):
    docs = make_docs([*texts, None, ""], ids=[*range(900), None, 901])
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 6 != 1).cast("int").alias("label"))
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(spark, docs["text"], model).alias("s")).collect()}
    wrong = [i for i in range(600, 900) if (scores[i] >= 0.3) != (i % 6 != 1)]
    assert len(wrong) <= 6
    assert 0 <= scores[None] == scores[901] <= 1


def test_nothing_to_learn_from(make_docs, spark):
    docs, labels = make_docs([]), spark.createDataFrame([], "doc_id bigint, label int")
    assert docs.select(quality.quality_score(spark, docs["text"], quality.train(docs, labels))).count() == 0
    model = toxicity.train(docs, labels.select("doc_id"), prior=0.1)
    assert 0 <= model.score("any text") <= 1
