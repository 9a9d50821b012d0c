import random

import pytest
from pyspark.sql import functions as F

from variantlab.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(make_docs):
    draw = random.Random(5)
    texts = ["w " * draw.choice([1, 5, 30, 200]) for _ in range(3000)] + [None, "", "same text"] + ["same text"] * 500
    sources = draw.choices([None, "a", "b", "ü", "𝄞", "z"], [3, 30, 1, 2, 1, 1], k=3003) + ["copies"] * 500
    return make_docs(texts, sources, list(range(3003)) + [7] * 500)


def test_sources_end_within_one_document_of_their_target(docs):
    rows = mixing.mix_report(docs.withColumn("doc_id", F.col("doc_id"))).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    rows = [r for r in rows if r.doc_id != 7]
    sizes = {r.source: r.source_size for r in rows}
    expected = plain_targets(sizes | {"copies": 1000})
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(expected[source], rel=1e-9)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 400 + 200
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_reruns_agree_and_the_mix_holds_what_the_report_says(docs):
    first, second = (sorted(map(tuple, mixing.mix_report(d).collect())) for d in (docs, docs.repartition(13)))
    assert first == second and len(first) == docs.count()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r[4] for r in first)


def test_every_document_keeps_its_expected_share(make_docs):
    docs = make_docs([f"{'w ' * (1 + i % 3)}{i}" for i in range(12)])
    taken = [0] * 12
    for seed in range(12):
        for r in mixing.mix_report(docs, seed=100 * seed).collect():
            taken[r.doc_id] += r.taken / r.size
    assert all(12 <= t <= 24 for t in taken) and abs(sum(taken) / 144 - 1.5) < 0.1


def test_empty_tables_and_texts(make_docs):
    assert mixing.mix_report(make_docs([])).count() == 0
    assert [tuple(r) for r in mixing.mix_report(make_docs([None])).collect()] == [(0, 0, 0, 0.0, 0)]
