"""Runs against trying every period at every place."""

import hashlib
import random

import numpy as np

from variantlab.llm.runs import find_runs, run_report, with_runs


def brute(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : i + length]
            smallest = not any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if length >= max(6, 4 * q) and smallest:
                found.append((i, length, q))
            i = max(j, i + 1) if j == i else j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(seed):
    """Made-up texts with loops of any period, also inside each other."""
    draw = random.Random(seed)
    words = []
    while len(words) < draw.randrange(1, 160):
        loop = [draw.choice("abc") for _ in range(draw.randrange(1, 18))]
        if draw.random() < 0.3:
            loop = loop[:3] * draw.randrange(1, 6) + loop
        words += loop * draw.choice([1, 1, 2, 4, 5, 7]) + loop[: draw.randrange(len(loop))]
    return words


def test_runs_equal_trying_everything():
    texts = [made_up_words(seed) for seed in range(500)]
    assert sum(len(brute(t)) for t in texts) > 500
    for shift in (0, 1, 3):
        for words in texts[:: 1 + shift]:
            # Words before the text move it against the blocks.
            ids = np.array([-9, -8, -7][:shift] + [ord(w) for w in words])
            text_of = np.array([0] * shift + [1] * len(words))
            assert [(a - shift, n, q) for a, n, q in find_runs(ids, text_of)] == brute(words)


def test_report(make_docs):
    texts = [None, "", " \n ", "one two", "a a a a a a", "x a b a b a b a b\ty", "é é é é é é é é", *(" ".join(made_up_words(s)) for s in range(40))]
    rows = {r["doc_id"]: r.asDict() for r in run_report(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert rows[i] == {
            "doc_id": i, "n_runs": len(runs), "start": start, "length": length, "period": period,
            "exponent_milli": length and 1000 * length // period,
            "runs_sha256": digest("".join(f"{a},{n},{q}\n" for a, n, q in runs)),
            "collapsed_sha256": digest(" ".join(w for k, w in enumerate(words) if k not in dropped)),
        }


def test_long_texts_and_other_columns(make_docs):
    loop = [f"w{i}" for i in range(5000)]
    docs = make_docs([" ".join(loop * 20), " ".join(["spam"] * 300_000)]).withColumnRenamed("lang", "runs")
    found = with_runs(docs).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row["repeats"]["runs"]] for row in found] == [[(0, 100_000, 5000)], [(0, 300_000, 1)]]
    assert [len(row["repeats"]["collapsed"].split()) for row in found] == [5000, 1]
    assert found[0]["runs"] == "en" and run_report(docs.limit(0)).count() == 0
