"""Phrases against counting every window in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from variantlab.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def brute(rows, min_count, absorbed_at=100, most=2000):
    counts = {}
    for _, text, lang, _ in rows:
        held = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 6):
                held.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in kept.items():
            for k in range(2, len(p)):
                inside |= {p[i : i + k] for i in range(len(p) - k + 1) if 100 * a >= absorbed_at * f[p[i : i + k]]}
        found = []
        for p, a in kept.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows(seed, n):
    """Texts made up for the test: few words, so that phrases repeat."""
    draw = random.Random(seed)
    words = ["a", "B", "cé", "D\x01", "new york city", "É", "x-y", "of the", " ", "zz"]
    rows = []
    for i in range(n):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(draw.randrange(60)))
        rows.append((i, text, draw.choice(["en", "de", None, "und"]), "extra"))
    return [*rows, (None, None, "en", None), (7, "", None, None), (8, " .. ", "fr", None), *rows[:5]]


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_counting_every_window(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 3000)
    rows = made_up_rows(1, 300)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, absorbed_at, most in ((5, 100, 2000), (20, 60, 7)):
        found = as_rows(phrases.collocations(docs, min_count, absorbed_at, most))
        assert found == brute(rows, min_count, absorbed_at, most)
        assert found


def test_no_rows_no_phrases(spark):
    assert as_rows(phrases.collocations(spark.createDataFrame([], SCHEMA))) == []


def test_transducers_return_what_they_were_made_of():
    draw = np.random.default_rng(3)
    grams, counts = phrases.summed(draw.integers(0, 9, (4000, 5)), np.ones(4000, np.int64))
    words = [str(i).encode() for i in range(1, 9)]
    held = phrases.Transducer.from_bytes(phrases.Transducer.of_sorted(words, grams, counts).to_bytes())
    again, n = held.paths()
    assert {(*g, c) for g, c in zip(again.tolist(), n.tolist())} == {(*g, c) for g, c in zip(grams.tolist(), counts.tolist())}
    full = grams[(grams > 0).all(axis=1)]
    asked = [b" ".join(words[i - 1] for i in g) for g in full]
    assert held.counts_of(asked).tolist() == counts[(grams > 0).all(axis=1)].tolist()
    # Equal endings are stored once.
    assert len(held.levels[-1].label) < len(grams) / 2


def test_shards_of_any_size_agree(spark, monkeypatch):
    rows = made_up_rows(2, 60)
    texts = [(t or "").encode() for _, t, lang, _ in rows if lang == "en"]
    shard = phrases.Shard()
    for text in texts:
        shard.add([text])
    whole = phrases.Shard()
    whole.add(texts)
    assert np.concatenate(shard.parts).tolist() == np.concatenate(whole.parts).tolist()
