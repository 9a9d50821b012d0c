"""Counts and verdicts against plain Python."""

import random
import re
from collections import Counter

from variantlab.llm.quality_rules import judged

WORD = "[^ \t-\r]+"


def brute(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), n < 50 or 2 * len(repeated) > n)


def made_up_texts():
    """Odd texts, then random ones of few words, so that windows repeat."""
    draw = random.Random(5)
    texts = [None, "", " \n\t\x0b", "x", "a b", "a a a", "a a a a", "é\x01 <b>|\n\n<b>|\r\n<b>|", "    a", "ab " * 3000, "😀 " * 60]
    for size in (5, 20, 80, 400):
        for vocabulary in (2, 6, 40):
            words = [f"w{i}" for i in range(vocabulary)] + ["ça", "$%"]
            texts += ["".join(draw.choice(words) + draw.choice("    \n\t") for _ in range(size)) for _ in range(12)]
    return texts


def test_counts_equal_plain_python(make_docs):
    texts = made_up_texts()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = judged(make_docs(texts)).select("doc_id", *(f"quality.{n}" for n in names)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: brute(t) for i, t in enumerate(texts)}


def test_verdicts(make_docs):
    draw = random.Random(6)
    prose = " ".join(draw.choice(["the", "of", "and", "river", "stone", "letters", "winter"]) + str(i % 9) * (i % 2) for i in range(300))
    cases = {
        prose: True,
        " ".join(f"{w}$$$" for w in prose.split()): False,
        " ".join(f"{w}!!" for w in prose.split()): False,
        " ".join(f"thing{i}" for i in range(300)): False,
        "the end of it all\n" * 2 + prose + "\nthe end of it all" * 9: False,
        "too short for the rules": False,
    }
    found = judged(make_docs(list(cases))).select("doc_id", "quality.kept").collect()
    assert [kept for _, kept in sorted(found)] == list(cases.values())
    assert judged(make_docs([])).count() == 0
