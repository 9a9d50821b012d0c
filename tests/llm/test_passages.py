import random

import numpy as np

from variantlab.llm import passages
from variantlab.llm.passages import compact_windows, repeated_passages, run_minima


def test_windows_cover_every_passage_once():
    draw = np.random.default_rng(1)
    for n, width in ((60, 7), (7, 7), (6, 7), (200, 12), (50, 1)):
        hashes = draw.integers(0, 40, n, dtype=np.uint64)
        found = list(compact_windows(hashes, run_minima(hashes, width)))
        for first in range(n):
            for last in range(first + width - 1, n):
                centre = first + int(np.argmin(hashes[first : last + 1]))
                holding = [c for a, c, b in found if a <= first <= c <= last <= b]
                assert holding == [centre]


def test_shared_passages_are_found_and_others_are_not(make_docs):
    draw = random.Random(8)

    def text(n):
        return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]

    passages = [text(55), text(70), text(120)]
    line = text(30)
    docs = []
    for i in range(60):
        body = text(draw.randint(5, 150)) + line
        if i % 4:
            passage = list(passages[i % 4 - 1])
            if i % 4 > 1 and i % 5 == 0:
                passage[10:11] = text(1)
            body += passage
        docs.append(" ".join(body + text(draw.randint(5, 150))))
    docs += [None, "", docs[0], docs[0]]
    rows = repeated_passages(make_docs(docs)).collect()
    with_passage = {i for i in range(60) if i % 4}
    assert {r.doc_id for r in rows} | {r.of_doc_id for r in rows} == with_passage | {0, 62, 63}
    for kind in (1, 2, 3):
        # Each document with the passage but the first names an earlier one.
        assert {r.doc_id for r in rows if r.doc_id < 60 and r.doc_id % 4 == kind} == set(range(kind + 4, 60, 4))
    for r in rows:
        assert r.of_doc_id < r.doc_id and r.similarity >= 0.8 and r.n_words >= 50
        if r.similarity == 1:
            a, b = docs[r.doc_id].split(), docs[r.of_doc_id].split()
            assert a[r.start_word : r.start_word + r.n_words] == b[r.of_start_word : r.of_start_word + r.n_words]


def test_short_passages_with_one_edit_are_found(make_docs):
    draw = random.Random(5)

    def text(n):
        return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]

    docs = []
    for i in range(400):
        passage = text(draw.randint(52, 60))
        edited, at = list(passage), draw.randrange(5, 48)
        edited[at : at + i % 2] = text(1)  # one word replaced or inserted
        if i % 4 == 3:
            del edited[at]  # or deleted
        docs += [" ".join(text(60) + passage + text(60)), " ".join(text(40) + edited + text(70))]
    found = {(r.doc_id, r.of_doc_id) for r in repeated_passages(make_docs(docs), similarity=0.75).collect()}
    assert found <= {(2 * i + 1, 2 * i) for i in range(400)}
    assert len(found) >= 0.99 * 400


def test_documents_with_part_of_a_passage_do_not_hide_its_copy(make_docs):
    draw = random.Random(9)

    def text(n):
        return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]

    passage = text(60)
    parts = [text(50) + passage[10 * (i % 3) : 10 * (i % 3) + 40] + text(50) for i in range(9)]
    docs = [text(30) + passage + text(30), *parts, text(20) + passage + text(20)]
    rows = repeated_passages(make_docs([" ".join(d) for d in docs])).collect()
    assert [(r.doc_id, r.start_word, r.n_words, r.of_doc_id, r.of_start_word) for r in rows] == [(10, 20, 60, 0, 30)]


def test_all_different_texts_with_a_passage_are_linked(make_docs, monkeypatch):
    draw = random.Random(4)

    def text(n):
        return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]

    passage = text(80)
    wordings = [[*passage[:40], *text(1), *passage[41:]] for _ in range(3)]
    docs = [" ".join(text(20) + wordings[i % 3] + text(20)) for i in range(9)]
    docs.append(docs[4])
    expected = {(i, j) for i in range(9) for j in range(i)}
    found = {(r.doc_id, r.of_doc_id) for r in repeated_passages(make_docs(docs)).collect()}
    assert found == expected | {(9, 4)}
    # Where many meet, equal wordings name the first one and all wordings meet.
    monkeypatch.setattr(passages, "FEW", 2)
    rows = repeated_passages(make_docs(docs)).collect()
    found = {(r.doc_id, r.of_doc_id) for r in rows}
    assert {(1, 0), (2, 0), (2, 1), (9, 4)} <= found <= expected | {(9, 4)}
    assert {(i, i % 3) for i in range(3, 9)} <= {(r.doc_id, r.of_doc_id) for r in rows if r.similarity == 1}


def test_parts_that_stand_apart_in_the_earlier_document_are_each_found(make_docs):
    draw = random.Random(3)
    a, b, other, lead = (["".join(draw.choices("abcdefghij", k=5)) for _ in range(100)] for _ in range(4))
    apart, swapped, joined = a + other + b, b + a, lead + a + b
    inserted = a + other[:5] + b
    for earlier, expected in (
        (apart, {(100, 100, 0, 1.0), (200, 100, 200, 1.0)}),
        (swapped, {(100, 100, 100, 1.0), (200, 100, 0, 1.0)}),
        (inserted, {(100, 200, 0, 192 / 205)}),
        (a[:60] + other + a + b, {(100, 200, 160, 1.0)}),
    ):
        rows = repeated_passages(make_docs([" ".join(earlier), " ".join(joined)])).collect()
        assert {(r.start_word, r.n_words, r.of_start_word, r.similarity) for r in rows} == expected


def test_empty_table_and_missing_ids(make_docs):
    assert repeated_passages(make_docs([])).count() == 0
    assert repeated_passages(make_docs(["a b c " * 60] * 2, ids=[None, None])).count() == 0
