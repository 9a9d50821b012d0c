import random

import numpy as np

from variantlab.llm.decontamination import ItemIndex, contaminated_passages, drop_contaminated, question_and_answer, tokens


def test_search_equals_scoring_every_item():
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(words, range(60, 0, -1), k=draw.randint(3, 30)))) for i in range(90)]
    index = ItemIndex(items, 0.4)
    for _ in range(200):
        passage = {index.terms[w] for w in draw.sample(words, draw.randint(1, 40)) if w in index.terms}
        expected = {i for i, w in enumerate(index.weights) if sum(x for t, x in w.items() if t in passage) >= 0.4}
        assert {i for i, _ in index.search(np.array(sorted(passage), dtype=np.int64))} == expected


def test_question_and_answer():
    assert question_and_answer("What is it? It is a cat.") == (["what", "is", "it"], ["it", "is", "a", "cat"])
    assert question_and_answer("Two lines. Here\nOne. Answer") == (["two", "lines", "here"], ["one", "answer"])
    assert question_and_answer("  ") == ([], [])


def test_items_are_found_and_clean_documents_stay(make_docs, spark, tiny):
    bench = spark.read.parquet(f"{tiny}/benchmark.parquet")
    items = {r.item_id: r.text for r in bench.collect()}
    filler = "plain filler words that no item has at all " * 40
    texts = [f"{filler}{t.upper()} {filler}" if i % 2 else filler + t[: len(t) // 2] for i, t in items.items()]
    texts += [None, "", filler]
    docs = make_docs(texts)
    expected = {(k, i) for k, i in enumerate(items) if i % 2}
    for block_items in (20_000, 37):
        found = contaminated_passages(docs, bench, block_items=block_items).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    kept = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {k for k, _ in expected}
    assert contaminated_passages(docs, bench.limit(0)).count() == 0
    assert contaminated_passages(docs.limit(0), bench).count() == 0


def brute_force(texts, items, threshold, overlap):
    """(document, item) pairs from scoring and verifying every passage and item."""
    index = ItemIndex(list(items.items()), threshold)
    found = set()
    for d, text in enumerate(texts):
        words = tokens(text)
        for start in range(0, max(len(words) - index.span, 1), 2 * index.span):
            passage = words[start : start + 3 * index.span]
            joined = f" {' '.join(passage)} "
            for k, item_id in enumerate(index.ids):
                question, answer = question_and_answer(items[item_id])
                score = sum(w for t, w in index.weights[k].items() if {v: t for t, v in index.terms.items()}[t] in passage)
                parts = [{" ".join(p[i : i + 5]) for i in range(max(1, len(p) - 4))} for p in (question, answer) if p]
                held = [sum(f" {s} " in joined for s in p) for p in parts]
                enough = sum(held) >= overlap * sum(map(len, parts)) and all(2 * h >= len(p) for h, p in zip(held, parts))
                if score >= threshold and enough:
                    found.add((d, item_id))
    return found


def test_questions_need_their_answers(make_docs, spark):
    draw = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    items = {i: " ".join(draw.choices(words, k=draw.randint(8, 30))) + "?\n" + " ".join(draw.choices(words, k=draw.randint(1, 9))) for i in range(40)}
    items[40] = "only a question without any answer at all"
    texts = []
    for i, item in items.items():
        question, _, answer = item.partition("\n")
        filler = " ".join(draw.choices(words, k=60))
        edited = item.split()
        edited[draw.randrange(len(edited))] = "changed"
        texts += [f"{filler} {question}", f"{filler} {question} {answer} {filler}", f"{answer} {filler}", f"{filler} {' '.join(edited)}"]
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    expected = brute_force(texts, items, 0.6, 0.8)
    assert {(4 * i + 1, i) for i in range(40)} <= expected and (0, 0) not in expected and (160, 40) in expected
    for block_items in (20_000, 13):
        rows = contaminated_passages(make_docs(texts), bench, block_items=block_items).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == expected
