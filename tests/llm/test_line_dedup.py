import random

from variantlab.llm.line_dedup import drop_repeated_lines, repeated_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_repeats(texts, ids, min_chars):
    lines = sorted((d, i, s) for d, t in zip(ids, texts, strict=True) if t for i, s in enumerate(t.split("\n")) if s.strip(" \t\n\x0b\x0c\r"))
    gone = set()
    for k, (d, i, s) in enumerate(lines):
        for _, _, t in lines[:k]:
            if s == t or min(len(s), len(t)) >= min_chars and abs(len(s) - len(t)) < 2 and edits(s, t) < 2:
                gone.add((d, i))
                break
    return gone


def test_repeats_equal_brute_force(make_docs):
    draw = random.Random(1)
    bases = ["".join(draw.choices("ab é", k=draw.randint(18, 30))) for _ in range(12)]

    def edited(line):
        for _ in range(draw.randint(0, 2)):
            i = draw.randrange(len(line) + 1)
            line = draw.choice([line[:i] + draw.choice("abé") + line[i:], line[:i] + line[i + 1 :], line[:i] + "b" + line[i + 1 :]])
        return line

    texts = ["\n".join(edited(draw.choice(bases)) for _ in range(draw.randint(1, 6))) for _ in range(60)]
    texts += ["\n".join("".join(draw.choices("ab", k=draw.randint(1, 9))) for _ in range(3)) for _ in range(40)]
    texts += [None, "", "\n \n\t\n", "ab\nab\nac", "a", "é", "x" * 3000, "x" * 2999]
    ids = draw.sample(range(1000), len(texts))
    longer = repeated_lines(make_docs(texts, ids=ids), min_chars=20).collect()
    assert {(r.doc_id, r.line_no) for r in longer} == expected_repeats(texts, ids, 20)
    found = repeated_lines(make_docs(texts, ids=ids)).collect()
    assert len({(r.doc_id, r.line_no) for r in found}) == len(found)
    assert {(r.doc_id, r.line_no) for r in found} == expected_repeats(texts, ids, 0)
    by_id = dict(zip(ids, texts, strict=True))
    for r in found:
        a, b = by_id[r.doc_id].split("\n")[r.line_no], by_id[r.of_doc_id].split("\n")[r.of_line]
        assert (r.of_doc_id, r.of_line) < (r.doc_id, r.line_no) and edits(a, b) == r.edits


def test_documents_keep_their_other_lines(make_docs):
    texts = ["one line that is long enough\nother", "one line that is long enougH\n\nnew", None, "other", "other"]
    kept = drop_repeated_lines(make_docs(texts, ids=[1, 2, 3, None, None]))
    rows = sorted(((r.doc_id or 9, r.text, r.n_chars) for r in kept.collect()), key=str)
    assert rows == [(1, texts[0], 34), (2, "\nnew", 4), (3, None, None), (9, "", 0), (9, "", 0)]
    assert repeated_lines(make_docs([])).count() == 0


def test_documents_that_share_an_id_lose_only_their_own_lines(make_docs):
    texts = ["only in the first text\nsaid twice", "said twice\nonly there, once"]
    for ids in ([None, None], [5, 5]):
        kept = {r.text for r in drop_repeated_lines(make_docs(texts, ids=ids)).collect()}
        assert kept == {"only in the first text", texts[1]}


def test_texts_of_many_repeated_lines(make_docs):
    texts = ["the line that comes again", "\n".join(["the line that comes again"] * 200_000 + ["a line of its own"])]
    assert {r.text for r in drop_repeated_lines(make_docs(texts)).collect()} == {texts[0], "a line of its own"}
