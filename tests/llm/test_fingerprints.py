import hashlib
import math
from collections import Counter

from variantlab.llm.fingerprints import compare_with_edits, digest, likeness


def test_edits_take_from_the_next_document(make_docs, spark, tiny):
    texts = ["", None, "abc", "naïve café text", "z" * 100_000, "z" * 100_000] + [
        r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()
    ]
    ids = [3 * i for i in range(len(texts))]
    rows = {r.doc_id: r for r in compare_with_edits(make_docs(texts, ids=ids)).collect()}
    assert len(rows) == len(texts)
    texts = [t or "" for t in texts]
    for i, text in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        row = rows[ids[i]]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert bytes.fromhex(row.fingerprint) == digest(text)
        assert bytes.fromhex(row.edited_fingerprint) == digest(edited)
        assert row.near_next == likeness(digest(text), digest(after))
    long = [r for r in rows.values() if r.n_chars > 500]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_missing_and_repeated_ids(make_docs):
    docs = make_docs(["one", "two two", "three three", "four", "four"], ids=[None, None, 1, 1, 1])
    assert compare_with_edits(docs).count() == 5
    assert compare_with_edits(make_docs([])).count() == 0
    assert compare_with_edits(make_docs(["only one here"])).first().near_next == 1.0


def test_likeness_is_bounded():
    a, b = digest("some words " * 50), digest("\x00\x01\x02" * 999)
    assert likeness(a, a) == 1 and 0 <= likeness(a, b) < 0.5


def plain_quartiles(text):
    """Length step and quartile of every bucket, counted one triplet at a time."""
    raw = text.encode()
    found = Counter(int.from_bytes(raw[i : i + 3], "little") * 2654435761 % 2**32 // 2**24 for i in range(len(raw) - 2))
    counts = [found[b] for b in range(256)]
    limits = [sorted(counts)[k] for k in (63, 127, 191)]
    return min(255, round(math.log(len(raw) + 1, 1.1))), [sum(c > limit for limit in limits) for c in counts]


def plain_likeness(a, b):
    penalty = (0, 1, 2, 6)
    (length_a, x), (length_b, y) = a, b
    most = min(416, sum(penalty[max(p, q)] for p, q in zip(x, y)))
    apart = sum(penalty[abs(p - q)] for p, q in zip(x, y)) / max(most, 1)
    return 1.0 if a == b else max(0.0, 1 - apart - abs(length_a - length_b) / 255)


def test_digests_equal_counting_one_by_one(spark, tiny):
    texts = [r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").limit(60).collect()]
    texts += ["", "ab", "abc", "é" * 9, "ab" * 5000]
    plain = [plain_quartiles(t) for t in texts]
    for text, (length, quartiles) in zip(texts, plain):
        packed = digest(text)
        assert packed[0] == length
        assert [byte >> shift & 3 for byte in packed[1:] for shift in (6, 4, 2, 0)] == quartiles
    for i in range(len(texts) - 1):
        assert math.isclose(likeness(digest(texts[i]), digest(texts[i + 1])), plain_likeness(plain[i], plain[i + 1]), abs_tol=1e-12)
