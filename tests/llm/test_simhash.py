import random
import re

import numpy as np
import xxhash

from variantlab.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, bits):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_brute_force(make_docs, tiny, spark):
    texts = [None, "", "One two", "ONE two", "É É É é", "a\x0bb\x1cc d e"] + [
        r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()
    ]
    texts += [texts[6] + " end", texts[7]]
    prints = [plain_fingerprint(t) for t in texts]
    expected = components(prints, 2)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(make_docs(texts)).collect()}
    assert [got[i].fp % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == expected
    kept = simhash.drop_near_duplicates(make_docs(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_links_join_dense_and_chained_fingerprints(spark):
    draw = random.Random(3)
    values = set()
    for _ in range(6):
        centre = draw.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(60)}
    chain = draw.getrandbits(64)
    for b in range(0, 40, 2):
        chain ^= 3 << b
        values.add(chain)
    values = sorted(values)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp bigint"))
    named = {r.node: r.component for r in simhash.connected_components(links).collect()}
    got = [named.get(v, v) for (v,) in signed]
    expected = components(values, 2)
    assert len({*zip(got, expected, strict=True)}) == len({*got}) == len({*expected})


def test_missing_and_repeated_ids(make_docs):
    docs = make_docs(["same words here", "same words here", "other text entirely now", "x"], ids=[None, 4, 4, None])
    assert [r.component_id for r in simhash.near_duplicate_groups(docs).orderBy("fp").collect()].count(None) == 1
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == ["other text entirely now", "same words here", "x"]
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0


def test_a_table_loaded_twice_keeps_one_of_each_text(make_docs):
    texts = ["same words here", "same words here", "other text entirely now", "x", None]
    once = make_docs(texts, ids=[3, 7, 3, None, None])
    kept = simhash.drop_near_duplicates(once.union(once)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "x"), (3, "other text entirely now"), (3, "same words here")]
