"""The registered text queries and the pipeline over small stored tables."""

import re
import zlib

import pytest

import corpus_pipeline
from variantlab.llm import queries


@pytest.fixture(scope="module")
def documents(spark, tiny):
    return {r.doc_id: r for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}


@pytest.mark.parametrize(("query", "folds", "held"), [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)])
def test_scores_name_their_fold_and_verdict(spark, tiny, documents, query, folds, held):
    rows = query(spark, tiny).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_fingerprints_are_written_as_hex(spark, tiny, documents):
    rows = queries.simhash_groups(spark, tiny).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id for r in rows)


def test_every_stage_works_on_what_the_one_before_kept(spark, tiny, documents, monkeypatch):
    seen = []

    def watched(name, stage):
        def run(spark, docs, tables_dir):
            found = stage(spark, docs, tables_dir)
            seen.append((name, {r.doc_id for r in docs.select("doc_id").collect()}, found.columns == docs.columns))
            return found

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    mixed = corpus_pipeline.run(spark, tiny)
    assert [name for name, _, _ in seen] == ["toxicity", "lines", "near_duplicates", "benchmark", "mix"]
    ids = [kept for _, kept, _ in seen] + [{r.doc_id for r in mixed.select("doc_id").collect()}]
    assert ids[0] == set(documents) and all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert all(same for _, _, same in seen[:-1])
    assert len(ids[-1]) > len(documents) / 2
