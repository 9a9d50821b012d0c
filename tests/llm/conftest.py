"""Small documents that the tests build; all text in them is made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, sources=None, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        sources = ["a"] * len(texts) if sources is None else sources
        rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
