"""Operators that filter documents, on tables with odd rows and columns."""

import pytest
from pyspark.sql import functions as F

from variantlab.llm.decontamination import drop_contaminated
from variantlab.llm.line_dedup import drop_repeated_lines
from variantlab.llm.mixing import mix
from variantlab.llm.simhash import drop_near_duplicates

# Names that the operators use for columns of their own.
CLASHING = ["doc", "line", "line_no", "text_hash", "h", "g", "fp", "component_id", "later", "key", "n", "size", "part", "taken", "extra", "target"]


@pytest.fixture(scope="module")
def odd_docs(make_docs):
    # Made-up texts: none, blank, one without spaces, repeated rows, no source.
    texts = [None, "", " \n\t", "x" * 200_000, "a few words of a text", "a few words of a text", "other words\nin two lines"]
    docs = make_docs(texts, sources=["a", None, "b", "b", "a", "a", None], ids=[1, 2, None, 4, 5, 5, None])
    return docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(CLASHING)))


@pytest.fixture(scope="module")
def operators(spark):
    items = spark.createDataFrame([(1, "a question that no text has\nan answer"), (2, None), (None, "")], "item_id bigint, text string")
    return {
        "lines": drop_repeated_lines,
        "near_duplicates": drop_near_duplicates,
        "benchmark": lambda docs: drop_contaminated(docs, items),
        "mix": mix,
    }


@pytest.mark.parametrize("name", ["lines", "near_duplicates", "benchmark", "mix"])
def test_columns_pass_through(operators, odd_docs, name):
    found = operators[name](odd_docs)
    assert found.columns == odd_docs.columns
    rows = found.collect()
    assert rows and all(r[c] == i for r in rows for i, c in enumerate(CLASHING))
    assert operators[name](odd_docs.limit(0)).count() == 0
