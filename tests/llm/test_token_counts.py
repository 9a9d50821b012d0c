import os

import pytest

from variantlab.llm.token_counts import with_token_counts


@pytest.mark.parametrize("file", ["word_bpe_49k.json"])
def test_counts_equal_the_library(make_docs, tiny, spark, file):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    odd = [None, "", " \n\t ", "<|endoftext|>", "a<|startoftext|>B <|ENDOFTEXT|>", "don't WON'T 12345", "ΑΣ Σ İstanbul ß", "é ̸= x y\x1cz w", "😀😀 中文字", "x" * 5000, "word " * 5000]
    texts = odd + [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").select("text").collect()]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in with_token_counts(make_docs(texts), path, limit=100).collect()}
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False))
        assert got[i].n_tokens == expected, text
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].over_limit == (expected > 100)


def test_empty_table(make_docs):
    assert with_token_counts(make_docs([]), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").count() == 0
