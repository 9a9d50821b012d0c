"""Token counts of whole texts without moving any word between tasks.

Words separated by white space never share a token, so a text's token count
is the sum of its words' counts.  Those come from two tiers beside the text:
a broadcast table with the lengths of the words that the tokenizer's own
vocabulary lists (vocabularies hold the frequent words of a language), and a
cache in each Python worker for the words that this table lacks.  Only words
that neither tier knows are encoded.

Results: NULL and empty texts count 0.  Special strings inside a text count as
the tokenizer library treats them by default; no special tokens are added.
Repeated rows are counted each; other columns pass through.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds of a worker's cache: entries, and the longest word it keeps.
CACHE_WORDS = 1 << 19
CACHE_WORD_CHARS = 64

_workers: dict[int, tuple[object, dict[str, int]]] = {}


def _load(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of every word that the tokenizer's vocabulary spells out."""
    tokenizer = _load(definition)
    ids = [[i] for i in range(tokenizer.get_vocab_size())]
    words = {w.strip() for w in tokenizer.decode_batch(ids)}
    words = sorted(w for w in words if w and " " not in w and "\n" not in w and "�" not in w)
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return {w: len(e) for w, e in zip(words, encoded, strict=True)}


def count_tokens(text: str, frequent: dict[str, int], cache: dict[str, int], tokenizer) -> int:
    words = text.replace("\n", " ").split(" ")
    counts = [frequent.get(w) or cache.get(w) for w in words]
    total = 0
    for i, n in enumerate(counts):
        if n is None:
            word = words[i]
            n = cache.get(word)
            if n is None:
                n = len(tokenizer.encode(word, add_special_tokens=False)) if word else 0
                if len(word) <= CACHE_WORD_CHARS:
                    if len(cache) >= CACHE_WORDS:
                        cache.clear()
                    cache[word] = n
        total += n
    return total


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Column with the token count of ``text`` under a tokenizer of the
    ``tokenizers`` library (a .json file the driver can read)."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("bigint")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, frequent = shared.value
        key = hash(definition)
        if key not in _workers:
            _workers.clear()
            _workers[key] = (_load(definition), {})
        tokenizer, cache = _workers[key]
        for texts in batches:
            yield pd.Series([count_tokens(t, frequent, cache, tokenizer) if t else 0 for t in texts], dtype="int64")

    return lengths(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``)."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("bigint"),
            "n_tokens": token_count(docs.sparkSession, text, tokenizer_file),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)
