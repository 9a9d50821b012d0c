"""Benchmark decontamination: find test items inside training documents.

The test items are the index and the training passages are the queries.  Every
document is cut into overlapping passages, long enough to hold any item whole,
and each passage retrieves all items above a BM25 threshold.  An item's term
weights are scaled so that its own text scores 1; the threshold is thus a share
of the item.  Retrieval is WAND with block maxima: every word's postings are cut at the
same item numbers, and each block knows its largest weight.  The maxima of a
passage's words bound the score of all items of a block at once; only blocks
whose bound reaches the threshold are pivots and have their items scored.  Items
are numbered by length, so that a block's weights are alike and its bound tight.

What is retrieved is verified by the five-word shingles that the passage holds,
case and punctuation aside: at least half of the question's, half of the
answer's, and 0.8 of both together.  An item without an answer is judged by its
question alone.

Items are indexed in blocks of at most ``block_items``, so neither the driver
nor a broadcast holds more than one block, whatever the benchmark's size.  Word
frequencies and the mean length come from the whole benchmark, so blocks of any
size give the same result.

Results: NULL and empty texts match nothing; items without words are never
found.  Repeated items are each reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.llm.common import written

SHINGLE = 5
K1, B = 1.2, 0.75
POSTING_BLOCK = 4
# Least share of the question, and of the answer, that a passage holds.
EACH_PART = 0.5
_TOKEN = re.compile(r"[^\W_]+")

MATCH = "array<struct<item_id:bigint,start_word:int,score:double,question_overlap:double,answer_overlap:double>>"


def tokens(text: str | None) -> list[str]:
    return _TOKEN.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's last line is its answer; without one, its last sentence is."""
    head, _, tail = text.strip().rpartition("\n")
    if not tokens(head):
        head, _, tail = re.sub(r"([.!?])\s+", "\\1\n", text.strip()).rpartition("\n")
    return (tokens(head), tokens(tail)) if tokens(head) else (tokens(tail), [])


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class Statistics(NamedTuple):
    """What BM25 needs to know about the whole benchmark."""

    n_items: int  # with words
    mean_words: float
    items_with: dict[str, int]  # by word


def statistics_of(items: list[tuple[int, str | None]]) -> Statistics:
    words = [w for w in (tokens(text) for _, text in items) if w]
    return Statistics(len(words), sum(map(len, words)) / max(len(words), 1), Counter(t for w in words for t in set(w)))


class ItemIndex:
    """BM25 index of a block of test items."""

    def __init__(self, items: list[tuple[int, str | None]], threshold: float, known: Statistics | None = None) -> None:
        self.threshold = threshold
        known = known or statistics_of(items)
        parts = [(i, *question_and_answer(t or "")) for i, t in items]
        parts = sorted((p for p in parts if p[1] or p[2]), key=lambda p: len(p[1]) + len(p[2]))
        self.ids = [p[0] for p in parts]
        self.questions = [shingles(q) for _, q, _ in parts]
        self.answers = [shingles(a) for _, _, a in parts]
        counts = [Counter(q + a) for _, q, a in parts]
        lengths = [sum(c.values()) for c in counts]
        self.span = max(lengths, default=1)
        self.terms = {t: k for k, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        self.weights: list[dict[int, float]] = []
        maxima: list[dict[int, float]] = [{} for _ in self.terms]
        for i, (count, length) in enumerate(zip(counts, lengths, strict=True)):
            weights = {
                self.terms[t]: float(np.log1p((known.n_items - known.items_with[t] + 0.5) / (known.items_with[t] + 0.5)))
                * (n * (K1 + 1) / (n + K1 * (1 - B + B * length / known.mean_words)))
                for t, n in count.items()
            }
            whole = sum(weights.values())
            self.weights.append({t: w / whole for t, w in weights.items()})
            for t, w in self.weights[-1].items():
                block = i // POSTING_BLOCK
                maxima[t][block] = max(maxima[t].get(block, 0.0), w)
        # Block maxima of all words, one after the other; a word's begin at first[t].
        self.first = np.cumsum([0, *map(len, maxima)])
        self.blocks = np.array([b for m in maxima for b in m], dtype=np.int64)
        self.maxima = np.array([w for m in maxima for w in m.values()], dtype=np.float64)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items that score at least the threshold for a passage's distinct
        words (their numbers in ``terms``)."""
        begin, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        postings = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        bounds = np.bincount(self.blocks[postings], self.maxima[postings])
        found = []
        for block in np.flatnonzero(bounds >= self.threshold - 1e-9).tolist():
            held = set(terms.tolist())
            for i in range(block * POSTING_BLOCK, min((block + 1) * POSTING_BLOCK, len(self.ids))):
                score = sum(w for t, w in self.weights[i].items() if t in held)
                if score >= self.threshold:
                    found.append((i, score))
        return found

    def matches(self, text: str | None, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Verified items of a whole document, each with its best passage."""
        words = tokens(text)
        numbers = [self.terms.get(w, -1) for w in words]
        best: dict[int, tuple[int, int, float, float, float]] = {}
        for start in range(0, max(len(words) - self.span, 1), 2 * self.span):
            end = start + 3 * self.span
            known = set(numbers[start:end])
            known.discard(-1)
            if not known:
                continue
            held = None
            for i, score in self.search(np.fromiter(known, dtype=np.int64, count=len(known))):
                if held is None:
                    passage = words[start:end]
                    held = {tuple(passage[k : k + n]) for n in range(1, SHINGLE + 1) for k in range(len(passage) - n + 1)}
                question, answer = len(self.questions[i] & held), len(self.answers[i] & held)
                share = (question + answer) / (len(self.questions[i]) + len(self.answers[i]))
                shares = question / len(self.questions[i]), answer / len(self.answers[i]) if self.answers[i] else 1.0
                if share >= overlap and min(shares) >= EACH_PART and (i not in best or best[i][2] < score):
                    best[i] = (self.ids[i], start, score, *shares)
        return list(best.values())


def _words_of_items(items: DataFrame) -> DataFrame:
    """word and n_words (of the item) for each distinct word of each item."""

    @F.pandas_udf("struct<words: array<string>, n_words: bigint>")
    def split(texts: pd.Series) -> pd.DataFrame:
        found = [tokens(t) for t in texts]
        return pd.DataFrame({"words": [sorted(set(w)) for w in found], "n_words": [len(w) for w in found]})

    return items.withColumn("found", split("text")).select("block", "found.*").where("n_words > 0")


def index_blocks(items: DataFrame, threshold: float, block_items: int) -> Iterator[ItemIndex]:
    """Indexes over all ``items`` (item_id, text), one block at a time."""
    n_blocks = max(1, -(-items.count() // block_items))
    items = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("block"))
    if n_blocks > 1:
        words = written(_words_of_items(items), "item-words")
        n_items, mean_words = words.agg(F.count("*"), F.avg("n_words")).first()
        by_word = words.select("block", F.explode("words").alias("word"))
        frequencies = written(by_word.groupBy("word").agg(F.count("*").alias("n")), "item-word-frequencies")
    for i in range(n_blocks):
        rows = [(r.item_id, r.text) for r in items.where(F.col("block") == i).orderBy("item_id", "text").collect()]
        known = None
        if n_blocks > 1:
            # No more words than the block's own items have.
            own = frequencies.join(by_word.where(F.col("block") == i).select("word").distinct(), "word")
            known = Statistics(n_items, mean_words, dict(own.select("word", "n").collect()))
        yield ItemIndex(rows, threshold, known)


def matched_items(spark: SparkSession, text: Column, index: ItemIndex, overlap: float) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(MATCH)
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ["item_id", "start_word", "score", "question_overlap", "answer_overlap"]
        for texts in batches:
            yield pd.Series([[dict(zip(names, m, strict=True)) for m in shared.value.matches(t, overlap)] for t in texts], dtype=object)

    return matched(text)


def contaminated_passages(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, block_items: int = 20_000
) -> DataFrame:
    """One row for each document and test item that it holds: doc_id, item_id,
    start_word of the passage, BM25 score and both overlaps."""
    found = None
    for index in index_blocks(items, threshold, block_items):
        part = docs.select("doc_id", F.inline(matched_items(docs.sparkSession, docs["text"], index, overlap)))
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, block_items: int = 20_000
) -> DataFrame:
    """The documents that hold no test item, unchanged."""
    for index in index_blocks(items, threshold, block_items):
        docs = docs.where(F.size(matched_items(docs.sparkSession, docs["text"], index, overlap)) == 0)
    return docs
