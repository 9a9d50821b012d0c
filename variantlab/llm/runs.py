"""Stretches of words that repeat themselves, found by catching squares.

A run is a stretch of words in which each equals the one a period before it,
and which no neighbouring word continues.  Blocks of 1, 2, 4, ... words wait as
catchers: two neighbouring blocks of half a size make one catcher, and the next
place at which its words come again closes a square, if it lies more than half
a block and at most a whole one further on.  Comparing words before and after
the square turns it into its run.  A run of four periods or more always holds a
catcher of the right size, whose next repetition is one period away.  A size is
named from the one before it, and only for blocks that come again in their text,
so ordinary prose drops out after two or three sizes.

The texts of a batch go through together, as one stream with a word of its own
after each text.

Results: NULL texts and texts without words have no runs and collapse to an
empty text.  Repeated rows get equal results; other columns pass through.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.common import bound

MIN_LENGTH = 6
MIN_PERIODS = 4
CHUNK_BYTES = 4 << 20

_REPEATS = "runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string"


def _agreeing(ids: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the one a
    period after them."""
    total, width = 0, 16
    while True:
        low, high = (at + total, at + total + width) if step > 0 else (at - total - width + 1, at - total + 1)
        low, high = max(low, 0), min(high, len(ids) - period)
        if high <= low:
            return total
        differ = np.flatnonzero(ids[low:high] != ids[low + period : high + period])
        if len(differ):
            return total + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        total, width = total + high - low, width * 4


def squares(ids: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of squares, size by size."""
    longest = int(np.bincount(text_of).max())
    places, names, size = np.arange(len(ids)), ids, 1
    while len(places) and size <= longest // 2:
        order = np.argsort(names, kind="stable")
        same = (names[order[1:]] == names[order[:-1]]) & (text_of[places[order[1:]]] == text_of[places[order[:-1]]])
        here, there = order[:-1][same], order[1:][same]
        apart = places[there] - places[here]
        caught = (2 * apart > size) & (apart <= size) & (places[here] % max(1, size // 2) == 0)
        yield places[here[caught]], apart[caught]
        # Blocks that come again name those of twice the size.
        again = np.zeros(len(places), bool)
        again[here] = again[there] = True
        name_at = np.full(len(ids) + size, -1, np.int64)
        name_at[places[again]] = np.unique(names[again], return_inverse=True)[1]
        places = places[again]
        places = places[name_at[places + size] >= 0]
        names = name_at[places] * len(ids) + name_at[places + size]
        size *= 2


def find_runs(ids: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a stream of word numbers, by start.

    ``text_of`` says which text a word belongs to; texts must not run into each other.
    """
    found = set()
    for places, periods in squares(ids, text_of):
        order = np.lexsort((places, periods))
        end, last = -1, 0
        for place, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if period == last and place < end:
                continue
            start = place - _agreeing(ids, place - 1, period, -1)
            length = place - start + _agreeing(ids, place, period, 1) + period
            end, last = start + length - period, period
            if length >= max(MIN_LENGTH, MIN_PERIODS * period):
                found.add((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts_runs(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs and collapsed form of each text."""
    number = defaultdict(count().__next__)
    words = [t.split() for t in texts]
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ids = np.empty(starts[-1], np.int64)
    for i, (start, of_text) in enumerate(zip(starts, words, strict=False)):
        ids[start : start + len(of_text)] = np.fromiter(map(number.__getitem__, of_text), np.int64, len(of_text))
        ids[start + len(of_text)] = -1 - i
    text_of = np.repeat(np.arange(len(words)), np.diff(starts))
    runs = defaultdict(list)
    for start, length, period in find_runs(ids, text_of):
        runs[text_of[start]].append((start - starts[text_of[start]], length, period))
    for i, of_text in enumerate(words):
        if i in runs:
            kept = np.ones(len(of_text), bool)
            for start, length, period in runs[i]:
                kept[start + period : start + length] = False
            of_text = [of_text[k] for k in np.flatnonzero(kept)]
        yield runs.get(i, []), b" ".join(of_text).decode()


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts.cast(pa.binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _collapsed(texts: pa.Array) -> pa.Array:
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    rows = [found for chunk in _chunks(texts) if chunk for found in _texts_runs(chunk)]
    runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in of_text] for of_text, _ in rows]
    return pa.StructArray.from_arrays(
        [pa.array(runs, pa.list_(run)), pa.array([text for _, text in rows], pa.string())], names=["runs", "collapsed"]
    )


def with_runs(docs: DataFrame) -> DataFrame:
    """Add ``repeats``, a struct of ``runs`` (by start, then period; word numbers
    from 0) and the text ``collapsed`` to one period of each run."""
    return docs.withColumn("repeats", F.arrow_udf(_collapsed, f"struct<{_REPEATS}>")(docs["text"]))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the
    collapsed text, for every document."""

    def columns(found: Column) -> Column:
        # The longest first; of several, the earliest and then the shortest period.
        ranked = F.transform(found["runs"], lambda r: F.struct((-r["length"]).alias("minus_length"), r["start"], r["period"]))
        longest = F.array_min(ranked)
        lines = F.transform(found["runs"], lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
        return F.struct(
            F.size(found["runs"]).cast("bigint").alias("n_runs"),
            longest["start"].alias("start"),
            (-longest["minus_length"]).alias("length"),
            longest["period"].alias("period"),
            F.floor(-1000 * longest["minus_length"] / longest["period"]).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2(found["collapsed"], 256).alias("collapsed_sha256"),
        )

    return with_runs(docs.select("doc_id", "text")).select("doc_id", bound(F.col("repeats"), columns).alias("r")).select("doc_id", "r.*")
