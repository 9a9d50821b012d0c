"""Phrases whose words keep company more often than chance has it.

Words are counted first, then pairs of neighbours by their hash.  No phrase can be
frequent if one of its words or pairs is not, so bitmaps of fixed size keep most
rare ones out of what follows; one that slips through costs work and changes
nothing.

Every window of words is counted by weighted acyclic automata.  A task reads
its share of the texts in shards of bounded size; each shard's windows are
sorted and become transducers, which read a window word by word and end on its
count, with equal endings stored once.  A transducer covers one range of
prefixes (by hash: of the first word for windows of two words, of the first
three for longer ones, so that no frequent word or pair makes a large range).
The transducers of one range meet in one task, which adds up their counts and
keeps phrases that are frequent enough.  Phrases are then cut in two at every
place and the parts composed with the transducers of their own ranges, which
give the parts' counts and with them the score.

Results: a NULL text is empty and a NULL language is ``und``.  Phrases never
cross punctuation or line breaks.  Repeated rows are counted each.  An empty
table has no phrases.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.llm.common import written

LONGEST = 5
SHARD_WORDS = 1_000_000
CHUNK_BYTES = 2 << 20
# Text behind one range of prefixes, on average.
RANGE_BYTES = 64 << 20

# Bits that say which words or pairs may be frequent, in maps of 2^15 as Spark
# builds them.
FILTER_BITS = 1 << 26
MAP_BITS = 1 << 15
SEED = 42

# Bytes after folding: A-Z in lower case, a tab as a space, and the characters
# that end a piece as 0xFF, which UTF-8 never uses.
_BREAK = 0xFF
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b == 9 else _BREAK if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)
)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """Arcs that read the words at one place of a window, state after state."""

    first: np.ndarray  # first arc of each state, and the number of arcs
    label: np.ndarray  # sorted within a state
    target: np.ndarray  # a state of the next level; after the last one, a count


class Transducer:
    """Counts of word sequences of one depth; 0 fills up shorter ones."""

    def __init__(self, words: list[bytes], levels: list[Level], root: int) -> None:
        self.words, self.levels, self.root = words, levels, root

    @classmethod
    def of_sorted(cls, words: list[bytes], grams: np.ndarray, counts: np.ndarray) -> Transducer:
        """From distinct rows of word numbers (from 1) in ascending order."""
        differs = np.vstack([np.ones((1, grams.shape[1]), bool), grams[1:] != grams[:-1]])
        opens = np.logical_or.accumulate(differs, axis=1)
        levels, rows, target = [], np.arange(len(grams)), counts
        for depth in reversed(range(grams.shape[1])):
            label = grams[rows, depth]
            # The states before this word: one for each distinct prefix.
            starts = np.flatnonzero(opens[rows, depth - 1]) if depth else np.zeros(1, np.int64)
            sizes = np.diff(np.append(starts, len(rows)))
            single = sizes == 1
            lone = starts[single]
            ending, shared = np.unique(label[lone] * (target.max() + 1) + target[lone], return_inverse=True)
            arcs = np.repeat(~single, sizes)
            state = np.empty(len(starts), np.int64)
            state[single] = shared
            state[~single] = len(ending) + np.arange(len(starts) - len(lone))
            first = np.concatenate([np.arange(len(ending)), len(ending) + np.cumsum(np.append(0, sizes[~single]))])
            levels.append(
                Level(
                    first,
                    np.append(ending // (target.max() + 1), label[arcs]),
                    np.append(ending % (target.max() + 1), target[arcs]),
                )
            )
            rows, target = rows[starts], state
        return cls(words, levels[::-1], int(target[0]))

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows and counts it was made of."""
        state, columns = np.array([self.root]), []
        for level in self.levels:
            sizes = level.first[state + 1] - level.first[state]
            before = np.cumsum(sizes) - sizes
            arcs = np.repeat(level.first[state] - before, sizes) + np.arange(sizes.sum())
            columns = [np.repeat(c, sizes) for c in columns] + [level.label[arcs]]
            state = level.target[arcs]
        return np.stack(columns, axis=1), state

    def counts_of(self, phrases: list[bytes]) -> np.ndarray:
        """Compose with phrases (words joined by spaces), all of which it holds."""
        number = {w: i for i, w in enumerate(self.words, 1)}
        grams = np.zeros((len(phrases), len(self.levels)), np.int64)
        for row, phrase in zip(grams, phrases, strict=True):
            ids = [number[w] for w in phrase.split(b" ")]
            row[: len(ids)] = ids
        state = np.full(len(phrases), self.root)
        for level, labels in zip(self.levels, grams.T, strict=True):
            of_state = np.repeat(np.arange(len(level.first) - 1), np.diff(level.first))
            width = len(self.words) + 1
            state = level.target[np.searchsorted(of_state * width + level.label, state * width + labels)]
        return state

    def to_bytes(self) -> bytes:
        small = [[a.astype(np.min_scalar_type(int(a.max()))) for a in level] for level in self.levels]
        return pickle.dumps((b"\xff".join(self.words), small, self.root), protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        words, levels, root = pickle.loads(data)
        return cls(words.split(b"\xff"), [Level(*(a.astype(np.int64) for a in level)) for level in levels], root)


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in ascending order with the sum of their counts."""
    bits = max(1, int(grams.max()).bit_length()) if len(grams) else 1
    keys, per_key = [], 63 // bits
    for i in range(0, grams.shape[1], per_key):
        key = grams[:, i].astype(np.int64)
        for column in grams.T[i + 1 : i + per_key]:
            key = (key << bits) | column
        keys.append(key)
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(grams), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    return grams[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in words), np.uint64, len(words))


def _range_of(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Range of prefixes given their words' hashes, one column a word."""
    key = np.full(len(hashes), hashes.shape[1], np.uint64)
    for column in hashes.T:
        key = (key ^ column) * _ODD
        key ^= key >> np.uint64(32)
    return (key % np.uint64(n_ranges)).astype(np.int64)


def _prefix(length: int) -> int:
    """How many first words say which range a phrase belongs to."""
    return 1 if length <= 2 else 3


def range_numbers(phrases: list[list[bytes]], n_ranges: int) -> list[int]:
    """Range number of each phrase: those of up to two words come first."""
    numbers = np.zeros(len(phrases), np.int64)
    for long in (False, True):
        rows = [i for i, p in enumerate(phrases) if (len(p) > 2) == long]
        if rows:
            heads = [w for i in rows for w in phrases[i][: _prefix(len(phrases[i]))]]
            numbers[rows] = _range_of(_hashed(heads).reshape(len(rows), -1), n_ranges) + n_ranges * long
    return numbers.tolist()


def may_be_frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word and the next one from their hashes; 0 stands for a break
    and makes one on either side."""
    first, second = hashes[:-1], hashes[1:]
    mixed = (first ^ (first >> np.uint64(29))) * _ODD + second
    return np.where((first != 0) & (second != 0), mixed ^ (mixed >> np.uint64(32)), np.uint64(0))


def shard_transducers(ids: np.ndarray, words: list[bytes], hashes: np.ndarray, joined: np.ndarray, n_ranges: int) -> Iterator[tuple[int, bytes]]:
    """(range number, transducer) of one shard: ``ids`` numbers its words from 1,
    0 stands between pieces; ``joined`` says which words may go on with the next."""
    padded, joined = np.append(ids, np.zeros(LONGEST, ids.dtype)), np.append(joined, np.zeros(LONGEST, bool))
    windows = np.stack([padded[i : i + len(ids)] for i in range(LONGEST)], axis=1)
    for i in range(1, LONGEST):
        windows[:, i] *= (windows[:, i - 1] != 0) & joined[i - 1 : i - 1 + len(ids)]
    windows = windows[windows[:, 0] != 0]
    for long, rows in ((0, windows[:, :2]), (1, windows[windows[:, 2] != 0])):
        if not len(rows):
            continue
        grams, counts = summed(rows, np.ones(len(rows), np.int64))
        number = _range_of(hashes[grams[:, : 3 if long else 1] - 1], n_ranges).astype(np.uint16 if n_ranges < 1 << 16 else np.int64)
        order = np.argsort(number, kind="stable")
        cuts = np.flatnonzero(np.diff(number[order])) + 1
        for part in np.split(order, cuts):
            yield int(number[part[0]]) + n_ranges * long, _compact(words, grams[part], counts[part]).to_bytes()


def _compact(words: list[bytes], grams: np.ndarray, counts: np.ndarray) -> Transducer:
    """A transducer that lists only the words it reads."""
    used = np.zeros(len(words) + 1, bool)
    used[grams] = True
    used[0] = False
    renumbered = np.cumsum(used) * used
    return Transducer.of_sorted([words[i - 1] for i in np.flatnonzero(used)], renumbered[grams], counts)


class Shard:
    """Word numbers of the texts read so far; 0 stands between pieces."""

    def __init__(self) -> None:
        self.number = defaultdict(count().__next__)
        self.number[b"\xff"]
        self.parts: list[np.ndarray] = []

    def add(self, texts: list[bytes]) -> int:
        pieces = b"\xff".join([*texts, b""]).translate(_FOLD).replace(b"\xff", b" \xff ")
        tokens = pieces.split()
        self.parts.append(np.fromiter(map(self.number.__getitem__, tokens), np.int32, len(tokens)))
        return len(tokens)

    def counts(self, lang: str) -> pa.RecordBatch:
        n = np.bincount(np.concatenate(self.parts), minlength=len(self.number))[1:]
        words = pa.array(list(self.number)[1:], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words, pa.array(n, pa.int64())], names=["lang", "word", "f"])

    def hashed(self, word_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers without the rare words, hashes by number, and those of pairs."""
        hashes = _hashed(list(self.number)[1:])
        ids = np.concatenate(self.parts)
        ids *= np.append(False, may_be_frequent(word_bits, hashes))[ids]
        return ids, hashes, pair_hashes(np.append(np.uint64(0), hashes)[ids])

    def pairs(self, word_bits: np.ndarray) -> pa.RecordBatch:
        pairs, n = np.unique(self.hashed(word_bits)[2], return_counts=True)
        kept = pairs != 0
        return pa.RecordBatch.from_arrays([pa.array(pairs[kept].view(np.int64)), pa.array(n[kept], pa.int64())], names=["h", "f"])

    def transducers(self, lang: str, word_bits: np.ndarray, pair_bits: np.ndarray, n_ranges: int) -> Iterator[pa.RecordBatch]:
        ids, hashes, pairs = self.hashed(word_bits)
        joined = (pairs != 0) & may_be_frequent(pair_bits, pairs)
        for number, blob in shard_transducers(ids, list(self.number)[1:], hashes, joined, n_ranges):
            columns = [pa.array([lang]), pa.array([number], pa.int32()), pa.array([blob], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "range", "transducer"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, a few megabytes at a time."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            waiting[lang].append(text.as_py())
            size += len(waiting[lang][-1])
            if size >= CHUNK_BYTES:
                yield waiting
                waiting, size = defaultdict(list), 0
    yield waiting


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    shards, held = defaultdict(Shard), 0
    for chunk in _chunks(batches):
        held += sum(shards[lang].add(texts) for lang, texts in chunk.items())
        if held >= SHARD_WORDS:
            yield from shards.items()
            shards, held = defaultdict(Shard), 0
    yield from shards.items()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, shard in _shards(batches):
        yield shard.counts(lang)


def _pair_counts(word_bits):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(word_bits.value, np.uint8)
        for _, shard in _shards(batches):
            yield shard.pairs(bits)

    return pairs


def _sharded(word_bits, pair_bits, n_ranges: int):
    def transducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(b.value, np.uint8) for b in (word_bits, pair_bits)]
        for lang, shard in _shards(batches):
            yield from shard.transducers(lang, *bits, n_ranges)

    return transducers


def bitmap(hashes: DataFrame) -> bytes:
    """A bit for every ``h``; ``FILTER_BITS`` bits in all, however many there are."""
    bit = F.pmod("h", F.lit(FILTER_BITS))
    maps = hashes.groupBy(F.floor(bit / MAP_BITS).alias("map")).agg(F.bitmap_construct_agg(bit % MAP_BITS).alias("bits"))
    whole = bytearray(FILTER_BITS // 8)
    for number, bits in maps.collect():
        whole[number * MAP_BITS // 8 : (number + 1) * MAP_BITS // 8] = bits
    return bytes(whole)


def _frequent(n_ranges: int, min_count: int):
    """Union of one range's transducers, pruned to the frequent phrases."""

    def union(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, number = (k.as_py() for k in key)
        ids = defaultdict(count(1).__next__)
        grams, counts = [], []
        for batch in batches:
            for blob in batch["transducer"]:
                part = Transducer.from_bytes(blob.as_py())
                rows, n = part.paths()
                renumbered = np.fromiter(map(ids.__getitem__, part.words), np.int32, len(part.words))
                grams.append(np.append(np.int32(0), renumbered)[rows])
                counts.append(n)
        grams, counts = summed(np.concatenate(grams), np.concatenate(counts))
        kept, totals = [], []
        for length in (1, 2) if number < n_ranges else range(3, LONGEST + 1):
            head = grams[:, :length]
            starts = np.flatnonzero(np.append(True, (head[1:] != head[:-1]).any(axis=1)))
            total = np.add.reduceat(counts, starts)
            frequent = (total >= min_count) & (head[starts, -1] != 0)
            rows = np.zeros((frequent.sum(), grams.shape[1]), np.int64)
            rows[:, :length] = head[starts[frequent]]
            kept.append(rows)
            totals.append(total[frequent])
        kept, totals = np.concatenate(kept), np.concatenate(totals)
        if len(kept):
            blob = _compact(list(ids), *summed(kept, totals)).to_bytes()
            columns = [pa.array([lang]), pa.array([number], pa.int32()), pa.array([blob], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "range", "transducer"])

    return union


_PART = pa.schema(
    [("lang", pa.string()), ("range", pa.int32()), ("part", pa.binary()), ("phrase", pa.binary()),
     ("a", pa.int64()), ("cut", pa.int32()), ("is_first", pa.bool_())]
)


def _parts(n_ranges: int):
    """Both parts of every frequent phrase at each of its cuts."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, blob in zip(batch["lang"].to_pylist(), batch["transducer"], strict=True):
                held = Transducer.from_bytes(blob.as_py())
                grams, counts = held.paths()
                rows = []
                for gram, a in zip(grams.tolist(), counts.tolist(), strict=True):
                    phrase = [held.words[i - 1] for i in gram if i]
                    for cut in range(1, len(phrase)):
                        rows += [(phrase[:cut], phrase, a, cut, True), (phrase[cut:], phrase, a, cut, False)]
                if rows:
                    part, phrase, a, cut, is_first = zip(*rows, strict=True)
                    joined = [b" ".join(p) for p in part], [b" ".join(p) for p in phrase]
                    columns = [[lang] * len(rows), range_numbers(part, n_ranges), *joined, a, cut, is_first]
                    table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PART, strict=True)], schema=_PART)
                    yield from table.to_batches(max_chunksize=100_000)

    return parts


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of parts.  Each range comes with its transducer first."""
    held = None
    for batch in batches:
        blobs = batch["transducer"]
        heads = np.flatnonzero(blobs.is_valid().to_numpy(zero_copy_only=False)).tolist()
        for start, end in zip([-1, *heads], [*heads, len(batch)], strict=True):
            if start >= 0:
                held = Transducer.from_bytes(blobs[start].as_py())
            asked = batch.slice(start + 1, end - start - 1)
            if len(asked):
                counts = pa.array(held.counts_of(asked["part"].to_pylist()), pa.int64())
                names = ["lang", "part", "phrase", "a", "cut", "is_first"]
                yield pa.RecordBatch.from_arrays([*(asked[n] for n in names), counts], names=[*names, "f"])


def frequent_phrases(docs: DataFrame, min_count: int = 100) -> tuple[DataFrame, DataFrame, int]:
    """The transducers (lang, range, transducer) of all frequent phrases of up to
    five words, the number of words n of each lang, and the number of ranges."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n_ranges = 1 + size // RANGE_BYTES
    words = written(
        texts.mapInArrow(_word_counts, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f")), "words"
    )
    share, frequent = docs.sparkSession.sparkContext.broadcast, F.col("f") >= min_count
    word_bits = share(bitmap(words.where(frequent).select(F.xxhash64("word").alias("h"))))
    pairs = texts.mapInArrow(_pair_counts(word_bits), "h bigint, f bigint").groupBy("h").agg(F.sum("f").alias("f"))
    pair_bits = share(bitmap(pairs.where(frequent)))
    shards = texts.mapInArrow(_sharded(word_bits, pair_bits, n_ranges), "lang string, range int, transducer binary")
    union = shards.groupBy("lang", "range").applyInArrow(
        _frequent(n_ranges, min_count), "lang string, range int, transducer binary"
    )
    return written(union, "transducers"), words.groupBy("lang").agg(F.sum("f").alias("n")), n_ranges


def collocations(docs: DataFrame, min_count: int = 100, absorbed_at: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words of every language.

    A phrase seen ``a`` times, cut into parts seen l and r times among n words,
    scores floor(1000 a n / (l r)); its lowest-scoring cut counts.  Phrases
    inside a longer frequent one that is seen at least ``absorbed_at`` percent as
    often are left out.  Columns: lang, rank, phrase, a, l, r, n, score.
    """
    held, totals, n_ranges = frequent_phrases(docs, min_count)
    asked = held.mapInArrow(
        _parts(n_ranges), "lang string, range int, part binary, phrase binary, a bigint, cut int, is_first boolean"
    )
    by_range = (
        held.unionByName(asked, allowMissingColumns=True)
        .repartition("lang", "range")
        .sortWithinPartitions("lang", "range", F.col("transducer").isNull())
    )
    counted = written(
        by_range.mapInArrow(
            _composed, "lang string, part binary, phrase binary, a bigint, cut int, is_first boolean, f bigint"
        ),
        "parts",
    )
    # What absorbs a phrase also makes every phrase between the two absorb it,
    # so those with one word more are enough: their cuts at either end name it.
    n_words = F.size(F.split(F.col("phrase").cast("string"), " "))
    all_but_one = F.when(F.col("is_first"), F.col("cut") == n_words - 1).otherwise(F.col("cut") == 1)
    absorbed = counted.where((n_words > 2) & all_but_one & (F.col("a") * 100 >= F.col("f") * absorbed_at)).select(
        "lang", F.col("part").alias("phrase")
    )
    cuts = (
        counted.groupBy("lang", "phrase", "a", "cut")
        .agg(F.max(F.when(F.col("is_first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("is_first"), F.col("f"))).alias("r"))
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(15, 0)) * CAST(n AS DECIMAL(18, 0))) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))"))
    )
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.join(absorbed, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("lang", F.col("rank").cast("bigint"), F.col("phrase").cast("string"), "a", "l", "r", "n", "score")
    )
