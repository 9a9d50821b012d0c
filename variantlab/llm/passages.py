"""Repeated passages: near-duplicate substrings by compact windows.

A passage is any run of at least ``min_words`` words, compared by its five-word
shingles.  Under one hash function, all passages of a document that have the
same smallest shingle hash form a compact window: they contain the position of
that hash and stay between the next smaller ones on either side.  These are the
nodes of the Cartesian tree over the hashes, of which only those wide enough
for a passage matter: about two for every ``min_words`` words, however many
passages they stand for.

Documents meet where windows have the same smallest shingle, in the same
surroundings on either side, or agree on a whole run of words.  One agreeing hash
function makes a link: the documents of each link are then compared on their
shingles.  All different texts that meet are compared with each other, with two
exceptions, which keep the number of links in bounds:

* A text that stands in several documents as a whole is compared with others once,
  as the first of them; the others name that first one.
* Where more than ``FEW`` texts meet, those that hold the same ``min_words`` words
  there name the first that does.  These first ones are compared with each other,
  and every text with the one before it.  The work still grows with the square of
  the number of wordings of one passage.

Results: NULL texts and texts with fewer words have no passages.  Repeats within
one document are not reported, nor are documents without an id.  Rows that share
a doc_id are read as copies of one document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from variantlab.llm.common import broadcast_if_small, written

SHINGLE = 5
N_HASHES = 3
NEARBY = 15
FEW = 32
BLOCK = 32
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """Hashes of the words met so far; it starts anew when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 19:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def shingle_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """Hash of the five words from each word on."""
    words = (text or "").encode().translate(_FOLD).split()
    ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    total = np.zeros(max(len(words) - SHINGLE + 1, 0), dtype=np.uint64)
    for i in range(SHINGLE):
        total = _mixed(total + ids[i : i + len(total)])
    return total


def run_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash of every run of ``width``, the leftmost of
    equal ones."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    # Minima of all runs from the running minima of blocks of that width.
    order = np.argsort(hashes, kind="stable")
    rank = np.empty(len(hashes), dtype=np.int64)
    rank[order] = np.arange(len(hashes))
    padded = np.append(rank, np.full(-len(rank) % width, len(rank))).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n_runs = len(hashes) - width + 1
    return order[np.minimum(backward[:n_runs], forward[width - 1 : width - 1 + n_runs])]


def compact_windows(hashes: np.ndarray, minima: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(first, centre, last) for each position in ``minima`` (of :func:`run_minima`):
    the runs between ``first`` and ``last`` that contain ``centre`` have it as
    their smallest."""
    centres = minima[np.flatnonzero(np.diff(minima, prepend=-1))].tolist()
    # The Cartesian tree: a node ends where a smaller hash comes.
    values, open_nodes = hashes[centres].tolist(), []
    for centre, value in zip(centres, values, strict=True):
        while open_nodes and open_nodes[-1][2] > value:
            first, c, _ = open_nodes.pop()
            yield first, c, centre - 1
        open_nodes.append((open_nodes[-1][1] + 1 if open_nodes else 0, centre, value))
    for first, c, _ in open_nodes:
        yield first, c, len(hashes) - 1


def anchors(shingles: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a document's passages meet their copies, and the position
    of a shingle that each stands for.

    One kind joins the smallest shingle of a compact window with one nearby, before
    or after it: any passage reaches far enough to one side, and an edit elsewhere
    does no harm.  The other joins the smallest shingles of a whole run under all
    hash functions, which texts that share only part of a passage rarely have."""
    nearby = min(NEARBY, width // 2)
    before, after, minima = set(), set(), []
    for f in range(N_HASHES):
        hashes = _mixed(shingles + np.uint64((f + 1) * int(_ODD) % 2**64))
        minima.append(run_minima(hashes, width))
        for first, centre, last in compact_windows(hashes, minima[-1]):
            if centre - nearby >= first:
                before.add(centre)
            if centre + nearby <= last:
                after.add(centre)
    left, right = (np.array(sorted(c), dtype=np.int64) for c in (before, after))
    whole = np.zeros(len(minima[0]), np.uint64)
    for places in minima:
        whole = _mixed(whole + shingles[places])
    keys = [_mixed(shingles[left - nearby] + _ODD) ^ shingles[left], _mixed(shingles[right]) ^ shingles[right + nearby], whole]
    found, first = np.unique(np.concatenate(keys), return_index=True)
    return found, np.concatenate([left, right, minima[0]])[first]


def windows(docs: DataFrame, min_words: int) -> DataFrame:
    """key, doc_id and text_id (a hash of the text) of the windows of all documents."""
    width = min_words - SHINGLE + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            owners, texts = pa.table([batch.column(0), batch.column(1)], names=["doc_id", "text_id"]), batch.column(2)
            for begin in range(0, batch.num_rows, 500):
                found = [anchors(shingle_hashes(text.as_py(), known), width)[0] for text in texts.slice(begin, 500)]
                rows = np.repeat(np.arange(begin, begin + len(found)), [len(keys) for keys in found])
                keyed = owners.take(pa.array(rows)).add_column(0, "key", pa.array(np.concatenate(found).view(np.int64)))
                yield from keyed.to_batches()

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return texts.mapInArrow(find, "key bigint, doc_id bigint, text_id bigint")


def run_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` shingles."""
    if len(shingles) < width:
        return np.empty(0, np.uint64)
    powers = np.multiply.accumulate(np.full(len(shingles), _ODD))
    sums = np.append(np.uint64(0), np.cumsum(shingles * powers))
    # Dividing by the power of its place makes a run's sum the same wherever it stands.
    inverse = np.multiply.accumulate(np.full(len(shingles), pow(int(_ODD), -1, 2**64), np.uint64))
    return _mixed((sums[width:] - sums[:-width]) * inverse[: len(shingles) - width + 1])


def wordings(texts: DataFrame, met: DataFrame, min_words: int) -> DataFrame:
    """key, doc_id, firsts and wording of the documents that meet under a key.

    ``firsts`` are the first documents that hold any of the runs of ``min_words``
    words around the key's place, and ``wording`` is the one of the run that most
    documents hold."""
    width = min_words - SHINGLE + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for doc_id, text, wanted in zip(*batch.columns, strict=True):
                shingles = shingle_hashes(text.as_py(), known)
                keys, places = anchors(shingles, width)
                chosen = np.isin(keys.view(np.int64), wanted.values.to_numpy())
                runs = run_hashes(shingles, width).view(np.int64)
                starts = places[chosen][:, None] - np.arange(width)
                row, column = np.nonzero((starts >= 0) & (starts < len(runs)))
                columns = [keys[chosen][row].view(np.int64), np.full(len(row), doc_id.as_py()), runs[starts[row, column]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "doc_id", "run"])

    keys = written(met.groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "passage-keys")
    runs = texts.join(broadcast_if_small(keys, 50_000), "doc_id").select("doc_id", "text", "keys")
    same_run = Window.partitionBy("key", "run")
    held = runs.mapInArrow(find, "key bigint, doc_id bigint, run bigint").select(
        "key", "doc_id", "run", F.min("doc_id").over(same_run).alias("first_id"), F.count("*").over(same_run).alias("n")
    )
    return held.groupBy("key", "doc_id").agg(
        F.collect_set("first_id").alias("firsts"), F.max_by("first_id", F.struct("n", "run")).alias("wording")
    )


def exact_blocks(a: np.ndarray, b: np.ndarray, hits: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int]]:
    """(first, end, shift) of the stretches of ``a`` from the first to the last
    of ``hits`` that stand in ``b`` as they are, ``shift`` shingles further on.
    ``place`` has one position in ``b`` of each shingle of ``a`` that is there."""
    begin, end = int(hits[0]), int(hits[-1]) + 1
    breaks: dict[int, np.ndarray] = {}
    blocks: list[tuple[int, int, int]] = []
    at, shift = begin, int(place[begin]) - begin
    while at < end:
        if not (0 <= at + shift < len(b) and b[at + shift] == a[at]):
            shift = int(place[at]) - at
        if shift not in breaks:
            low, high = max(begin, -shift), min(end, len(b) - shift)
            differ = np.flatnonzero(a[low:high] != b[low + shift : high + shift]) + low
            breaks[shift] = np.concatenate([[low - 1], differ, [high]])
        k = int(np.searchsorted(breaks[shift], at))
        first, stop = int(breaks[shift][k - 1]) + 1, int(breaks[shift][k])
        while blocks and blocks[-1][0] >= first:  # a shorter stretch inside this one
            blocks.pop()
        blocks.append((first, stop, shift))
        following = int(np.searchsorted(hits, stop))
        at = int(hits[following]) if following < len(hits) else end
    return blocks


def shared_passages(a: np.ndarray, b: np.ndarray, width: int, similarity: float) -> list[tuple[int, int, int, float]]:
    """(start, words, start in b, similarity) of the passages of ``a`` that ``b``
    has too.

    What ``b`` holds in one piece is one passage.  Where too much stands between
    two parts in ``b``, or they come in another order, each is a passage."""
    order = np.argsort(b, kind="stable")
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    place = order[at]
    same = b[place] == a
    inside = np.concatenate([[0], np.cumsum(same)])
    # Equally long passages of this similarity share so much of each.
    shortest = int(np.ceil(width * 2 * similarity / (1 + similarity)))
    full = np.flatnonzero(inside[width:] - inside[:-width] >= shortest)
    found = []
    for run in np.split(full, np.flatnonzero(np.diff(full) > 1) + 1):
        if not len(run):
            continue
        start, end = int(run[0]), int(run[-1]) + width
        parts = [exact_blocks(a, b, np.flatnonzero(same[start:end]) + start, place)]
        while parts:
            blocks = parts.pop()
            (first, _, shift), (_, stop, last_shift) = blocks[0], blocks[-1]
            if stop - first < shortest:
                continue
            own, other = set(a[first:stop].tolist()), set(b[first + shift : stop + last_shift].tolist())
            likeness = len(own & other) / len(own | other)
            if likeness >= similarity:
                found.append((first, stop - first - 1 + SHINGLE, first + shift, likeness))
            elif len(blocks) > 1:
                # Cut where most stands between, of equal places the one nearest the middle.
                gaps = [(abs(y[2] - x[2]) + max(y[0] - x[1], 0), -abs(2 * k - len(blocks)), k) for k, (x, y) in enumerate(pairwise(blocks), 1)]
                cut = max(gaps)[2]
                parts += [blocks[cut:], blocks[:cut]]
    return found


def _in_blocks(met: DataFrame) -> DataFrame:
    """``met`` with the documents of each key numbered in blocks."""
    return met.withColumn("block", F.floor(F.row_number().over(Window.partitionBy("key").orderBy("doc_id")) / BLOCK))


def _links(docs: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """cell, doc_id and of_doc_id of the documents to compare.

    A cell has the links between two blocks of documents that meet under a key, so
    that each text is sent there once, not once for every link."""
    same_text = Window.partitionBy("key", "text_id").orderBy("doc_id")
    placed = windows(docs, min_words).select(
        "key", "doc_id", F.first("doc_id").over(same_text).alias("first_id"), F.row_number().over(same_text).alias("place")
    )
    counted = placed.withColumn("n_texts", F.count_if(F.col("place") == 1).over(Window.partitionBy("key")))
    shared = written(counted.where("n_texts > 1 OR first_id < doc_id"), "passage-windows")
    met = shared.where("place = 1 AND n_texts > 1")
    worded = written(wordings(texts, met.where(F.col("n_texts") > FEW), min_words), "passage-wordings")
    few = met.where(F.col("n_texts") <= FEW).select("key", "doc_id")
    apart = _in_blocks(few.unionByName(worded.select("key", F.col("wording").alias("doc_id")).distinct()))
    others = apart.select("key", F.col("doc_id").alias("of_doc_id"), F.col("block").alias("of_block"))
    pairs = apart.join(others, "key").select(F.xxhash64("key", "block", "of_block").alias("cell"), "doc_id", "of_doc_id")
    copies = shared.select(F.xxhash64("first_id", F.floor(F.col("place") / BLOCK)).alias("cell"), "doc_id", F.col("first_id").alias("of_doc_id"))
    same_words = _in_blocks(worded).select(F.xxhash64("key", "block").alias("cell"), "doc_id", F.explode("firsts").alias("of_doc_id"))
    many = _in_blocks(met.where(F.col("n_texts") > FEW).select("key", "doc_id"))
    before = F.lag("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    neighbours = many.select(F.xxhash64("key", "block").alias("cell"), "doc_id", before.alias("of_doc_id"))
    found = pairs.unionByName(copies).unionByName(same_words).unionByName(neighbours).where("of_doc_id < doc_id")
    return found.groupBy("doc_id", "of_doc_id").agg(F.min("cell").alias("cell"))


def _compared(texts: DataFrame, links: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages that the documents of each link (cell, doc_id, of_doc_id) share."""
    earlier = links.select("cell", F.col("of_doc_id").alias("doc_id"), F.lit(None).cast("bigint").alias("of_doc_id"))
    sides = links.select("cell", "doc_id", "of_doc_id").unionByName(earlier)
    members = written(sides.groupBy("cell", "doc_id").agg(F.collect_set("of_doc_id").alias("of_ids")), "passage-members")
    linked_ids = broadcast_if_small(written(members.select("doc_id").distinct(), "passage-documents"))
    together = texts.join(linked_ids, "doc_id").join(members, "doc_id").select("cell", "doc_id", "text", "of_ids")
    width = min_words - SHINGLE + 1
    names = ["doc_id", "start_word", "n_words", "of_doc_id", "of_start_word", "similarity"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.float64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows = WordHashes(), []
        members = ([value.as_py() for value in row] for batch in batches for row in zip(*batch.columns, strict=True))
        for _, cell in groupby(members, key=itemgetter(0)):
            held = [(doc_id, shingle_hashes(text, known), of_ids) for _, doc_id, text, of_ids in cell]
            by_id = defaultdict(list)
            for doc_id, b, _ in held:
                if len(b) >= width:
                    by_id[doc_id].append(b)
            for doc_id, a, of_ids in held:
                for of_id, b in ((i, b) for i in of_ids if len(a) >= width for b in by_id[i]):
                    rows += [(doc_id, s, n, of_id, t, x) for s, n, t, x in shared_passages(a, b, width, similarity)]
            if len(rows) >= 5000:
                yield table(rows)
                rows = []
        yield table(rows)

    schema = "doc_id bigint, start_word int, n_words int, of_doc_id bigint, of_start_word int, similarity double"
    return together.repartition("cell").sortWithinPartitions("cell").mapInArrow(verify, schema).distinct()


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """doc_id, start_word, n_words, of_doc_id, of_start_word and similarity of
    every passage that an earlier document has too."""
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    return _compared(texts, written(_links(docs, texts, min_words), "passage-links"), min_words, similarity)
