"""SimHash near-duplicates by pivot distance tables.

A text's 64-bit fingerprint takes the majority of the bits of its shingles'
hashes.  Two fingerprints link when they differ in at most ``max_bits`` bits.

Finding links: the 64 bits form eight bytes, and fingerprints that differ in at
most two bits agree in six of them, so each fingerprint goes to the 28 buckets
named by six of its bytes.  A bucket leaves 16 bits free and thus never holds
more than 65,536 different fingerprints, however many documents share them.
Inside a bucket, the distances of each fingerprint to a set of pivots are
tabled.  By the triangle inequality two fingerprints cannot be closer than the
largest difference between their table rows: rows are sorted by the first
pivot, the scan stops where that coordinate differs by more than the bound,
the other coordinates discard most of the rest, and the survivors are verified
on their bits.  A bucket returns a spanning forest, never all its pairs.

Results: NULL texts and texts without words have fingerprint 0 and link like
any other.  Rows with equal doc_id each have a row.  A NULL doc_id never names a
component unless no member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.llm.common import written
from variantlab.llm.components import connected_components

HASH_SEED = 42
N_PIVOTS = 12

_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
_SPACES = {i: " " for i in range(9, 14)}
_FOLD = _LOWER | _SPACES


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = [w for w in (text or "").translate(_FOLD).split(" ") if w]
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while (up := parent[found]).tobytes() != found.tobytes():
        found = up
    return found


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def linked_within(values: np.ndarray, bucket: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint (uint64) the position of its tree's root among
    those of the same bucket that links of at most ``max_bits`` bits reach."""
    pivots = np.random.default_rng(7).integers(0, 2**64, N_PIVOTS, dtype=np.uint64)
    table = [np.bitwise_count(values ^ p).astype(np.int8) for p in pivots]
    order = np.lexsort((table[0], bucket))
    values, bucket, table = values[order], bucket[order], [t[order] for t in table]
    parent = np.arange(len(values))
    left, step = parent[:-1], 1
    while len(left):
        right = left + step
        near = (bucket[left] == bucket[right]) & (table[0][right] - table[0][left] <= max_bits)
        left, right = left[near], right[near]
        a, b = left, right
        for distances in table[1:]:
            close = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[close], b[close]
        close = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        _unite(parent, a[close], b[close])
        step += 1
        left = left[left + step < len(values)]
    root = np.empty_like(parent)
    root[order] = order[_roots(parent, np.arange(len(parent)))]
    return root


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (u, v) that connect all fingerprints (column fp, distinct) within
    ``max_bits`` bits of each other; at most as many as buckets have members."""
    if not 0 <= max_bits <= 2:
        raise ValueError("buckets of six equal bytes find differences of at most 2 bits")
    masks = []
    for free in combinations(range(8), max_bits if max_bits else 1):
        mask = (1 << 64) - 1 - sum(0xFF << (8 * b) for b in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(masks)))
    buckets = (
        fingerprints.select("fp", F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = np.diff(lists.offsets.to_numpy())
            root = linked_within(values.view(np.uint64), np.repeat(np.arange(len(sizes)), sizes), max_bits)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(values[moved]), pa.array(values[root[moved]])], names=["u", "v"])

    return buckets.mapInArrow(link, "u bigint, v bigint")


def _prints_and_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fp) per document, and (fp, component, component_id) per
    fingerprint: a member fingerprint that names its group, and the smallest
    doc_id of the group."""
    prints = written(docs.select("doc_id", simhash_column(docs["text"], shingle_words).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(firsts.select("fp"), max_bits))
    grouped = firsts.join(groups, firsts["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints, grouped.join(smallest, "component").select("fp", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) per document: its fingerprint and the
    smallest doc_id that chains of links reach, its own included."""
    prints, groups = _prints_and_groups(docs, shingle_words, max_bits)
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, or one
    without an id where no member has any.

    Rows that share a doc_id, or have none, are judged one by one: where
    several could stand for their group, one of them stays.
    """
    prints, groups = _prints_and_groups(docs, shingle_words, max_bits)
    groups = written(groups, "groups")
    ids = prints.join(groups, "fp").groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") > F.col("component_id")).alias("later"),
        (F.col("doc_id").isNull() | (F.count("*") > 1)).alias("shared"),
    )
    unclear = written(ids.where("later OR shared").select(F.col("doc_id").alias("id"), "shared"), "unclear")
    kept = docs.join(unclear, docs["doc_id"].eqNullSafe(unclear["id"]), "left_anti")

    # An id does not name these rows, so their texts are hashed once more.
    shared = unclear.where("shared")
    rows = docs.join(shared, docs["doc_id"].eqNullSafe(shared["id"]), "left_semi").select(F.struct(*docs.columns).alias("doc"))
    rows = rows.withColumn("fp", simhash_column(F.col("doc.text"), shingle_words)).join(groups, "fp")
    in_group = Window.partitionBy("component").orderBy(F.xxhash64("doc.text"))
    standing = (
        rows.where(F.col("doc.doc_id").eqNullSafe(F.col("component_id")))
        .withColumn("place", F.row_number().over(in_group))
        .where("place = 1")
    )
    return kept.select(docs.columns).union(standing.select("doc.*"))
