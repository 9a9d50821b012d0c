"""Merkle fixity audit of web archives: find records that replicas disagree on.

Each WARC record is hashed together with its offset.  Records lie in ranges of
their file by offset; a range's hash covers its records' hashes in order, and
sixteen ranges make one of the next level, up to one root for a file.  Replicas
are compared by their roots, and only ranges that differ are descended into,
so that intact files cost one comparison however large they are.

Input: file, offset, record_id and record (the record's bytes), in any order.
Results: one row per record that differs: ``changed``, ``missing`` in the
replica or ``extra`` there.  Equal rows count once; different records at one
offset count together.  A NULL record differs from an empty one; NULL files
or offsets are compared like any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.common import written

RANGE_BYTES = 1 << 18
FANOUT = 16


def _ordered_hash(order: str, value: str) -> Column:
    """Hash of the group's hashes in order; a range has a bounded number."""
    pairs = F.sort_array(F.collect_set(F.struct(order, value)))
    return F.sha2(F.array_join(F.transform(pairs, lambda p: F.concat_ws(":", p[order].cast("string"), p[value])), ","), 256)


def record_hashes(records: DataFrame, name: str) -> DataFrame:
    """file, offset, record_id and hash of each place in a file."""
    hashed = records.select("file", "offset", "record_id", F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash"))
    places = hashed.groupBy("file", "offset").agg(
        F.min("record_id").alias("record_id"), F.array_join(F.sort_array(F.collect_set("hash")), "+").alias("hash")
    )
    return written(places, f"{name}-records")


def range_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """Hashes of ranges (file, node, hash) from the finest level to the root."""
    node = F.floor(F.coalesce("offset", F.lit(-1)) / RANGE_BYTES).cast("bigint")
    tree = [hashes.withColumn("node", node).groupBy("file", "node").agg(_ordered_hash("offset", "hash").alias("hash"))]
    for _ in range(levels):
        below = tree[-1].withColumn("up", F.floor(F.col("node") / FANOUT).cast("bigint"))
        tree.append(below.groupBy("file", F.col("up").alias("node")).agg(_ordered_hash("node", "hash").alias("hash")))
    return tree


def _differing(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    left, right = a.alias("a"), b.alias("b")
    same_place = F.col("a.file").eqNullSafe(F.col("b.file")) & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return left.join(right, same_place, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def _within(rows: DataFrame, node: Column, branches: DataFrame) -> DataFrame:
    keyed = rows.withColumn("_node", node)
    inside = keyed["file"].eqNullSafe(branches["b_file"]) & (keyed["_node"] == branches["b_node"])
    return keyed.join(branches, inside, "left_semi").drop("_node")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, record_id, status, hash, replica_hash) of every record on
    which the two copies of an archive disagree."""
    sides = [record_hashes(primary, "primary"), record_hashes(replica, "replica")]
    longest = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    levels = 1
    while longest // RANGE_BYTES >= FANOUT**levels:
        levels += 1
    trees = [[written(t, f"level-{i}") for i, t in enumerate(range_tree(s, levels))] for s in sides]
    branches = None
    for level in range(levels, -1, -1):
        pair = [t[level] for t in trees]
        if branches is not None:
            pair = [_within(t, F.floor(F.col("node") / FANOUT).cast("bigint"), branches) for t in pair]
        found = _differing(*pair, "node").select(
            F.coalesce("a.file", "b.file").alias("b_file"), F.coalesce("a.node", "b.node").alias("b_node")
        )
        branches = written(found, f"differing-{level}")
    node = F.floor(F.coalesce("offset", F.lit(-1)) / RANGE_BYTES).cast("bigint")
    return _differing(*(_within(s, node, branches) for s in sides), "offset").select(
        F.coalesce("a.file", "b.file").alias("file"),
        F.coalesce("a.offset", "b.offset").alias("offset"),
        F.coalesce("a.record_id", "b.record_id").alias("record_id"),
        F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("changed").alias("status"),
        F.col("a.hash").alias("hash"),
        F.col("b.hash").alias("replica_hash"),
    )
