"""Document fingerprints by quartile buckets.

Every three neighbouring bytes of a text (UTF-8) are hashed into one of 256
buckets and counted.  The fingerprint holds the text's length on a logarithmic
scale (one byte) and, for each bucket, in which quartile of the counts it lies
(two bits): 130 hexadecimal digits whatever the length.  Counting is additive
and local, so a changed passage moves few buckets.  Two fingerprints are
compared by the differences of their quartiles and lengths; the likeness is 1
for equal fingerprints and 0 from the difference of unrelated texts on.

Results: NULL counts as the empty text, whose buckets are all 0.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_BUCKETS = 256
_BLOCK = 1 << 20
# Penalty for 0 to 3 quartiles of difference, and its mean over unrelated texts
# (all sixteen pairs of quartiles equally likely).
_PENALTY = np.array([0, 1, 2, 6], dtype=np.float64)
_UNRELATED = 1.625
_LENGTH_STEP = np.log(1.1)


def digest(text: str) -> bytes:
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(N_BUCKETS, dtype=np.int64)
    for start in range(0, max(len(raw) - 2, 0), _BLOCK):
        part = raw[start : start + _BLOCK + 2].astype(np.uint32)
        triplet = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount(triplet * np.uint32(2654435761) >> 24, minlength=N_BUCKETS)
    limits = np.sort(counts)[[N_BUCKETS // 4 - 1, N_BUCKETS // 2 - 1, 3 * N_BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).reshape(-1, 4)
    length = min(255, round(np.log1p(len(raw)) / _LENGTH_STEP))
    return bytes([length]) + (quartiles << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, down to 0 for those as far apart as unrelated texts."""
    if a == b:
        return 1.0
    x, y = ((np.frombuffer(d, dtype=np.uint8)[1:, None] >> np.array([6, 4, 2, 0]) & 3).astype(int) for d in (a, b))
    # Short texts fill few buckets: they differ wholly when they share none.
    most = min(_UNRELATED * N_BUCKETS, _PENALTY[np.maximum(x, y)].sum())
    quartiles = _PENALTY[np.abs(x - y)].sum() / max(most, 1.0)
    length = abs(a[0] - b[0]) / 255
    return float(max(0.0, 1.0 - quartiles - length))


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add the column ``fingerprint`` (hexadecimal) to documents."""

    @F.pandas_udf("string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([digest(t or "").hex() for t in texts], dtype=object)

    return docs.withColumn("fingerprint", digests(docs["text"]))


def _ordered_with_next(docs: DataFrame, n_parts: int) -> DataFrame:
    """doc_id and text, one range of ids to a partition, in order; each range
    is followed by the first document of the next one (``guest``), the last by
    the very first.  Range limits are ids that occur, so that no range is empty.
    """
    position = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    keyed = docs.select("doc_id", position.alias("position"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / n_parts for i in range(n_parts)]
    found = keyed.agg(F.min("position"), F.percentile_approx("position", shares, 100 * n_parts)).first()
    if found[0] is None:
        return keyed.select("doc_id", "text", F.lit(0).alias("part"), F.lit(False).alias("guest"))
    limits = np.array(sorted({found[0], *found[1]}), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def parts(positions: pd.Series) -> pd.Series:
        own = np.searchsorted(limits, positions.to_numpy(), side="right") - 1
        first = limits[own] == positions.to_numpy()
        return pd.Series([[p, (p - 1) % len(limits)] if f else [p] for p, f in zip(own.tolist(), first, strict=True)])

    return (
        keyed.select("*", F.posexplode(parts("position")).alias("guest", "part"))
        .withColumn("guest", F.col("guest") == 1)
        .repartition(n_parts, "part")
        .sortWithinPartitions("part", "guest", "position", F.xxhash64("text"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, to see how far edits
    and unrelated texts move a fingerprint.

    The edited text has its last quarter replaced by as many code points from
    the start of the next document (in order of doc_id, NULL last, ties by
    content; the last is followed by the first).  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row that waits for its successor: part, guest, id, text, digest
        for batch in batches:
            rows = []
            for doc_id, text, part, guest in zip(
                batch["doc_id"].astype(object), batch["text"], batch["part"], batch["guest"], strict=True
            ):
                own = digest(text)
                if held is not None and held[0] == part and not held[1]:
                    _, _, held_id, held_text, held_digest = held
                    cut = len(held_text) // 4
                    edited = held_text[: len(held_text) - cut] + text[:cut]
                    edited_digest = digest(edited)
                    rows.append(
                        (
                            None if pd.isna(held_id) else int(held_id),
                            len(held_text),
                            hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                            held_digest.hex(),
                            edited_digest.hex(),
                            likeness(held_digest, edited_digest),
                            likeness(held_digest, own),
                        )
                    )
                held = (part, guest, doc_id, text, own)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    ordered = _ordered_with_next(docs, n_parts).select(F.col("doc_id"), "text", "part", "guest")
    return ordered.mapInPandas(compare, schema)
