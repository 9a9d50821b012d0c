"""Reads WARC files for the fixity audit, as digests of their records.

Large files are read in parts by many tasks.  Only digests and sizes move between
tasks, never records: offsets are added up from the sizes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START = "WARC/1."
END = "\r\n\r\n"


def record_digests(spark: SparkSession, root: str) -> DataFrame:
    """file (its path below ``root``), offset, record_id and record (the SHA-256 of
    the record's bytes, without the version's first part and the closing blank lines)
    of every record in the ``.warc`` and ``.warc.gz`` files below ``root``.

    Offsets in compressed files are those of the unpacked text.  A record without an
    id has a NULL one.  A payload that itself holds a blank line followed by
    ``WARC/1.`` gives several rows, which two copies of it share; an empty file gives
    none.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{warc,warc.gz}")
    folder = re.sub(r"^\w+:/+", "", root).strip("/") + "/"
    path = F.col("_metadata.file_path")
    raw = F.col("value").cast("binary")
    n_bytes = F.octet_length("value")
    begins = F.col("value").startswith(START)
    body = F.when(begins, F.substring(raw, len(START) + 1, 1 << 30)).otherwise(raw)
    closed = F.col("value").endswith(END)
    head = F.substring_index("value", END, 1)
    pieces = files.option("lineSep", END + START).text(root).select(
        F.substring(path, F.instr(path, folder) + len(folder), F.length(path)).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        (n_bytes + len(END + START)).cast("bigint").alias("size"),
        F.nullif(F.regexp_extract(head, r"(?im)^WARC-Record-ID:\s*(\S+)", 1), F.lit("")).alias("record_id"),
        F.sha2(body, 256).alias("digest"),
        F.when(closed, F.sha2(F.substring(body, F.lit(1), F.octet_length(body) - len(END)), 256)).alias("closed_digest"),
    )
    in_block, blocks = Window.partitionBy("file", "block"), Window.partitionBy("file").orderBy("block")
    sizes = pieces.groupBy("file", "block").agg(F.sum("size").alias("block_size"), F.max("place").alias("last"))
    starts = sizes.select(
        "file", "block", (F.sum("block_size").over(blocks) - F.col("block_size")).alias("block_at"),
        F.when(F.lead("block").over(blocks).isNull(), F.col("last")).alias("last"),
    )
    at = F.col("block_at") + F.sum("size").over(in_block.orderBy("place")) - F.col("size")
    is_last = F.col("place").eqNullSafe(F.col("last"))
    digest = F.when(is_last, F.coalesce("closed_digest", "digest")).otherwise(F.col("digest"))
    return pieces.join(starts, ["file", "block"]).select(
        "file", F.greatest(at - len(START), F.lit(0)).alias("offset"), "record_id", digest.cast("binary").alias("record")
    )
