"""What the text operators share: word splitting, table access, lineage cuts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.sources.workspace import Workspace

# A word is a run of characters other than space, tab and line or page breaks.
WORD = "[^\\x20\\x09-\\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def written(df: DataFrame, stage: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that outlive any executor, and work
    used by several of them is done once.
    """
    return Workspace.fresh(df.sparkSession, "text").materialize(df, stage)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def hash_sample(ids: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``ids`` (doc_id and others) in an order that
    depends on nothing but the id, to fit a model on."""
    return ids.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id").limit(limit)


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A written table of narrow rows, marked for broadcasting if counting it
    shows that it fits; a larger one is left to a shuffled join."""
    return F.broadcast(table) if table.count() <= most_rows else table
