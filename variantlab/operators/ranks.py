"""Skew-tolerant ranking of values inside groups.

Rank tests need, for each value, how many values of its group lie below it.
A window partitioned by experiment would sort a whole experiment in one
task, and a single experiment may hold a large share of all rows.  So:

1. ties are collapsed to ``(keys, value, c)`` counts first (map-side
   combined, so a value repeated a billion times is one row);
2. values are cut into monotone buckets (about 16 per doubling of the
   magnitude, at most ~4000 per group), and a window over the small table of
   bucket totals gives each bucket's offset;
3. the running count inside a bucket is a window partitioned by
   ``(keys, bucket)``, so one hot group is spread over many tasks.

Most groups are small, and buckets would only multiply their rows.  Callers that
know which groups are large name them; the others are ranked whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 16
# More than the buckets from the smallest double to 1.
_OFFSET = 1100 * BUCKETS_PER_DOUBLING
# Groups of up to so many values are ranked by one task.
WHOLE = 50_000


def value_bucket(value: Column) -> Column:
    """A non-decreasing bucket number of a double with a bounded range."""
    scaled = F.floor(F.log2(F.abs(value)) * BUCKETS_PER_DOUBLING)
    magnitude = scaled + F.lit(_OFFSET)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(F.lit(0)).cast("int")


def value_counts(samples: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Collapse ties: one row per (keys, value) with its count ``c``.  Rows that
    carry a count have been collapsed already."""
    if "c" in samples.columns:
        return samples.select(*keys, value, "c", *[b for b in samples.columns if b == "_bucket"])
    return samples.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def in_buckets(counts: DataFrame, keys: Sequence[str], value: str = "value", large: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``: that of the value, or NULL where a group is ranked whole."""
    if large is None:
        return counts.withColumn("_bucket", value_bucket(F.col(value)))
    marked = counts.join(F.broadcast(large.select(*keys, F.lit(True).alias("_large")).distinct()), list(keys), "left")
    return marked.withColumn("_bucket", F.when(F.col("_large"), value_bucket(F.col(value)))).drop("_large")


def _earlier_buckets(with_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, _bucket): the values in lower buckets, and ``_size``, all of the group."""
    totals = with_bucket.groupBy(*keys, "_bucket").agg(F.sum("c").alias("_bucket_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy(*keys)).alias("_size"),
    )


def rank_positions(counts: DataFrame, keys: Sequence[str], value: str = "value", large: DataFrame | None = None) -> DataFrame:
    """Add ``below`` (values of the group below this one), ``t`` (tie size
    across all rows of the group at this value) and ``n`` (group size).

    ``counts`` may hold several rows per (keys, value), e.g. one per variant
    when ranking an experiment's pooled values; ``c`` is the row's count.
    The midrank of a value is ``below + (t + 1) / 2``.

    ``large`` has the keys of the groups to cut into buckets, a short table (see
    ``WHOLE``); without it every group is cut.  Counts that have a ``_bucket`` keep it.
    """
    keys = list(keys)
    with_bucket = counts if "_bucket" in counts.columns else in_buckets(counts, keys, value, large)
    whole = Window.partitionBy(*keys, "_bucket")
    upto = whole.orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tie = Window.partitionBy(*keys, "_bucket", value)
    ranked = with_bucket.withColumns({"_cum_le": F.sum("c").over(upto), "t": F.sum("c").over(tie), "_own": F.sum("c").over(whole)})
    earlier = _earlier_buckets(with_bucket.where("_bucket IS NOT NULL"), keys)
    if large is not None:  # few groups have buckets: the ranked rows stay where they are
        earlier = F.broadcast(earlier)
    return (
        ranked.join(earlier, [*keys, "_bucket"], "left")
        .withColumns(
            {
                "n": F.coalesce("_size", "_own"),
                "below": F.coalesce("_offset", F.lit(0)) + F.col("_cum_le") - F.col("t"),
            }
        )
        .drop("_bucket", "_offset", "_size", "_own", "_cum_le")
    )


def midrank(positions: DataFrame) -> Column:
    return F.col("below") + (F.col("t") + F.lit(1)) / 2.0
