"""The feed as it was known at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.operators.metrics import net_revenue

DAY = ("experiment_id", "user_group", "date")
# Up to so many partitions, Spark writes rows straight to the partitions' files;
# for more it first gathers and sorts them in memory.
_UNSORTED = 200
_TOTALS = {"buyers": "bigint", "sales": "decimal(28,2)", "commission": "decimal(28,2)", "cashback": "decimal(28,2)", "net_revenue": "decimal(29,2)"}


def feed_as_known(feed: DataFrame) -> DataFrame:
    """One row for each version of a day's figures: what all deliveries up to
    ``known_from`` add up to, until the next delivery for that day.

    The figures known at time T are the rows with known_from <= T and known_until
    after T or NULL.  Rows are added up per delivery first, so the running totals
    go over a day's deliveries, not its rows.

    A day's rows are brought together before they are added up: they are mostly of
    different deliveries or days, so adding them up where they are read saves little
    and holds the totals of a whole part of the feed in memory.
    """
    n_parts = min(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), _UNSORTED)
    rows = feed.where("date IS NOT NULL AND user_group IS NOT NULL").select(
        *DAY, "loaded_at", "buyers", F.col("total_sales").alias("sales"), "commission", "cashback", net_revenue().alias("net_revenue")
    )
    deliveries = rows.repartition(n_parts, *DAY).groupBy(*DAY, "loaded_at").agg(F.count("*").alias("n_rows"), *[F.sum(c).alias(c) for c in _TOTALS])
    in_order = Window.partitionBy(*DAY).orderBy("loaded_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = deliveries.select(
        *DAY,
        F.col("loaded_at").alias("known_from"),
        F.lead("loaded_at").over(in_order).alias("known_until"),
        F.sum("n_rows").over(so_far).alias("n_rows"),
        *[F.sum(c).over(so_far).cast(t).alias(f"total_{c}") for c, t in _TOTALS.items()],
        # What a delivery adds is what it changes.
        F.coalesce("net_revenue", F.lit(0)).cast("decimal(30,2)").alias("net_revenue_change"),
    )
    return known


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The version of every day that stood at ``moment`` (an ISO 8601 timestamp)."""
    at = F.to_timestamp(F.lit(moment))
    return history.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
