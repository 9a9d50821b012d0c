"""Experiments of one partner that ran at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.functions.text import partner_key

# Days of one time bucket: about the length of an experiment.
BUCKET_DAYS = 32


def run_periods(feed: DataFrame) -> DataFrame:
    """First and last day of every experiment at every partner it names."""
    return (
        feed.select("experiment_id", partner_key(F.col("partner")).alias("partner_key"), "date")
        .where("partner_key IS NOT NULL AND date IS NOT NULL")
        .groupBy("partner_key", "experiment_id")
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )


def _bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BUCKET_DAYS)


def overlapping_experiments(feed: DataFrame) -> DataFrame:
    """Every pair of a partner's experiments that share a day, once.

    Of two periods that overlap, the one that starts later starts inside the
    other.  So each period stands in every time bucket it covers, and is met only
    by those that start in the bucket: the join compares neighbours in time, never
    all experiments of a partner.
    """
    periods = run_periods(feed)
    running = periods.withColumn("bucket", F.explode(F.sequence(_bucket(F.col("first")), _bucket(F.col("last")))))
    starting = periods.select(
        "partner_key", _bucket(F.col("first")).alias("bucket"), F.col("experiment_id").alias("other"),
        F.col("first").alias("other_first"), F.col("last").alias("other_last"),
    )
    starts_inside = F.col("other_first").between(F.col("first"), F.col("last"))
    same_start = F.col("other_first") == F.col("first")
    pairs = running.join(starting, ["partner_key", "bucket"]).where(
        starts_inside & F.when(same_start, F.col("experiment_id") < F.col("other")).otherwise(F.col("experiment_id") != F.col("other"))
    )
    until = F.least("last", "other_last")
    return pairs.select(
        "partner_key",
        F.least("experiment_id", "other").alias("experiment_a"),
        F.greatest("experiment_id", "other").alias("experiment_b"),
        F.col("other_first").alias("shared_from"),
        until.alias("shared_to"),
        (F.date_diff(until, "other_first") + 1).alias("days_shared"),
    )
