"""Data-quality checks on the typed daily feed, one verdict per experiment.

All checks run in one aggregation over the feed after duplicate rows are
collapsed (so a heavily repeated row costs one row downstream); distinct
label and partner counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.sources.tables import MONEY_COLUMNS, REQUIRED_COLUMNS

KEY = ("experiment_id",)
# Check names in the order they are reported.
FEED_CHECKS = ["nulls", "min_groups", "single_partner", "negative_buyers", "negative_money"]


def feed_checks(feed: DataFrame, keys: Sequence[str] = KEY, ignore: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """Per experiment: the measures behind every check.

    ``n_duplicates`` counts rows equal to an earlier row in every column but
    those in ``ignore`` (a re-delivery differs only in ``loaded_at``).
    """
    keys = list(keys)
    content = [c for c in feed.columns if c not in ignore and c not in keys]
    distinct_rows = feed.groupBy(*keys, *content).agg(F.count(F.lit(1)).alias("_copies"))
    any_null = F.greatest(*[F.col(c).isNull() for c in REQUIRED_COLUMNS])
    neg_money = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in MONEY_COLUMNS])
    # Labels are counted from one row per variant and partner: counting two distinct
    # columns at once copies every row that it reads.
    by_label = distinct_rows.groupBy(*keys, "user_group", "partner").agg(
        F.sum("_copies").alias("n_rows"),
        F.bool_or(any_null).alias("has_nulls"),
        F.bool_or(F.coalesce(F.col("buyers") < 0, F.lit(False))).alias("has_negative_buyers"),
        F.bool_or(neg_money).alias("has_negative_money"),
        F.sum(F.col("_copies") - 1).alias("n_duplicates"),
    )
    return by_label.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.bool_or("has_nulls").alias("has_nulls"),
        F.count_distinct("user_group").alias("n_groups"),
        F.count_distinct("partner").alias("n_partners"),
        F.bool_or("has_negative_buyers").alias("has_negative_buyers"),
        F.bool_or("has_negative_money").alias("has_negative_money"),
        F.sum("n_duplicates").alias("n_duplicates"),
        F.max(F.when(F.col("partner").isNotNull(), F.col("partner"))).alias("_any_partner"),
    )


def validate_feed(feed: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """is_valid, ordered error names, warnings and the duplicate count."""
    keys = list(keys)
    m = feed_checks(feed, keys)
    errors = F.array_compact(
        F.array(
            F.when(F.col("has_nulls"), F.lit("nulls")),
            F.when(F.col("n_groups") < 2, F.lit("min_groups")),
            F.when(F.col("n_partners") != 1, F.lit("single_partner")),
            F.when(F.col("has_negative_buyers"), F.lit("negative_buyers")),
            F.when(F.col("has_negative_money"), F.lit("negative_money")),
        )
    )
    warnings = F.when(F.col("n_duplicates") > 0, F.array(F.lit("duplicates"))).otherwise(
        F.array().cast("array<string>")
    )
    return m.select(
        *keys,
        (F.size(errors) == 0).alias("is_valid"),
        errors.alias("errors"),
        warnings.alias("warnings"),
        F.col("n_duplicates").cast("bigint").alias("n_duplicates"),
        F.col("n_groups").cast("int").alias("n_groups"),
        F.when(F.col("n_partners") == 1, F.col("_any_partner")).alias("single_partner"),
    )


def feed_issues(verdicts: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Long form: one row per failed check or warning per experiment, with
    its 1-based position in the verdict's list."""
    keys = list(keys)
    err = verdicts.select(*keys, F.posexplode("errors").alias("position", "check")).withColumn(
        "severity", F.lit("error")
    )
    warn = verdicts.select(*keys, F.posexplode("warnings").alias("position", "check")).withColumn(
        "severity", F.lit("warning")
    )
    return err.unionByName(warn).withColumn("position", (F.col("position") + 1).cast("int"))
