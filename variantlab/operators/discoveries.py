"""Significance over many experiments at once (Benjamini-Hochberg).

With thousands of tests, one in twenty is significant by chance alone.  The
adjusted p-value of a test is the lowest false discovery rate at which it would
still count: over all m tests in ascending order, the smallest m * p / rank from
its own rank on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.numeric import round_half_even
from variantlab.functions.ordering import with_global_position

BLOCK = 1 << 16


def adjusted_p_values(tests: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """Add ``adjusted_p`` to rows with a unique ``key`` and a ``p_value``.

    The running minimum over the global order is taken inside blocks of ranks,
    one task each; only one row a block meets in the window that carries the
    minimum of all later blocks.
    """
    ranked = with_global_position(tests.where("p_value IS NOT NULL"), ["p_value", key])
    m = ranked.count()
    ranked = ranked.withColumns(
        {"_rate": F.col("p_value") * (F.lit(float(m)) / F.col("position")), "_block": F.floor((F.col("position") - 1) / block)}
    )
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranked.groupBy("_block").agg(F.min("_rate").alias("_least")).select(
        "_block", F.coalesce(F.min("_least").over(later), F.lit(1.0)).alias("_later")
    )
    onwards = Window.partitionBy("_block").orderBy(F.desc("position"))
    return (
        ranked.withColumn("_least", F.min("_rate").over(onwards))
        .join(carried, "_block")
        .withColumn("adjusted_p", F.least("_least", "_later", F.lit(1.0)))
        .drop("_rate", "_block", "_least", "_later", "position")
    )


def significant_after_fdr(hypothesis: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Which experiments stay significant once the false discovery rate over
    all main tests is held at ``alpha``; experiments without a p-value are left out."""
    adjusted = adjusted_p_values(hypothesis.select("experiment_id", "p_value", "significant"), "experiment_id")
    return adjusted.select(
        "experiment_id",
        round_half_even(F.col("p_value"), 6).alias("p_value"),
        "significant",
        round_half_even(F.col("adjusted_p"), 6).alias("adjusted_p"),
        (F.col("adjusted_p") < alpha).alias("still_significant"),
    )
