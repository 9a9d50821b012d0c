"""Management totals with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.functions.numeric import ratio, round_half_even
from variantlab.functions.text import partner_key
from variantlab.operators.metrics import net_revenue

LEVELS = ("partner_key", "month", "user_group")


def metrics_rollup(feed: DataFrame) -> DataFrame:
    """Totals by partner, month and variant, for every subset of the three.

    ``level`` names the columns a row is grouped by; the others are NULL in it,
    while a NULL in a named column stands for rows that lack the value.  Rows are
    added up per experiment first, so the eight levels copy totals, not rows.
    """
    rows = feed.select(
        partner_key(F.col("partner")).alias("partner_key"), F.trunc("date", "month").alias("month"), "user_group", "experiment_id",
        "buyers", F.col("total_sales").alias("sales"), "commission", "cashback", net_revenue().alias("net_revenue"),
    )
    measures = ["buyers", "sales", "commission", "cashback", "net_revenue"]
    totals = rows.groupBy(*LEVELS, "experiment_id").agg(*[F.sum(m).alias(m) for m in measures])
    # One bit for each column that a row is not grouped by.
    left_out = {name: F.grouping(name) == 1 for name in LEVELS}
    level = F.concat_ws(",", *[F.when(~out, F.lit(name)) for name, out in left_out.items()])
    cube = totals.cube(*LEVELS).agg(
        F.when(level == "", "all").otherwise(level).alias("level"),
        F.count_distinct("experiment_id").alias("n_experiments"),
        F.sum("buyers").alias("total_buyers"),
        *[F.sum(m).cast(f"decimal({29 if m == 'net_revenue' else 28},2)").alias(f"total_{m}") for m in measures[1:]],
    )
    return cube.select(
        "level", *LEVELS, "n_experiments", *[f"total_{m}" for m in measures],
        round_half_even(ratio("total_net_revenue", "total_sales"), 4).alias("net_margin"),
    )
