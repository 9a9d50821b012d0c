"""Business metrics of experiment rows: per-row ratios and per-variant totals.

All operators take any DataFrame with the typed columns ``user_group``,
``buyers`` (integer), ``commission``, ``cashback`` and ``total_sales``
(decimal reais) plus key columns (``experiment_id`` by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.functions.numeric import ratio, round_half_even

KEY = ("experiment_id",)
# Metrics summarised per variant, with the column they come from.
SUMMARY_MEASURES = [
    ("buyers", "buyers"),
    ("sales", "total_sales"),
    ("commission", "commission"),
    ("cashback", "cashback"),
    ("net_revenue", "net_revenue"),
]


def net_revenue(commission: Column | str = "commission", cashback: Column | str = "cashback") -> Column:
    """commission - cashback, exact in decimals; NULL if either is NULL."""
    commission = F.col(commission) if isinstance(commission, str) else commission
    cashback = F.col(cashback) if isinstance(cashback, str) else cashback
    return commission - cashback


def row_metrics(rows: DataFrame) -> DataFrame:
    """Add net revenue and seven per-row ratios to every row.

    Per-buyer amounts are rounded to 2 decimals and percentages to 4, half to
    even on the double quotient.  ``cashback_pct`` divides by commission (the
    share of commission paid back), the other percentages by sales.  A NULL
    operand or a zero denominator gives NULL.
    """
    nr = F.col("net_revenue")
    return rows.withColumn("net_revenue", net_revenue()).withColumns(
        {
            "sales_per_buyer": round_half_even(ratio("total_sales", "buyers"), 2),
            "commission_per_buyer": round_half_even(ratio("commission", "buyers"), 2),
            "cashback_per_buyer": round_half_even(ratio("cashback", "buyers"), 2),
            "net_revenue_per_buyer": round_half_even(ratio(nr, "buyers"), 2),
            "commission_pct": round_half_even(ratio("commission", "total_sales"), 4),
            "cashback_pct": round_half_even(ratio("cashback", "commission"), 4),
            "net_margin": round_half_even(ratio(nr, "total_sales"), 4),
        }
    )


def _mean(col: Column) -> Column:
    """Mean of the non-NULL values: exact decimal sum over count, as a double."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def variant_summary(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Totals, daily means and sample deviations per (keys, user_group).

    One partial-plus-final hash aggregation; every repeated row counts and
    ``experiment_days`` counts rows with buyers, not distinct dates.  Labels
    are compared exactly.  Sums stay decimal so they do not depend on the
    order rows are combined in.
    """
    src = rows.where(F.col("user_group").isNotNull()).select(
        *keys,
        "user_group",
        "buyers",
        "total_sales",
        "commission",
        "cashback",
        net_revenue().alias("net_revenue"),
    )
    aggs = []
    for name, col in SUMMARY_MEASURES:
        aggs.append(F.sum(col).alias(f"total_{name}"))
    for name, col in SUMMARY_MEASURES:
        aggs.append(_mean(F.col(col)).alias(f"avg_daily_{name}"))
    for name, col in SUMMARY_MEASURES:
        aggs.append(F.stddev_samp(F.col(col).cast("double")).alias(f"std_{name}"))
    aggs.append(F.count("buyers").alias("experiment_days"))
    return src.groupBy(*keys, "user_group").agg(*aggs)


def variant_per_buyer(summary: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Sales, commission, cashback and net revenue per buyer (ratios of totals, 2 dp)."""
    return summary.select(
        *keys,
        "user_group",
        *[
            round_half_even(ratio(f"total_{m}", "total_buyers"), 2).alias(f"{m}_per_buyer")
            for m in ("sales", "commission", "cashback", "net_revenue")
        ],
    )


def variant_rates(summary: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Commission rate, cashback rate and net margin over total sales (4 dp)."""
    return summary.select(
        *keys,
        "user_group",
        round_half_even(ratio("total_commission", "total_sales"), 4).alias("commission_rate"),
        round_half_even(ratio("total_cashback", "total_sales"), 4).alias("cashback_rate"),
        round_half_even(ratio("total_net_revenue", "total_sales"), 4).alias("net_margin"),
    )
