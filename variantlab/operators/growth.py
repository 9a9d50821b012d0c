"""Whether paying more cashback pays off: each variant against the one of its
experiment that pays least."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.numeric import ratio, round_half_even

COMPARED = ("buyers", "sales", "commission", "cashback", "net_revenue")


def _mean_of(row: Column | None, measure: str) -> Column:
    name = f"avg_daily_{measure}"
    return F.col(name) if row is None else row[name]


def cashback_return(summary: DataFrame, key: str = "experiment_id") -> DataFrame:
    """Growth over the baseline and net revenue gained per extra real of cashback.

    The baseline is the variant with the lowest share of sales paid back; one
    without sales comes last, and ties go to the earlier label.  Daily means
    are compared, so variants may run for different numbers of days.  Growth is
    NULL over a baseline of 0, and the return is NULL unless the variant pays
    more cashback than the baseline.
    """
    least_cashback = Window.partitionBy(key).orderBy(F.col("_share").asc_nulls_last(), "user_group")
    means = [f"avg_daily_{m}" for m in COMPARED]
    paired = summary.withColumn("_share", ratio("total_cashback", "total_sales")).withColumn(
        "_base", F.first(F.struct("user_group", *means)).over(least_cashback)
    )
    base = F.col("_base")
    gain = {m: _mean_of(None, m) - _mean_of(base, m) for m in COMPARED}
    growth = [round_half_even(F.try_divide(gain[m], F.abs(_mean_of(base, m))), 4).alias(f"{m}_growth") for m in COMPARED]
    per_real = F.when(gain["cashback"] > 0, gain["net_revenue"] / gain["cashback"])
    return paired.select(
        key, "user_group", base["user_group"].alias("baseline"), *growth, round_half_even(per_real, 4).alias("return_per_real")
    )
