"""Mergeable per-variant state: the variant summary built up load by load.

For each measure the state keeps the count of values, their exact decimal
sum, their mean and the sum of squared deviations (M2).  States of the same key
add up, so any split of the rows into loads, in any order, gives the summary of
all rows (up to floating-point rounding of the deviations).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.operators.metrics import SUMMARY_MEASURES, net_revenue

KEY = ("experiment_id", "user_group")


def partial_state(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """State of one load of rows, per key."""
    src = rows.where(F.col("user_group").isNotNull()).withColumn("net_revenue", net_revenue())
    aggs = []
    for name, col in SUMMARY_MEASURES:
        x = F.col(col).cast("double")
        aggs += [
            F.count(col).alias(f"n_{name}"),
            F.sum(col).alias(f"sum_{name}"),
            F.avg(x).alias(f"mean_{name}"),
            (F.var_pop(x) * F.count(col)).alias(f"m2_{name}"),
        ]
    return src.groupBy(*keys).agg(*aggs)


def combined_state(states: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One state per key from the states of any number of loads."""
    keys = list(keys)
    same = Window.partitionBy(*keys)
    # Deviations from a load's mean, moved to the mean of all loads.
    moved, aggs = {}, []
    for name, _ in SUMMARY_MEASURES:
        n, mean, m2, total = (F.col(f"{part}_{name}") for part in ("n", "mean", "m2", "sum"))
        off = mean - F.try_divide(F.sum(n * mean).over(same), F.sum(n).over(same))
        moved[f"m2_{name}"] = m2 + n * off * off
        aggs += [
            F.sum(n).alias(f"n_{name}"),
            F.sum(total).cast(states.schema[f"sum_{name}"].dataType).alias(f"sum_{name}"),
            F.try_divide(F.sum(n * mean), F.sum(n)).alias(f"mean_{name}"),
            F.sum(m2).alias(f"m2_{name}"),
        ]
    return states.withColumns(moved).groupBy(*keys).agg(*aggs)


def summary_from_state(state: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The variant summary columns from a state table."""
    out = [*keys]
    for name, _ in SUMMARY_MEASURES:
        out.append(F.col(f"sum_{name}").alias(f"total_{name}"))
    for name, _ in SUMMARY_MEASURES:
        out.append(
            F.when(F.col(f"n_{name}") > 0, F.col(f"sum_{name}").cast("double") / F.col(f"n_{name}")).alias(
                f"avg_daily_{name}"
            )
        )
    for name, _ in SUMMARY_MEASURES:
        out.append(
            F.when(
                F.col(f"n_{name}") >= 2, F.sqrt(F.greatest(F.col(f"m2_{name}"), F.lit(0.0)) / (F.col(f"n_{name}") - 1))
            ).alias(f"std_{name}")
        )
    out.append(F.col("n_buyers").cast("bigint").alias("experiment_days"))
    return state.select(*out)
