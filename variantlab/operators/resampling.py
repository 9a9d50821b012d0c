"""Intervals for differences of means without assuming normal revenue."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.operators.inference import sample_pairs

MIN_N = 8


def _shapes(obs: DataFrame, stats: DataFrame) -> DataFrame:
    """Second, third and fourth cumulant of every sample's mean when the sample
    is drawn anew from its own values."""
    n = F.count("*")
    off = F.col("value") - F.col("mean")
    moments = obs.join(stats.select("experiment_id", "user_group", "mean"), ["experiment_id", "user_group"]).groupBy("experiment_id", "user_group").agg(
        n.alias("n"), *[(F.sum(F.pow(off, F.lit(float(k)))) / n).alias(f"m{k}") for k in (2, 3, 4)]
    )
    return moments.select(
        "experiment_id", "user_group",
        (F.col("m2") / F.col("n")).alias("k2"),
        (F.col("m3") / F.pow("n", F.lit(2.0))).alias("k3"),
        ((F.col("m4") - 3 * F.col("m2") * F.col("m2")) / F.pow("n", F.lit(3.0))).alias("k4"),
    )


def _quantile(p: float, k2: Column, k3: Column, k4: Column) -> Column:
    """Cornish-Fisher: a quantile from cumulants, with the mean at 0."""
    z, skew, tails = NormalDist().inv_cdf(p), k3 / F.pow(k2, F.lit(1.5)), k4 / (k2 * k2)
    return F.sqrt(k2) * (z + (z**2 - 1) / 6 * skew + (z**3 - 3 * z) / 24 * tails - (2 * z**3 - 5 * z) / 36 * skew * skew)


def bootstrap_intervals(obs: DataFrame, stats: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Where the difference of two means lies when both samples are drawn anew
    from their own values, for every pair of samples with at least 8 values.

    The spread, skew and tails of such draws follow from the samples' own moments,
    so nothing is drawn: one more aggregation serves samples of any size, and
    repeating the job gives the same bounds.
    """
    pairs = sample_pairs(stats.where(F.col("n") >= MIN_N)).select("experiment_id", "group_a", "group_b", (F.col("mean_a") - F.col("mean_b")).alias("mean_difference"))
    shapes = _shapes(obs, stats)
    for side in "ab":
        own = shapes.select("experiment_id", F.col("user_group").alias(f"group_{side}"), *[F.col(k).alias(f"{k}_{side}") for k in ("k2", "k3", "k4")])
        pairs = pairs.join(own, ["experiment_id", f"group_{side}"])
    # Cumulants of a difference: the odd ones subtract.
    cumulants = F.col("k2_a") + F.col("k2_b"), F.col("k3_a") - F.col("k3_b"), F.col("k4_a") + F.col("k4_b")
    bounds = {name: F.when(cumulants[0] > 0, _quantile(p, *cumulants)).otherwise(0.0) for name, p in (("lower", (1 - confidence) / 2), ("upper", (1 + confidence) / 2))}
    return pairs.select("experiment_id", "group_a", "group_b", "mean_difference", *[(F.col("mean_difference") + b).alias(name) for name, b in bounds.items()])
