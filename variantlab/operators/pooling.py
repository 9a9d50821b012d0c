"""What more cashback does at each partner, estimated over all partners together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.functions.numeric import ratio
from variantlab.functions.text import partner_key
from variantlab.operators.inference import standardized_difference


def cashback_effects(feed: DataFrame, stats: DataFrame, summary: DataFrame) -> DataFrame:
    """Per experiment of a single partner: the effect ``y`` of its highest
    cashback rate against its lowest, in standard deviations, and the variance
    ``v`` of that estimate."""
    partners = (
        feed.groupBy("experiment_id", partner_key(F.col("partner")).alias("partner_key")).agg(F.lit(1))
        .groupBy("experiment_id").agg(F.count("partner_key").alias("n"), F.max("partner_key").alias("partner_key"))
        .where("n = 1").drop("n")
    )
    rates = summary.select("experiment_id", "user_group", ratio("total_cashback", "total_sales").alias("rate")).where("rate IS NOT NULL")
    sample = F.struct("rate", "n", "mean", "variance")
    ends = (
        stats.select("experiment_id", "user_group", "n", "mean", "variance").join(rates, ["experiment_id", "user_group"])
        .groupBy("experiment_id")
        .agg(
            F.min_by(sample, F.struct("rate", "user_group")).alias("b"),
            F.min_by(sample, F.struct(-F.col("rate"), "user_group")).alias("t"),
        )
        .where("b.rate < t.rate")
    )
    flat = ends.select("experiment_id", *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "bt" for c in ("n", "mean", "variance")])
    n = F.col("n_t") + F.col("n_b")
    return (
        flat.join(partners, "experiment_id")
        .withColumn("y", standardized_difference(*[tuple(F.col(f"{c}_{s}") for c in ("n", "mean", "variance")) for s in "tb"]))
        .where("y IS NOT NULL")
        .select("experiment_id", "partner_key", "y", (n / (F.col("n_t") * F.col("n_b")) + F.col("y") * F.col("y") / (2 * n)).alias("v"))
    )


def partner_effects(effects: DataFrame) -> DataFrame:
    """Mean effect of each partner, and the same drawn towards the overall mean
    the more, the less its experiments say (a random-effects estimate with the
    spread between partners by DerSimonian and Laird).

    ``effects`` has one row per experiment; only sums over all partners reach the
    Spark driver.
    """
    partners = effects.groupBy("partner_key").agg(
        F.count("*").alias("n_experiments"),
        (F.sum(F.col("y") / F.col("v")) / F.sum(1 / F.col("v"))).alias("m"),
        (1 / F.sum(1 / F.col("v"))).alias("s"),
    )
    w, m, s = 1 / F.col("s"), F.col("m"), F.col("s")
    count, sum_w, sum_w2, mean = partners.agg(F.count("*"), F.sum(w), F.sum(w * w), F.sum(w * m) / F.sum(w)).first()
    spread = 0.0
    if count > 1:
        q = partners.agg(F.sum(w * (m - mean) * (m - mean))).first()[0]
        spread = max(0.0, (q - count + 1) / (sum_w - sum_w2 / sum_w))
    pooled = 1 / (s + spread)
    overall = partners.agg(F.sum(pooled * m) / F.sum(pooled)).first()[0]
    return partners.select(
        "partner_key", "n_experiments", m.alias("mean_effect"), ((spread * m + s * F.lit(overall)) / (spread + s)).alias("effect")
    )
