"""How likely each variant is the best, and what choosing it may cost."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.numeric import poly

# Points of equal weight that stand for a variant's belief.
POINTS = 200


def _normal_cdf(x: Column) -> Column:
    """Within 1e-7 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(x))
    tail = F.exp(-x * x / 2) * 0.3989422804 * t * poly(t, [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429])
    return F.when(x > 0, 1 - tail).otherwise(tail)


def chance_of_best(stats: DataFrame) -> DataFrame:
    """Chance that each variant's true mean is the highest, and the expected
    value of the highest mean minus its own.

    A true mean is believed to be normal around the sample's, with its standard
    error; that of a constant sample is certain.  Each variant's belief is walked
    through at points of equal weight, and at each the chance that all others lie
    below is a product over one row per variant.
    """
    whole = Window.partitionBy("experiment_id")
    beliefs = stats.select(
        "experiment_id", "user_group", "mean", F.sqrt(F.col("variance") / F.col("n")).alias("sd"),
        F.min("n").over(whole).alias("least_n"), F.count("*").over(whole).alias("variants"),
    ).where("least_n >= 2 AND variants >= 2")
    # Certain variants with one mean tie, and share what they win.
    ties = F.count("*").over(Window.partitionBy("experiment_id", "mean", "sd"))
    beliefs = beliefs.withColumn("share", F.when(F.col("sd") == 0, 1 / ties).otherwise(1.0)).drop("least_n", "variants")
    rivals = beliefs.groupBy("experiment_id").agg(F.collect_list(F.struct("user_group", "mean", "sd")).alias("rivals"))
    steps = [NormalDist().inv_cdf((k + 0.5) / POINTS) for k in range(POINTS)]

    def below(x: Column, rival: Column) -> Column:
        certain = (rival["mean"] <= x).cast("double")
        return F.when(rival["user_group"] == F.col("user_group"), 1.0).when(rival["sd"] == 0, certain).otherwise(_normal_cdf((x - rival["mean"]) / rival["sd"]))

    points = beliefs.join(rivals, "experiment_id").withColumn("step", F.explode(F.array(*map(F.lit, steps)))).withColumn("x", F.col("mean") + F.col("sd") * F.col("step"))
    won = points.withColumn("wins", F.aggregate("rivals", F.lit(1.0), lambda chance, rival: chance * below(F.col("x"), rival)))
    parts = won.groupBy("experiment_id", "user_group", "mean", "share").agg(F.avg("wins").alias("chance"), F.avg(F.col("wins") * F.col("x")).alias("part"))
    chance = F.col("chance") * F.col("share")
    total = F.sum(chance).over(whole)
    highest = F.sum(F.col("part") * F.col("share")).over(whole) / total
    return parts.select(
        "experiment_id", "user_group", (chance / total).alias("chance_of_best"), F.greatest(highest - F.col("mean"), F.lit(0.0)).alias("expected_loss")
    )
