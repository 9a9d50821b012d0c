"""Quantiles of net revenue from sketches that later loads extend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("experiment_id", "user_group")
# Values a sketch keeps per level; ranks are then off by about 0.3 %, and samples
# of up to this many values are exact.
SKETCH_SIZE = 1024


def quantile_state(obs: DataFrame) -> DataFrame:
    """Sample size and sketch of every variant, from one load of observations."""
    return obs.groupBy(*KEY).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def combined_quantile_state(states: DataFrame) -> DataFrame:
    """One state per variant from those of any number of loads."""
    return states.groupBy(*KEY).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def quantiles(state: DataFrame) -> DataFrame:
    at = {"median": 0.5, "p90": 0.9}
    return state.select(*KEY, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in at.items()])
