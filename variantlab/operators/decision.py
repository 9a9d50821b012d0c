"""From test results to a recommendation per experiment.

There is no designated control arm: the variant with the highest *total*
net revenue is the candidate winner.  Statistical significance and a
practical effect size (|d| >= 0.2) pick one of four recommendations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.numeric import round_half_even

KEY = ("experiment_id",)
PRACTICAL_D = 0.2
MAX_CONFIDENCE = 0.99

SCALE = "scale_treatment"
KEEP = "keep_control"
MORE_DATA = "collect_more_data"
INCONCLUSIVE = "inconclusive"


def rank_variants(summary: DataFrame, stats: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Best and runner-up variant by total net revenue (NULL counts as 0);
    ties go to the earlier label.  Only variants with test values count."""
    keys = list(keys)
    labelled = summary.join(stats.select(*keys, "user_group"), [*keys, "user_group"], "left_semi")
    order = Window.partitionBy(*keys).orderBy(
        F.coalesce(F.col("total_net_revenue"), F.lit(0)).desc(), F.col("user_group")
    )
    ranked = labelled.select(*keys, "user_group", "total_net_revenue", F.row_number().over(order).alias("_pos"))
    first, second = F.col("_pos") == 1, F.col("_pos") == 2
    return ranked.where(F.col("_pos") <= 2).groupBy(*keys).agg(
        F.max(F.when(first, F.col("user_group"))).alias("best_variant"),
        F.max(F.when(first, F.col("total_net_revenue"))).alias("best_net_revenue"),
        F.max(F.when(second, F.col("user_group"))).alias("runner_up"),
        F.max(F.when(second, F.col("total_net_revenue"))).alias("runner_up_net_revenue"),
    )


def two_group_evidence(two_group: DataFrame, ranking: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    keys = list(keys)
    p6 = F.coalesce(round_half_even(F.col("p_value"), 6), F.lit(1.0))
    return two_group.join(ranking.select(*keys, "best_variant"), keys).select(
        *keys,
        "best_variant",
        "significant",
        p6.alias("p_value"),
        F.coalesce(F.col("d"), F.lit(0.0)).alias("d"),
        "magnitude",
        F.coalesce(F.abs(F.col("d")) >= PRACTICAL_D, F.lit(False)).alias("practical"),
    )


def multi_group_evidence(
    multi_group: DataFrame, posthoc: DataFrame, ranking: DataFrame, keys: Sequence[str] = KEY
) -> DataFrame:
    """Evidence from the post-hoc pairs that involve the best variant: the
    lowest-p pair (first in pair order on ties, p below 1) gives p, |d| and
    magnitude; any such pair with |d| >= 0.2 makes the effect practical."""
    keys = list(keys)
    best = ranking.select(*keys, "best_variant")
    p6 = round_half_even(F.col("p_value"), 6)
    involved = (
        posthoc.join(best, keys)
        .where((F.col("group_a") == F.col("best_variant")) | (F.col("group_b") == F.col("best_variant")))
        .select(*keys, "group_a", "group_b", p6.alias("p6"), F.col("d"), "magnitude")
    )
    candidate = F.when(F.col("p6") < 1.0, F.struct("p6", "group_a", "group_b"))
    chosen = involved.groupBy(*keys).agg(
        F.min_by(F.struct("p6", "d", "magnitude"), candidate).alias("_chosen"),
        F.min(candidate).alias("_key"),
        F.bool_or(F.coalesce(F.abs(F.col("d")) >= PRACTICAL_D, F.lit(False))).alias("_practical"),
    )
    has_choice = F.col("_key").isNotNull()
    return (
        multi_group.select(*keys, "significant", "n_pairs")
        .join(best, keys)
        .join(chosen, keys, "left")
        .select(
            *keys,
            "best_variant",
            (F.col("significant") & (F.col("n_pairs") > 0)).alias("significant"),
            F.when(has_choice, F.col("_chosen.p6")).otherwise(F.lit(1.0)).alias("p_value"),
            F.when(has_choice, F.coalesce(F.abs(F.col("_chosen.d")), F.lit(0.0))).otherwise(F.lit(0.0)).alias("d"),
            F.when(has_choice, F.col("_chosen.magnitude")).otherwise(F.lit("negligible")).alias("magnitude"),
            F.coalesce(F.col("_practical"), F.lit(False)).alias("practical"),
        )
    )


def _fmt(col: Column, digits: int) -> Column:
    return F.format_number(col, digits)


def recommend(evidence: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Apply the decision table to evidence rows (either evidence table)."""
    keys = list(keys)
    sig, prac = F.col("significant"), F.col("practical")
    rec = (
        F.when(sig & prac, F.lit(SCALE))
        .when(sig, F.lit(KEEP))
        .when(prac, F.lit(MORE_DATA))
        .otherwise(F.lit(INCONCLUSIVE))
    )
    confidence = (
        F.when(sig & prac, round_half_even(F.least(F.lit(1.0) - F.col("p_value"), F.lit(MAX_CONFIDENCE)), 4))
        .when(sig, F.lit(0.5))
        .when(prac, F.lit(0.3))
        .otherwise(F.lit(0.1))
    )
    winner, p, d, mag = F.col("best_variant"), _fmt(F.col("p_value"), 6), _fmt(F.col("d"), 4), F.col("magnitude")
    justification = (
        F.when(
            sig & prac,
            F.concat(F.lit("Variant "), winner, F.lit(" leads on net revenue with a significant difference (p = "),
                     p, F.lit(") and a "), mag, F.lit(" effect (d = "), d, F.lit(")."))
        )
        .when(
            sig,
            F.concat(F.lit("The difference is significant (p = "), p, F.lit(") but its effect is "), mag,
                     F.lit(" (d = "), d, F.lit("), too small to act on; variant "), winner,
                     F.lit(" has the highest net revenue."))
        )
        .when(
            prac,
            F.concat(F.lit("Variant "), winner, F.lit(" shows a practical effect (d = "), d,
                     F.lit(") that is not yet significant (p = "), p, F.lit(")."))
        )
        .otherwise(
            F.concat(F.lit("No significant difference (p = "), p, F.lit(") and a "), mag,
                     F.lit(" effect (d = "), d, F.lit("); variant "), winner, F.lit(" is ahead only on totals."))
        )
    )
    risk = (
        F.when(sig & prac & (mag == "small"), F.lit("The gain is modest; confirm it pays for the rollout."))
        .when(sig & prac, F.lit(None).cast("string"))
        .when(sig, F.lit("Changing variant may not repay its cost for so small an effect."))
        .when(prac, F.lit("The difference may still be noise; more days are needed."))
        .otherwise(F.lit("Continuing as is may only delay a decision."))
    )
    risks = F.array_compact(F.array(risk))
    return evidence.select(
        *keys,
        rec.alias("recommendation"),
        F.col("best_variant").alias("winning_variant"),
        confidence.alias("confidence"),
        justification.alias("justification"),
        risks.alias("risks"),
    ).withColumn("n_risks", F.size("risks"))
