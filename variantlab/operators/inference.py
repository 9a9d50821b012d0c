"""Hypothesis tests of a metric across the variants of each experiment.

The unit of observation is one row (a day of a variant).  Moment-based tests
(Welch, interval, Cohen's d, ANOVA) only need the per-variant sufficient
statistics of ``variant_samples``, so they run on one row per variant or pair.
Rank tests (Mann-Whitney, Kruskal-Wallis) and Shapiro-Wilk rank the values
with the bucketed windows of :mod:`variantlab.operators.ranks`.

Variants are ordered by label in code-point order; that order decides which
variant is ``group_a`` in a pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.distributions import (
    chi2_upper_p,
    erfc,
    f_upper_p,
    with_normal_quantile,
    normal_upper_p,
    t_quantile,
    t_two_sided_p,
)
from variantlab.functions.exact import exact_mann_whitney_p
from variantlab.functions.numeric import poly, round_half_even
from variantlab.operators.metrics import net_revenue
from variantlab.operators.ranks import WHOLE, midrank, rank_positions, value_counts

KEY = ("experiment_id",)
TARGET_METRIC = "net_revenue"
NORMALITY_ALPHA = 0.05
MIN_NORMALITY_N = 8
EXACT_MAX_N = 8
POSITION_CHUNK = 4096

# Method labels as they appear in reports.
WELCH = "Teste t de Welch"
MANN_WHITNEY = "U de Mann-Whitney"
ANOVA = "ANOVA de uma via"
KRUSKAL_WALLIS = "Kruskal-Wallis"

PAIR_KEY = ("group_a", "group_b")


def _null_double() -> Column:
    return F.lit(None).cast("double")


def samples(rows: DataFrame, keys: Sequence[str] = KEY, metric: str = TARGET_METRIC) -> DataFrame:
    """One row per observation: (keys, user_group, value, exact).

    ``value`` is the metric as a double; ``exact`` keeps the typed (decimal)
    value so means are computed from exact sums.  Rows without a label or a
    value are left out; repeated rows all count.
    """
    metric_col = net_revenue() if metric == TARGET_METRIC else F.col(metric)
    return (
        rows.select(*keys, "user_group", metric_col.alias("exact"))
        .where(F.col("user_group").isNotNull() & F.col("exact").isNotNull())
        .withColumn("value", F.col("exact").cast("double") + F.lit(0.0))
    )


def variant_samples(obs: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Size, mean, sample variance, min and max per (keys, variant), with the
    variant's ``rank`` in label order and the experiment's ``n_groups``."""
    keys = list(keys)
    stats = obs.groupBy(*keys, "user_group").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("exact").cast("double") / F.count(F.lit(1))).alias("mean"),
        F.var_samp("value").alias("variance"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    by_label = Window.partitionBy(*keys).orderBy("user_group")
    return stats.select(
        *keys,
        "user_group",
        F.row_number().over(by_label).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int").alias("n_groups"),
        "n",
        "mean",
        "variance",
        "min",
        "max",
    )


def sample_pairs(stats: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Every pair of variants of an experiment, earlier label as ``a``."""
    keys = list(keys)
    cols = {"user_group": "group", "n": "n", "mean": "mean", "variance": "var", "rank": "rank"}
    a = stats.select(*keys, "n_groups", *[F.col(c).alias(f"{short}_a") for c, short in cols.items()])
    b = stats.select(*keys, *[F.col(c).alias(f"{short}_b") for c, short in cols.items()])
    return a.join(b, keys).where(F.col("rank_a") < F.col("rank_b"))


# ---------------------------------------------------------------- normality


def shapiro_wilk(obs: DataFrame, stats: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Shapiro-Wilk W and p-value per variant (Royston 1995, AS R94).

    Samples with fewer than 8 values or no spread get NULL W and p, are not
    normal, and carry a note.  Samples above 5000 values are tested as well,
    though the p-value approximation was calibrated up to that size.  For the others each sorted position i gets
    its normal score m_i = Phi^-1((i - 0.375) / (n + 0.25)); only sums over
    positions are needed, so positions are generated where the values were ranked,
    in chunks, so that a value repeated often needs no long array.
    """
    keys = list(keys)
    gkeys = [*keys, "user_group"]
    eligible = stats.where((F.col("n") >= MIN_NORMALITY_N) & (F.col("max") > F.col("min"))).select(
        *gkeys, F.col("mean").alias("_mean")
    )
    pos = rank_positions(value_counts(obs, gkeys), gkeys, large=stats.where(F.col("n") > WHOLE)).where(
        (F.col("n") >= MIN_NORMALITY_N) & (F.col("t") < F.col("n"))
    )
    chunk = F.lit(POSITION_CHUNK)
    chunks = pos.select(
        *gkeys, "value", "below", "c", "n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("c") - 1) / chunk).cast("int"))).alias("_chunk"),
    )
    first = F.col("below") + 1 + F.col("_chunk") * chunk
    last = F.least(F.col("below") + F.col("c"), F.col("below") + (F.col("_chunk") + 1) * chunk)
    positions = with_normal_quantile(
        chunks.select(*gkeys, "value", "n", F.explode(F.sequence(first, last)).alias("i")).withColumn(
            "_p", (F.col("i") - 0.375) / (F.col("n") + 0.25)
        ),
        "_p",
        "m",
    )
    i, n, v, m = F.col("i"), F.col("n"), F.col("value"), F.col("m")
    sums = positions.groupBy(*gkeys).agg(
        F.first("n").alias("n"),
        F.sum(m * m).alias("big_m"),
        F.sum(F.when((i >= 3) & (i <= n - 2), m * v)).alias("s_mid"),
        F.sum(F.when((i >= 3) & (i <= n - 2), m)).alias("m_mid"),
        F.max(F.when(i == 1, v)).alias("x1"),
        F.max(F.when(i == 2, v)).alias("x2"),
        F.max(F.when(i == n - 1, v)).alias("xn1"),
        F.max(F.when(i == n, v)).alias("xn"),
    ).join(eligible, gkeys)

    nd = F.col("n").cast("double")
    # Coefficients of the two extreme order statistics (Royston's
    # polynomial corrections in u = 1/sqrt(n)), then the scale of the others.
    coef = sums.withColumns(
        {"_u": F.lit(1.0) / F.sqrt(nd), "_pn": (nd - 0.375) / (nd + 0.25), "_pn1": (nd - 1.375) / (nd + 0.25)}
    )
    coef = with_normal_quantile(with_normal_quantile(coef, "_pn", "_mn"), "_pn1", "_mn1")
    coef = coef.withColumn("_root_m", F.sqrt(F.col("big_m")))
    coef = coef.withColumns(
        {
            "_a_n": F.col("_mn") / F.col("_root_m")
            + poly(F.col("_u"), [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]),
            "_a_n1": F.col("_mn1") / F.col("_root_m")
            + poly(F.col("_u"), [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]),
        }
    )
    coef = coef.withColumn(
        "_phi",
        (F.col("big_m") - 2 * F.col("_mn") * F.col("_mn") - 2 * F.col("_mn1") * F.col("_mn1"))
        / (1 - 2 * F.col("_a_n") * F.col("_a_n") - 2 * F.col("_a_n1") * F.col("_a_n1")),
    )
    # Centre the middle sum on the mean: the middle scores sum to ~0, so this
    # only removes rounding noise when values are large.
    s_mid = F.col("s_mid") - F.col("m_mid") * F.col("_mean")
    numerator = (
        F.col("_a_n") * (F.col("xn") - F.col("x1"))
        + F.col("_a_n1") * (F.col("xn1") - F.col("x2"))
        + s_mid / F.sqrt(F.col("_phi"))
    )
    w_stats = coef.select(*gkeys, numerator.alias("_num"))
    ss = (F.col("n") - 1).cast("double") * F.col("variance")
    joined = stats.join(w_stats, gkeys, "left").withColumn(
        "_w", F.least(F.col("_num") * F.col("_num") / ss, F.lit(1.0))
    )
    joined = joined.withColumns({"_nd": F.col("n").cast("double"), "_ln1w": F.log(F.lit(1.0) - F.col("_w"))})
    nd = F.col("_nd")
    ln1w = F.col("_ln1w")
    gamma = F.lit(-2.273) + F.lit(0.459) * nd
    small_mu = poly(nd, [0.5440, -0.39978, 0.025054, -0.0006714])
    small_sigma = F.exp(poly(nd, [1.3822, -0.77857, 0.062767, -0.0020322]))
    lnn = F.log(nd)
    large_mu = poly(lnn, [-1.5861, -0.31082, -0.083751, 0.0038915])
    large_sigma = F.exp(poly(lnn, [-0.4803, -0.082676, 0.0030302]))
    small_z = (-F.log(gamma - ln1w) - small_mu) / small_sigma
    large_z = (ln1w - large_mu) / large_sigma
    z = F.when(F.col("_w") >= 1.0, F.lit(None).cast("double")).when(nd <= 11, small_z).otherwise(large_z)
    joined = joined.withColumn("_z", z)
    p = (
        F.when(F.col("_w") >= 1.0, F.lit(1.0))
        .when((nd <= 11) & (ln1w >= gamma), F.lit(0.0))
        .otherwise(normal_upper_p(F.col("_z")))
    )
    tested = F.col("_num").isNotNull()
    note = (
        F.when(F.col("n") < MIN_NORMALITY_N, F.lit("sample too small for Shapiro-Wilk (fewer than 8 values)"))
        .when(F.col("max") <= F.col("min"), F.lit("all values are equal; normality cannot be tested"))
    )
    result = joined.select(
        *gkeys,
        "n",
        F.when(tested, F.col("_w")).alias("statistic"),
        F.when(tested, p).alias("p_value"),
        note.alias("note"),
    )
    return result.select(
        *gkeys, "n", "statistic", "p_value",
        F.coalesce(F.col("p_value") > NORMALITY_ALPHA, F.lit(False)).alias("is_normal"),
        "note",
    )


def all_normal(normality: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    return normality.groupBy(*keys).agg(F.bool_and("is_normal").alias("all_normal"))


# ---------------------------------------------------------------- pairs, moment based


def with_welch_t(pairs: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add Welch's t-test: welch_statistic, _df, _p_value and _significant."""
    u = F.col("var_a") / F.col("n_a")
    w = F.col("var_b") / F.col("n_b")
    defined = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((u + w) > 0)
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(u + w)
    df = (u + w) * (u + w) / (u * u / (F.col("n_a") - 1) + w * w / (F.col("n_b") - 1))
    out = pairs.withColumns({"welch_statistic": F.when(defined, t), "welch_df": F.when(defined, df)})
    return out.withColumn("welch_p_value", t_two_sided_p(F.col("welch_statistic"), F.col("welch_df"))).withColumn(
        "welch_significant", F.coalesce(F.col("welch_p_value") < alpha, F.lit(False))
    )


def with_mean_diff_ci(pairs: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add mean_a - mean_b with a t interval: unpooled standard error, pooled
    degrees of freedom, not adjusted for multiple pairs; 2 decimals."""
    diff = F.col("mean_a") - F.col("mean_b")
    se = F.sqrt(F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b"))
    dof = (F.col("n_a") + F.col("n_b") - 2).cast("double")
    defined = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    base = pairs.withColumns({"_diff": diff, "_se": se, "_dof": F.when(defined, dof)})
    # The quantile depends only on the degrees of freedom: solve it once per
    # distinct value (a table bounded by the largest pair size), not per pair.
    quantiles = (
        base.where(F.col("_dof").isNotNull())
        .select("_dof")
        .distinct()
        .withColumn("_q", t_quantile(F.lit((1.0 + confidence) / 2.0), F.col("_dof")))
    )
    return base.join(quantiles, "_dof", "left").select(
        *pairs.columns,
        round_half_even(F.col("_diff"), 2).alias("mean_difference"),
        round_half_even(F.col("_diff") - F.col("_q") * F.col("_se"), 2).alias("lower"),
        round_half_even(F.col("_diff") + F.col("_q") * F.col("_se"), 2).alias("upper"),
        F.lit(float(confidence)).alias("confidence_level"),
    )


def magnitude(abs_d: Column) -> Column:
    return (
        F.when(abs_d >= 0.8, F.lit("large"))
        .when(abs_d >= 0.5, F.lit("medium"))
        .when(abs_d >= 0.2, F.lit("small"))
        .otherwise(F.lit("negligible"))
    )


def standardized_difference(a: tuple[Column, ...], b: tuple[Column, ...]) -> Column:
    """Difference of two means over the pooled deviation, from (n, mean, variance)
    of each sample; NULL where a sample has a single value."""
    (n_a, mean_a, var_a), (n_b, mean_b, var_b) = a, b
    dof = n_a + n_b - 2
    pooled = F.sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / dof)
    return (
        F.when((dof < 1) | var_a.isNull() | var_b.isNull(), _null_double())
        .when(pooled == 0, F.lit(0.0))
        .otherwise((mean_a - mean_b) / pooled)
    )


def with_cohens_d(pairs: DataFrame) -> DataFrame:
    """Add d and magnitude: pooled-deviation effect size, 4 decimals; magnitude on the unrounded d."""
    raw = standardized_difference(*[(F.col(f"n_{s}"), F.col(f"mean_{s}"), F.col(f"var_{s}")) for s in "ab"])
    return pairs.withColumn("_d", raw).select(
        *pairs.columns,
        round_half_even(F.col("_d"), 4).alias("d"),
        magnitude(F.abs(F.col("_d"))).alias("magnitude"),
    )


# ---------------------------------------------------------------- rank tests


def pooled_pair_counts(counts: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy each variant's value counts to every pair it belongs to."""
    keys = list(keys)
    p = pairs.select(*keys, *PAIR_KEY)
    is_a, is_b = [F.col("user_group") == F.col(g) for g in PAIR_KEY]
    return counts.join(p, keys).where(is_a | is_b).select(*keys, *PAIR_KEY, "value", "c", is_a.alias("_is_a"))


def mann_whitney(pooled: DataFrame, pairs: DataFrame, keys: Sequence[str] = KEY, alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U per pair; U is sample a's statistic.

    Exact p-value when the smaller sample has at most 8 values and no value
    repeats; otherwise the normal approximation with tie and continuity
    corrections.  Ranks are taken within each pair's pooled values, as
    :func:`pooled_pair_counts` gives them.  ``pairs`` has the sizes n_a and n_b of
    both samples.
    """
    keys = list(keys)
    pkeys = [*keys, *PAIR_KEY]
    pos = rank_positions(pooled, pkeys, large=pairs.where(F.col("n_a") + F.col("n_b") > WHOLE))
    c = F.col("c").cast("double")
    t = F.col("t").cast("double")
    per_pair = pos.groupBy(*pkeys).agg(
        F.sum(F.when(F.col("_is_a"), c * midrank(pos))).alias("r_a"),
        F.sum(F.when(F.col("_is_a"), c)).alias("n_a"),
        F.sum(F.when(~F.col("_is_a"), c)).alias("n_b"),
        F.sum(c * (t * t - 1.0)).alias("ties"),
    )
    n_a, n_b = F.col("n_a"), F.col("n_b")
    big_n = n_a + n_b
    u = F.col("r_a") - n_a * (n_a + 1) / 2.0
    u_star = F.greatest(u, n_a * n_b - u)
    sigma = F.sqrt(n_a * n_b / 12.0 * (big_n + 1 - F.col("ties") / (big_n * (big_n - 1))))
    base = per_pair.select(
        *pkeys,
        u.alias("statistic"),
        u_star.alias("_u_star"),
        n_a.alias("_n_a"),
        n_b.alias("_n_b"),
        sigma.alias("_sigma"),
        ((F.least(n_a, n_b) <= EXACT_MAX_N) & (F.col("ties") == 0)).alias("exact"),
    )
    z = (F.col("_u_star") - F.col("_n_a") * F.col("_n_b") / 2.0 - 0.5) / F.col("_sigma")
    approx = base.where(~F.col("exact")).withColumn(
        "p_value",
        F.when(F.col("_sigma") > 0, F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0))))).otherwise(F.lit(1.0)),
    )
    exact = base.where(F.col("exact")).withColumn(
        "p_value", exact_mann_whitney_p(F.col("_n_a"), F.col("_n_b"), F.col("_u_star"))
    )
    out = approx.unionByName(exact)
    return out.select(
        *pkeys,
        "statistic",
        "p_value",
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"),
        "exact",
    )


def large_experiments(stats: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys of the experiments with too many values for one task to rank."""
    return stats.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") > WHOLE).select(*keys)


def kruskal_wallis(
    obs: DataFrame, stats: DataFrame, keys: Sequence[str] = KEY, alpha: float = 0.05, large: DataFrame | None = None
) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across all variants of an experiment;
    ``large`` as for :func:`rank_positions`."""
    keys = list(keys)
    multi = stats.where(F.col("n_groups") >= 2).select(*keys).distinct()
    pos = rank_positions(value_counts(obs, [*keys, "user_group"]), keys, large=large)
    c = F.col("c").cast("double")
    t = F.col("t").cast("double")
    per_group = pos.groupBy(*keys, "user_group").agg(
        F.sum(c * midrank(pos)).alias("r"),
        F.sum(c).alias("n_i"),
        F.sum(c * (t * t - 1.0)).alias("ties"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    per_exp = per_group.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_groups"),
        F.sum("n_i").alias("big_n"),
        F.collect_list(F.struct("r", "n_i")).alias("ranks"),  # one per variant
        F.sum("ties").alias("ties"),
        (F.min("lowest") < F.max("highest")).alias("varies"),
    ).join(multi, keys, "left_semi")
    big_n = F.col("big_n")
    correction = F.lit(1.0) - F.col("ties") / (big_n * big_n * big_n - big_n)
    # Squared distances of the mean ranks from the overall mean, so that large
    # terms never cancel.
    spread = F.aggregate(
        "ranks", F.lit(0.0), lambda total, g: total + g["n_i"] * F.pow(g["r"] / g["n_i"] - (big_n + 1) / 2, F.lit(2.0))
    )
    h = F.lit(12.0) / (big_n * (big_n + 1)) * spread / correction
    out = per_exp.select(*keys, "n_groups", F.when(F.col("varies"), h).alias("statistic"))
    return out.withColumn("p_value", chi2_upper_p(F.col("statistic"), (F.col("n_groups") - 1).cast("double"))).withColumn(
        "significant", F.coalesce(F.col("p_value") < alpha, F.lit(False))
    )


def anova(stats: DataFrame, keys: Sequence[str] = KEY, alpha: float = 0.05) -> DataFrame:
    """One-way equal-variance F test from the per-variant statistics."""
    keys = list(keys)
    exp = Window.partitionBy(*keys)
    s = stats.where(F.col("n_groups") >= 2).withColumn(
        "_grand", F.sum(F.col("n") * F.col("mean")).over(exp) / F.sum("n").over(exp)
    )
    per_exp = s.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_groups"),
        F.sum("n").alias("big_n"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) * (F.col("mean") - F.col("_grand"))).alias("ssb"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("variance"), F.lit(0.0))).alias("ssw"),
    )
    df1 = F.col("n_groups") - 1
    df2 = F.col("big_n") - F.col("n_groups")
    f = (F.col("ssb") / df1) / (F.col("ssw") / df2)
    out = per_exp.select(
        *keys,
        "n_groups",
        F.when((df2 > 0) & (F.col("ssw") > 0), f).alias("statistic"),
        df1.cast("int").alias("df1"),
        df2.cast("bigint").alias("df2"),
    )
    return out.withColumn(
        "p_value", f_upper_p(F.col("statistic"), F.col("df1").cast("double"), F.col("df2").cast("double"))
    ).withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
