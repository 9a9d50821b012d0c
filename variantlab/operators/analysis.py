"""Choice of test per experiment and the resulting analysis tables.

Two variants: Welch's t when both samples are normal, else Mann-Whitney,
always with the mean-difference interval and Cohen's d.  Three or more:
ANOVA when every sample is normal, else Kruskal-Wallis; only a significant
omnibus test is followed by Bonferroni-judged pairs.  Rank tests are only
computed for the experiments (and pairs) whose route needs them, which
keeps the expensive value ranking off everything else.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.functions.numeric import round_half_even
from variantlab.operators import inference as inf
from variantlab.operators.ranks import value_counts
from variantlab.sources.workspace import Workspace

KEY = inf.KEY


class ExperimentTests:
    """Lazily built test tables over one observation table.

    ``obs`` is the output of :func:`inference.samples`.  Each property is a
    DataFrame.  With a :class:`Workspace`, every derived table is written
    once and read back, so tables used by several later steps (variant
    statistics, normality, pair moments) are computed once and the plans of
    later steps stay small; without one everything stays lazy.
    """

    def __init__(
        self,
        obs: DataFrame,
        keys: Sequence[str] = KEY,
        alpha: float = 0.05,
        confidence: float = 0.95,
        metric: str = inf.TARGET_METRIC,
        workspace: Workspace | None = None,
    ) -> None:
        self.obs = obs
        self.workspace = workspace
        self.keys = list(keys)
        self.alpha = alpha
        self.confidence = confidence
        self.metric = metric

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.workspace.materialize(df, name) if self.workspace is not None else df

    # ---------------------------------------------------------- building blocks

    @cached_property
    def stats(self) -> DataFrame:
        return self._keep(inf.variant_samples(self.obs, self.keys), "variant_samples")

    @cached_property
    def counts(self) -> DataFrame:
        """How often each variant has each value: what normality and rank tests read."""
        return self._keep(value_counts(self.obs, [*self.keys, "user_group"]), "value_counts")

    def counts_of(self, chosen: DataFrame) -> DataFrame:
        """The value counts of the experiments in ``chosen``."""
        return self.counts.join(chosen, self.keys, "left_semi")

    def pooled_counts(self, pairs: DataFrame) -> DataFrame:
        """The value counts of both samples of every pair."""
        return inf.pooled_pair_counts(self.counts, pairs, self.keys)

    @cached_property
    def normality(self) -> DataFrame:
        return self._keep(inf.shapiro_wilk(self.counts, self.stats, self.keys), "normality")

    @cached_property
    def normal_flags(self) -> DataFrame:
        return inf.all_normal(self.normality, self.keys)

    @cached_property
    def pairs(self) -> DataFrame:
        return inf.sample_pairs(self.stats, self.keys)

    @cached_property
    def pair_moments(self) -> DataFrame:
        """Welch test, interval and effect size of every pair, in one table."""
        tested = inf.with_welch_t(self.pairs, self.alpha)
        measured = inf.with_cohens_d(inf.with_mean_diff_ci(tested, self.confidence))
        return self._keep(
            measured.select(
                *self.keys, *inf.PAIR_KEY, "n_groups", "n_a", "n_b", "welch_statistic", "welch_df", "welch_p_value", "welch_significant",
                "mean_difference", "lower", "upper", "confidence_level", "d", "magnitude",
            ),
            "pair_moments",
        )

    @cached_property
    def welch(self) -> DataFrame:
        pkeys = [*self.keys, *inf.PAIR_KEY]
        return self.pair_moments.select(
            *pkeys, *[F.col(f"welch_{c}").alias(c) for c in ("statistic", "df", "p_value", "significant")]
        )

    @cached_property
    def interval(self) -> DataFrame:
        return self.pair_moments.select(
            *self.keys, *inf.PAIR_KEY, "mean_difference", "lower", "upper", "confidence_level"
        )

    @cached_property
    def effect(self) -> DataFrame:
        return self.pair_moments.select(*self.keys, *inf.PAIR_KEY, "d", "magnitude")

    def mann_whitney_for(self, pairs: DataFrame, name: str) -> DataFrame:
        return self._keep(inf.mann_whitney(self.pooled_counts(pairs), pairs, self.keys, self.alpha), name)

    @cached_property
    def mann_whitney_all(self) -> DataFrame:
        return self.mann_whitney_for(self.pairs, "mann_whitney")

    def _kruskal(self, counts: DataFrame, stats: DataFrame) -> DataFrame:
        large = inf.large_experiments(stats, self.keys)
        return inf.kruskal_wallis(counts, stats, self.keys, self.alpha, large)

    @cached_property
    def anova_all(self) -> DataFrame:
        # Computed from the written per-variant statistics: a short plan, so
        # it is not written again.
        return inf.anova(self.stats, self.keys, self.alpha)

    @cached_property
    def kruskal_all(self) -> DataFrame:
        return self._keep(self._kruskal(self.counts, self.stats), "kruskal_wallis")

    @cached_property
    def groups(self) -> DataFrame:
        """Per experiment: sample count, labels in code-point order, normality."""
        per_exp = self.stats.groupBy(*self.keys).agg(
            F.count(F.lit(1)).cast("int").alias("n_groups"),
            F.sort_array(F.collect_list("user_group")).alias("group_names"),
        )
        return per_exp.join(self.normal_flags, self.keys)

    # ---------------------------------------------------------- two variants

    @cached_property
    def two_group(self) -> DataFrame:
        pkeys = [*self.keys, *inf.PAIR_KEY]
        two = self.pair_moments.where(F.col("n_groups") == 2).join(self.normal_flags, self.keys)
        rank_pairs = two.where(~F.col("all_normal"))
        mw = self.mann_whitney_for(rank_pairs, "two_group_mann_whitney").select(
            *pkeys, *[F.col(c).alias(f"mw_{c}") for c in ("statistic", "p_value", "significant")]
        )
        normal = F.col("all_normal")
        out = two.join(mw, pkeys, "left").select(
            *pkeys,
            F.when(normal, F.lit(inf.WELCH)).otherwise(F.lit(inf.MANN_WHITNEY)).alias("method"),
            *[F.when(normal, F.col(f"welch_{c}")).otherwise(F.col(f"mw_{c}")).alias(c) for c in ("statistic", "p_value", "significant")],
            "mean_difference", "lower", "upper", "confidence_level", "d", "magnitude",
        )
        return self._keep(out, "two_group")

    # ---------------------------------------------------------- three or more

    @cached_property
    def multi_group(self) -> DataFrame:
        multi = (
            self.stats.where(F.col("n_groups") >= 3)
            .select(*self.keys, "n_groups")
            .distinct()
            .join(self.normal_flags, self.keys)
        )
        rank_exps = multi.where(~F.col("all_normal")).select(*self.keys)
        kw_stats = self.stats.join(rank_exps, self.keys, "left_semi")
        kw_table = self._keep(self._kruskal(self.counts_of(rank_exps), kw_stats), "multi_group_kruskal")
        kw = kw_table.select(
            *self.keys, *[F.col(c).alias(f"kw_{c}") for c in ("statistic", "p_value", "significant")]
        )
        an = self.anova_all.select(
            *self.keys, *[F.col(c).alias(f"an_{c}") for c in ("statistic", "p_value", "significant")]
        )
        normal = F.col("all_normal")
        k = F.col("n_groups")
        out = multi.join(an, self.keys).join(kw, self.keys, "left").select(
            *self.keys,
            "n_groups",
            F.when(normal, F.lit(inf.ANOVA)).otherwise(F.lit(inf.KRUSKAL_WALLIS)).alias("method"),
            F.when(normal, F.col("an_statistic")).otherwise(F.col("kw_statistic")).alias("statistic"),
            F.when(normal, F.col("an_p_value")).otherwise(F.col("kw_p_value")).alias("p_value"),
            F.when(normal, F.col("an_significant")).otherwise(F.col("kw_significant")).alias("significant"),
            "all_normal",
        )
        out = out.withColumn(
            "n_pairs", F.when(F.col("significant"), (k * (k - 1) / 2).cast("int")).otherwise(F.lit(0))
        )
        return self._keep(out, "multi_group")

    @cached_property
    def posthoc(self) -> DataFrame:
        pkeys = [*self.keys, *inf.PAIR_KEY]
        gated = self.multi_group.where(F.col("significant")).select(*self.keys, "all_normal")
        pairs = self.pair_moments.join(gated, self.keys)
        rank_pairs = pairs.where(~F.col("all_normal"))
        mw = self.mann_whitney_for(rank_pairs, "posthoc_mann_whitney").select(
            *pkeys, F.col("statistic").alias("mw_statistic"), F.col("p_value").alias("mw_p_value")
        )
        normal = F.col("all_normal")
        k = F.col("n_groups")
        adjusted = F.lit(self.alpha) / (k * (k - 1) / 2.0)
        p = F.when(normal, F.col("welch_p_value")).otherwise(F.col("mw_p_value"))
        out = (
            pairs.join(mw, pkeys, "left")
            .select(
                *pkeys,
                F.when(normal, F.lit(inf.WELCH)).otherwise(F.lit(inf.MANN_WHITNEY)).alias("method"),
                F.when(normal, F.col("welch_statistic")).otherwise(F.col("mw_statistic")).alias("statistic"),
                p.alias("p_value"),
                F.coalesce(p < adjusted, F.lit(False)).alias("significant"),
                round_half_even(adjusted, 4).alias("adjusted_alpha"),
                "d", "magnitude", "mean_difference", "lower", "upper", "confidence_level",
            )
        )
        return self._keep(out, "posthoc")

    # ---------------------------------------------------------- main result

    @cached_property
    def hypothesis(self) -> DataFrame:
        two = self.two_group.select(
            *self.keys, "method", "statistic", "p_value", "significant",
            "mean_difference", "lower", "upper", "d", "magnitude",
        )
        none = F.lit(None)
        multi = self.multi_group.select(
            *self.keys, "method", "statistic", "p_value", "significant",
            none.cast("double").alias("mean_difference"),
            none.cast("double").alias("lower"),
            none.cast("double").alias("upper"),
            none.cast("double").alias("d"),
            none.cast("string").alias("magnitude"),
        )
        main = two.unionByName(multi)
        out = self.groups.where(F.col("n_groups") >= 2).join(main, self.keys).select(
            *self.keys,
            "n_groups",
            "group_names",
            F.lit(self.metric).alias("target_metric"),
            "all_normal",
            "method",
            "statistic",
            "p_value",
            "significant",
            "mean_difference",
            "lower",
            "upper",
            "d",
            "magnitude",
        )
        return self._keep(out, "hypothesis_tests")
