"""The feed analysis: validate, measure, test and decide per experiment.

:class:`FeedAnalysis` composes the operators lazily; :func:`run` executes
it stage by stage into a run folder, materialising each stage as a Parquet
table so later stages read small written tables instead of recomputing
the lineage, and so a stopped run resumes where it left off.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.functions.text import strip_space
from variantlab.operators.analysis import ExperimentTests
from variantlab.operators.quality import validate_feed
from variantlab.plans.decide import Decider
from variantlab.sources.workspace import Workspace

KEY = ("experiment_id",)

DECISION_COLUMNS = [
    "experiment_id", "experiment_name", "partner", "is_valid", "n_variants", "method", "p_value",
    "significant", "recommendation", "winning_variant", "confidence",
]


class FeedAnalysis:
    """All tables of one analysis of the typed feed (lazy DataFrames)."""

    def __init__(self, feed: DataFrame, register: DataFrame | None = None, alpha: float = 0.05,
                 confidence: float = 0.95, workspace: Workspace | None = None) -> None:
        self.feed = feed
        self.register = register
        self.alpha = alpha
        self.confidence = confidence
        # Stages are always written: the plans reuse their tables many times.
        self.workspace = workspace or Workspace.fresh(feed.sparkSession, "analysis")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.workspace.materialize(df, name) if self.workspace is not None else df

    @cached_property
    def verdicts(self) -> DataFrame:
        return self._keep(validate_feed(self.feed), "verdicts")

    @cached_property
    def valid_feed(self) -> DataFrame:
        """Rows of valid experiments only; one bad experiment never stops the others."""
        return self.feed.join(self.verdicts.where(F.col("is_valid")).select(*KEY), list(KEY), "left_semi")

    @cached_property
    def decider(self) -> Decider:
        return Decider(self.valid_feed, KEY, self.alpha, self.confidence, workspace=self.workspace)

    @property
    def summary(self) -> DataFrame:
        return self.decider.summary

    @property
    def per_buyer(self) -> DataFrame:
        return self.decider.per_buyer

    @property
    def rates(self) -> DataFrame:
        return self.decider.rates

    @property
    def tests(self) -> ExperimentTests:
        return self.decider.tests

    @property
    def recommendations(self) -> DataFrame:
        return self.decider.recommendations

    @cached_property
    def identity(self) -> DataFrame:
        """Name and partner per feed experiment: registered values first, else
        the experiment's single partner label."""
        ids = self.verdicts.select(*KEY, "is_valid", "single_partner")
        if self.register is None:
            return ids.select(
                *KEY, F.lit(None).cast("string").alias("experiment_name"),
                F.col("single_partner").alias("partner"), "is_valid",
            )
        reg = self.register.select(
            *KEY, strip_space(F.col("experiment_name")).alias("_name"), F.col("partner").alias("_partner")
        )
        return ids.join(reg, list(KEY), "left").select(
            *KEY,
            F.col("_name").alias("experiment_name"),
            F.coalesce(F.col("_partner"), F.col("single_partner")).alias("partner"),
            "is_valid",
        )

    @cached_property
    def decisions(self) -> DataFrame:
        valid = F.col("is_valid")
        out = self.identity.join(self.decider.outcome, list(KEY), "left")
        return self._keep(
            out.select(
                "experiment_id", "experiment_name", "partner", "is_valid",
                *[F.when(valid, F.col(c)).alias(c) for c in
                  ("n_variants", "method", "p_value", "significant", "recommendation", "winning_variant",
                   "confidence")],
            ),
            "decisions",
        )
