"""Metrics, tests and recommendation for already-validated experiment rows.

Shared by the feed analysis (keyed by ``experiment_id``) and the upload
analysis (keyed by file ``path``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.operators import decision as dec
from variantlab.operators import inference as inf
from variantlab.operators.analysis import ExperimentTests
from variantlab.operators.metrics import variant_per_buyer, variant_rates, variant_summary
from variantlab.sources.workspace import Workspace


class Decider:
    """Lazy tables from typed rows to one recommendation per key."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("experiment_id",),
        alpha: float = 0.05,
        confidence: float = 0.95,
        workspace: Workspace | None = None,
    ) -> None:
        self.rows = rows
        self.keys = list(keys)
        self.alpha = alpha
        self.confidence = confidence
        # Stages are always written: the plans reuse their tables many times.
        self.workspace = workspace or Workspace.fresh(rows.sparkSession, "analysis")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.workspace.materialize(df, name) if self.workspace is not None else df

    @cached_property
    def observations(self) -> DataFrame:
        """Narrow (key, variant, value) rows, written once because normality,
        rank tests and moments all read them."""
        return self._keep(inf.samples(self.rows, self.keys), "observations")

    @cached_property
    def summary(self) -> DataFrame:
        return self._keep(variant_summary(self.rows, self.keys), "variant_summary")

    @cached_property
    def per_buyer(self) -> DataFrame:
        return variant_per_buyer(self.summary, self.keys)

    @cached_property
    def rates(self) -> DataFrame:
        return variant_rates(self.summary, self.keys)

    @cached_property
    def tests(self) -> ExperimentTests:
        return ExperimentTests(self.observations, self.keys, self.alpha, self.confidence, workspace=self.workspace)

    @cached_property
    def ranking(self) -> DataFrame:
        return dec.rank_variants(self.summary, self.tests.stats, self.keys)

    @cached_property
    def evidence(self) -> DataFrame:
        two = dec.two_group_evidence(self.tests.two_group, self.ranking, self.keys)
        multi = dec.multi_group_evidence(self.tests.multi_group, self.tests.posthoc, self.ranking, self.keys)
        return two.unionByName(multi)

    @cached_property
    def recommendations(self) -> DataFrame:
        return self._keep(dec.recommend(self.evidence, self.keys), "recommendations")

    @cached_property
    def outcome(self) -> DataFrame:
        """Per key: variant count, main test and recommendation."""
        main = self.tests.hypothesis.select(
            *self.keys, F.col("n_groups").alias("n_variants"), "method", "p_value", "significant"
        )
        rec = self.recommendations.select(*self.keys, "recommendation", "winning_variant", "confidence")
        return main.join(rec, self.keys, "left")
