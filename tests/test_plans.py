"""Plan shape: scans prune columns and push filters, no cartesian products,
no row-at-a-time Python over observations."""

from __future__ import annotations

from pyspark.sql import functions as F

from variantlab.operators import inference as inf
from variantlab.operators.metrics import variant_summary
from variantlab.sources.tables import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_prunes_columns(spark, tiny):
    plan = _plan(variant_summary(read_feed(spark, tiny)))
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark, tiny):
    df = read_feed(spark, tiny).where(F.col("experiment_id") == 1)
    assert "PushedFilters: [IsNotNull(experiment_id), EqualTo(experiment_id,1)]" in _plan(df)


def test_rank_tests_stay_in_the_jvm(spark, tiny):
    obs = inf.samples(read_feed(spark, tiny))
    stats = inf.variant_samples(obs)
    for df in (inf.kruskal_wallis(obs, stats), inf.shapiro_wilk(obs, stats)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
