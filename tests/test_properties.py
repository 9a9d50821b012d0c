"""Properties: results do not depend on row order or partitioning, a batch
equals its experiments run singly, and bucketed ranks equal plain ranks."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from variantlab.operators import inference as inf
from variantlab.operators.analysis import ExperimentTests
from variantlab.operators.ranks import rank_positions, value_bucket, value_counts
from variantlab.sources.tables import read_feed


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _table(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_order_and_partitioning_do_not_matter(spark, tiny):
    obs = inf.samples(read_feed(spark, tiny))
    shuffled = obs.withColumn("_r", F.rand(7)).repartition(5, "_r").sortWithinPartitions("_r").drop("_r")
    a, b = ExperimentTests(obs).hypothesis, ExperimentTests(shuffled).hypothesis
    ta, tb = _table(a, ["experiment_id"]), _table(b, ["experiment_id"])
    assert ta.keys() == tb.keys()
    for k in ta:
        for col in a.columns:
            assert _same(ta[k][col], tb[k][col]), (k, col)


def test_batch_equals_single_experiments(spark, tiny):
    obs = inf.samples(read_feed(spark, tiny))
    batch = _table(ExperimentTests(obs).hypothesis, ["experiment_id"])
    for exp in sorted(batch)[:3]:
        single = _table(ExperimentTests(obs.where(F.col("experiment_id") == exp[0])).hypothesis, ["experiment_id"])
        assert single.keys() == {exp}
        for col in single[exp].asDict():
            assert _same(single[exp][col], batch[exp][col]), (exp, col)


values = st.lists(
    st.one_of(st.integers(-5, 5).map(float), st.floats(-1e9, 1e9, allow_nan=False), st.just(0.0)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(values)
def test_bucketed_positions_equal_plain_counts(spark, xs):
    df = spark.createDataFrame([(1, x) for x in xs], "k int, value double")
    pos = rank_positions(value_counts(df, ["k"]), ["k"]).collect()
    for r in pos:
        assert r["below"] == sum(1 for x in xs if x < r["value"])
        assert r["t"] == sum(1 for x in xs if x == r["value"])
        assert r["n"] == len(xs)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e12, 1e12, allow_nan=False), min_size=2, max_size=40))
def test_value_bucket_is_monotone(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = sorted((r["v"], r["b"]) for r in df.select("v", value_bucket(F.col("v")).alias("b")).collect())
    assert all(b1 <= b2 for (_, b1), (_, b2) in zip(got, got[1:]))


def test_tests_of_large_samples_equal_those_ranked_whole(spark, tiny, monkeypatch):
    obs = inf.samples(read_feed(spark, tiny))

    def results():
        tests = ExperimentTests(obs)
        pair = ["experiment_id", "group_a", "group_b"]
        tables = {tests.normality: pair[:1] + ["user_group"], tests.kruskal_all: pair[:1], tests.mann_whitney_all: pair}
        return [{k: (r.statistic, r.p_value) for k, r in _table(df, key).items()} for df, key in tables.items()]

    whole = results()
    monkeypatch.setattr(inf, "WHOLE", 40)
    for one, other in zip(whole, results(), strict=True):
        assert one.keys() == other.keys() and len(one) > 1
        assert all(_same(one[k], other[k]) for k in one)


def test_small_groups_are_ranked_without_further_shuffles(spark):
    rows = [(k, float(v % 7), 1 + v % 2) for k in range(3) for v in range(20)]
    counts = spark.createDataFrame(rows, "k int, value double, c bigint")
    large = spark.createDataFrame([(1,)], "k int")
    ranked = rank_positions(counts, ["k"], large=large)
    expected = rank_positions(counts, ["k"])
    columns = ["k", "value", "c", "below", "t", "n"]
    assert sorted(ranked.select(*columns).collect()) == sorted(expected.select(*columns).collect())
    assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()
