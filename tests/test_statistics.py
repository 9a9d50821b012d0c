"""Statistical tests: known vectors, brute-force agreement on the stored feed,
and properties (label swaps, U complements, heavy ties)."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from variantlab.functions.exact import arrangements_up_to, exact_two_sided_p, u_upper_tail
from variantlab.operators import inference as inf
from variantlab.operators.analysis import ExperimentTests
from variantlab.sources.tables import read_feed

A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10]
C = [5, 6, 7, 8, 9]


def _obs(spark, groups: dict[tuple[int, str], list[float]]):
    rows = [(e, g, float(v)) for (e, g), vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "experiment_id bigint, user_group string, value double")
    return df.withColumn("exact", F.col("value"))


def _by_pair(df):
    return {(r["experiment_id"], r["group_a"], r["group_b"]): r for r in df.collect()}


def _by_exp(df):
    return {r["experiment_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def vectors(spark):
    groups = {(1, "A"): A, (1, "B"): B, (1, "C"): C, (2, "x"): [19, 22, 16, 29, 24], (2, "y"): [20, 11, 17, 12]}
    groups[(3, "s")] = list(range(1, 21))
    groups[(4, "s")] = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    return ExperimentTests(_obs(spark, groups))


def test_known_vectors(vectors):
    welch = _by_pair(vectors.welch)[(1, "A", "B")]
    assert welch["statistic"] == pytest.approx(-1.897367, abs=1e-6)
    assert welch["p_value"] == pytest.approx(0.107531, abs=1e-6)
    mw = _by_pair(vectors.mann_whitney_all)
    assert mw[(1, "A", "B")]["statistic"] == 5
    assert mw[(1, "A", "B")]["p_value"] == pytest.approx(0.141238, abs=1e-6)
    assert mw[(2, "x", "y")]["statistic"] == 17
    assert mw[(2, "x", "y")]["p_value"] == pytest.approx(0.111111, abs=1e-6)
    assert mw[(2, "x", "y")]["exact"] is True
    assert _by_pair(vectors.effect)[(1, "A", "B")]["d"] == pytest.approx(-1.2)
    # diff -3, se sqrt(2.5), t quantile 0.975 at 8 degrees of freedom 2.306004
    ci = _by_pair(vectors.interval)[(1, "A", "B")]
    half = 2.306004135 * math.sqrt(2.5)
    assert (ci["mean_difference"], ci["lower"], ci["upper"]) == (-3.0, round(-3 - half, 2), round(-3 + half, 2))
    anova = _by_exp(vectors.anova_all)[1]
    assert anova["statistic"] == pytest.approx(4.333333, abs=1e-6)
    assert anova["p_value"] == pytest.approx(0.038323, abs=1e-6)
    kw = _by_exp(vectors.kruskal_all)[1]
    assert kw["statistic"] == pytest.approx(6.210450, abs=1e-6)
    assert kw["p_value"] == pytest.approx(0.044814, abs=1e-6)
    sw = {(r["experiment_id"], r["user_group"]): r for r in vectors.normality.collect()}
    assert sw[(3, "s")]["statistic"] == pytest.approx(0.960375, abs=1e-6)
    assert sw[(3, "s")]["p_value"] == pytest.approx(0.551372, abs=1e-6)
    assert sw[(4, "s")]["statistic"] == pytest.approx(0.788815, abs=1e-6)
    assert sw[(4, "s")]["p_value"] == pytest.approx(0.006704, abs=1e-6)
    assert sw[(1, "A")]["statistic"] is None and sw[(1, "A")]["is_normal"] is False


def test_exact_distribution_matches_enumeration():
    from itertools import combinations

    m, n = 3, 4
    counts = [0] * (m * n + 1)
    for chosen in combinations(range(m + n), m):
        u = sum(1 for i in chosen for j in set(range(m + n)) - set(chosen) if i > j)
        counts[u] += 1
    assert [arrangements_up_to(m, n, u) - arrangements_up_to(m, n, u - 1) for u in range(m * n + 1)] == counts
    total = sum(counts)
    for u in range(m * n + 2):
        assert u_upper_tail(m, n, u) == pytest.approx(sum(counts[u:]) / total, abs=1e-15)
    assert exact_two_sided_p(5, 4, 17) == pytest.approx(1 / 9)


@pytest.fixture(scope="module")
def feed_groups(spark, tiny):
    obs = inf.samples(read_feed(spark, tiny))
    groups = defaultdict(list)
    for r in obs.collect():
        groups[(r["experiment_id"], r["user_group"])].append(r["value"])
    return obs, groups


def test_brute_force_agreement_on_feed(feed_groups):
    obs, groups = feed_groups
    tests = ExperimentTests(obs)
    by_exp = defaultdict(dict)
    for (e, g), vals in groups.items():
        by_exp[e][g] = vals

    for key, r in _by_pair(tests.welch).items():
        a, b = groups[(key[0], key[1])], groups[(key[0], key[2])]
        if len(a) < 2 or len(b) < 2 or var(a) / len(a) + var(b) / len(b) == 0:
            assert r["statistic"] is None
            continue
        t, df, p = brute.welch(a, b)
        assert r["statistic"] == pytest.approx(t, rel=1e-9, abs=1e-12)
        assert r["df"] == pytest.approx(df, rel=1e-9)
        assert r["p_value"] == pytest.approx(p, rel=1e-7, abs=1e-12)

    for key, r in _by_pair(tests.mann_whitney_all).items():
        a, b = groups[(key[0], key[1])], groups[(key[0], key[2])]
        u, p = brute.mann_whitney(a, b)
        assert r["statistic"] == pytest.approx(u)
        if not r["exact"]:
            assert r["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-12)

    for e, r in _by_exp(tests.kruskal_all).items():
        gs = [by_exp[e][g] for g in sorted(by_exp[e])]
        pooled = [x for g in gs for x in g]
        if len(set(pooled)) == 1:
            assert r["statistic"] is None
            continue
        h, p = brute.kruskal(gs)
        assert r["statistic"] == pytest.approx(h, rel=1e-9)
        assert r["p_value"] == pytest.approx(p, rel=1e-7, abs=1e-12)

    for e, r in _by_exp(tests.anova_all).items():
        gs = [by_exp[e][g] for g in sorted(by_exp[e])]
        ssw = sum(sum((x - brute.mean(g)) ** 2 for x in g) for g in gs)
        if ssw == 0 or sum(map(len, gs)) == len(gs):
            assert r["statistic"] is None
            continue
        f, p = brute.anova(gs)
        assert r["statistic"] == pytest.approx(f, rel=1e-8)
        assert r["p_value"] == pytest.approx(p, rel=1e-7, abs=1e-12)

    checked = 0
    for r in tests.normality.collect():
        vals = groups[(r["experiment_id"], r["user_group"])]
        if len(vals) < 8 or max(vals) == min(vals):
            assert r["statistic"] is None and not r["is_normal"]
            continue
        w, p = brute.shapiro(vals)
        assert r["statistic"] == pytest.approx(w, rel=1e-9)
        assert r["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
        checked += 1
    assert checked > 0


def var(xs):
    return brute.var(xs)


def test_label_swap_negates_t_and_d(spark):
    g1 = {(1, "a"): A, (1, "b"): B}
    g2 = {(1, "b"): A, (1, "a"): B}
    t1, t2 = ExperimentTests(_obs(spark, g1)), ExperimentTests(_obs(spark, g2))
    w1, w2 = _by_pair(t1.welch)[(1, "a", "b")], _by_pair(t2.welch)[(1, "a", "b")]
    assert w1["statistic"] == pytest.approx(-w2["statistic"])
    assert w1["p_value"] == pytest.approx(w2["p_value"])
    d1, d2 = _by_pair(t1.effect)[(1, "a", "b")], _by_pair(t2.effect)[(1, "a", "b")]
    assert d1["d"] == pytest.approx(-d2["d"])
    u1, u2 = _by_pair(t1.mann_whitney_all)[(1, "a", "b")], _by_pair(t2.mann_whitney_all)[(1, "a", "b")]
    assert u1["statistic"] + u2["statistic"] == len(A) * len(B)


def test_heavy_ties_are_spread_in_chunks(spark, monkeypatch):
    """A variant where one value repeats many times: positions are generated
    in chunks, and the result equals the brute-force statistic."""
    monkeypatch.setattr(inf, "POSITION_CHUNK", 3)
    vals = [0.0] * 40 + [float(i) for i in range(1, 30)] + [-5.5, -2.0, 1e6]
    tests = ExperimentTests(_obs(spark, {(7, "hot"): vals, (7, "other"): [float(i % 7) for i in range(50)]}))
    row = {r["user_group"]: r for r in tests.normality.collect()}["hot"]
    w, p = brute.shapiro(vals)
    assert row["statistic"] == pytest.approx(w, rel=1e-9)
    assert row["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-15)
    kw = _by_exp(tests.kruskal_all)[7]
    h, _ = brute.kruskal([vals, [float(i % 7) for i in range(50)]])
    assert kw["statistic"] == pytest.approx(h, rel=1e-9)


def test_degenerate_samples(spark):
    groups = {(1, "one"): [5.0], (1, "two"): [1.0, 2.0], (2, "k1"): [3.0] * 9, (2, "k2"): [3.0] * 9}
    tests = ExperimentTests(_obs(spark, groups))
    w = _by_pair(tests.welch)
    assert w[(1, "one", "two")]["statistic"] is None and w[(1, "one", "two")]["significant"] is False
    d = _by_pair(tests.effect)
    assert d[(1, "one", "two")]["d"] is None and d[(1, "one", "two")]["magnitude"] == "negligible"
    assert d[(2, "k1", "k2")]["d"] == 0.0
    ci = _by_pair(tests.interval)[(1, "one", "two")]
    assert ci["lower"] is None and ci["mean_difference"] == pytest.approx(3.5)
    mw = _by_pair(tests.mann_whitney_all)[(2, "k1", "k2")]
    assert mw["p_value"] == 1.0
    assert _by_exp(tests.kruskal_all)[2]["statistic"] is None
    assert _by_exp(tests.anova_all)[2]["statistic"] is None
    assert not math.isnan(mw["statistic"])
