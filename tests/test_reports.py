"""Which test each experiment gets, and what the report tables say, on a small
feed made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from itertools import combinations
from statistics import NormalDist

import pytest

import brute
from variantlab.operators.quality import feed_issues
from variantlab.plans.feed_analysis import FeedAnalysis
from variantlab.plans.feed_pipeline import FeedReports
from variantlab.streaming.feed_stream import FEED_SCHEMA

DAYS = 12
RUN_TIME = "2025-03-01T00:00:00Z"


def normal(mean, shift=0.0):
    return [round(NormalDist(mean, 10).inv_cdf((i + 0.5) / DAYS) + shift, 2) for i in range(DAYS)]


SKEWED = [200.0 + 3**i for i in range(DAYS)]
FEED = {
    1: {"a": normal(100), "b": normal(120, 0.01)},
    2: {"a": normal(100), "b": SKEWED},
    3: {"a": normal(100), "b": normal(101, 0.01), "c": normal(150, 0.02)},
    4: {"a": normal(100), "b": normal(101, 0.01), "c": SKEWED},
    5: {"a": normal(100), "b": normal(100, 0.01), "c": normal(100, 0.02)},
    6: {"only": normal(100)},
}


@pytest.fixture(scope="module")
def reports(spark):
    loaded = dt.datetime(2025, 1, 1)
    rows = [
        (e, dt.date(2024, 1, 1) + dt.timedelta(i), g, "P", 10, Decimal(str(v)), Decimal(0), Decimal(1000), loaded)
        for e, groups in FEED.items() for g, values in groups.items() for i, v in enumerate(values)
    ]
    register = spark.createDataFrame(
        [(1, None, " Two Groups ", "Shop", loaded)],
        "experiment_id bigint, source_path string, experiment_name string, partner string, registered_at timestamp",
    )
    return FeedReports(FeedAnalysis(spark.createDataFrame(rows, FEED_SCHEMA), register), RUN_TIME)


def _by_experiment(df):
    return {r.experiment_id: r for r in df.collect()}


def _same_test(row, expected):
    assert row.statistic == pytest.approx(expected[0], rel=1e-5, abs=1e-5)
    assert row.p_value == pytest.approx(expected[-1], rel=1e-5, abs=1e-6)


def test_two_variants_get_welch_or_ranks(reports):
    got = _by_experiment(reports.a.tests.two_group)
    assert {e: r.method for e, r in got.items()} == {1: "Teste t de Welch", 2: "U de Mann-Whitney"}
    _same_test(got[1], brute.welch(FEED[1]["a"], FEED[1]["b"]))
    _same_test(got[2], brute.mann_whitney(FEED[2]["a"], FEED[2]["b"]))
    assert got[1].significant and got[1].mean_difference == pytest.approx(-20.01) and got[1].lower < -20.01 < got[1].upper
    assert got[1].magnitude is not None and got[2].d is not None


def test_more_variants_get_anova_or_ranks_and_then_pairs(reports):
    got = _by_experiment(reports.a.tests.multi_group)
    assert {e: (r.method, r.significant, r.n_pairs) for e, r in got.items()} == {
        3: ("ANOVA de uma via", True, 3), 4: ("Kruskal-Wallis", True, 3), 5: ("ANOVA de uma via", False, 0),
    }
    _same_test(got[3], brute.anova(list(FEED[3].values())))
    _same_test(got[4], brute.kruskal(list(FEED[4].values())))
    pairs = {(r.experiment_id, r.group_a, r.group_b): r for r in reports.a.tests.posthoc.collect()}
    assert set(pairs) == {(e, a, b) for e in (3, 4) for a, b in combinations("abc", 2)}
    for (e, a, b), r in pairs.items():
        method, test = ("Teste t de Welch", brute.welch) if e == 3 else ("U de Mann-Whitney", brute.mann_whitney)
        assert r.method == method and r.adjusted_alpha == 0.0167
        _same_test(r, test(FEED[e][a], FEED[e][b]))
        assert r.significant == (r.p_value < 0.05 / 3)


def test_main_result_of_every_valid_experiment(reports):
    got, two, more = map(_by_experiment, (reports.a.tests.hypothesis, reports.a.tests.two_group, reports.a.tests.multi_group))
    assert set(got) == {1, 2, 3, 4, 5}
    for e, r in got.items():
        source = two.get(e) or more[e]
        assert (r.group_names, r.n_groups, r.target_metric) == (sorted(FEED[e]), len(FEED[e]), "net_revenue")
        assert r.all_normal == (e not in (2, 4))
        assert (r.method, r.statistic, r.p_value, r.significant) == (source.method, source.statistic, source.p_value, source.significant)
        assert (r.d, r.lower, r.upper) == ((source.d, source.lower, source.upper) if e in two else (None, None, None))


def test_header_log_and_narrative(reports):
    header, log, told = map(_by_experiment, (reports.summary_header, reports.log, reports.narrative))
    assert set(header) == set(log) == set(told) == {1, 2, 3, 4, 5}
    assert (header[1].experiment_name, header[1].partner, header[1].period, header[1].n_variants) == ("Two Groups", "Shop", "12 dias", 2)
    assert (log[1].report_file_path, log[1].statistical_significance, log[1].timestamp) == ("two_groups_report.md", "Yes", RUN_TIME)
    assert (log[5].experiment_name, log[5].partner, log[5].n_variants, log[5].statistical_significance) == ("Experimento 5", "P", "3", "No")
    assert told[1].winner_net_revenue == sum(Decimal(str(v)) for v in FEED[1]["b"]) and told[1].winner_buyers == 120
    for part in ("2 variants (a, b)", "Variant b", "Teste t de Welch", told[1].recommendation):
        assert part in told[1].text


def test_findings_are_numbered_in_order(reports):
    rows = sorted(reports.findings.where("experiment_id = 3").collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 8))
    assert [(r.section, r.subject) for r in rows] == [
        ("normality", "a"), ("normality", "b"), ("normality", "c"), ("main", "ANOVA de uma via"),
        ("pair", "a vs b"), ("pair", "a vs c"), ("pair", "b vs c"),
    ]
    assert [r.adjusted_alpha for r in rows] == [None] * 4 + [0.0167] * 3


def test_json_results_and_issues(reports):
    results = {e: json.loads(r.result) for e, r in _by_experiment(reports.json("/reports")).items()}
    assert set(results) == {1, 2, 3, 4, 5, 6}
    assert results[6] == {"status": "invalid", "summary": {"experiment_name": "Experimento 6"}, "errors": ["min_groups"]}
    assert results[3]["status"] == "success" and len(results[3]["statistics"]["pairs"]) == 3
    assert results[1]["statistics"]["pairs"] == [] and results[1]["decision"]["winning_variant"] == "b"
    issues = feed_issues(reports.a.verdicts).collect()
    assert {r.experiment_id for r in issues} == {6}


def test_report_has_every_section(reports):
    text = _by_experiment(reports.markdown)[3].markdown
    title, *parts = text.split("\n## ")
    sections = {name: body.strip().splitlines() for name, _, body in (part.partition("\n") for part in parts)}
    assert title.strip() == "# Experiment report: Experimento 3"
    assert list(sections) == ["Summary", "Recommendation", "Risks", "Metrics", "Statistical findings", "Charts", "Narrative"]
    assert sections["Summary"] == ["- Partner: P", "- Period: 12 dias", "- Variants: 3", "- Statistically significant: yes", f"- Generated at: {RUN_TIME}"]
    decision = _by_experiment(reports.a.recommendations)[3]
    assert sections["Recommendation"][0].startswith(f"**{decision.recommendation}** (winner: c") and sections["Recommendation"][-1] == decision.justification
    metrics = [tuple(line.strip("| ").split(" | ")) for line in sections["Metrics"][2:]]
    assert [m[0] for m in metrics] == [g for g in "abc" for _ in range(14)]
    total = sum(Decimal(str(v)) for v in FEED[3]["c"])
    assert ("c", "total_net_revenue", f"R$ {total:,.2f}") in metrics and ("a", "experiment_days", "12") in metrics
    assert [line.split(" | ")[0].strip("| ") for line in sections["Statistical findings"][2:]] == ["normality"] * 3 + ["main"] + ["pair"] * 3
    assert len(sections["Charts"]) == 2 + 4 * 3 and any("| c | R$ 12,000 |" in line for line in sections["Charts"])
    assert "3 variants (a, b, c)" in sections["Narrative"][0]
