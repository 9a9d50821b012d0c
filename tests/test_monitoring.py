"""Growth by cashback, weekly looks, partner records and settings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from variantlab import jobs
from variantlab.functions.text import partner_key
from variantlab.operators import inference as inf
from variantlab.operators.growth import cashback_return
from variantlab.operators.metrics import variant_summary
from variantlab.operators.ranks import rank_positions
from variantlab.plans import monitoring
from variantlab.plans.incremental import loaded_between
from variantlab.plans.monitoring import sequential_tests, spent_alpha, weekly_looks
from variantlab.sources.tables import read_feed
from variantlab.sources.workspace import Workspace

SCHEMA = (
    "experiment_id bigint, date date, user_group string, buyers bigint, "
    "commission decimal(18,2), cashback decimal(18,2), total_sales decimal(18,2)"
)


def _row(experiment, day, group, buyers, commission, cashback, sales):
    return experiment, dt.date(2024, 1, 1) + dt.timedelta(day), group, buyers, Decimal(commission), Decimal(cashback), Decimal(sales)


def test_growth_over_the_lowest_cashback_variant(spark):
    rows = [
        _row(1, 0, "b", 10, 20, 5, 100), _row(1, 1, "b", 10, 20, 5, 100),
        _row(1, 0, "c", 15, 40, 15, 100),
        _row(1, 0, "a", 0, 0, 0, 0),
        _row(2, 0, "y", 4, 0, 0, 10), _row(2, 0, "x", 5, 0, 0, 10),
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in cashback_return(variant_summary(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got[1, "b"] == ("b", 0, 0, 0, 0, 0, None)
    assert got[1, "c"] == ("b", 0.5, 0, 1, 2, 0.6667, 1)
    assert got[1, "a"] == ("b", -1, -1, -1, -1, -1, None)
    assert got[2, "y"] == ("x", -0.2, 0, None, None, None, None)


def test_alpha_is_spent_over_the_looks(spark):
    shares = spark.range(0, 5).select(spent_alpha(F.col("id") / 4, 0.05).alias("a")).collect()
    assert shares[0].a == 0 and shares[2].a == pytest.approx(0.005575, abs=1e-6) and shares[4].a == pytest.approx(0.05)


def test_looks_see_all_rows_so_far(spark):
    days = [0, 0, 3, 6, 7, 21, 22]
    looks, seen = weekly_looks(spark.createDataFrame([_row(1, d, "a", 1, 1, 0, 1) for d in days], SCHEMA))
    assert [(r.look, r.n_looks, r.last_date.day) for r in looks.orderBy("look").collect()] == [(1, 3, 7), (2, 3, 8), (3, 3, 23)]
    assert {r.look: r["count"] for r in seen.groupBy("look").count().collect()} == {1: 4, 2: 5, 3: 7}


def test_each_look_equals_the_test_of_its_rows(spark):
    rows = [_row(1, d, g, 5, 100 + d % 5 + (30 if g == "b" else 0), d % 3, 900) for d in range(21) for g in "ab"]
    rows += [_row(2, 0, "only", 5, 10, 1, 90)]
    feed = spark.createDataFrame(rows, SCHEMA)
    got = {(r.experiment_id, r.look): r for r in sequential_tests(feed, Workspace.fresh(spark, "looks")).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert (got[2, 1].n_groups, got[2, 1].p_value, got[2, 1].stopped, got[2, 1].winning_variant) == (None, None, False, "only")
    for look in (1, 2, 3):
        part = feed.where(f"experiment_id = 1 AND date < date'2024-01-01' + {7 * look}")
        whole = sequential_tests(part, Workspace.fresh(spark, "looks")).where(f"look = {look} AND experiment_id = 1").first()
        row = got[1, look]
        assert (row.method, row.winning_variant) == (whole.method, "b") and row.p_value == pytest.approx(whole.p_value, rel=1e-9)
        assert row.stopped == any(got[1, k].significant for k in range(1, look + 1))
    assert got[1, 3].stopped


def test_looks_of_large_experiments_equal_those_ranked_whole(spark, monkeypatch):
    rows = [_row(1, d, g, 5, 100 + d * 7 % 11 + (9 if g == "b" else 0), d % 3, 900) for d in range(28) for g in "ab"]
    rows += [_row(2, d, g, 5, 10 + d * d % 17 * (1 + (g == "z")), 1, 90) for d in range(21) for g in "xyz"]
    feed = spark.createDataFrame(rows, SCHEMA)
    order = ["experiment_id", "look"]
    whole = sequential_tests(feed, Workspace.fresh(spark, "looks")).orderBy(order).collect()
    monkeypatch.setattr(inf, "WHOLE", 10)
    cut = sequential_tests(feed, Workspace.fresh(spark, "looks")).orderBy(order).collect()
    assert len(whole) == 7 and [r.method for r in whole] == [r.method for r in cut]
    assert [r.p_value for r in whole] == pytest.approx([r.p_value for r in cut], rel=1e-9)


def test_rows_are_copied_to_their_looks_by_the_tasks_that_rank_them(spark):
    feed = spark.createDataFrame([_row(1, d, "a", 5, 100 + d, 0, 900) for d in range(21)], SCHEMA)
    ws = Workspace.fresh(spark, "looks")
    tests = monitoring.LookTests(ws.materialize(monitoring._calendar(feed)[1], "dated_rows"), 0.05, ws)
    plan = rank_positions(tests.counts, monitoring.LOOK, large=tests.stats)._jdf.queryExecution().executedPlan().toString()
    ranking = plan[: plan.index("Generate explode")]
    assert "Window" in ranking and "Exchange hashpartitioning" not in ranking


def test_partner_names_ignore_case_and_space(spark):
    names = spark.createDataFrame([("Parceiro  A",), ("parceiroa ",), ("PARCEIRO Á",), (None,)], "p string")
    assert [r[0] for r in names.select(partner_key(F.col("p"))).collect()] == ["parceiroa", "parceiroa", "parceiroá", None]


def test_scorecard_counts_every_analysis_once(spark, tiny):
    scores = jobs.partner_scorecard(spark, tiny).collect()
    feed, uploads = jobs.analyze_experiments(spark, tiny), jobs.analyze_uploads(spark, tiny)
    assert sum(r.n_analyses for r in scores) == feed.count() + uploads.count()
    assert sum(r.n_rejected for r in scores) == feed.where("NOT is_valid").count() + uploads.where("status <> 'analysed'").count()
    for r in scores:
        assert r.n_analyses == r.n_rejected + r.n_scale_treatment + r.n_keep_control + r.n_collect_more_data + r.n_inconclusive


def test_settings_reach_the_tests(spark, tiny):
    strict = {(r[0], r.group_a, r.group_b): r for r in jobs.welch_t(spark, tiny, alpha=1e-6).collect()}
    usual = {(r[0], r.group_a, r.group_b): r for r in jobs.welch_t(spark, tiny).collect()}
    assert strict.keys() == usual.keys()
    assert all(r.significant == (r.p_value is not None and r.p_value < 1e-6) for r in strict.values())
    assert any(r.significant for r in usual.values())


def test_a_load_reads_only_its_time_range(spark, tiny):
    plan = loaded_between(read_feed(spark, tiny), 1_700_000_000_000_000, 1_710_000_000_000_000)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters")[1].split("\n")[0]
    assert "GreaterThanOrEqual(loaded_at" in pushed and "LessThan(loaded_at" in pushed


def test_later_runs_replace_reports_of_their_experiments(spark, tiny):
    reports = jobs.current_reports(spark, tiny).collect()
    assert len({r.slug for r in reports}) == len(reports) > 0
    late = {r[0] for r in read_feed(spark, tiny).where("loaded_at >= timestamp'2025-01-01 00:00:00Z'").select("experiment_id").distinct().collect()}
    assert all(r.experiment_id in late for r in reports if r.run == 2)
    assert all(r.slug == r.experiment_name.lower().replace(" ", "_") and r.experiment_name in r.report for r in reports)
