"""Decision rules: the four recommendations, evidence from pairs, ranking."""

from __future__ import annotations

import pytest

from variantlab.operators import decision as dec


def _evidence(spark, rows):
    return spark.createDataFrame(
        rows, "experiment_id bigint, best_variant string, significant boolean, p_value double, d double, "
              "magnitude string, practical boolean",
    )


def test_four_recommendations(spark):
    # Made-up evidence rows for the test.
    ev = _evidence(spark, [
        (1, "A", True, 0.01, 0.8, "large", True),
        (2, "A", True, 0.01, 0.05, "negligible", False),
        (3, "A", False, 0.08, 0.5, "medium", True),
        (4, "A", False, 0.6, 0.05, "negligible", False),
        (5, "B", True, 0.0, 0.3, "small", True),
    ])
    got = {r["experiment_id"]: r for r in dec.recommend(ev).collect()}
    assert [got[i]["recommendation"] for i in range(1, 5)] == [
        "scale_treatment", "keep_control", "collect_more_data", "inconclusive"]
    assert [got[i]["confidence"] for i in range(1, 5)] == [0.99, 0.5, 0.3, 0.1]
    assert got[1]["n_risks"] == 0 and got[5]["n_risks"] == 1
    assert all(got[i]["n_risks"] == 1 for i in (2, 3, 4))
    assert got[5]["winning_variant"] == "B" and "B" in got[5]["justification"]


def test_ranking_by_totals_with_ties(spark):
    summary = spark.createDataFrame(
        [(1, "b", 100), (1, "a", 100), (1, "c", 50), (2, "x", None), (2, "y", -5), (3, "only", 7), (3, "nodata", 99)],
        "experiment_id bigint, user_group string, total_net_revenue int",
    )
    stats = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "c"), (2, "x"), (2, "y"), (3, "only")], "experiment_id bigint, user_group string"
    )
    got = {r["experiment_id"]: r for r in dec.rank_variants(summary, stats).collect()}
    assert (got[1]["best_variant"], got[1]["runner_up"]) == ("a", "b")
    assert (got[2]["best_variant"], got[2]["runner_up"]) == ("x", "y")
    assert (got[3]["best_variant"], got[3]["runner_up"]) == ("only", None)


def test_multi_group_evidence_uses_pairs_with_the_winner(spark):
    multi = spark.createDataFrame(
        [(1, True, 3), (2, False, 0)], "experiment_id bigint, significant boolean, n_pairs int"
    )
    ranking = spark.createDataFrame([(1, "b"), (2, "a")], "experiment_id bigint, best_variant string")
    posthoc = spark.createDataFrame(
        [(1, "a", "b", 0.0000004, -0.1, "negligible"), (1, "b", "c", 0.0000001, 0.25, "small"),
         (1, "a", "c", 0.0, 0.9, "large")],
        "experiment_id bigint, group_a string, group_b string, p_value double, d double, magnitude string",
    )
    got = {r["experiment_id"]: r for r in dec.multi_group_evidence(multi, posthoc, ranking).collect()}
    # Both pairs with b round to p = 0.0; the first in pair order wins.
    assert got[1]["p_value"] == 0.0 and got[1]["d"] == pytest.approx(0.1) and got[1]["magnitude"] == "negligible"
    assert got[1]["practical"] is True and got[1]["significant"] is True
    assert (got[2]["p_value"], got[2]["d"], got[2]["magnitude"], got[2]["significant"]) == (1.0, 0.0, "negligible", False)


def test_two_group_evidence_keeps_the_sign_of_d(spark):
    tests = spark.createDataFrame(
        [(1, True, 0.0000004, -0.9, "large"), (2, False, None, None, None), (3, False, 0.1234567, -0.1, "negligible")],
        "experiment_id bigint, significant boolean, p_value double, d double, magnitude string",
    )
    ranking = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a")], "experiment_id bigint, best_variant string")
    got = {r.experiment_id: tuple(r)[1:] for r in dec.two_group_evidence(tests, ranking).collect()}
    assert got == {
        1: ("b", True, 0.0, -0.9, "large", True),
        2: ("a", False, 1.0, 0.0, None, False),
        3: ("a", False, 0.123457, -0.1, "negligible", False),
    }
