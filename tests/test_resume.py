"""Stopped and repeated runs: nothing is written or counted twice."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import functions as F

from variantlab.operators.metrics import variant_summary
from variantlab.plans.feed_pipeline import current_reports, read_log, run_feed_pipeline
from variantlab.plans.incremental import load_windows
from variantlab.sources.tables import read_feed, read_register
from variantlab.sources.workspace import finished_attempts
from variantlab.streaming import feed_stream as fs


def _scratch(name: str) -> str:
    return f"{tempfile.gettempdir()}/variantlab-{name}-{uuid.uuid4().hex}"


def test_pipeline_resume_and_report_replacement(spark, tiny):
    feed, register = read_feed(spark, tiny), read_register(spark, tiny)
    root = _scratch("pipeline")
    first = run_feed_pipeline(spark, feed, register, root, run_id="run-a", run_time="2025-01-01T00:00:00Z")
    n_log = read_log(spark, first.log_root).count()
    decisions = sorted(first.analysis.decisions.collect())
    again = run_feed_pipeline(spark, feed, register, root, run_id="run-a", run_time="2025-01-01T00:00:00Z")
    assert read_log(spark, again.log_root).count() == n_log
    assert sorted(again.analysis.decisions.collect()) == decisions
    run_feed_pipeline(spark, feed, register, root, run_id="run-b", run_time="2025-02-01T00:00:00Z")
    log = read_log(spark, first.log_root)
    assert log.count() == 2 * n_log
    reports = current_reports(spark, first.reports_root)
    assert reports.count() == reports.select("slug").distinct().count() > 0
    assert {r["run_id"] for r in reports.select("run_id").distinct().collect()} == {"run-b"}


def test_stream_restart_counts_each_row_once(spark, tiny):
    feed = read_feed(spark, tiny)
    root = _scratch("stream")
    landing, checkpoint, sink = f"{root}/landing", f"{root}/checkpoint", f"{root}/sink"
    micros = F.unix_micros(F.col("loaded_at"))
    windows = load_windows(feed, 3)

    def arrive(i: int) -> None:
        start, end = windows[i]
        feed.where((micros >= start) & (micros < end)).coalesce(1).write.mode("append").parquet(landing)

    arrive(0)
    fs.start_variant_summary(spark, landing, checkpoint, sink).awaitTermination()
    arrive(1)
    arrive(2)
    fs.start_variant_summary(spark, landing, checkpoint, sink).awaitTermination()
    fs.start_variant_summary(spark, landing, checkpoint, sink).awaitTermination()
    got = {(r["experiment_id"], r["user_group"]): r for r in fs.current_variant_summary(spark, sink).collect()}
    full = variant_summary(feed)
    want = {(r["experiment_id"], r["user_group"]): r for r in full.collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        for col in full.columns:
            a, b = got[k][col], row[col]
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, col)
            else:
                assert a == b, (k, col)


def test_a_batch_reads_the_rows_of_its_experiments(spark, tiny):
    feed = read_feed(spark, tiny)
    few = sorted(r[0] for r in feed.select("experiment_id").distinct().collect())[:2]
    root = _scratch("arrivals")
    fs.store_arrivals(feed, root, 0)
    arrived = fs.store_arrivals(feed.where(F.col("experiment_id").isin(few)).limit(50), root, 1)
    touched = [r[0] for r in spark.read.parquet(arrived).select("experiment_id").distinct().collect()]
    rows = fs.rows_of_touched(spark, root, arrived)
    assert set(rows.columns) == set(feed.columns)
    assert rows.count() == feed.where(F.col("experiment_id").isin(touched)).count() + spark.read.parquet(arrived).count()
    scans = [line for line in rows._jdf.queryExecution().executedPlan().toString().split("\n") if "batch_id" in line and "PartitionFilters" in line]
    assert scans and all("bucket" in line.split("PartitionFilters")[1].split("PushedFilters")[0] for line in scans)


def test_files_that_wait_are_decided_in_one_batch(spark, tiny):
    root = _scratch("decisions")
    feed = read_feed(spark, tiny)
    few = [r[0] for r in feed.select("experiment_id").distinct().orderBy("experiment_id").limit(3).collect()]
    feed.where(F.col("experiment_id").isin(few)).repartition(5).write.parquet(f"{root}/landing")
    fs.start_decisions(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/out").awaitTermination()
    assert len(finished_attempts(spark, f"{root}/out/decisions/batch_id=*")) == 1
    assert sorted(r.experiment_id for r in fs.current_decisions(spark, f"{root}/out").collect()) == few
