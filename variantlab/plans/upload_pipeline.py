"""The batch run over uploaded CSV files, with every output written.

``run_upload_pipeline`` writes, under ``out_root``:

* ``runs/<run_id>/...``: the run's stage tables, among them ``issues`` (one
  row per failed check of every file), ``quarantine`` (the raw rows of files
  that are not analysed, with their path and errors), ``prepared_rows``
  (typed rows of valid files) and ``results`` (one status row per
  registration);
* ``reports/run_id=<run_id>/``: a table with one Markdown document per
  analysed registration, under its slug;
* ``log/run_id=<run_id>/``: one log row per analysed registration.

Unsupported suffixes and missing files are rejected with their status in
``results``.  Re-running with the same ``run_id`` resumes without writing
anything twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.functions.parsing import MONEY_PATTERN
from variantlab.plans.feed_pipeline import FeedReports, write_reports
from variantlab.plans.upload_analysis import ANALYSED, UploadAnalysis
from variantlab.sources.workspace import Workspace, write_once


def register_run_time(register: DataFrame) -> str:
    """The latest registration time: reports are 'as of' that instant."""
    utc = F.to_utc_timestamp(F.max("registered_at"), F.current_timezone())
    latest = register.agg(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("t")).first()["t"]
    return latest or "1970-01-01T00:00:00Z"


class _Tests:
    def __init__(self, normality: DataFrame, hypothesis: DataFrame, posthoc: DataFrame) -> None:
        self.normality, self.hypothesis, self.posthoc = normality, hypothesis, posthoc


class RegisteredUploads:
    """The analysis tables of uploaded files, re-keyed from file path to the
    registered experiments that point at each analysed file (a file
    registered twice gets two experiments), so the report builders of the
    feed apply unchanged."""

    def __init__(self, analysis: UploadAnalysis) -> None:
        self.ua = analysis

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.ua._keep(df, name)

    @cached_property
    def links(self) -> DataFrame:
        regs = self.ua.registrations.where(F.col("status") == ANALYSED)
        return regs.select("experiment_id", F.col("source_path").alias("path"))

    def _by_experiment(self, df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c != "path"]
        return df.join(self.links, "path").select("experiment_id", *cols)

    @cached_property
    def identity(self) -> DataFrame:
        regs = self.ua.registrations.where(F.col("status") == ANALYSED)
        return regs.select("experiment_id", "experiment_name", "partner", F.lit(True).alias("is_valid"))

    @property
    def summary(self) -> DataFrame:
        return self._by_experiment(self.ua.decider.summary)

    @property
    def per_buyer(self) -> DataFrame:
        return self._by_experiment(self.ua.decider.per_buyer)

    @property
    def rates(self) -> DataFrame:
        return self._by_experiment(self.ua.decider.rates)

    @property
    def recommendations(self) -> DataFrame:
        return self._by_experiment(self.ua.decider.recommendations)

    @cached_property
    def tests(self) -> _Tests:
        t = self.ua.decider.tests
        return _Tests(
            self._by_experiment(t.normality), self._by_experiment(t.hypothesis), self._by_experiment(t.posthoc)
        )


@dataclass
class UploadRun:
    run_id: str
    root: str
    analysis: UploadAnalysis
    reports: FeedReports
    results: DataFrame

    @property
    def reports_root(self) -> str:
        return f"{self.root}/reports"

    @property
    def log_root(self) -> str:
        return f"{self.root}/log"


def run_upload_pipeline(
    spark: SparkSession,
    upload_lines: DataFrame,
    register: DataFrame,
    out_root: str,
    run_id: str | None = None,
    run_time: str | None = None,
    alpha: float = 0.05,
    confidence: float = 0.95,
    money_pattern: str = MONEY_PATTERN,
) -> UploadRun:
    """Run (or resume) the analysis of the registered uploads and write all outputs.

    ``money_pattern`` says how amounts must be written, by default in whole reais."""
    run_id = run_id or uuid.uuid4().hex
    out_root = out_root.rstrip("/")
    ws = Workspace(spark, f"{out_root}/runs/{run_id}")
    analysis = UploadAnalysis(upload_lines, register, alpha, confidence, workspace=ws, money_pattern=money_pattern)
    ws.materialize(analysis.checks.issues(), "issues")
    ws.materialize(analysis.quarantine(), "quarantine")
    analysis.prepared
    results = ws.materialize(analysis.results, "results")
    reports = FeedReports(RegisteredUploads(analysis), run_time or register_run_time(register))
    run = UploadRun(run_id, out_root, analysis, reports, results)
    write_reports(spark, reports.markdown, run.reports_root, run_id)
    write_once(spark, reports.log, f"{run.log_root}/run_id={run_id}")
    return run
