"""The batch run over the typed feed, with every output written.

``run_feed_pipeline`` writes, under ``out_root``:

* ``runs/<run_id>/...``: the stage tables of the run (verdicts and issues,
  variant metrics, normality, main tests, pairs, decisions, report tables);
* ``reports/run_id=<run_id>/``: a table with one Markdown document per
  experiment, under its slug; :func:`current_reports` picks each slug's latest
  version, so a new run replaces an older report without deleting anything;
* ``log/run_id=<run_id>/``: one log row per analysed experiment, appended.

Re-running with the same ``run_id`` resumes: committed stages are read back
and the report and log folders of that run are written only once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.operators import reports as rep
from variantlab.operators.quality import feed_issues
from variantlab.plans.feed_analysis import FeedAnalysis
from variantlab.sources.workspace import Workspace, finished_attempts, write_once


def default_run_time(feed: DataFrame) -> str:
    """The latest delivery time of the feed: reports are 'as of' that instant,
    so re-running on the same data gives the same rows."""
    utc = F.to_utc_timestamp(F.max("loaded_at"), F.current_timezone())
    latest = feed.agg(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("t")).first()["t"]
    return latest or "1970-01-01T00:00:00Z"


class FeedReports:
    """Report tables of one feed analysis (lazy; written stages when the
    analysis has a workspace)."""

    def __init__(self, analysis: FeedAnalysis, run_time: str) -> None:
        self.a = analysis
        self.run_time = run_time

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.a._keep(df, name)

    @cached_property
    def summary_header(self) -> DataFrame:
        return self._keep(
            rep.experiment_summary(self.a.identity, self.a.summary, self.a.tests.hypothesis, self.run_time),
            "experiment_summary",
        )

    @cached_property
    def metrics(self) -> DataFrame:
        return self._keep(rep.metrics_table(self.a.summary, self.a.per_buyer, self.a.rates), "metrics_table")

    @cached_property
    def findings(self) -> DataFrame:
        return self._keep(
            rep.findings_table(self.a.tests.normality, self.a.tests.hypothesis, self.a.tests.posthoc), "findings_table"
        )

    @cached_property
    def charts(self) -> DataFrame:
        return self._keep(rep.chart_series(self.a.summary), "chart_series")

    @cached_property
    def narrative(self) -> DataFrame:
        return self._keep(
            rep.narrative(self.a.tests.hypothesis, self.a.recommendations, self.a.summary, self.a.rates), "narrative"
        )

    @cached_property
    def log(self) -> DataFrame:
        return self._keep(
            rep.log_rows(self.summary_header, self.a.recommendations, self.narrative, self.run_time), "log_rows"
        )

    @cached_property
    def markdown(self) -> DataFrame:
        return self._keep(
            rep.report_markdown(
                self.summary_header, self.metrics, self.findings, self.a.recommendations, self.charts, self.narrative,
                self.run_time,
            ),
            "report_markdown",
        )

    def json(self, report_root: str) -> DataFrame:
        name = rep.log_name(F.col("experiment_name"), F.col("experiment_id")).alias("experiment_name")
        invalid = self.a.verdicts.where(~F.col("is_valid")).select("experiment_id", "errors")
        return self._keep(
            rep.result_json(
                self.summary_header, self.a.recommendations, self.metrics, self.a.tests.normality,
                self.a.tests.hypothesis, self.a.tests.posthoc, self.narrative, report_root,
                invalid.join(self.a.identity.select("experiment_id", name), "experiment_id"),
            ),
            "result_json",
        )


@dataclass
class FeedRun:
    run_id: str
    root: str
    analysis: FeedAnalysis
    reports: FeedReports
    reports_path: str = ""
    log_path: str = ""

    @property
    def reports_root(self) -> str:
        return f"{self.root}/reports"

    @property
    def log_root(self) -> str:
        return f"{self.root}/log"


def write_reports(spark: SparkSession, markdown: DataFrame, root: str, run_id: str) -> str:
    """One document per experiment: experiments may share a name, hence a slug.
    Documents are rows of a table, since creating a file takes far longer than
    storing a document; like text files, they end with a line break."""
    document = F.concat("markdown", F.lit("\n")).alias("markdown")
    return write_once(spark, markdown.select("slug", "experiment_id", document), f"{root}/run_id={run_id}")


def run_feed_pipeline(
    spark: SparkSession,
    feed: DataFrame,
    register: DataFrame | None,
    out_root: str,
    run_id: str | None = None,
    run_time: str | None = None,
    alpha: float = 0.05,
    confidence: float = 0.95,
) -> FeedRun:
    """Run (or resume) the whole feed analysis and write all its outputs."""
    run_id = run_id or uuid.uuid4().hex
    out_root = out_root.rstrip("/")
    ws = Workspace(spark, f"{out_root}/runs/{run_id}")
    run_time = run_time or default_run_time(feed)
    analysis = FeedAnalysis(feed, register, alpha, confidence, workspace=ws)
    reports = FeedReports(analysis, run_time)
    run = FeedRun(run_id, out_root, analysis, reports)

    ws.materialize(feed_issues(analysis.verdicts), "issues")
    ws.materialize(analysis.per_buyer, "variant_per_buyer")
    ws.materialize(analysis.rates, "variant_rates")
    analysis.tests.normality
    analysis.tests.hypothesis
    analysis.tests.posthoc
    analysis.decisions
    md = reports.markdown
    run.reports_path = write_reports(spark, md, run.reports_root, run_id)
    run.log_path = write_once(spark, reports.log, f"{run.log_root}/run_id={run_id}")
    return run


def current_reports(spark: SparkSession, reports_root: str, register: DataFrame | None = None) -> DataFrame:
    """The Markdown document that stands for every slug: that of the latest run
    and, where experiments of a run share a slug, of the one registered last
    (with the highest id, if that is the same)."""
    paths = finished_attempts(spark, f"{reports_root}/run_id=*")
    docs = spark.read.option("basePath", reports_root).parquet(*paths).select(
        "markdown", "slug", "experiment_id", F.col("run_id").cast("string").alias("run_id"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    run_times = docs.groupBy("run_id").agg(F.max("written_at").alias("run_at"))
    # Keys only: the documents themselves are joined last, not sorted.
    keys = docs.select("slug", "experiment_id", "run_id").join(F.broadcast(run_times), "run_id")
    if register is None:
        keys = keys.withColumn("registered_at", F.lit(None).cast("timestamp"))
    else:
        keys = keys.join(register.select("experiment_id", "registered_at"), "experiment_id", "left")
    newest = F.max_by(F.struct("run_id", "experiment_id"), F.struct("run_at", "run_id", "registered_at", "experiment_id"))
    standing = keys.groupBy("slug").agg(newest.alias("newest")).select("slug", "newest.*")
    return docs.join(standing, ["slug", "run_id", "experiment_id"], "left_semi").select(
        "markdown", "slug", "experiment_id", "run_id", "written_at"
    )


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    """Every appended log row, with the run that wrote it."""
    paths = finished_attempts(spark, f"{log_root}/run_id=*")
    return spark.read.option("basePath", log_root).parquet(*paths).drop("attempt")
