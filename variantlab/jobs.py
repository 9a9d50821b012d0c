"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``variant_days``,
``upload_lines`` and ``experiments``.  Each job returns a DataFrame; jobs
that write tables (logs, reports, stored summaries) say so.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantlab.operators import decision as dec
from variantlab.operators import beliefs, discoveries, growth, history, overlaps, pooling, resampling, rollup, shifts
from variantlab.operators import inference as inf
from variantlab.operators import metrics as met
from variantlab.operators import profile as prof
from variantlab.operators.analysis import ExperimentTests
from variantlab.operators.quality import feed_issues as _feed_issues
from variantlab.operators.quality import validate_feed as _validate_feed
from variantlab.operators.upload_checks import UploadChecks
from variantlab.plans import monitoring, revisions, scorecard
from variantlab.plans import upload_analysis as ua
from variantlab.plans.feed_analysis import FeedAnalysis
from variantlab.plans.feed_pipeline import FeedReports, FeedRun, default_run_time, run_feed_pipeline
from variantlab.plans.feed_pipeline import current_reports as stored_reports
from variantlab.plans.incremental import IncrementalQuantiles, IncrementalState, IncrementalSummary, load_windows
from variantlab.plans.upload_analysis import UploadAnalysis
from variantlab.plans.upload_pipeline import run_upload_pipeline
from variantlab.session import new_run_dir, shared_dir
from variantlab.sources import uploads as up
from variantlab.sources.tables import read_feed, read_register, read_uploads
from variantlab.sources.workspace import Workspace


def _moment_tests(spark: SparkSession, tables_dir: str, job: str, **levels: float) -> ExperimentTests:
    """Tests over the whole feed that need one aggregation of it; derived
    tables go to a fresh run folder."""
    return ExperimentTests(inf.samples(read_feed(spark, tables_dir)), workspace=Workspace.fresh(spark, job), **levels)


def _tests(spark: SparkSession, tables_dir: str, job: str, **levels: float) -> ExperimentTests:
    """As :func:`_moment_tests`, with the narrow observation rows written once:
    statistics, normality and the rank tests each read them."""
    ws = Workspace.fresh(spark, job)
    obs = ws.materialize(inf.samples(read_feed(spark, tables_dir)), "observations")
    return ExperimentTests(obs, workspace=ws, **levels)


# ------------------------------------------------------------------ feed metrics


def row_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with net revenue and the seven per-row ratios."""
    return met.row_metrics(read_feed(spark, tables_dir))


def variant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, daily means, deviations and day count per experiment and variant."""
    return met.variant_summary(read_feed(spark, tables_dir))


def variant_per_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, commission, cashback and net revenue per buyer per variant."""
    return met.variant_per_buyer(met.variant_summary(read_feed(spark, tables_dir)))


def variant_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission rate, cashback rate and net margin per variant."""
    return met.variant_rates(met.variant_summary(read_feed(spark, tables_dir)))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and exact distinct count of every feed column."""
    return prof.column_profile(read_feed(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and estimated distinct count of every feed column."""
    return prof.approx_column_profile(read_feed(spark, tables_dir))


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation verdict per feed experiment, written as a table in a fresh
    run folder and returned read back."""
    verdicts = _validate_feed(read_feed(spark, tables_dir)).select(
        "experiment_id", "is_valid", "errors", "warnings", "n_duplicates"
    )
    return Workspace.fresh(spark, "validate_feed").materialize(verdicts, "verdicts")


def feed_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failed check or warning of every feed experiment."""
    return _feed_issues(_validate_feed(read_feed(spark, tables_dir)))


# ------------------------------------------------------------------ statistics


def variant_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean, variance, min and max of net revenue per variant."""
    return _moment_tests(spark, tables_dir, "variant_samples").stats


def shapiro_wilk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapiro-Wilk normality per variant."""
    return _tests(spark, tables_dir, "shapiro_wilk").normality


def welch_t(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Welch t-test for every pair of variants."""
    return _moment_tests(spark, tables_dir, "welch_t", alpha=alpha).welch


def mann_whitney(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney U test for every pair of variants."""
    return _tests(spark, tables_dir, "mann_whitney", alpha=alpha).mann_whitney_all


def mean_diff_ci(spark: SparkSession, tables_dir: str, confidence: float = 0.95) -> DataFrame:
    """Difference of means with its t interval for every pair of variants."""
    return _moment_tests(spark, tables_dir, "mean_diff_ci", confidence=confidence).interval


def cohens_d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohen's d and its magnitude for every pair of variants."""
    return _moment_tests(spark, tables_dir, "cohens_d").effect


def anova(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA across the variants of each experiment."""
    return _moment_tests(spark, tables_dir, "anova", alpha=alpha).anova_all


def kruskal_wallis(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Kruskal-Wallis H test across the variants of each experiment."""
    return _tests(spark, tables_dir, "kruskal_wallis", alpha=alpha).kruskal_all


def two_group_analysis(spark: SparkSession, tables_dir: str, alpha: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """Main test of every two-variant experiment."""
    return _tests(spark, tables_dir, "two_group_analysis", alpha=alpha, confidence=confidence).two_group


def multi_group_analysis(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Omnibus test of every experiment with three or more variants."""
    return _tests(spark, tables_dir, "multi_group_analysis", alpha=alpha).multi_group.drop("all_normal")


def pairwise_posthoc(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Bonferroni-judged pairs after a significant omnibus test."""
    return _tests(spark, tables_dir, "pairwise_posthoc", alpha=alpha).posthoc


def hypothesis_tests(spark: SparkSession, tables_dir: str, alpha: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """Main statistical result per experiment."""
    return _tests(spark, tables_dir, "hypothesis_tests", alpha=alpha, confidence=confidence).hypothesis


# ------------------------------------------------------------------ decisions


def _all_feed(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, ExperimentTests]:
    feed = read_feed(spark, tables_dir)
    return feed, ExperimentTests(inf.samples(feed), workspace=Workspace.fresh(spark, job))


def rank_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and runner-up variant by total net revenue."""
    feed, tests = _all_feed(spark, tables_dir, "rank_variants")
    return dec.rank_variants(met.variant_summary(feed), tests.stats)


def two_group_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision evidence of two-variant experiments."""
    feed, tests = _all_feed(spark, tables_dir, "two_group_evidence")
    ranking = dec.rank_variants(met.variant_summary(feed), tests.stats)
    return dec.two_group_evidence(tests.two_group, ranking)


def multi_group_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision evidence of experiments with three or more variants."""
    feed, tests = _all_feed(spark, tables_dir, "multi_group_evidence")
    ranking = dec.rank_variants(met.variant_summary(feed), tests.stats)
    return dec.multi_group_evidence(tests.multi_group, tests.posthoc, ranking)


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendation, winner, confidence, justification and risks."""
    feed, tests = _all_feed(spark, tables_dir, "recommend")
    ranking = dec.rank_variants(met.variant_summary(feed), tests.stats)
    evidence = dec.two_group_evidence(tests.two_group, ranking).unionByName(
        dec.multi_group_evidence(tests.multi_group, tests.posthoc, ranking)
    )
    return dec.recommend(evidence)


def _feed_reports(spark: SparkSession, tables_dir: str, job: str) -> FeedReports:
    feed = read_feed(spark, tables_dir)
    analysis = FeedAnalysis(feed, read_register(spark, tables_dir), workspace=Workspace.fresh(spark, job))
    return FeedReports(analysis, default_run_time(feed))


def _feed_run(spark: SparkSession, tables_dir: str, **settings) -> FeedRun:
    """Run the full feed pipeline into the shared folder's feed area."""
    return run_feed_pipeline(
        spark, read_feed(spark, tables_dir), read_register(spark, tables_dir), f"{shared_dir(spark)}/variantlab/feed", **settings
    )


def analyze_experiments(
    spark: SparkSession, tables_dir: str, alpha: float = 0.05, confidence: float = 0.95, run_time: str | None = None
) -> DataFrame:
    """Flagship: validate, measure, test and decide for every feed experiment.

    Runs the full pipeline: writes the issues, metrics, normality, test,
    pair and decision tables, one Markdown report per experiment and one log
    row per analysed experiment, and returns the decision table read back.
    ``run_time`` (ISO 8601) stands in the reports; by default it is the feed's
    latest delivery.
    """
    return _feed_run(spark, tables_dir, alpha=alpha, confidence=confidence, run_time=run_time).analysis.decisions


def cashback_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of every variant over its experiment's lowest-cashback variant,
    and net revenue gained per extra real of cashback."""
    feed = read_feed(spark, tables_dir)
    return growth.cashback_return(FeedAnalysis(feed, workspace=Workspace.fresh(spark, "cashback_return")).summary)


def sequential_tests(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """After each week of an experiment, whether its main test already allows
    an early stop, with alpha spent over the weeks."""
    ws = Workspace.fresh(spark, "sequential_tests")
    return monitoring.sequential_tests(FeedAnalysis(read_feed(spark, tables_dir), workspace=ws).valid_feed, ws, alpha)


def significant_after_fdr(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Experiments that stay significant when all main tests of the feed are
    judged together, with the false discovery rate held at ``alpha``."""
    return discoveries.significant_after_fdr(_tests(spark, tables_dir, "significant_after_fdr").hypothesis, alpha)


def overlapping_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one partner's experiments that ran at the same time, with the
    days they share."""
    return overlaps.overlapping_experiments(read_feed(spark, tables_dir))


def feed_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every day's figures, and what each later delivery changed."""
    return history.feed_as_known(read_feed(spark, tables_dir))


def revenue_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each variant's daily net revenue most likely changed level."""
    return shifts.revenue_shifts(read_feed(spark, tables_dir))


def metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals by partner, month and variant, with all subtotals and the grand total."""
    return rollup.metrics_rollup(read_feed(spark, tables_dir))


def partner_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What more cashback does to net revenue at each partner, with partners that
    have little data drawn towards the overall mean."""
    feed, ws = read_feed(spark, tables_dir), Workspace.fresh(spark, "partner_effects")
    stats = inf.variant_samples(inf.samples(feed))
    return pooling.partner_effects(ws.materialize(pooling.cashback_effects(feed, stats, met.variant_summary(feed)), "effects"))


def bootstrap_intervals(spark: SparkSession, tables_dir: str, confidence: float = 0.95) -> DataFrame:
    """Intervals for the difference of means of every pair of variants, without
    assuming that revenue is normal."""
    obs = Workspace.fresh(spark, "bootstrap_intervals").materialize(inf.samples(read_feed(spark, tables_dir)), "observations")
    return resampling.bootstrap_intervals(obs, inf.variant_samples(obs), confidence)


def chance_of_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each variant is its experiment's best, and the net revenue per
    row that choosing it would be expected to lose."""
    return beliefs.chance_of_best(_moment_tests(spark, tables_dir, "chance_of_best").stats)


def cleaned_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which recommendations change once repeated deliveries and labels that differ
    only by case or white space are cleaned; writes the cleaned rows."""
    return revisions.cleaned_decisions(read_feed(spark, tables_dir), Workspace.fresh(spark, "cleaned_decisions"))


def overturned_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which decisions, made when the last day's figures were due, late rows overturned."""
    return revisions.overturned_decisions(read_feed(spark, tables_dir), Workspace.fresh(spark, "overturned_decisions"))


def compare_with_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every experiment beside the same partner's previous one: recommendations, and
    how the winner's rates and revenue per buyer changed."""
    return revisions.compare_with_previous(read_feed(spark, tables_dir), Workspace.fresh(spark, "compare_with_previous"))


def partner_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections, recommendations, sales and net revenue of every partner over
    the feed and the uploaded files."""
    feed = FeedAnalysis(
        read_feed(spark, tables_dir), read_register(spark, tables_dir), workspace=Workspace.fresh(spark, "scorecard-feed")
    )
    return scorecard.partner_scorecard(feed, _uploads(spark, tables_dir, "scorecard-uploads"))


def current_reports(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Reports that stand after two runs that share a store: one over what was
    delivered before ``cutoff``, then one over the experiments delivered since."""
    feed, register = read_feed(spark, tables_dir), read_register(spark, tables_dir)
    store = new_run_dir(spark, "current_reports")
    since = feed.where(F.col("loaded_at") >= F.lit(cutoff)).select("experiment_id").distinct()
    parts = {"1": feed.where(F.col("loaded_at") < F.lit(cutoff)), "2": feed.join(since, "experiment_id", "left_semi")}
    runs = {run_id: run_feed_pipeline(spark, rows, register, store, run_id) for run_id, rows in parts.items()}
    heads = [
        run.reports.summary_header.select("experiment_id", "experiment_name", F.lit(run_id).alias("run_id")).join(
            run.analysis.recommendations.select("experiment_id", "recommendation"), "experiment_id"
        )
        for run_id, run in runs.items()
    ]
    standing = stored_reports(spark, runs["2"].reports_root, register)
    return standing.join(heads[0].unionByName(heads[1]), ["run_id", "experiment_id"]).select(
        "slug", F.col("run_id").cast("int").alias("run"), "experiment_id", "experiment_name", "recommendation",
        F.col("markdown").alias("report"),
    )


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report header per analysed experiment."""
    return _feed_reports(spark, tables_dir, "experiment_summary").summary_header


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen business metrics per analysed experiment and variant, with display text."""
    return _feed_reports(spark, tables_dir, "metrics_table").metrics


def findings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normality, main test and post-hoc pairs per analysed experiment."""
    return _feed_reports(spark, tables_dir, "findings_table").findings


def narrative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template narrative per analysed experiment."""
    return _feed_reports(spark, tables_dir, "narrative").narrative


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind the four report charts."""
    return _feed_reports(spark, tables_dir, "chart_series").charts


def experiment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends this run's log rows to the shared log and returns them read back."""
    run = _feed_run(spark, tables_dir)
    return spark.read.parquet(run.log_path)


def report_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one Markdown report per experiment under its slug; returns them."""
    return _feed_run(spark, tables_dir).reports.markdown


def result_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested JSON result per experiment; for those that are not valid, the
    errors that kept them from being analysed."""
    run = _feed_run(spark, tables_dir)
    return run.reports.json(run.reports_path)


# ------------------------------------------------------------------ uploads


def _checks(spark: SparkSession, tables_dir: str, job: str) -> UploadChecks:
    return UploadChecks(read_uploads(spark, tables_dir), Workspace.fresh(spark, job))


def _uploads(spark: SparkSession, tables_dir: str, job: str) -> UploadAnalysis:
    return UploadAnalysis(
        read_uploads(spark, tables_dir), read_register(spark, tables_dir), workspace=Workspace.fresh(spark, job)
    )


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and string fields of every data row of every CSV upload."""
    return up.csv_ingest(read_uploads(spark, tables_dir))


def dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted catalog of uploaded .csv files."""
    return up.dataset_catalog(read_uploads(spark, tables_dir))


def experiment_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name, partner and slug of every registered upload."""
    return ua.experiment_metadata(read_register(spark, tables_dir))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded and canonical header names of every CSV upload."""
    return _checks(spark, tables_dir, "normalize_columns").normalized


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date text and parsed date of every data row."""
    return _uploads(spark, tables_dir, "parse_dates").parsed_dates()


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money text and parsed amount of every data row and money column."""
    return _uploads(spark, tables_dir, "parse_money").parsed_money()


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns each CSV upload's header lacks."""
    return _checks(spark, tables_dir, "check_required_columns").required


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns holding missing values, per checked upload."""
    return _checks(spark, tables_dir, "check_nulls").check_nulls()


def check_min_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct variants per checked upload (at least two needed)."""
    return _checks(spark, tables_dir, "check_min_groups").check_min_groups()


def check_single_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners found per checked upload (exactly one needed)."""
    return _checks(spark, tables_dir, "check_single_partner").check_single_partner()


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated data rows per checked upload (a warning)."""
    return _checks(spark, tables_dir, "check_duplicates").check_duplicates()


def check_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable dates per checked upload."""
    return _checks(spark, tables_dir, "check_dates").check_dates()


def check_money_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badly written amounts per checked upload and money column."""
    return _checks(spark, tables_dir, "check_money_format").check_money_format()


def check_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative and non-numeric buyer counts per checked upload."""
    return _checks(spark, tables_dir, "check_buyers").check_buyers()


def validation_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per CSV upload."""
    return _checks(spark, tables_dir, "validation_verdict").verdicts()


def upload_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failed check of every CSV upload."""
    return _checks(spark, tables_dir, "upload_issues").issues()


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered experiments without data rows (uploaded file or feed)."""
    register = read_register(spark, tables_dir)
    checks = UploadChecks(read_uploads(spark, tables_dir))
    file_rows = checks.row_counts.select(F.col("path").alias("source_path"), "n_rows")
    feed_rows = read_feed(spark, tables_dir).groupBy("experiment_id").agg(F.count("*").alias("n_rows"))
    uploaded = register.where("source_path IS NOT NULL").join(file_rows, "source_path", "left")
    fed = register.where("source_path IS NULL").join(feed_rows, "experiment_id", "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    counted = uploaded.select("experiment_id", n_rows.alias("n_rows")).unionByName(fed.select("experiment_id", n_rows.alias("n_rows")))
    return counted.withColumn("is_empty", F.col("n_rows") == 0)


def prepare_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily rows with derived columns of every valid CSV upload.

    Writes the typed rows and, beside them, the quarantined raw rows of the
    files that are not valid (with their path and errors)."""
    analysis = _uploads(spark, tables_dir, "prepare_uploads")
    analysis.workspace.materialize(analysis.quarantine(), "quarantine")
    return analysis.prepared


def analyze_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and recommendation per registered upload.

    Runs the upload pipeline: writes issue rows, quarantined rows, typed
    rows, one report per analysed file and its log row, and returns the
    status table read back."""
    run = run_upload_pipeline(
        spark, read_uploads(spark, tables_dir), read_register(spark, tables_dir), f"{shared_dir(spark)}/variantlab/uploads"
    )
    return run.results


# ------------------------------------------------------------------ incremental


def incremental_variant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a stored summary load window by load window.

    The feed's delivery period is cut into four windows, merged out of
    order; one window is then merged again to show it is skipped.  The stored
    summary then equals the variant summary of the whole feed.
    """
    store = IncrementalSummary(spark, new_run_dir(spark, "incremental_variant_summary"))
    _merge_by_load(read_feed(spark, tables_dir), store)
    return store.summary()


def _merge_by_load(feed: DataFrame, store: IncrementalState) -> None:
    windows = load_windows(feed, 4)
    order = windows[1::2] + windows[0::2]
    for start, end in order + order[:1]:
        store.merge(feed, start, end)


def variant_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of net revenue per variant, from sketches
    stored load by load as in :func:`incremental_variant_summary`."""
    store = IncrementalQuantiles(spark, new_run_dir(spark, "variant_quantiles"))
    _merge_by_load(read_feed(spark, tables_dir), store)
    return store.quantiles()


def upload_variant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-variant totals, means, deviations and day count of every valid
    uploaded file, keyed by path (the file's experiment)."""
    return _uploads(spark, tables_dir, "upload_variant_summary").decider.summary


def upload_hypothesis_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main statistical result of every valid uploaded file, keyed by path."""
    return _uploads(spark, tables_dir, "upload_hypothesis_tests").decider.tests.hypothesis


def upload_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen business metrics per analysed uploaded file and variant, with display text."""
    return _uploads(spark, tables_dir, "upload_metrics_table").metrics
