"""Structured Streaming over arriving feed files.

Rows arrive as Parquet files in a landing folder, possibly late, out of
order and repeated.  No watermark is set, so no row is ever dropped for
being late; every arrival counts.  Both jobs checkpoint their progress and
state, and write each micro-batch's output into a folder named by its batch
id exactly once, so a restarted query resumes without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from variantlab.operators.metrics import SUMMARY_MEASURES, net_revenue
from variantlab.plans.feed_analysis import FeedAnalysis
from variantlab.sources.workspace import Workspace, finished_attempts, write_once

FEED_SCHEMA = (
    "experiment_id bigint, date date, user_group string, partner string, buyers bigint, "
    "commission decimal(18,2), cashback decimal(18,2), total_sales decimal(18,2), loaded_at timestamp"
)
SUMMARY_KEY = ["experiment_id", "user_group"]
# Folders that the stored rows of each batch are spread over, by experiment.
EXPERIMENT_BUCKETS = 64
# A batch has costs of its own, above all where experiments are analysed anew, so it
# takes all files that wait, up to this many.
FILES_PER_BATCH = 1000


def _read_batches(spark: SparkSession, root: str) -> DataFrame:
    """What finished batches wrote below ``root``, with their batch_id."""
    return spark.read.option("basePath", root).parquet(*finished_attempts(spark, f"{root}/batch_id=*")).drop("attempt")


def read_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_variant_summary(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, sink_dir: str, files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-variant running totals, counts and deviations, emitted as the
    updated rows of each micro-batch."""
    rows = read_arrivals(spark, landing_dir, files_per_batch)
    src = rows.where(F.col("user_group").isNotNull()).withColumn("net_revenue", net_revenue())
    aggs = []
    for name, col in SUMMARY_MEASURES:
        aggs += [
            F.sum(col).alias(f"total_{name}"),
            F.count(col).alias(f"n_{name}"),
            F.stddev_samp(F.col(col).cast("double")).alias(f"std_{name}"),
        ]
    state = src.groupBy(*SUMMARY_KEY).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, batch, f"{sink_dir}/batch_id={batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_variant_summary(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest emitted row of every variant, in variant-summary columns."""
    updates = _read_batches(spark, sink_dir)
    latest = Window.partitionBy(*SUMMARY_KEY).orderBy(F.col("batch_id").desc())
    rows = updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
    out = [*SUMMARY_KEY]
    out += [F.col(f"total_{name}") for name, _ in SUMMARY_MEASURES]
    out += [
        F.try_divide(F.col(f"total_{name}").cast("double"), F.col(f"n_{name}").cast("double")).alias(f"avg_daily_{name}")
        for name, _ in SUMMARY_MEASURES
    ]
    out += [F.col(f"std_{name}") for name, _ in SUMMARY_MEASURES]
    out.append(F.col("n_buyers").alias("experiment_days"))
    return rows.select(*out)


def store_arrivals(batch: DataFrame, feed_root: str, batch_id: int) -> str:
    """Store a micro-batch's rows by bucket of experiments; returns its folder."""
    bucket = F.pmod(F.xxhash64("experiment_id"), F.lit(EXPERIMENT_BUCKETS)).cast("int")
    return write_once(batch.sparkSession, batch.withColumn("bucket", bucket), f"{feed_root}/batch_id={batch_id}", partition_by=["bucket"])


def rows_of_touched(spark: SparkSession, feed_root: str, arrived: str) -> DataFrame:
    """All stored rows of the experiments that have rows in ``arrived``, read
    from the buckets of these experiments only."""
    touched = spark.read.parquet(arrived).select("bucket", "experiment_id").distinct()
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    stored = _read_batches(spark, feed_root).where(F.col("bucket").isin(buckets))
    return stored.join(touched, ["bucket", "experiment_id"], "left_semi").drop("batch_id", "bucket")


def start_decisions(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_root: str, register: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Re-decide the experiments touched by each micro-batch.

    Each batch is first stored (``feed/batch_id=N``); the experiments it
    touches are then re-analysed over all their stored rows, and their new
    decisions written to ``decisions/batch_id=N``.  Untouched experiments
    keep their earlier decisions.
    """
    out_root = out_root.rstrip("/")
    rows = read_arrivals(spark, landing_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        decided = f"{out_root}/decisions/batch_id={batch_id}"
        if finished_attempts(session, decided):
            return
        arrived = store_arrivals(batch, f"{out_root}/feed", batch_id)
        affected = rows_of_touched(session, f"{out_root}/feed", arrived)
        ws = Workspace(session, f"{out_root}/work/batch_id={batch_id}")
        decisions = FeedAnalysis(affected, register, workspace=ws).decisions
        write_once(session, decisions, decided)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest decision of every experiment seen so far."""
    updates = _read_batches(spark, f"{out_root.rstrip('/')}/decisions")
    latest = Window.partitionBy("experiment_id").orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r", "batch_id")


def judge_waits(batch: DataFrame, before: DataFrame | None, patience_hours: int) -> DataFrame:
    """Waits for each experiment's next day of figures, as a micro-batch leaves them.

    A delivery that brings a later date than all before it starts a wait of
    ``patience_hours``.  ``before`` holds the latest wait of every experiment known so
    far.  Returned are the waits to report now (``overdue``) and the latest wait of
    every experiment (``latest``), which is all that the next batch needs.
    """
    deliveries = batch.where("date IS NOT NULL").select("experiment_id", "loaded_at", "date", F.lit(False).alias("reported"))
    if before is not None:
        deliveries = deliveries.unionByName(
            before.select("experiment_id", F.col("last_advance_at").alias("loaded_at"), F.col("last_date").alias("date"), "reported")
        )
    clock = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    moments = deliveries.groupBy("experiment_id", "loaded_at").agg(F.max("date").alias("date"), F.max("reported").alias("reported"))
    in_order = Window.partitionBy("experiment_id").orderBy("loaded_at")
    known = F.max("date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    advances = moments.withColumn("known", known).where("known IS NULL OR date > known")
    due = F.col("loaded_at") + F.make_dt_interval(hours=F.lit(patience_hours))
    waits = advances.withColumns({"next": F.lead("loaded_at").over(in_order), "due_at": due})
    passed = F.coalesce(F.coalesce("next", F.timestamp_micros(F.lit(clock).cast("bigint"))) > F.col("due_at"), F.lit(False))
    return waits.select(
        "experiment_id", F.col("date").alias("last_date"), F.col("loaded_at").alias("last_advance_at"), "due_at",
        (passed & ~F.col("reported")).alias("overdue"), (passed | F.col("reported")).alias("reported"),
        F.col("next").isNull().alias("latest"),
    ).where("overdue OR latest")


def start_overdue_feeds(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_root: str, patience_hours: int = 36,
    files_per_batch: int = FILES_PER_BATCH, available_now: bool = True,
) -> StreamingQuery:
    """Report experiments whose next day of figures is late, as soon as any later
    delivery shows that the time is up.

    Batches must come in ``loaded_at`` order; the order within a batch is free.  A
    batch's reports and the state it leaves are one write, so a restart neither
    repeats nor loses a report.
    """
    out_root = out_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = finished_attempts(session, f"{out_root}/batch_id={batch_id - 1}")
        known = session.read.parquet(*before).where("latest") if before else None
        write_once(session, judge_waits(batch, known, patience_hours), f"{out_root}/batch_id={batch_id}")

    rows = read_arrivals(spark, landing_dir, files_per_batch)
    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overdue_feeds(spark: SparkSession, out_root: str) -> DataFrame:
    """Every wait reported so far."""
    return _read_batches(spark, out_root.rstrip("/")).where("overdue").select("experiment_id", "last_date", "last_advance_at", "due_at")
