"""Track record of every partner over all its analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantlab.functions.numeric import ratio, round_half_even
from variantlab.functions.text import partner_key
from variantlab.operators.decision import INCONCLUSIVE, KEEP, MORE_DATA, SCALE
from variantlab.plans.feed_analysis import FeedAnalysis
from variantlab.plans.upload_analysis import ANALYSED, UploadAnalysis

OUTCOMES = (SCALE, KEEP, MORE_DATA, INCONCLUSIVE)


def _totals(summary: DataFrame, key: str) -> DataFrame:
    return summary.groupBy(key).agg(F.sum("total_sales").alias("sales"), F.sum("total_net_revenue").alias("net_revenue"))


def partner_scorecard(feed: FeedAnalysis, uploads: UploadAnalysis) -> DataFrame:
    """One row per partner: analyses, rejections, recommendations, sales and net
    revenue, over feed experiments and registered uploads.

    Only analyses that were done add sales; a file that is registered twice is
    two analyses.  Analyses without a partner share a row with a NULL key.
    """
    columns = ["partner", "done", "significant", "recommendation", "sales", "net_revenue"]
    from_feed = feed.decisions.join(_totals(feed.summary, "experiment_id"), "experiment_id", "left").withColumn(
        "done", F.coalesce("is_valid", F.lit(False))
    )
    by_file = _totals(uploads.decider.summary, "path").withColumnRenamed("path", "source_path")
    from_files = uploads.results.join(by_file, "source_path", "left").withColumn("done", F.col("status") == ANALYSED)
    analyses = from_feed.select(columns).unionByName(from_files.select(columns))
    done = F.col("done")
    scores = analyses.groupBy(partner_key(F.col("partner")).alias("partner_key")).agg(
        F.count("*").alias("n_analyses"),
        F.count_if(~done).alias("n_rejected"),
        F.count_if(done & F.col("significant")).alias("n_significant"),
        *[F.count_if(done & (F.col("recommendation") == o)).alias(f"n_{o}") for o in OUTCOMES],
        F.sum(F.when(done, F.col("sales"))).cast("decimal(38,2)").alias("total_sales"),
        F.sum(F.when(done, F.col("net_revenue"))).cast("decimal(38,2)").alias("total_net_revenue"),
    )
    return scores.withColumn("net_margin", round_half_even(ratio("total_net_revenue", "total_sales"), 4))
