"""Weekly monitoring of running experiments with alpha spending.

Looking at a test every week and stopping at the first significant result finds
effects that are not there.  Each look may therefore spend only a part of alpha:
little at first, most of it at the end (the O'Brien-Fleming-type function).
"""

from __future__ import annotations

from functools import cached_property
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.functions.distributions import erfc
from variantlab.functions.numeric import round_half_even
from variantlab.operators import inference as inf
from variantlab.operators.analysis import ExperimentTests
from variantlab.operators.decision import rank_variants
from variantlab.operators.metrics import variant_summary
from variantlab.operators.ranks import in_buckets, value_counts
from variantlab.sources.workspace import Workspace

KEY = "experiment_id"
LOOK = (KEY, "look")


def spent_alpha(share: Column, alpha: float) -> Column:
    """Alpha spent once ``share`` (0 to 1) of the looks are done."""
    z = NormalDist().inv_cdf(1 - alpha / 2)
    return F.when(share > 0, erfc(F.lit(z / sqrt(2)) / F.sqrt(share))).otherwise(F.lit(0.0))


def _week(date: Column) -> Column:
    return F.floor(F.datediff(date, F.col("first_date")) / 7)


def _calendar(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(looks, rows with the number of the ``first_look`` that sees them and of the last)."""
    dates = rows.where("date IS NOT NULL").groupBy(KEY, "date").agg(F.count("*").alias("n"))
    calendar = dates.groupBy(KEY).agg(F.min("date").alias("first_date"), F.collect_list("date").alias("dates"))
    calendar = calendar.select(
        KEY, "first_date", "dates", F.array_sort(F.array_distinct(F.transform("dates", _week))).alias("weeks")
    )
    looks = calendar.select(
        KEY, "first_date", "dates", F.size("weeks").alias("n_looks"), F.posexplode("weeks").alias("look", "week")
    ).select(
        KEY,
        (F.col("look") + 1).alias("look"),
        "n_looks",
        F.array_max(F.filter("dates", lambda d: _week(d) == F.col("week"))).alias("last_date"),
    )
    first_look = F.array_position("weeks", _week(F.col("date"))).cast("int")
    dated = rows.join(calendar.drop("dates"), KEY).select(
        *[rows[c] for c in rows.columns], first_look.alias("first_look"), F.size("weeks").alias("n_looks")
    )
    return looks, dated


def _at_each_look(dated: DataFrame) -> DataFrame:
    return dated.withColumn("look", F.explode(F.sequence("first_look", "n_looks"))).drop("first_look", "n_looks")


def weekly_looks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(looks, rows by look): each week of an experiment that holds rows is a
    look, and sees the rows of its own and all earlier weeks.

    Weeks have seven days from the experiment's earliest date.  An experiment's
    calendar is one short row, however many rows it has.
    """
    looks, dated = _calendar(rows)
    return looks, _at_each_look(dated)


class LookTests(ExperimentTests):
    """The tests of every look, from rows that know their first and last one.

    A value belongs to all looks from its first on.  Values are dealt over the
    tasks that rank them first and copied to their looks there: the copies, many
    times the feed in long experiments, are neither moved nor written."""

    def __init__(self, dated: DataFrame, alpha: float, workspace: Workspace) -> None:
        self.once = inf.samples(dated, [KEY, "first_look", "n_looks"])
        super().__init__(_at_each_look(self.once), LOOK, alpha, workspace=workspace)

    @cached_property
    def weekly_counts(self) -> DataFrame:
        return self._keep(value_counts(self.once, [KEY, "first_look", "n_looks", "user_group"]), "value_counts")

    def _copied(self, counts: DataFrame, looks: Column) -> DataFrame:
        placed = in_buckets(counts, [KEY], large=inf.large_experiments(self.stats, LOOK))
        # Sized for the copies: Spark would merge partitions by what they hold before.
        n_parts = 2 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return placed.repartition(n_parts, KEY, "_bucket").withColumn("look", F.explode(looks))

    @cached_property
    def counts(self) -> DataFrame:
        copies = self._copied(self.weekly_counts, F.sequence("first_look", "n_looks"))
        return copies.groupBy(*LOOK, "user_group", "_bucket", "value").agg(F.sum("c").alias("c"))

    def _chosen(self, chosen: DataFrame, keys: list[str]) -> DataFrame:
        """Counts joined with ``chosen``, at those of its looks that see them."""
        looks = chosen.groupBy(*keys).agg(F.collect_set("look").alias("looks"))
        seeing = F.filter("looks", lambda look: look >= F.col("first_look"))
        counts = self.weekly_counts.join(looks, KEY)
        if "group_a" in keys:
            counts = counts.where("user_group IN (group_a, group_b)")
        return self._copied(counts, seeing)

    def counts_of(self, chosen: DataFrame) -> DataFrame:
        return self._chosen(chosen, [KEY])

    def pooled_counts(self, pairs: DataFrame) -> DataFrame:
        pooled = self._chosen(pairs, [KEY, *inf.PAIR_KEY])
        return pooled.select(*LOOK, *inf.PAIR_KEY, "value", "c", "_bucket", (F.col("user_group") == F.col("group_a")).alias("_is_a"))


def sequential_tests(valid_rows: DataFrame, workspace: Workspace, alpha: float = 0.05) -> DataFrame:
    """One row per experiment and look: the main test of all rows so far, the
    alpha that this look may spend, and whether the experiment may stop."""
    looks, dated = _calendar(valid_rows.select(KEY, "date", "user_group", "buyers", "commission", "cashback", "total_sales"))
    looks = workspace.materialize(looks, "looks")
    dated = workspace.materialize(dated.drop("date"), "dated_rows")
    results = LookTests(dated, alpha, workspace)
    tests = results.hypothesis.select(*LOOK, "n_groups", "method", "p_value")
    ranking = rank_variants(variant_summary(_at_each_look(dated), LOOK), results.stats, LOOK)
    winners = ranking.select(*LOOK, F.col("best_variant").alias("winning_variant"))
    share, before = F.col("look") / F.col("n_looks"), (F.col("look") - 1) / F.col("n_looks")
    judged = (
        looks.join(tests, list(LOOK), "left")
        .join(winners, list(LOOK), "left")
        .withColumn("threshold", spent_alpha(share, alpha) - spent_alpha(before, alpha))
        .withColumn("significant", F.coalesce(F.col("p_value") < F.col("threshold"), F.lit(False)))
    )
    so_far = Window.partitionBy(KEY).orderBy("look")
    return judged.select(
        *LOOK, "last_date", "n_groups", "method", "p_value",
        round_half_even(F.col("threshold"), 6).alias("threshold"),
        "significant", F.max("significant").over(so_far).alias("stopped"), "winning_variant",
    )
