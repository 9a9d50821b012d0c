"""Small hand-made inputs with known results."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from variantlab.functions.ordering import with_global_position
from variantlab.functions.parsing import parse_count, parse_number
from variantlab.operators.inference import kruskal_wallis
from variantlab.operators.profile import approx_column_profile, column_profile
from variantlab.operators.ranks import value_bucket
from variantlab.plans.feed_pipeline import current_reports, write_reports
from variantlab.sources.uploads import csv_ingest, split_fields
from variantlab.sources.workspace import finished_attempts, write_once


def test_numbers_and_counts(spark):
    texts = ["12", " 7 ", "-3", "12.0", "12.5", "1e3", "12d", "12f", "0x1p3", "inf", "NaN", "", None, "9007199254740993"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_number(F.col("t")).alias("n"), parse_count(F.col("t")).alias("c")).orderBy("i").collect()
    assert [r.n for r in rows] == [12, 7, -3, 12, 12.5, 1000, *[None] * 7, 9007199254740992.0]
    assert [r.c for r in rows] == [12, 7, -3, 12, None, 1000, *[None] * 7, 9007199254740993]


def test_long_quoted_lines_and_surplus_fields(spark):
    fields = [f"a,{i}" for i in range(20_000)]
    line = ",".join(f'"{f}"' for f in fields)
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields
    lines = [("f.csv", 1, "a,b"), ("f.csv", 2, "1,2,3"), ("f.csv", 3, "1"), ("f.csv", 4, "1,2,4")]
    got = csv_ingest(spark.createDataFrame(lines, "path string, line_no int, line string")).orderBy("line_no").collect()
    assert [r.fields for r in got] == [["1", "2", "3"], ["1", None], ["1", "2", "4"]]


def test_positions_over_many_partitions(spark):
    paths = spark.range(200_000).select(F.format_string("inbox/%07d.csv", F.pmod(F.col("id") * 7919, F.lit(200_000))).alias("path"))
    placed = with_global_position(paths.repartition(17), ["path"])
    wrong = placed.where(F.format_string("inbox/%07d.csv", F.col("position") - 1) != F.col("path")).count()
    assert wrong == 0 and placed.select("position").distinct().count() == 200_000


def test_profiles(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).cast("decimal(18,2)").alias("m"), F.when(F.col("id") > 9, F.current_date()).alias("d"))
    exact = [tuple(r) for r in column_profile(df).collect()]
    assert exact == [("id", "bigint", 5000, 5000), ("m", "decimal(18,2)", 5000, 7), ("d", "date", 4990, 1)]
    assert [tuple(r) for r in approx_column_profile(df).collect()] == exact
    texts = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "t string")
    assert approx_column_profile(texts).first() == column_profile(texts).first() == ("t", "string", 4, 3)


@pytest.mark.parametrize("n", [50, 208_001])
def test_equal_values_have_no_rank_test(spark, n):
    obs = spark.range(n).select(F.lit(1).alias("experiment_id"), (F.col("id") % 3).cast("string").alias("user_group"), F.lit(2.5).alias("value"))
    stats = spark.createDataFrame([(1, 3)], "experiment_id int, n_groups int")
    row = kruskal_wallis(obs, stats).first()
    assert (row.statistic, row.p_value, row.significant) == (None, None, False)


def test_buckets_keep_the_order_of_all_doubles(spark):
    values = [-1.7e308, -1e30, -1.0, -5e-324, 0.0, 5e-324, 1e-3, 1.0, 1e18, 1e30, 1.7e308]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", value_bucket(F.col("v")).alias("b")).orderBy("v")
    buckets = [r.b for r in df.collect()]
    assert buckets == sorted(set(buckets))


def test_stopped_writes_are_passed_over(spark):
    root = f"{tempfile.gettempdir()}/variantlab-writes-{uuid.uuid4().hex}"
    rows = spark.range(10)
    # As a stop in the middle of a write leaves it: rows without the marker.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/run_id=a/attempt=0")
    assert finished_attempts(spark, f"{root}/run_id=a") == []
    first = write_once(spark, rows, f"{root}/run_id=a")
    assert write_once(spark, rows, f"{root}/run_id=a").endswith(first.rpartition("/")[2])
    assert spark.read.parquet(*finished_attempts(spark, f"{root}/run_id=*")).count() == 10


def test_experiments_of_one_name_keep_whole_reports(spark):
    root = f"{tempfile.gettempdir()}/variantlab-reports-{uuid.uuid4().hex}"
    docs = [("summer", 1, "# One\n\ntext"), ("summer", 2, "# Two\n\ntext"), ("winter", 3, "# Three")]
    path = write_reports(spark, spark.createDataFrame(docs, "slug string, experiment_id bigint, markdown string"), root, "a")
    first = spark.read.parquet(path).where("slug = 'summer' AND experiment_id = 1").collect()
    assert [r.markdown.strip() for r in first] == ["# One\n\ntext"]
    standing = {r.slug: (r.experiment_id, r.markdown.strip()) for r in current_reports(spark, root).collect()}
    assert standing == {"summer": (2, "# Two\n\ntext"), "winter": (3, "# Three")}


def test_many_reports_share_files(spark):
    root = f"{tempfile.gettempdir()}/variantlab-reports-{uuid.uuid4().hex}"
    docs = spark.range(500).selectExpr("concat('test_', id) AS slug", "id AS experiment_id", "concat('# ', id) AS markdown")
    path = write_reports(spark, docs, root, "a")
    assert len(spark.read.parquet(path).inputFiles()) <= docs.rdd.getNumPartitions()
    assert {(r.slug, r.markdown) for r in current_reports(spark, root).collect()} == {(f"test_{i}", f"# {i}\n") for i in range(500)}
