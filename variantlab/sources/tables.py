"""Readers for the stored tables the jobs work on.

* ``variant_days``: the typed daily feed, one row per experiment, day and
  variant (not enforced), with buyers, commission, cashback and sales.
* ``upload_lines``: CSV files uploaded by partners, one row per text line.
* ``experiments``: the register of analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "variant_days"
UPLOADS = "upload_lines"
REGISTER = "experiments"

# Required columns of an experiment table, in the order checks report them.
REQUIRED_COLUMNS = ["date", "user_group", "partner", "buyers", "commission", "cashback", "total_sales"]
MONEY_COLUMNS = ["commission", "cashback", "total_sales"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, UPLOADS)


def read_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTER)
