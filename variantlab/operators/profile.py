"""Column profiles of a table: type, non-null count and distinct count."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that a sketch keeps (as a power of two): up to about this many distinct
# values are counted exactly, more within one percent.
SKETCH_SIZE = 14


def _profile(df: DataFrame, counts: Callable[[Column, str], Column], name: str) -> DataFrame:
    """One aggregation per column, each over that column alone; ``counts`` takes
    the column and its type."""
    rows = [
        df.select(c).agg(
            F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.count(F.col(c)).alias("non_null"), counts(F.col(c), t).alias(name)
        )
        for c, t in df.dtypes
    ]
    return reduce(DataFrame.unionByName, rows)


def column_profile(df: DataFrame) -> DataFrame:
    """Exact profile: each column's values are de-duplicated in parallel.  On
    very large tables this shuffles every column's distinct values;
    :func:`approx_column_profile` needs constant memory per column."""
    return _profile(df, lambda c, _: F.count_distinct(c), "n_distinct")


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Cheap profile with distinct counts from theta sketches.

    A sketch passes over empty texts, so every text gets a character in front;
    timestamps enter as microseconds, since their texts come twice in the hour when
    clocks go back.
    """

    def text(column: Column, data_type: str) -> Column:
        value = F.unix_micros(column) if data_type == "timestamp" else column
        return F.concat(F.lit("="), value.cast("string"))

    return _profile(
        df,
        lambda c, t: F.theta_sketch_estimate(F.theta_sketch_agg(text(c, t), SKETCH_SIZE)).cast("bigint"),
        "n_distinct_approx",
    )
