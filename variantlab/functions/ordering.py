"""Global positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantlab.sources.workspace import Workspace

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based position in the order of ``order_cols`` (unique keys).

    The sort is range-partitioned over many tasks; each row's id encodes its
    sorted partition and its index inside it.  The sorted rows are written once,
    since a second sort could cut the partitions elsewhere.  Only a table with
    one row per partition is windowed to turn partition sizes into offsets.
    """
    ordered = df.sort(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    ordered = Workspace.fresh(df.sparkSession, "positions").materialize(ordered, "sorted")
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
