"""Running totals over large tables without moving a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.session import materialize, shuffle_partitions


def running_total(df: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows before this one in its group, in `order` (nulls first).

    Rows are range-partitioned by group and order, so a large group spreads
    over many tasks.  Each range sums its own rows; the ranges' totals, at most
    one row per range and group, give every range its offset.  `order` must
    tell the rows of a group apart, else equal rows follow in any order.  The
    result is stored, so that later reads see one and the same order.
    """
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (df.repartitionByRange(shuffle_partitions(df.sparkSession), group, *order)
              .withColumn("_range", F.spark_partition_id()))
    # Stored before the window: the ranges come from a sample and must not be drawn twice.
    ranges = materialize(ranges)
    totals = ranges.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("_group"), F.col("_range").alias("_of"),
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    summed = ranges.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (summed.join(F.broadcast(offsets), (F.col("_range") == F.col("_of"))
                        & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_group", "_of", "_offset"))
