"""Running aggregates within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adspark.session import materialize, shuffle_partitions


def plus(a: Column, b: Column) -> Column:
    return a + b


class OrderedGroups:
    """The rows of `df` in `order` (nulls first) within their groups, a large group spread over many tasks.

    `rows` are stored with the number of their range in the order of group and
    `order`.  A range works by itself, and only a group that goes on from one
    range to the next needs what earlier ranges hold.  Such groups are fewer
    than the ranges, so tables about them are broadcast.  Null groups are not
    allowed, and `order` should tell the rows of a group apart, else equal rows
    follow in any order.
    """

    def __init__(self, df: DataFrame, group: str, order: list[str]):
        self.group, self.order = group, order
        # Stored, because the ranges come from a sample and must not be drawn twice.
        self.rows = materialize(df.repartitionByRange(shuffle_partitions(df.sparkSession), group, *order)
                                .withColumn("_range", F.spark_partition_id()))
        ends = self.rows.groupBy("_range").agg(F.min(group).alias("low"), F.max(group).alias("high"))
        self.spanning = materialize(
            ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias(group))
            .groupBy(group).agg(F.count(F.lit(1)).alias("_ranges")).where("_ranges > 1").select(group))

    def _window(self):
        return Window.partitionBy("_range", self.group).orderBy(*self.order)

    def _of_spanning(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.spanning), self.group, "left_semi")

    def running(self, rows: DataFrame, out: str, value: Column, total=F.sum, add=plus) -> DataFrame:
        """Add `out`: `total` of `value` over the group's rows up to this one; `add` joins two totals."""
        parts = self._of_spanning(rows).groupBy(self.group, "_range").agg(total(value).alias("_part"))
        earlier = Window.partitionBy(self.group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        before = parts.select(F.col(self.group).alias("_of"), F.col("_range").alias("_in"),
                              total("_part").over(earlier).alias("_before"))
        inside = self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = rows.withColumn(out, total(value).over(inside))
        return (local.join(F.broadcast(before), (F.col(self.group) == F.col("_of")) & (F.col("_range") == F.col("_in")),
                           "left")
                .withColumn(out, F.when(F.col("_before").isNull(), F.col(out)).otherwise(add(F.col("_before"), F.col(out))))
                .drop("_of", "_in", "_before"))

    def marked_last(self, rows: DataFrame, out: str) -> DataFrame:
        """Add `out`: whether this is its group's last row."""
        final = self._of_spanning(self.rows).groupBy(F.col(self.group).alias("_of")).agg(F.max("_range").alias("_final"))
        followed = F.lead(F.lit(True)).over(self._window()).isNotNull()
        return (rows.withColumn(out, ~followed)
                .join(F.broadcast(final), F.col(self.group) == F.col("_of"), "left")
                .withColumn(out, F.col(out) & (F.coalesce("_final", "_range") == F.col("_range")))
                .drop("_of", "_final"))


def sums_between(values: DataFrame, spans: DataFrame, group: str, value: str) -> DataFrame:
    """For each of `spans` (id, group, low, high), the sum of the group's `value` rows with low <= at <= high.

    Nothing is joined by range: the ends of the spans are sorted in among the
    values (group, at, value), and a span's sum is the running total at its
    upper end minus that at its lower end.  So the work grows with the rows
    and not with what spans cover.  `value` is a whole number or a decimal.
    """
    zero = F.lit(0).cast(values.schema[value].dataType)
    # At one instant lower ends come first and upper ends last, so both ends count.
    marks = values.select(group, "at", F.lit(1).alias("_turn"), F.col(value), F.lit(None).cast(
        spans.schema["id"].dataType).alias("id"))
    for end, turn in (("low", 0), ("high", 2)):
        marks = marks.unionByName(spans.select(group, F.col(end).alias("at"), F.lit(turn).alias("_turn"),
                                               zero.alias(value), "id"))
    groups = OrderedGroups(marks, group, ["at", "_turn"])
    totals = groups.running(groups.rows, "_total", F.col(value)).where("_turn <> 1")
    return totals.groupBy("id").agg(F.sum(F.when(F.col("_turn") == 2, F.col("_total")).otherwise(-F.col("_total"))).alias(value))
