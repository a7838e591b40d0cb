"""Dense sequential ids without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering key and sorted inside
each partition; one small aggregate gives each partition's row count, a
running sum over those counts (one row per partition) gives its first id, and
that offset table is broadcast back.  The work stays spread over all tasks
whatever the table size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.session import materialize, shuffle_partitions


def number_rows(df: DataFrame, order_by: list, id_col: str, num_partitions: int | None = None,
                group_col: str | None = None) -> DataFrame:
    """Add `id_col` numbering the rows 1, 2, ... in `order_by` order (ascending, nulls first).

    With `group_col` the numbering restarts at 1 in every group, so several
    small dimensions can be numbered by one job.  Rows equal on every
    ordering key take consecutive ids in arbitrary order.  The numbered rows
    are materialised (see `adspark.session.materialize`), so later plans scan
    them instead of repeating the numbering.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    keys = ([group_col] if group_col else []) + list(order_by)
    groups = [group_col] if group_col else []
    keyed = (df.repartitionByRange(n, *keys)
               .sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    # The partition sizes and the rows must come from the same partitioning:
    # both branches below read this one persisted copy.
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = keyed.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    # At most one row per (partition, group): a tiny frame, so the running sum's window is cheap.
    running = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
    numbered = (keyed.join(F.broadcast(offsets.select("_part", *groups, "_offset", "_first")), ["_part", *groups])
                     .withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
                     .drop("_part", "_pos", "_offset", "_first"))
    result = materialize(numbered, eager=True)
    keyed.unpersist()
    return result
