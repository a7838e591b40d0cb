"""How files of stored tables are reached and arranged; `adspark.sources.store` keeps the tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def clustered(df: DataFrame, partition_cols: list[str], sort_cols: list | None = None) -> DataFrame:
    """`df` arranged for a write partitioned by `partition_cols`.

    The rebalance hint hash-clusters rows on the partition columns, so a task
    writes few partition folders and each folder gets few files; adaptive
    execution splits a partition value holding a large share of the rows over
    several tasks and merges small ones, so no task writes an outsized file.
    """
    out = df.hint("rebalance", *partition_cols)
    return out.sortWithinPartitions(*partition_cols, *(sort_cols or []))
