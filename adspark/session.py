"""Helpers that read (never change) the session's own settings."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _parquet_can_hold(schema: T.StructType) -> bool:
    names = [f.name.lower() for f in schema.fields]
    text = schema.simpleString()
    return len(set(names)) == len(names) and "void" not in text and "interval" not in text


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Compute `df` once and cut its lineage.

    With a checkpoint folder configured the rows are written there as a
    Parquet table and read back, so they survive executor loss and later
    plans scan only the columns they use, with their filters pushed into the
    scan (a schema Parquet cannot hold is checkpointed instead).  Without one
    they are persisted to memory and disk (computed now when `eager`), and
    lost blocks are recomputed from the plan.
    """
    base = checkpoint_dir(df.sparkSession)
    if base:
        if not _parquet_can_hold(df.schema):
            return df.checkpoint(eager=True)
        location = f"{base.rstrip('/')}/materialized-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        kept.count()
    return kept


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs under the cluster's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for the session")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
