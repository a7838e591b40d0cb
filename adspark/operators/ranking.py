"""Top-k helpers: global and per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The k first rows in `order`; planned as a distributed take-ordered (no full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list, k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The k first rows of each group in `order`.

    A filter on row_number lets the planner insert a group limit on both sides
    of the shuffle, so a hot group ships at most k rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return ranked.withColumnRenamed("_rank", rank_col) if rank_col else ranked.drop("_rank")


def in_window(ts: Column, date_from, date_to) -> Column:
    """Closed interval on a timestamp_ntz column; bounds are timestamps (a date means its 00:00:00)."""
    lo = F.lit(str(date_from)).cast("timestamp_ntz")
    hi = F.lit(str(date_to)).cast("timestamp_ntz")
    return ts.between(lo, hi)
