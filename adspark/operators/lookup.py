"""Joins of impressions with dimension-like tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import materialize

# A stored lookup of up to so many rows goes to every executor: some 100 bytes a row there.
SMALL_ROWS = 2_000_000


def lookup_join(left: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """Join `left` to a lookup table whose size is not known beforehand.

    There is no hint: adaptive execution measures the lookup in bytes while the
    query runs, broadcasts it when it fits the session's threshold, and
    otherwise splits skewed partitions of a sort-merge join.
    """
    return left.join(lookup, on, how)


def stored_lookup(lookup: DataFrame, small_rows: int = SMALL_ROWS) -> DataFrame:
    """A lookup for impressions, computed once; up to `small_rows` rows it is broadcast whatever the session's threshold.

    The threshold weighs a lookup alone.  Beside a log that is hundreds of times
    larger, copying the lookup costs far less than moving every impression to it.
    """
    stored = materialize(lookup)
    return F.broadcast(stored) if stored.count() <= small_rows else stored


def missing_keys(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """The values of `key` in `rows` that `parents` lacks, as a stored lookup: few beside all parents."""
    return stored_lookup(rows.select(key).where(F.col(key).isNotNull()).distinct().join(
        parents.select(key), key, "left_anti"))
