"""Bounded samples of labelled rows, chosen by a hash so that reruns agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chosen(id_col: str, wanted: float, rows: Column | int) -> Column:
    """True for about `wanted` of `rows` rows, or for all when there are fewer, however many rows there are."""
    share = F.lit(float(wanted)) / F.greatest(F.lit(rows) if isinstance(rows, int) else rows, F.lit(1)).cast("double")
    # A hash is any of 2**64 numbers from -2**63 on.
    return F.xxhash64(id_col).cast("double") <= share * F.lit(2.0 ** 64) - F.lit(2.0 ** 63)
