"""Joins with a table that knows how often each of its keys occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent when it holds more than one row in so many; so there are fewer frequent keys than this.
SHARE = 1000


def join_counted(left: DataFrame, right: DataFrame, on: list[str], occurrences: str, how: str = "inner") -> DataFrame:
    """Join `left` with `right`, whose keys are unique and whose `occurrences` counts their rows in `left`.

    `how` is inner, or left to keep the rows of `left` without a match.

    Frequent keys are fewer than SHARE, so they are broadcast, and their rows
    stay where they are.  The shuffle of the rest holds no key with more than
    one row in SHARE.  `left` is read twice.
    """
    total = right.agg(F.sum(occurrences)).first()[0] or 0
    frequent = F.col(occurrences) * SHARE > F.lit(total)
    often = F.broadcast(right.where(frequent))
    seldom = left.join(often.select(*on), on, "left_anti").join(right.where(~frequent), on, how)
    return left.join(often, on).unionByName(seldom)
