"""Approximate statistics over the full impression fact.

Distinct counts use one HyperLogLog sketch per group and quantiles use Greenwald-Khanna
summaries, both merged map-side, so state per group is bounded whatever the
group's size.  Heavy viewers are found with one frequency sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketches as a power of two: 2^14 registers stray by
# less than 1%, and sketches of up to a few thousand values are all but exact.
SKETCH_SIZE = 14

# Rank accuracy of the quantile sketches: rank error at most costs / 10,000.
QUANTILE_ACCURACY = 10_000


def _distinct(value_col: str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value_col, F.lit(SKETCH_SIZE))), F.lit(0)).cast("double")


def approx_campaign_reach(fact: DataFrame) -> DataFrame:
    """Exact impressions and estimated distinct users per campaign."""
    return fact.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("impressions"), _distinct("user_id").alias("reach"))


def approx_daily_active_users(fact: DataFrame) -> DataFrame:
    """Estimated distinct active users per calendar day."""
    return fact.groupBy(F.to_date("event_time").alias("event_date")).agg(_distinct("user_id").alias("active_users"))


def approx_cost_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per campaign: exact count of priced impressions and approximate median and 95th percentile cost."""
    priced = fact.where(F.col("ad_cost").isNotNull())
    q = F.percentile_approx("ad_cost", [0.5, 0.95], accuracy)
    return priced.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("costs"), q.alias("_q")).select(
        "campaign_id", "costs", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p95"))


# A frequency sketch with a map of m entries strays by at most FREQUENCY_ERROR / m of all rows.  It fills 3/4 of the map.
FREQUENCY_ERROR = 3.5


def approx_top_users_by_impressions(fact: DataFrame, share: float = 0.001) -> DataFrame:
    """Users with more than `share` of all impressions, and none with half of that or less.

    One frequency sketch of bounded size is filled in each task and merged, so
    no impression moves.  Estimates stray by less than a quarter of `share`
    of all impressions.
    """
    entries = 1 << math.ceil(math.log2(4 * FREQUENCY_ERROR / share))
    tracked = entries * 3 // 4
    top = fact.agg(F.count(F.lit(1)).alias("_all"),
                   F.call_function("approx_top_k", F.col("user_id"), F.lit(math.ceil(2 / share)), F.lit(tracked)).alias("_top"))
    return top.select("_all", F.explode("_top").alias("u")).where(
        F.col("u.item").isNotNull() & (F.col("u.count") > F.col("_all") * F.lit(0.75 * share))).select(
        F.col("u.item").alias("user_id"), F.col("u.count").alias("impressions_estimate"))
