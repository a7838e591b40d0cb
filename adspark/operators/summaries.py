"""Per-entity summaries for every campaign, advertiser and clicking user.

Passing an id only adds a filter, pushed below the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.metrics import count_true, ctr_fraction_half_even, money_sum
from adspark.operators.lookup import lookup_join
from adspark.operators.ranking import top_k_per_group

def _zero_money():
    return F.lit(0).cast("decimal(20,2)")


def campaign_summary(fact: DataFrame, campaigns: DataFrame, campaign_id=None) -> DataFrame:
    """All-time clicks, impressions, CTR fraction (half even, 4 places) and spend per known campaign.

    Campaigns without impressions get zeros; an unknown id gives no row.
    """
    known = campaigns.select("campaign_id")
    events = fact
    if campaign_id is not None:
        known = known.where(F.col("campaign_id") == F.lit(campaign_id))
        events = events.where(F.col("campaign_id") == F.lit(campaign_id))
    totals = events.groupBy("campaign_id").agg(
        count_true(F.col("was_clicked")).alias("_clicks"), F.count(F.lit(1)).alias("_impressions"),
        money_sum(F.col("ad_cost")).alias("_spend"))
    joined = known.join(totals, "campaign_id", "left")
    clicks = F.coalesce(F.col("_clicks"), F.lit(0)).cast("long")
    impressions = F.coalesce(F.col("_impressions"), F.lit(0)).cast("long")
    ctr = F.when(impressions > 0, ctr_fraction_half_even(clicks, impressions)).otherwise(F.lit(0.0))
    return joined.select("campaign_id", clicks.alias("clicks"), impressions.alias("impressions"), ctr.alias("ctr"),
                         F.coalesce(F.col("_spend"), _zero_money()).cast("decimal(20,2)").alias("spend"))


def advertiser_summary(fact: DataFrame, campaigns: DataFrame, advertisers: DataFrame, advertiser_id=None) -> DataFrame:
    """All-time spend per known advertiser across its campaigns; 0.00 without spend."""
    owners = campaigns.where(F.col("advertiser_id").isNotNull()).select("campaign_id", "advertiser_id")
    known = advertisers.select("advertiser_id")
    if advertiser_id is not None:
        owners = owners.where(F.col("advertiser_id") == F.lit(advertiser_id))
        known = known.where(F.col("advertiser_id") == F.lit(advertiser_id))
    per_campaign = fact.groupBy("campaign_id").agg(money_sum(F.col("ad_cost")).alias("_spend"))
    per_adv = (lookup_join(per_campaign, owners, "campaign_id", "inner")
               .groupBy("advertiser_id").agg(F.sum("_spend").alias("_total")))
    return known.join(per_adv, "advertiser_id", "left").select(
        "advertiser_id", F.coalesce(F.col("_total"), _zero_money()).cast("decimal(20,2)").alias("total_spend"))


def user_recent_clicks(fact: DataFrame, user_id=None, n: int = 10) -> DataFrame:
    """Per clicking user, the n latest clicked impressions, newest first (ties by event_id)."""
    clicked = fact.where(F.col("was_clicked"))
    if user_id is not None:
        clicked = clicked.where(F.col("user_id") == F.lit(user_id))
    ranked = top_k_per_group(clicked, ["user_id"], [F.col("event_time").desc(), F.col("event_id").asc()], n,
                             rank_col="_rank")
    grouped = ranked.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
        "_rank", "campaign_id", "was_clicked", "event_time"))).alias("_items"))
    return grouped.select("user_id", F.transform("_items", lambda x: F.struct(
        x["campaign_id"].alias("campaign_id"), x["was_clicked"].alias("was_clicked"),
        x["event_time"].alias("event_time"))).alias("engagements"))


# The same summaries stated in DuckDB SQL, as bodies over the model in relational_model.sql.
# Half-even rounding of clicks / impressions at 4 places, in integer arithmetic.
CAMPAIGN_SUMMARY_SQL = """
SELECT c.campaign_id, coalesce(t.clicks, 0) AS clicks, coalesce(t.impressions, 0) AS impressions,
       CASE WHEN coalesce(t.impressions, 0) = 0 THEN 0.0
            ELSE CAST((10000 * t.clicks) // t.impressions
                      + CASE WHEN 2 * ((10000 * t.clicks) % t.impressions) > t.impressions THEN 1
                             WHEN 2 * ((10000 * t.clicks) % t.impressions) = t.impressions
                               THEN ((10000 * t.clicks) // t.impressions) % 2
                             ELSE 0 END AS DOUBLE) / 10000 END AS ctr,
       CAST(coalesce(t.spend, 0) AS DECIMAL(20,2)) AS spend
FROM campaigns c
LEFT JOIN (SELECT campaign_id, count(*) FILTER (WHERE was_clicked) AS clicks, count(*) AS impressions,
                  sum(ad_cost) AS spend FROM ad_events GROUP BY campaign_id) t ON t.campaign_id = c.campaign_id"""

ADVERTISER_SUMMARY_SQL = """
SELECT a.advertiser_id, CAST(coalesce(s.spend, 0) AS DECIMAL(20,2)) AS total_spend
FROM advertisers a
LEFT JOIN (SELECT c.advertiser_id, sum(e.ad_cost) AS spend FROM ad_events e
           JOIN campaigns c ON c.campaign_id = e.campaign_id GROUP BY c.advertiser_id) s
  ON s.advertiser_id = a.advertiser_id"""


USER_RECENT_CLICKS_SQL = """
SELECT user_id, list({'campaign_id': campaign_id, 'was_clicked': was_clicked, 'event_time': event_time}
                     ORDER BY event_time DESC, event_id) AS engagements
FROM (SELECT * FROM ad_events WHERE was_clicked
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id) <= 10)
GROUP BY user_id"""
