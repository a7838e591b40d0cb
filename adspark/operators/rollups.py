"""Day-keyed rollups and the top-k / lookup queries that read them.

Each rollup is keyed by its dimensions only (never by a measure), so a
refresh of a day replaces its rows instead of adding new ones.  The queries
take a rollup (stored or freshly computed) and finish the aggregation on the
executors; a `since` bound on the date column prunes stored date partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.metrics import count_true, ctr_percent_raw, money_sum
from adspark.operators.lookup import lookup_join
from adspark.operators.ranking import top_k, top_k_per_group

# Default cutoff of the "since" queries: 30 days before 2025-05-01.
DEFAULT_SINCE = "2025-04-01"


def since_date(since=None, as_of=None, days: int = 30) -> str:
    """The inclusive cutoff date: `since` itself, or `as_of` minus `days`."""
    if since is not None:
        return str(since)
    if as_of is None:
        return DEFAULT_SINCE
    anchor = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    return (anchor - _dt.timedelta(days=days)).isoformat()


def _owned_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.where(F.col("advertiser_id").isNotNull())


def campaign_days(fact: DataFrame) -> DataFrame:
    """Impressions, clicks and spend per (campaign_id, event_date), from which three rollups follow."""
    return fact.groupBy("campaign_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions"), count_true(F.col("was_clicked")).alias("clicks"),
        money_sum(F.col("ad_cost")).alias("spend"))


def campaign_daily_performance(fact: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Impressions, clicks and unrounded CTR percent per (campaign_id, event_date).

    `days` is `campaign_days(fact)`, if the caller has it; so in the next two.
    """
    days = campaign_days(fact) if days is None else days
    return days.select("campaign_id", "event_date", "impressions", "clicks",
                       ctr_percent_raw(F.col("clicks"), F.col("impressions")).alias("ctr"))


def advertiser_daily_spend(fact: DataFrame, campaigns: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Spend per (advertiser_id, spend_date); campaigns without an advertiser drop out."""
    days = campaign_days(fact) if days is None else days
    owners = _owned_campaigns(campaigns).select("campaign_id", "advertiser_id")
    joined = lookup_join(days, owners, "campaign_id", "inner")
    return joined.groupBy("advertiser_id", F.col("event_date").alias("spend_date")).agg(
        F.sum("spend").cast("decimal(20,2)").alias("total_spend"))


def latest_impressions(impressions: DataFrame) -> DataFrame:
    """The row with the greatest event_id of each (user_id, event_time): event_id, campaign_id and ad_clicked."""
    latest = impressions.groupBy("user_id", "event_time").agg(
        F.max(F.struct("event_id", "campaign_id", "ad_clicked")).alias("_last"))
    return latest.select("user_id", "event_time", "_last.*")


def user_engagement_history(fact: DataFrame) -> DataFrame:
    """One row per (user_id, event_time): the impression with the greatest event_id at that instant."""
    return latest_impressions(fact.withColumnRenamed("was_clicked", "ad_clicked")).drop("event_id")


def user_clicks_daily(fact: DataFrame) -> DataFrame:
    """Clicks per (click_date, user_id) for every user-day with an impression; zero-click days kept."""
    return fact.groupBy(F.to_date("event_time").alias("click_date"), "user_id").agg(
        count_true(F.col("was_clicked")).alias("clicks"))


def advertiser_region_spend(fact: DataFrame, campaigns: DataFrame, locations: DataFrame,
                            days: DataFrame | None = None) -> DataFrame:
    """Spend per (campaign target region, spend_date, advertiser_id).

    Campaigns without a target location or advertiser drop out; the
    impression's own location is not used.
    """
    days = campaign_days(fact) if days is None else days
    targets = (_owned_campaigns(campaigns).where(F.col("targeting_location_id").isNotNull())
               .select("campaign_id", "advertiser_id", F.col("targeting_location_id").alias("location_id")))
    joined = lookup_join(lookup_join(days, targets, "campaign_id", "inner"), locations, "location_id", "inner")
    return joined.groupBy(F.col("location_name").alias("region_name"), F.col("event_date").alias("spend_date"),
                          "advertiser_id").agg(F.sum("spend").cast("decimal(20,2)").alias("total_spend"))


def daily_campaign_ctr(campaign_daily: DataFrame) -> DataFrame:
    """Every row of the campaign rollup: campaign_id, event_date, ctr."""
    return campaign_daily.select("campaign_id", "event_date", "ctr")


def top_advertisers_since(advertiser_daily: DataFrame, since=None, k: int = 5, as_of=None) -> DataFrame:
    """Advertisers ranked by exact decimal spend on or after the cutoff date."""
    cutoff = F.lit(since_date(since, as_of)).cast("date")
    totals = (advertiser_daily.where(F.col("spend_date") >= cutoff)
              .groupBy("advertiser_id").agg(F.sum("total_spend").cast("decimal(30,2)").alias("total_spend")))
    return top_k(totals, [F.col("total_spend").desc_nulls_last(), F.col("advertiser_id").asc()], k)


def recent_user_impressions(history: DataFrame, user_id=None, n: int = 10) -> DataFrame:
    """Each user's n latest impressions (clicked or not) from the engagement history."""
    rows = history if user_id is None else history.where(F.col("user_id") == F.lit(user_id))
    return top_k_per_group(rows, ["user_id"], [F.col("event_time").desc()], n).select(
        "user_id", "event_time", "campaign_id", "ad_clicked")


def top_users_since(user_clicks: DataFrame, since=None, k: int = 10, as_of=None) -> DataFrame:
    """Users ranked by clicks on or after the cutoff date; zero-click users can fill the list."""
    cutoff = F.lit(since_date(since, as_of)).cast("date")
    totals = (user_clicks.where(F.col("click_date") >= cutoff)
              .groupBy("user_id").agg(F.sum("clicks").cast("long").alias("clicks")))
    return top_k(totals, [F.col("clicks").desc(), F.col("user_id").asc()], k)


def top_advertisers_in_region(region_spend: DataFrame, since=None, region: str | None = "USA", k: int = 5,
                              as_of=None) -> DataFrame:
    """Per target region (or one region), the k advertisers with the most spend since the cutoff."""
    cutoff = F.lit(since_date(since, as_of)).cast("date")
    rows = region_spend.where(F.col("spend_date") >= cutoff)
    if region is not None:
        rows = rows.where(F.col("region_name") == F.lit(region))
    totals = rows.groupBy("region_name", "advertiser_id").agg(
        F.sum("total_spend").cast("decimal(30,2)").alias("total_spend"))
    return top_k_per_group(totals, ["region_name"],
                           [F.col("total_spend").desc_nulls_last(), F.col("advertiser_id").asc()], k)


# The same rollups and queries stated in DuckDB SQL, as bodies over the model in relational_model.sql.
CAMPAIGN_DAILY_PERFORMANCE_SQL = """
SELECT campaign_id, CAST(event_time AS DATE) AS event_date, count(*) AS impressions,
       count(*) FILTER (WHERE was_clicked) AS clicks,
       CAST(count(*) FILTER (WHERE was_clicked) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS ctr
FROM ad_events GROUP BY ALL"""

DAILY_CAMPAIGN_CTR_SQL = """
SELECT campaign_id, CAST(event_time AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE was_clicked) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS ctr
FROM ad_events GROUP BY ALL"""

_ADVERTISER_DAILY_SQL = """(
SELECT c.advertiser_id, CAST(e.event_time AS DATE) AS spend_date, CAST(sum(e.ad_cost) AS DECIMAL(20,2)) AS total_spend
FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
WHERE c.advertiser_id IS NOT NULL GROUP BY ALL)"""

ADVERTISER_DAILY_SPEND_SQL = f"SELECT * FROM {_ADVERTISER_DAILY_SQL}"

USER_ENGAGEMENT_HISTORY_SQL = """
SELECT user_id, event_time, arg_max(campaign_id, event_id) AS campaign_id, arg_max(was_clicked, event_id) AS ad_clicked
FROM ad_events GROUP BY user_id, event_time"""

_USER_CLICKS_SQL = """(
SELECT CAST(event_time AS DATE) AS click_date, user_id, count(*) FILTER (WHERE was_clicked) AS clicks
FROM ad_events GROUP BY ALL)"""

USER_CLICKS_DAILY_SQL = f"SELECT * FROM {_USER_CLICKS_SQL}"

_REGION_SPEND_SQL = """(
SELECT l.location_name AS region_name, CAST(e.event_time AS DATE) AS spend_date, c.advertiser_id,
       CAST(sum(e.ad_cost) AS DECIMAL(20,2)) AS total_spend
FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
JOIN locations l ON l.location_id = c.targeting_location_id
WHERE c.advertiser_id IS NOT NULL GROUP BY ALL)"""

ADVERTISER_REGION_SPEND_SQL = f"SELECT * FROM {_REGION_SPEND_SQL}"

TOP_ADVERTISERS_SINCE_SQL = f"""
SELECT advertiser_id, CAST(sum(total_spend) AS DECIMAL(30,2)) AS total_spend
FROM {_ADVERTISER_DAILY_SQL} WHERE spend_date >= DATE '2025-04-01'
GROUP BY advertiser_id ORDER BY total_spend DESC NULLS LAST, advertiser_id LIMIT 5"""

RECENT_USER_IMPRESSIONS_SQL = f"""
SELECT user_id, event_time, campaign_id, ad_clicked FROM ({USER_ENGAGEMENT_HISTORY_SQL}) h
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC) <= 10"""

TOP_USERS_SINCE_SQL = f"""
SELECT user_id, CAST(sum(clicks) AS BIGINT) AS clicks FROM {_USER_CLICKS_SQL}
WHERE click_date >= DATE '2025-04-01' GROUP BY user_id ORDER BY clicks DESC, user_id LIMIT 10"""

TOP_ADVERTISERS_IN_REGION_SQL = f"""
SELECT region_name, advertiser_id, total_spend FROM (
  SELECT region_name, advertiser_id, CAST(sum(total_spend) AS DECIMAL(30,2)) AS total_spend
  FROM {_REGION_SPEND_SQL} WHERE spend_date >= DATE '2025-04-01' AND region_name = 'USA'
  GROUP BY region_name, advertiser_id) t
QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY total_spend DESC NULLS LAST, advertiser_id) <= 5"""
