"""Report sets: run a family of queries over stored tables and write each result file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.operators import documents as docs
from adspark.operators import reports, rollups
from adspark.plans.jobs import Warehouse, read_rollup
from adspark.sources.readers import read_ad_event_log, read_user_profiles
from adspark.sources.store import Change
from adspark.sources.writers import write_report_csv, write_result_json, write_result_text

def _written(rows: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(name, path, rows) per written result, the rows counted from the written files."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), F.lit(path).alias("path"),
                                                             "rows") for name, path, df in rows]
    return reduce(DataFrame.unionByName, counts)


def run_campaign_reports(spark: SparkSession, warehouse: str, out_folder: str,
                         date_from=reports.DEFAULT_FROM, date_to=reports.DEFAULT_TO) -> DataFrame:
    """Run the seven campaign, spend and audience reports and write each as an indexed CSV file."""
    m = Warehouse(spark, warehouse)
    fact, campaigns, advertisers = m.read("ad_events"), m.read("campaigns"), m.read("advertisers")
    results = {
        "campaign_performance_ctr": (reports.top_campaigns_by_ctr(fact, campaigns, advertisers, date_from, date_to),
                                     [F.col("ctr_percent").desc(), "campaign_id"]),
        "advertiser_spending": (reports.top_advertisers_by_spend(fact, campaigns, advertisers, date_from, date_to),
                                [F.col("total_spend").desc_nulls_last(), "advertiser_name"]),
        "cost_efficiency": (reports.campaign_cost_efficiency(fact, campaigns, date_from, date_to),
                            ["cpm", "campaign_id"]),
        "regional_analysis": (reports.top_regions_by_revenue(fact, date_from, date_to),
                              [F.col("total_revenue").desc_nulls_last(), F.col("location").asc_nulls_last()]),
        "user_engagement": (reports.top_users_by_clicks(fact), [F.col("clicks").desc(), "user_id"]),
        "budget_consumption": (reports.budget_consumption(campaigns),
                               [F.col("percent_spent").desc(), "campaign_id"]),
        "device_performance": (reports.device_ctr(fact), [F.col("ctr_percent").desc(), "device"]),
    }
    written = []
    for name, (df, order) in results.items():
        path = f"{out_folder.rstrip('/')}/{name}.csv"
        write_report_csv(df, path, order)
        written.append((name, path, spark.read.option("header", True).csv(path)))
    return _written(written)


def load_user_documents(spark: SparkSession, events_path: str, profiles_path: str, warehouse: str,
                        fmt: str = "parquet") -> DataFrame:
    """Build the engagement documents from the raw deliveries and store them together; returns the users' documents."""
    impressions = docs.engagement_impressions(read_ad_event_log(spark, events_path, fmt),
                                              read_user_profiles(spark, profiles_path, fmt))
    profiles = read_user_profiles(spark, profiles_path, fmt)
    store = Warehouse(spark, warehouse)
    store.commit(Change(replace={"user_documents": docs.user_documents(impressions, profiles),
                                 "session_documents": docs.session_documents(impressions)}))
    return store.table("user_documents")


def stored_impressions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flat impressions of the stored documents."""
    return docs.flatten_session_documents(Warehouse(spark, warehouse).table("session_documents"))


def nested_interactions(impressions: DataFrame, user_id=None) -> DataFrame:
    """Each impression as a struct beside its user and session."""
    return docs.user_interactions(impressions, user_id).select(
        "user_id", "session_id", F.struct(*docs.IMPRESSION_FIELDS).alias("impression"))


def run_engagement_queries(spark: SparkSession, warehouse: str, out_folder: str, user_id=None,
                           advertiser_name=None, as_of=docs.DEFAULT_AS_OF) -> DataFrame:
    """Run the five engagement queries over the stored documents; each result is written as JSON lines."""
    imp = stored_impressions(spark, warehouse)
    results = {
        "all_interactions": nested_interactions(imp, user_id),
        "last_sessions": docs.last_user_sessions(imp, user_id),
        "clicks_last_24h": docs.hourly_campaign_clicks(imp, as_of, 24, advertiser_name),
        "ad_fatigue_users": docs.ad_fatigue_pairs(imp),
        "top_categories": docs.top_clicked_campaigns_per_user(imp, user_id),
    }
    written = []
    for name, df in results.items():
        path = f"{out_folder.rstrip('/')}/{name}"
        write_result_json(df, path)
        written.append((name, path, spark.read.json(path)))
    return _written(written)


def run_rollup_queries(spark: SparkSession, warehouse: str, out_folder: str, since=None, as_of=None,
                       user_id=None, region: str | None = "USA") -> DataFrame:
    """Run the five rollup queries from a cutoff date; each result is written as text lines.

    The cutoff is a filter on each rollup's date partition column, so only
    the dates on or after it are read.
    """
    cutoff = rollups.since_date(since, as_of)
    results = {
        "ctr_per_campaign": (rollups.daily_campaign_ctr(read_rollup(spark, warehouse, "campaign_daily_performance")),
                             ["campaign_id", "event_date"]),
        "top_advertisers": (rollups.top_advertisers_since(read_rollup(spark, warehouse, "advertiser_daily_spend"),
                                                          cutoff), [F.col("total_spend").desc_nulls_last(),
                                                                    "advertiser_id"]),
        "user_engagement": (rollups.recent_user_impressions(read_rollup(spark, warehouse, "user_engagement_history"),
                                                            user_id), ["user_id", F.col("event_time").desc()]),
        "top_users": (rollups.top_users_since(read_rollup(spark, warehouse, "user_clicks_daily"), cutoff),
                      [F.col("clicks").desc(), "user_id"]),
        "top_advertisers_region": (rollups.top_advertisers_in_region(
            read_rollup(spark, warehouse, "advertiser_region_spend"), cutoff, region),
            ["region_name", F.col("total_spend").desc_nulls_last(), "advertiser_id"]),
    }
    written = []
    for name, (df, order) in results.items():
        path = f"{out_folder.rstrip('/')}/{name}"
        write_result_text(df, path, order)
        written.append((name, path, spark.read.text(path)))
    return _written(written)
