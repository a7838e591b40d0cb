"""One function per result, each taking (spark, folder) where the folder holds
the raw deliveries (ad_event_log, ad_event_backfill, user_profiles,
user_profile_updates and campaign_catalog as Parquet).

Pure queries return their lazy result.  Jobs that store tables (loads,
rollups, refreshes, report sets) run for real into a fresh folder under the
session's shared checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.operators import approx, audience, click_model, documents, events, merges, quality, recommendations, reports, rollups, summaries
from adspark.operators.dimensions import parse_campaign_targeting as _parse_targeting
from adspark.plans import jobs, reporting
from adspark.plans.model import Deliveries, RelationalModel, loaded_model, read_backfill, read_profile_updates
from adspark.schemas import FACT_COLUMNS
from adspark.session import materialize, work_folder
from adspark.sources import readers, writers
from adspark.sources.store import Change, Store
from adspark.streaming import ingest


def _model(spark: SparkSession, folder: str) -> RelationalModel:
    return loaded_model(spark, Deliveries.in_folder(folder))


def _impressions(spark: SparkSession, folder: str) -> DataFrame:
    d = Deliveries.in_folder(folder)
    return documents.engagement_impressions(readers.read_ad_event_log(spark, d.events),
                                            readers.read_user_profiles(spark, d.profiles))


# Sources ---------------------------------------------------------------------

def read_ad_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_ad_event_log(spark, Deliveries.in_folder(folder).events)


def read_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_user_profiles(spark, Deliveries.in_folder(folder).profiles)


def read_campaign_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return readers.read_campaign_catalog(spark, Deliveries.in_folder(folder).catalog)


# Relational model ------------------------------------------------------------

def parse_campaign_targeting(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_targeting(read_campaign_catalog(spark, folder))


def advertiser_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).advertisers


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).locations


def interest_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).interests


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).users


def user_interest_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).user_interests


def campaign_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).campaigns


def campaign_interest_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).campaign_interests


def _stored_events(spark: SparkSession, folder: str) -> jobs.Warehouse:
    """The fact and the quarantine beside it, stored together."""
    return jobs.store_model(_model(spark, folder), work_folder(spark, "warehouse"), ["ad_events", "rejected_ad_events"])


def ad_event_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_events(spark, folder).read("ad_events")


def rejected_ad_events(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_events(spark, folder).read("rejected_ad_events")


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    d = Deliveries.in_folder(folder)
    return events.duplicate_event_report(readers.read_ad_event_log_text(spark, d.events))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(_model(spark, folder).tables())


def load_relational_model(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_relational_model(spark, Deliveries.in_folder(folder), work_folder(spark, "warehouse"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return quality.load_reconciliation(
        m.raw_events, m.fact, m.rejected, rollups.campaign_daily_performance(m.fact), rollups.user_clicks_daily(m.fact),
        rollups.advertiser_daily_spend(m.fact, m.campaigns), summaries.advertiser_summary(m.fact, m.campaigns,
                                                                                          m.advertisers))


# Reports ---------------------------------------------------------------------

def top_campaigns_by_ctr(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.top_campaigns_by_ctr(m.fact, m.campaigns, m.advertisers)


def top_advertisers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.top_advertisers_by_spend(m.fact, m.campaigns, m.advertisers)


def campaign_cost_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.campaign_cost_efficiency(m.fact, m.campaigns)


def top_regions_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_regions_by_revenue(_model(spark, folder).fact)


def top_users_by_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_users_by_clicks(_model(spark, folder).fact)


def budget_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return reports.budget_consumption(_model(spark, folder).campaigns)


def device_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_ctr(_model(spark, folder).fact)


def budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.budget_pacing(m.fact, m.campaigns)


def campaign_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_return_on_spend(_model(spark, folder).fact)


def campaign_flight_violations(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.campaign_flight_violations(m.fact, m.campaigns)


def interest_ctr(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.interest_ctr(m.fact, m.user_interests, m.interests)


def audience_demographics_ctr(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.audience_demographics_ctr(m.fact, m.users)


def targeting_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.targeting_match_rate(m.fact, m.campaigns, m.users, m.campaign_interests, m.user_interests)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_kpis(_model(spark, folder).fact)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_activity_summary(_model(spark, folder).fact)


def click_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.click_latency_profile(_model(spark, folder).fact)


def campaign_frequency_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_frequency_profile(_model(spark, folder).fact)


def hourly_ctr_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_ctr_profile(_model(spark, folder).fact)


# Audiences ---------------------------------------------------------------------

def ctr_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return audience.ctr_by_exposure(_model(spark, folder).fact)


def viewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return audience.viewer_retention(_model(spark, folder).fact)


def budget_exhaustion(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return audience.budget_exhaustion(m.fact, m.campaigns)


def attribute_click_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return audience.attribute_click_revenue(m.fact, m.campaigns)


def advertiser_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return audience.advertiser_audience_overlap(m.fact, m.campaigns)


def campaign_potential_reach(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return audience.campaign_potential_reach(m.fact, m.campaigns, m.users, m.campaign_interests, m.user_interests)


def run_campaign_reports(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = work_folder(spark, "warehouse")
    jobs.load_relational_model(spark, Deliveries.in_folder(folder), warehouse).collect()
    return reporting.run_campaign_reports(spark, warehouse, f"{warehouse}/reports")


# Engagement documents --------------------------------------------------------

def user_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return documents.user_interactions(_impressions(spark, folder))


def last_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return documents.last_user_sessions(_impressions(spark, folder))


def hourly_campaign_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return documents.hourly_campaign_clicks(_impressions(spark, folder))


def ad_fatigue_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return documents.ad_fatigue_pairs(_impressions(spark, folder))


def top_clicked_campaigns_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return documents.top_clicked_campaigns_per_user(_impressions(spark, folder))


def load_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the engagement documents; returns the users' documents read back."""
    d = Deliveries.in_folder(folder)
    return reporting.load_user_documents(spark, d.events, d.profiles, work_folder(spark, "warehouse"))


def run_engagement_queries(spark: SparkSession, folder: str) -> DataFrame:
    d = Deliveries.in_folder(folder)
    warehouse = work_folder(spark, "warehouse")
    reporting.load_user_documents(spark, d.events, d.profiles, warehouse)
    return reporting.run_engagement_queries(spark, warehouse, f"{warehouse}/engagement")


# Rollups ---------------------------------------------------------------------

def _stored_rollup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Store one rollup in its layout and return it as read back, so that a date filter skips the other dates."""
    m, store = _model(spark, folder), jobs.Warehouse(spark, work_folder(spark, "warehouse"))
    store.commit(Change(replace={name: jobs.compute_rollups(m.fact, m.campaigns, m.locations)[name]}))
    return store.read(name)


def campaign_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_rollup(spark, folder, "campaign_daily_performance")


def advertiser_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_rollup(spark, folder, "advertiser_daily_spend")


def user_engagement_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_rollup(spark, folder, "user_engagement_history")


def user_clicks_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_rollup(spark, folder, "user_clicks_daily")


def advertiser_region_spend(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_rollup(spark, folder, "advertiser_region_spend")


def daily_campaign_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.daily_campaign_ctr(campaign_daily_performance(spark, folder))


def top_advertisers_since(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.top_advertisers_since(advertiser_daily_spend(spark, folder))


def recent_user_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.recent_user_impressions(user_engagement_history(spark, folder))


def top_users_since(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.top_users_since(user_clicks_daily(spark, folder))


def top_advertisers_in_region(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.top_advertisers_in_region(advertiser_region_spend(spark, folder))


def _loaded_warehouse(spark: SparkSession, folder: str) -> str:
    """A warehouse with the folder's relational model and rollups."""
    warehouse = work_folder(spark, "warehouse")
    jobs.store_model(_model(spark, folder), warehouse)
    jobs.load_daily_rollups(spark, warehouse)
    return warehouse


def load_daily_rollups(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = work_folder(spark, "warehouse")
    jobs.store_model(_model(spark, folder), warehouse)
    return jobs.load_daily_rollups(spark, warehouse)


def run_rollup_queries(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _loaded_warehouse(spark, folder)
    return reporting.run_rollup_queries(spark, warehouse, f"{warehouse}/rollup_results")


# Incremental loads -----------------------------------------------------------

def _backfilled_warehouse(spark: SparkSession, folder: str) -> str:
    warehouse = _loaded_warehouse(spark, folder)
    jobs.apply_event_backfill(spark, warehouse, read_backfill(spark, Deliveries.in_folder(folder)))
    return warehouse


def merge_event_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.Warehouse(spark, _backfilled_warehouse(spark, folder)).read("ad_events")


def refresh_campaign_daily_after_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.read_rollup(spark, _backfilled_warehouse(spark, folder), "campaign_daily_performance")


def _updated_profiles(spark: SparkSession, folder: str) -> jobs.Warehouse:
    warehouse = work_folder(spark, "warehouse")
    jobs.store_model(_model(spark, folder), warehouse,
                     ["users", "user_interests", *jobs.NAMED.values()])
    return jobs.apply_profile_delivery(spark, warehouse, read_profile_updates(spark, Deliveries.in_folder(folder)))


def upsert_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _updated_profiles(spark, folder).read("users")


def apply_profile_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.users_with_interests(_updated_profiles(spark, folder))


def replay_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _loaded_warehouse(spark, folder)
    jobs.apply_profile_delivery(spark, warehouse, read_profile_updates(spark, Deliveries.in_folder(folder)))
    return jobs.replay_rejected_events(spark, warehouse)


def run_nightly_update(spark: SparkSession, folder: str) -> DataFrame:
    d = Deliveries.in_folder(folder)
    return jobs.run_nightly_update(spark, _loaded_warehouse(spark, folder), read_profile_updates(spark, d),
                                   read_backfill(spark, d)).read("ad_events")


def apply_cost_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.apply_cost_corrections(spark, _loaded_warehouse(spark, folder),
                                       read_backfill(spark, Deliveries.in_folder(folder)))


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every user in the later profile delivery asks to be erased."""
    d, warehouse = Deliveries.in_folder(folder), _loaded_warehouse(spark, folder)
    reporting.load_user_documents(spark, d.events, d.profiles, warehouse)
    return jobs.erase_users(spark, warehouse, read_profile_updates(spark, d))


def insert_new_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    updates = read_profile_updates(spark, Deliveries.in_folder(folder))
    return merges.insert_new_user_profiles(m.users, updates, m.locations)


# Summaries -------------------------------------------------------------------

def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return summaries.campaign_summary(m.fact, m.campaigns)


def advertiser_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return summaries.advertiser_summary(m.fact, m.campaigns, m.advertisers)


def user_recent_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.user_recent_clicks(_model(spark, folder).fact)


# Approximate statistics and the click model -----------------------------------

def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_campaign_reach(_model(spark, folder).fact)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_users(_model(spark, folder).fact)


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cost_quantiles(_model(spark, folder).fact)


def approx_top_users_by_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_users_by_impressions(_model(spark, folder).fact)


def click_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return click_model.click_probability_model(m.fact, m.users)


def recommend_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return recommendations.recommend_campaigns(m.fact, m.users)


# Writers (round trips through the written files) -------------------------------

def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-efficiency report written as an indexed CSV file and read back."""
    path = f"{work_folder(spark, 'reports')}/cost_efficiency.csv"
    writers.write_report_csv(campaign_cost_efficiency(spark, folder), path, ["cpm", "campaign_id"])
    return spark.read.option("header", True).csv(path)


def write_result_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression, nested under its user and session, written as JSON lines and read back."""
    path = f"{work_folder(spark, 'results')}/all_interactions"
    writers.write_result_json(reporting.nested_interactions(_impressions(spark, folder)), path)
    return spark.read.json(path)


def write_result_text(spark: SparkSession, folder: str) -> DataFrame:
    """The daily campaign CTR rollup written as text lines and read back."""
    path = f"{work_folder(spark, 'results')}/ctr_per_campaign"
    writers.write_result_text(daily_campaign_ctr(spark, folder), path, ["campaign_id", "event_date"])
    return spark.read.text(path)


# Streams (run until the delivered log is consumed) ---------------------------

def _ingested(spark: SparkSession, folder: str, *rollups: str) -> Store:
    work, m = work_folder(spark, "stream"), _model(spark, folder)
    ingest.start_event_ingest(
        spark, ingest.stream_glob(Deliveries.in_folder(folder).events), materialize(m.campaigns), materialize(m.users),
        f"{work}/events", f"{work}/checkpoint", rollups).awaitTermination()
    return ingest.event_tables(spark, f"{work}/events")


def stream_ingest_ad_events(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested(spark, folder).table("ad_events", FACT_COLUMNS)


def stream_campaign_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested(spark, folder, "campaign_daily_performance").table(
        "campaign_daily_performance", ["campaign_id", "event_date", "impressions", "clicks", "ctr"])


def stream_device_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested(spark, folder, "device_ctr").table("device_ctr", ["device", "impressions", "clicks", "ctr_percent"])


def stream_user_clicks_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested(spark, folder, "user_clicks_daily").table("user_clicks_daily", ["click_date", "user_id", "clicks"])


def stream_rejection_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested(spark, folder, "rejection_monitor").table("rejection_monitor", ["reason", "hour_start", "rejections"])
