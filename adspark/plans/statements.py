"""DuckDB statements that state results of the folder-level functions in `results`.

Each statement reads the raw deliveries registered as views under their
table names and is independent of the Spark plans; tests compare the two.
"""

from __future__ import annotations

from adspark.operators import audience, dimensions, documents, events, merges, reports, rollups, summaries
from adspark.operators.model_sql import with_relational_model


def statements() -> dict[str, str]:
    """Result name -> full DuckDB statement."""
    bodies = {
        "parse_campaign_targeting": dimensions.PARSE_CAMPAIGN_TARGETING_SQL,
        "advertiser_dimension": dimensions.ADVERTISER_DIMENSION_SQL,
        "location_dimension": dimensions.LOCATION_DIMENSION_SQL,
        "interest_dimension": dimensions.INTEREST_DIMENSION_SQL,
        "user_dimension": dimensions.USER_DIMENSION_SQL,
        "user_interest_bridge": dimensions.USER_INTEREST_BRIDGE_SQL,
        "campaign_dimension": dimensions.CAMPAIGN_DIMENSION_SQL,
        "campaign_interest_bridge": dimensions.CAMPAIGN_INTEREST_BRIDGE_SQL,
        "ad_event_fact": events.AD_EVENT_FACT_SQL,
        "rejected_ad_events": events.REJECTED_AD_EVENTS_SQL,
        "top_campaigns_by_ctr": reports.TOP_CAMPAIGNS_BY_CTR_SQL,
        "top_advertisers_by_spend": reports.TOP_ADVERTISERS_BY_SPEND_SQL,
        "campaign_cost_efficiency": reports.CAMPAIGN_COST_EFFICIENCY_SQL,
        "top_regions_by_revenue": reports.TOP_REGIONS_BY_REVENUE_SQL,
        "top_users_by_clicks": reports.TOP_USERS_BY_CLICKS_SQL,
        "budget_consumption": reports.BUDGET_CONSUMPTION_SQL,
        "device_ctr": reports.DEVICE_CTR_SQL,
        "budget_pacing": reports.BUDGET_PACING_SQL,
        "campaign_return_on_spend": reports.CAMPAIGN_RETURN_ON_SPEND_SQL,
        "campaign_flight_violations": reports.CAMPAIGN_FLIGHT_VIOLATIONS_SQL,
        "interest_ctr": reports.INTEREST_CTR_SQL,
        "audience_demographics_ctr": reports.AUDIENCE_DEMOGRAPHICS_CTR_SQL,
        "targeting_match_rate": reports.TARGETING_MATCH_RATE_SQL,
        "daily_kpis": reports.DAILY_KPIS_SQL,
        "user_activity_summary": reports.USER_ACTIVITY_SUMMARY_SQL,
        "click_latency_profile": reports.CLICK_LATENCY_PROFILE_SQL,
        "campaign_frequency_profile": reports.CAMPAIGN_FREQUENCY_PROFILE_SQL,
        "hourly_ctr_profile": reports.HOURLY_CTR_PROFILE_SQL,
        "ctr_by_exposure": audience.CTR_BY_EXPOSURE_SQL,
        "viewer_retention": audience.VIEWER_RETENTION_SQL,
        "budget_exhaustion": audience.BUDGET_EXHAUSTION_SQL,
        "attribute_click_revenue": audience.ATTRIBUTE_CLICK_REVENUE_SQL,
        "advertiser_audience_overlap": audience.ADVERTISER_AUDIENCE_OVERLAP_SQL,
        "campaign_potential_reach": audience.CAMPAIGN_POTENTIAL_REACH_SQL,
        "campaign_daily_performance": rollups.CAMPAIGN_DAILY_PERFORMANCE_SQL,
        "advertiser_daily_spend": rollups.ADVERTISER_DAILY_SPEND_SQL,
        "user_engagement_history": rollups.USER_ENGAGEMENT_HISTORY_SQL,
        "user_clicks_daily": rollups.USER_CLICKS_DAILY_SQL,
        "advertiser_region_spend": rollups.ADVERTISER_REGION_SPEND_SQL,
        "daily_campaign_ctr": rollups.DAILY_CAMPAIGN_CTR_SQL,
        "top_advertisers_since": rollups.TOP_ADVERTISERS_SINCE_SQL,
        "recent_user_impressions": rollups.RECENT_USER_IMPRESSIONS_SQL,
        "top_users_since": rollups.TOP_USERS_SINCE_SQL,
        "top_advertisers_in_region": rollups.TOP_ADVERTISERS_IN_REGION_SQL,
        "campaign_summary": summaries.CAMPAIGN_SUMMARY_SQL,
        "advertiser_summary": summaries.ADVERTISER_SUMMARY_SQL,
        "user_recent_clicks": summaries.USER_RECENT_CLICKS_SQL,
        "user_interactions": documents.USER_INTERACTIONS_SQL,
        "last_user_sessions": documents.LAST_USER_SESSIONS_SQL,
        "hourly_campaign_clicks": documents.HOURLY_CAMPAIGN_CLICKS_SQL,
        "ad_fatigue_pairs": documents.AD_FATIGUE_PAIRS_SQL,
        "top_clicked_campaigns_per_user": documents.TOP_CLICKED_CAMPAIGNS_PER_USER_SQL,
        "upsert_user_profiles": merges.UPSERT_USER_PROFILES_SQL,
        "apply_profile_delivery": merges.APPLY_PROFILE_DELIVERY_SQL,
        "replay_rejected_events": merges.REPLAY_REJECTED_EVENTS_SQL,
        "merge_event_backfill": merges.MERGE_EVENT_BACKFILL_SQL,
        "apply_cost_corrections": merges.APPLY_COST_CORRECTIONS_SQL,
        "insert_new_user_profiles": merges.INSERT_NEW_USER_PROFILES_SQL,
    }
    out = {name: with_relational_model(body) for name, body in bodies.items()}
    out["duplicate_event_report"] = events.DUPLICATE_EVENT_REPORT_SQL
    return out
