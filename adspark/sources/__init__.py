"""Readers of raw deliveries, the store of tables that change together, and result writers."""

from adspark.sources.readers import (
    read_ad_event_log,
    read_campaign_catalog,
    read_user_profile_updates,
    read_user_profiles,
)
from adspark.sources.store import Change, Layout, Store
from adspark.sources.writers import write_report_csv, write_result_json, write_result_text

__all__ = [
    "Change", "Layout", "Store", "read_ad_event_log", "read_campaign_catalog", "read_user_profile_updates",
    "read_user_profiles", "write_report_csv", "write_result_json", "write_result_text",
]
