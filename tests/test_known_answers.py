"""Six made-up impressions, small enough that every report's rows are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from adspark.operators import documents, reports, rollups
from adspark.plans.model import RelationalModel
from rows import campaign, catalog_df, event, events_df, profile, profiles_df


def at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


EVENTS = [
    event("e1", "C1", 1, at(10, 12), "True", "1.00", "5.00", click_ts="2025-03-10 12:00:10"),
    event("e2", "C1", 1, at(10, 12, 30), "False", "2.00"),
    event("e3", "C1", 2, at(12, 9), "True", "0.50", "1.00", device="Desktop", location="UK", click_ts="2025-03-12 09:00:30"),
    event("e4", "C2", 2, at(11, 9), "True", "4.00", "2.00", device="Desktop", location="UK", click_ts="2025-03-11 08:59:58"),
    event("e5", "C3", 3, at(11, 10), "False", "3.00", device=None, location="UK"),
    event("e6", "C3", 1, at(12, 10), "True", "0.25", "7.00", device="Tablet"),
]
PROFILES = [profile(1), profile(2, 41, "Female", "UK", "Travel"), profile(3, None, "F", None, "")]
CATALOG = [campaign("C1", "A1", start=dt.date(2025, 3, 10), end=dt.date(2025, 3, 11)),
           campaign("C2", "A1", "Travel, UK", "100.00", "40.00"), campaign("C3", "A2", "", remaining=None)]


@pytest.fixture(scope="module")
def model(spark):
    return RelationalModel(events_df(spark, EVENTS), profiles_df(spark, PROFILES), catalog_df(spark, CATALOG))


def _plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return value.day if type(value) is dt.date else value


def _listed(df, columns):
    """Rows in their order, with amounts as floats and dates as the day of the month."""
    return [tuple(map(_plain, r)) for r in df.select(*columns.split()).collect()]


def _rows(df, columns):
    return sorted(_listed(df, columns), key=repr)


def test_users_and_campaigns(model):
    # Names are numbered by length and name: UK 1, USA 2; Gaming 1, Travel 2.
    assert _rows(model.user_interests, "user_id interest_id") == [(1, 1), (1, 2), (2, 2)]
    assert _rows(model.campaigns, "campaign_id advertiser_id targeting_age_min targeting_age_max targeting_location_id") == [
        (1, 1, 18, 35, 2), (2, 1, None, None, 1), (3, 2, None, None, None)]


def test_top_lists(model):
    spend = reports.top_advertisers_by_spend(model.fact, model.campaigns, model.advertisers)
    assert _listed(spend, "advertiser_name impressions clicks total_spend") == [("A1", 4, 3, 7.5), ("A2", 2, 1, 3.25)]
    assert _listed(reports.top_regions_by_revenue(model.fact), "location total_revenue") == [("USA", 12.0), ("UK", 3.0)]
    assert _listed(reports.top_users_by_clicks(model.fact), "user_id clicks") == [(1, 2), (2, 2)]


def test_money_by_campaign(model):
    assert _rows(reports.budget_pacing(model.fact, model.campaigns), "campaign_id reported_spent observed_spend gap") == [
        (1, 500.0, 3.5, 496.5), (2, 60.0, 4.0, 56.0), (3, None, 3.25, None)]
    assert _rows(reports.campaign_return_on_spend(model.fact), "campaign_id total_revenue total_spend roas") == [
        (1, 6.0, 3.5, 6 / 3.5), (2, 2.0, 4.0, 0.5), (3, 7.0, 3.25, 7 / 3.25)]
    outside = reports.campaign_flight_violations(model.fact, model.campaigns)
    assert _rows(outside, "campaign_id impressions_outside spend_outside first_outside last_outside") == [
        (1, 1, 0.5, at(12, 9), at(12, 9))]


def test_audiences(model):
    assert _rows(reports.interest_ctr(model.fact, model.user_interests, model.interests),
                 "interest_name impressions clicks ctr_percent") == [("Gaming", 3, 2, 66.67), ("Travel", 5, 4, 80.0)]
    assert _rows(reports.audience_demographics_ctr(model.fact, model.users), "age_band gender impressions clicks") == [
        (30, "Male", 3, 2), (40, "Female", 2, 2), (None, None, 1, 0)]
    assert _rows(reports.campaign_frequency_profile(model.fact, heavy_frequency=2).where("campaign_id = 1"),
                 "users_reached impressions mean_frequency max_frequency heavy_share") == [(2, 3, 1.5, 2, 2 / 3)]


def test_activity_over_time(model):
    assert _rows(reports.daily_kpis(model.fact),
                 "event_date impressions clicks spend revenue active_users active_campaigns") == [
        (10, 2, 1, 3.0, 5.0, 1, 1), (11, 2, 1, 7.0, 2.0, 2, 2), (12, 2, 2, 0.75, 8.0, 2, 2)]
    assert _rows(reports.user_activity_summary(model.fact), "user_id impressions clicks sessions first_seen last_seen") == [
        (1, 3, 2, 2, at(10, 12), at(12, 10)), (2, 2, 2, 2, at(11, 9), at(12, 9)), (3, 1, 0, 0, at(11, 10), at(11, 10))]
    assert _rows(reports.hourly_ctr_profile(model.fact), "hour device impressions clicks ctr_percent") == [
        (10, "Tablet", 1, 1, 100.0), (10, None, 1, 0, 0.0), (12, "Mobile", 2, 1, 50.0), (9, "Desktop", 2, 2, 100.0)]
    assert _rows(reports.click_latency_profile(model.fact),
                 "campaign_id timed_clicks median_latency max_latency early_clicks") == [(1, 2, 20.0, 30, 0), (2, 1, -2.0, -2, 1)]


def test_rollup_queries(model):
    assert _rows(rollups.daily_campaign_ctr(rollups.campaign_daily_performance(model.fact)), "campaign_id event_date ctr") == [
        (1, 10, 50.0), (1, 12, 100.0), (2, 11, 100.0), (3, 11, 0.0), (3, 12, 100.0)]
    spend = rollups.advertiser_daily_spend(model.fact, model.campaigns)
    assert _listed(rollups.top_advertisers_since(spend, "2025-03-12"), "advertiser_id total_spend") == [(1, 0.5), (2, 0.25)]
    assert _listed(rollups.top_users_since(rollups.user_clicks_daily(model.fact), "2025-03-11"), "user_id clicks") == [
        (2, 2), (1, 1), (3, 0)]
    regions = rollups.advertiser_region_spend(model.fact, model.campaigns, model.locations)
    assert _rows(rollups.top_advertisers_in_region(regions, "2025-03-11", None), "region_name advertiser_id total_spend") == [
        ("UK", 1, 4.0), ("USA", 1, 0.5)]
    latest = rollups.recent_user_impressions(rollups.user_engagement_history(model.fact), 1, 2)
    assert _rows(latest, "user_id event_time campaign_id ad_clicked") == [(1, at(10, 12, 30), 1, False), (1, at(12, 10), 3, True)]


def test_most_clicked_campaigns(spark):
    seen = documents.engagement_impressions(events_df(spark, EVENTS), profiles_df(spark, PROFILES))
    assert _rows(documents.top_clicked_campaigns_per_user(seen, k=1), "user_id campaign_name") == [(1, "C1"), (2, "C1")]
