"""Builders of small hand-made deliveries for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adspark import schemas

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def event(event_id="e1", campaign="Campaign_1", user=1, ts=T0, clicked="False", cost="1.00", revenue="0.00",
          bid="1.50", device="Mobile", location="USA", advertiser="Advertiser_1", click_ts=None):
    def money(v):
        return None if v is None else Decimal(v)
    return (event_id, advertiser, campaign, dt.date(2025, 2, 1), dt.date(2025, 4, 30), "Age 18-35", "Gaming",
            "USA", "300x250", user, device, location, ts, money(bid), money(cost), clicked, click_ts,
            money(revenue), Decimal("1000.00"), Decimal("500.00"))


def profile(user=1, age=30, gender="Male", location="USA", interests="Gaming, Travel", signup=dt.date(2024, 1, 1)):
    return (user, age, gender, location, interests, signup)


def campaign(name="Campaign_1", advertiser="Advertiser_1", targeting="Age 18-35, Gaming, USA", budget="1000.00",
             remaining="500.00", start=dt.date(2025, 2, 1), end=dt.date(2025, 4, 30), slot="300x250"):
    return (name, advertiser, start, end, targeting, slot,
            None if budget is None else Decimal(budget), None if remaining is None else Decimal(remaining))


def events_df(spark, rows):
    """Impression rows in their delivered shape, typed as the reader types them."""
    from adspark.sources.readers import type_event_rows
    return type_event_rows(spark.createDataFrame(rows, schemas.AD_EVENT_LOG_RAW))


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_PROFILES)


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CAMPAIGN_CATALOG)
