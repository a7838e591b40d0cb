"""Declared schemas of the raw deliveries and of the relational tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BUDGET = T.DecimalType(15, 2)

# Impression log: twenty positional columns.  click_timestamp arrives as text.
AD_EVENT_LOG_RAW = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("advertiser_name", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("campaign_start_date", T.DateType()),
    T.StructField("campaign_end_date", T.DateType()),
    T.StructField("targeting_age", T.StringType()),
    T.StructField("targeting_interest", T.StringType()),
    T.StructField("targeting_country", T.StringType()),
    T.StructField("ad_slot_size", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("bid_amount", MONEY),
    T.StructField("ad_cost", MONEY),
    T.StructField("was_clicked", T.StringType()),
    T.StructField("click_timestamp", T.StringType()),
    T.StructField("ad_revenue", MONEY),
    T.StructField("budget", BUDGET),
    T.StructField("remaining_budget", BUDGET),
])

# The same log once read: click_timestamp typed.
AD_EVENT_LOG = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name == "click_timestamp" else f.dataType)
    for f in AD_EVENT_LOG_RAW.fields
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

USER_PROFILE_UPDATES = T.StructType(
    USER_PROFILES.fields + [T.StructField("received_at", T.TimestampNTZType())]
)

CAMPAIGN_CATALOG = T.StructType([
    T.StructField("campaign_name", T.StringType()),
    T.StructField("advertiser_name", T.StringType()),
    T.StructField("campaign_start_date", T.DateType()),
    T.StructField("campaign_end_date", T.DateType()),
    T.StructField("targeting_criteria", T.StringType()),
    T.StructField("ad_slot_size", T.StringType()),
    T.StructField("budget", BUDGET),
    T.StructField("remaining_budget", BUDGET),
])

FACT_COLUMNS = [
    "event_id", "campaign_id", "user_id", "device", "event_time", "bid_amount",
    "ad_cost", "ad_revenue", "was_clicked", "click_time", "location",
]

USER_COLUMNS = ["user_id", "age", "gender", "location_id", "signup_date"]

CAMPAIGN_COLUMNS = [
    "campaign_id", "advertiser_id", "campaign_name", "start_date", "end_date", "budget",
    "remaining_budget", "targeting_age_min", "targeting_age_max", "targeting_location_id",
    "ad_slot_size",
]

# Values an enumerated gender may take in the users table.
GENDERS = ["Male", "Female", "Non-Binary"]
