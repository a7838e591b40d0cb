"""Incremental loads of profiles: insert-missing and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.operators.dimensions import clean_gender, valid_profiles
from adspark.operators.lookup import lookup_join
from adspark.schemas import USER_COLUMNS


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key in `order`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def insert_missing(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Existing rows unchanged plus the first incoming row of every key not yet present."""
    fresh = first_per_key(incoming, keys, order).join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def replaced_by_key(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Existing rows whose key `incoming` lacks, and all incoming rows."""
    return existing.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming.select(*existing.columns))


def upsert_by_key(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Whole-row replacement by key: the first incoming row in `order` wins, untouched keys stay."""
    return replaced_by_key(existing, first_per_key(incoming, keys, order), keys)


def incoming_users(updates: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid rows of a later profile delivery in the users table's shape, plus received_at and the interests text."""
    rows = valid_profiles(updates).select(
        "user_id", "age", clean_gender(F.col("gender")).alias("gender"),
        F.col("location").alias("location_name"), "signup_date", "received_at", "interests")
    return lookup_join(rows, locations, "location_name", "left").select(*USER_COLUMNS, "received_at", "interests")


def _tie_order() -> list:
    return [F.col(c).asc_nulls_first() for c in ("age", "gender", "location_id", "signup_date")]


def latest_profiles(updates: DataFrame, locations: DataFrame) -> DataFrame:
    """The latest received valid row of each user in a later delivery, with its interests text."""
    order = [F.col("received_at").desc()] + _tie_order() + [F.col("interests").asc_nulls_first()]
    return first_per_key(incoming_users(updates, locations), ["user_id"], order).select(*USER_COLUMNS, "interests")


def upsert_user_profiles(users: DataFrame, updates: DataFrame, locations: DataFrame) -> DataFrame:
    """Users table after a later delivery: per user the latest received valid row replaces the old one."""
    return replaced_by_key(users.select(*USER_COLUMNS), latest_profiles(updates, locations), ["user_id"])


def insert_new_user_profiles(users: DataFrame, updates: DataFrame, locations: DataFrame) -> DataFrame:
    """Users table plus users first seen in a later delivery (their earliest received valid row)."""
    incoming = incoming_users(updates, locations)
    order = [F.col("received_at").asc()] + _tie_order()
    return insert_missing(users.select(*USER_COLUMNS), incoming.select(*USER_COLUMNS, "received_at"),
                          ["user_id"], order).select(*USER_COLUMNS)


# The same merges stated in DuckDB SQL, as bodies over the model in relational_model.sql.
_INCOMING_USERS_SQL = """(
SELECT u.user_id, u.age, CASE WHEN u.gender IN ('Male', 'Female', 'Non-Binary') THEN u.gender END AS gender,
       l.location_id, u.signup_date, u.received_at
FROM user_profile_updates u LEFT JOIN locations l ON l.location_name = u.location
WHERE u.age IS NULL OR u.age BETWEEN 1 AND 119)"""

UPSERT_USER_PROFILES_SQL = f"""
SELECT user_id, age, gender, location_id, signup_date FROM users
WHERE user_id NOT IN (SELECT user_id FROM {_INCOMING_USERS_SQL} AS i)
UNION ALL
SELECT user_id, age, gender, location_id, signup_date FROM {_INCOMING_USERS_SQL} AS i
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, age NULLS FIRST, gender NULLS FIRST,
                           location_id NULLS FIRST, signup_date NULLS FIRST) = 1"""

INSERT_NEW_USER_PROFILES_SQL = f"""
SELECT user_id, age, gender, location_id, signup_date FROM users
UNION ALL
SELECT user_id, age, gender, location_id, signup_date FROM {_INCOMING_USERS_SQL} AS i
WHERE user_id NOT IN (SELECT user_id FROM users)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, age NULLS FIRST, gender NULLS FIRST,
                           location_id NULLS FIRST, signup_date NULLS FIRST) = 1"""

# Profiles, replayed events and later impressions, as table expressions that follow the model's.
_LATER_TABLES_SQL = """, latest AS (
  SELECT u.user_id, u.age, CASE WHEN u.gender IN ('Male', 'Female', 'Non-Binary') THEN u.gender END AS gender,
         l.location_id, u.signup_date, u.interests
  FROM user_profile_updates u LEFT JOIN locations l ON l.location_name = u.location
  WHERE u.age IS NULL OR u.age BETWEEN 1 AND 119
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY u.received_at DESC, u.age NULLS FIRST,
          CASE WHEN u.gender IN ('Male', 'Female', 'Non-Binary') THEN u.gender END NULLS FIRST,
          l.location_id NULLS FIRST, u.signup_date NULLS FIRST, u.interests NULLS FIRST) = 1),
known AS (SELECT user_id FROM users UNION SELECT user_id FROM latest),
replayed AS (
  SELECT event_id, campaign_id, user_id, device, event_timestamp AS event_time, bid_amount, ad_cost, ad_revenue,
         coalesce(lower(was_clicked) = 'true', false) AS was_clicked, click_timestamp AS click_time, location
  FROM classified
  WHERE reason = 'unknown_user' AND user_id IN (SELECT user_id FROM known) AND event_timestamp IS NOT NULL
    AND coalesce(bid_amount, 0) >= 0 AND coalesce(ad_cost, 0) >= 0 AND coalesce(ad_revenue, 0) >= 0
    AND event_id NOT IN (SELECT event_id FROM ad_events)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp, advertiser_name NULLS FIRST,
          campaign_name NULLS FIRST, campaign_start_date NULLS FIRST, campaign_end_date NULLS FIRST, raw_age NULLS FIRST,
          raw_interest NULLS FIRST, raw_country NULLS FIRST, ad_slot_size NULLS FIRST, user_id, device NULLS FIRST,
          location NULLS FIRST, bid_amount NULLS FIRST, ad_cost NULLS FIRST, classified.was_clicked NULLS FIRST,
          raw_click NULLS FIRST, ad_revenue NULLS FIRST, budget NULLS FIRST, remaining_budget NULLS FIRST) = 1),
sent AS (
  SELECT b.event_id, c.campaign_id, b.user_id, b.device, b.event_timestamp AS event_time, b.bid_amount, b.ad_cost,
         b.ad_revenue, coalesce(lower(b.was_clicked) = 'true', false) AS was_clicked,
         CASE WHEN regexp_full_match(b.click_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN TRY_CAST(b.click_timestamp AS TIMESTAMP) END AS click_time, b.location,
         u.user_id IS NOT NULL AS loaded,
         row_number() OVER (PARTITION BY b.event_id, u.user_id IS NOT NULL ORDER BY b.event_timestamp, b.advertiser_name NULLS FIRST,
           b.campaign_name NULLS FIRST, b.campaign_start_date NULLS FIRST, b.campaign_end_date NULLS FIRST,
           b.targeting_age NULLS FIRST, b.targeting_interest NULLS FIRST, b.targeting_country NULLS FIRST,
           b.ad_slot_size NULLS FIRST, b.user_id, b.device NULLS FIRST, b.location NULLS FIRST, b.bid_amount NULLS FIRST,
           b.ad_cost NULLS FIRST, b.was_clicked NULLS FIRST, b.click_timestamp NULLS FIRST, b.ad_revenue NULLS FIRST,
           b.budget NULLS FIRST, b.remaining_budget NULLS FIRST) AS place
  FROM ad_event_backfill b JOIN campaign_lookup c ON c.campaign_name = b.campaign_name
  LEFT JOIN users u ON u.user_id = b.user_id
  WHERE b.user_id IN (SELECT user_id FROM known) AND b.event_timestamp IS NOT NULL AND coalesce(b.bid_amount, 0) >= 0
    AND coalesce(b.ad_cost, 0) >= 0 AND coalesce(b.ad_revenue, 0) >= 0)
"""

APPLY_PROFILE_DELIVERY_SQL = _LATER_TABLES_SQL + """, named AS (
  SELECT b.user_id, i.interest_name FROM user_interests b JOIN interests i ON i.interest_id = b.interest_id
  WHERE b.user_id NOT IN (SELECT user_id FROM latest)
  UNION SELECT user_id, regexp_replace(t, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS name
  FROM (SELECT user_id, unnest(string_split(coalesce(interests, ''), ',')) AS t FROM latest) WHERE name <> ''),
merged AS (
  SELECT user_id, age, gender, location_id, signup_date FROM users WHERE user_id NOT IN (SELECT user_id FROM latest)
  UNION ALL SELECT user_id, age, gender, location_id, signup_date FROM latest)
SELECT m.*, coalesce((SELECT list(interest_name ORDER BY interest_name) FROM named n WHERE n.user_id = m.user_id), [])
  AS interests FROM merged m"""

REPLAY_REJECTED_EVENTS_SQL = _LATER_TABLES_SQL + "SELECT * FROM replayed"

MERGE_EVENT_BACKFILL_SQL = _LATER_TABLES_SQL + """SELECT * FROM ad_events UNION ALL
SELECT * EXCLUDE (loaded, place) FROM sent WHERE loaded AND place = 1 AND event_id NOT IN (SELECT event_id FROM ad_events)"""

APPLY_COST_CORRECTIONS_SQL = _LATER_TABLES_SQL + """
SELECT e.event_id, e.campaign_id, CAST(e.event_time AS DATE) AS event_date, e.ad_cost AS old_cost, s.ad_cost AS new_cost
FROM ad_events e JOIN sent s USING (event_id, campaign_id, user_id, event_time)
WHERE s.loaded AND s.place = 1 AND s.ad_cost IS NOT NULL AND e.ad_cost IS DISTINCT FROM s.ad_cost"""
