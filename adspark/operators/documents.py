"""User engagement documents: user -> session -> impression.

A session is one user's impressions on one device on one calendar day; its
id is '<device>_<yyyy-MM-dd>' and it starts at its earliest impression.
Documents are built from the raw impression log and the raw profiles: a user
needs at least one profile row, impressions of unknown campaigns are kept,
and impressions without a device or time form no session.  The click flag
follows the table rule (text equal to 'true' in any case).

The engagement queries work on the flat impression form (one row per
impression with its user and session), which is exactly what flattening the
nested documents gives back.  Nested documents are built for storage: one
row per user with session headers, and session bodies split into parts of
bounded size, so a heavy viewer never turns into a single unbounded array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.metrics import count_true
from adspark.functions.text import click_flag, split_tokens
from adspark.operators.lookup import lookup_join
from adspark.operators.ranking import top_k_per_group

IMPRESSION_FIELDS = ["event_id", "timestamp", "campaign_name", "device", "location", "advertiser_name",
                     "was_clicked", "click_timestamp", "ad_cost", "ad_revenue"]

FLAT_COLUMNS = ["user_id", "session_id"] + IMPRESSION_FIELDS

# Largest number of impressions stored in one session part of a document.
SESSION_PART_SIZE = 10_000

# Default anchor of the recent-clicks query.
DEFAULT_AS_OF = "2025-04-30 00:00:00"


def engagement_impressions(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flat document impressions: every impression of a user with a profile, with its session id."""
    with_user = events.where(F.col("user_id").isNotNull() & F.col("device").isNotNull()
                             & F.col("event_timestamp").isNotNull())
    profiled = lookup_join(with_user, profiles.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
                           "user_id", "left_semi")
    session_id = F.concat(F.col("device"), F.lit("_"), F.date_format(F.to_date("event_timestamp"), "yyyy-MM-dd"))
    return profiled.select(
        "user_id", session_id.alias("session_id"), "event_id",
        F.col("event_timestamp").alias("timestamp"), "campaign_name", "device", "location", "advertiser_name",
        click_flag(F.col("was_clicked")).alias("was_clicked"), "click_timestamp", "ad_cost", "ad_revenue")


def session_headers(impressions: DataFrame) -> DataFrame:
    """One row per session: start time, device, impression and click counts."""
    return impressions.groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("start_time"), F.first("device").alias("device"),
        F.count(F.lit(1)).alias("impression_count"), count_true(F.col("was_clicked")).alias("clicks"))


def session_documents(impressions: DataFrame, part_size: int = SESSION_PART_SIZE) -> DataFrame:
    """Nested session bodies: (user_id, session_id, part, start_time, device, impressions).

    A session with more than `part_size` impressions is split by a hash of
    the event into ceil(n / part_size) parts; each part's impressions are
    sorted by (timestamp, event_id).
    """
    headers = session_headers(impressions).select(
        "user_id", "session_id", "start_time", F.ceil(F.col("impression_count") / F.lit(part_size)).alias("_parts"))
    keyed = impressions.join(headers, ["user_id", "session_id"], "inner").withColumn(
        "part", F.pmod(F.xxhash64("event_id", "timestamp", "campaign_name"), F.col("_parts")).cast("int"))
    items = F.struct(F.col("timestamp").alias("_ts"), F.col("event_id").alias("_id"),
                     F.struct(*IMPRESSION_FIELDS).alias("imp"))
    grouped = keyed.groupBy("user_id", "session_id", "part").agg(
        F.first("start_time").alias("start_time"), F.first("device").alias("device"),
        F.sort_array(F.collect_list(items)).alias("_items"))
    return grouped.select("user_id", "session_id", "part", "start_time", "device",
                          F.transform("_items", lambda x: x["imp"]).alias("impressions"))


def flatten_session_documents(docs: DataFrame) -> DataFrame:
    """Back from nested session bodies to flat impressions (empty arrays give no rows)."""
    return docs.select("user_id", "session_id", F.explode("impressions").alias("imp")).select(
        "user_id", "session_id", *[F.col(f"imp.{f}").alias(f) for f in IMPRESSION_FIELDS])


def user_documents(impressions: DataFrame, profiles: DataFrame) -> DataFrame:
    """One document per user with impressions and a profile: profile fields and session headers.

    The first profile row by (age, gender, location, interests, signup_date),
    nulls first, supplies the profile; interests are the trimmed, non-empty
    comma tokens ([] when null).  Sessions are ordered by session_id and
    carry their counts; their impressions are in `session_documents`.
    """
    first = profiles.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("age", "gender", "location", "interests", "signup_date")).alias("p"))
    profile = first.select("user_id", F.col("p.age").alias("age"), F.col("p.gender").alias("gender"),
                           F.col("p.location").alias("location"),
                           split_tokens(F.col("p.interests")).alias("interests"),
                           F.col("p.signup_date").alias("signup_date"))
    sessions = session_headers(impressions).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(
        "session_id", "start_time", "device", "impression_count", "clicks"))).alias("sessions"))
    return profile.join(sessions, "user_id", "inner")


def user_interactions(impressions: DataFrame, user_id=None) -> DataFrame:
    """Every impression with its user and session, for one user or all."""
    rows = impressions if user_id is None else impressions.where(F.col("user_id") == F.lit(user_id))
    return rows.select(*FLAT_COLUMNS)


def last_user_sessions(impressions: DataFrame, user_id=None, n: int = 5) -> DataFrame:
    """Each user's n latest sessions by start time (ties to the smaller session_id) with click counts."""
    rows = impressions if user_id is None else impressions.where(F.col("user_id") == F.lit(user_id))
    sessions = rows.groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("start_time"), count_true(F.col("was_clicked")).alias("clicks"))
    return top_k_per_group(sessions, ["user_id"], [F.col("start_time").desc(), F.col("session_id").asc()], n)


def hourly_campaign_clicks(impressions: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24,
                           advertiser_name: str | None = None) -> DataFrame:
    """Clicked impressions at or after as_of - hours, per (advertiser, campaign, hour of day).

    There is no upper bound and the same hour of different days merges.
    """
    lower = F.lit(str(as_of)).cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(hours))
    rows = impressions.where(F.col("was_clicked") & (F.col("timestamp") >= lower))
    if advertiser_name is not None:
        rows = rows.where(F.col("advertiser_name") == F.lit(advertiser_name))
    return rows.groupBy("advertiser_name", "campaign_name", F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"))


def ad_fatigue_pairs(impressions: DataFrame, min_impressions: int = 5) -> DataFrame:
    """(user, campaign name) pairs seen at least min_impressions times and never clicked."""
    pairs = impressions.groupBy("user_id", "campaign_name").agg(
        F.count(F.lit(1)).alias("total_impressions"), count_true(F.col("was_clicked")).alias("total_clicks"))
    return pairs.where((F.col("total_impressions") >= min_impressions) & (F.col("total_clicks") == 0))


def top_clicked_campaigns_per_user(impressions: DataFrame, user_id=None, k: int = 3) -> DataFrame:
    """Each user's k most-clicked campaign names (ties to the smaller name)."""
    rows = impressions.where(F.col("was_clicked"))
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    per_campaign = rows.groupBy("user_id", "campaign_name").agg(F.count(F.lit(1)).alias("clicks"))
    return top_k_per_group(per_campaign, ["user_id"], [F.col("clicks").desc(), F.col("campaign_name").asc_nulls_last()], k)


# The same queries stated in DuckDB SQL, as bodies over the model in relational_model.sql
# (its typed impression rows `ev`).
_IMPRESSIONS_SQL = """(
SELECT user_id, device || '_' || strftime(CAST(event_timestamp AS DATE), '%Y-%m-%d') AS session_id, event_id,
       event_timestamp AS timestamp, campaign_name, device, location, advertiser_name,
       coalesce(lower(was_clicked) = 'true', false) AS was_clicked, click_timestamp, ad_cost, ad_revenue
FROM ev
WHERE user_id IS NOT NULL AND device IS NOT NULL AND event_timestamp IS NOT NULL
  AND user_id IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL))"""

USER_INTERACTIONS_SQL = f"SELECT * FROM {_IMPRESSIONS_SQL} AS i"

LAST_USER_SESSIONS_SQL = f"""
SELECT user_id, session_id, start_time, clicks FROM (
  SELECT user_id, session_id, min(timestamp) AS start_time, count(*) FILTER (WHERE was_clicked) AS clicks
  FROM {_IMPRESSIONS_SQL} AS i GROUP BY user_id, session_id) s
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, session_id) <= 5"""

HOURLY_CAMPAIGN_CLICKS_SQL = f"""
SELECT advertiser_name, campaign_name, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS clicks
FROM {_IMPRESSIONS_SQL} AS i
WHERE was_clicked AND timestamp >= TIMESTAMP '2025-04-30 00:00:00' - INTERVAL 24 HOUR
GROUP BY ALL"""

AD_FATIGUE_PAIRS_SQL = f"""
SELECT user_id, campaign_name, count(*) AS total_impressions, count(*) FILTER (WHERE was_clicked) AS total_clicks
FROM {_IMPRESSIONS_SQL} AS i GROUP BY user_id, campaign_name
HAVING count(*) >= 5 AND count(*) FILTER (WHERE was_clicked) = 0"""

TOP_CLICKED_CAMPAIGNS_PER_USER_SQL = f"""
SELECT user_id, campaign_name, clicks FROM (
  SELECT user_id, campaign_name, count(*) AS clicks FROM {_IMPRESSIONS_SQL} AS i
  WHERE was_clicked GROUP BY user_id, campaign_name) c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY clicks DESC, campaign_name) <= 3"""
