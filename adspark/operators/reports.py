"""Campaign, spend and audience reports over the relational model.

Every report aggregates the fact first (map-side combined) and joins the
small per-group result to dimensions afterwards, so no join ever sees
impression-level rows except where the report is about impressions per
audience attribute.  Orderings always end in the group key so ties are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adspark.functions.metrics import (
    count_true,
    ctr_percent_half_up,
    money_sum,
    ratio_half_up,
)
from adspark.operators.lookup import lookup_join
from adspark.operators.ranking import in_window, top_k

# Default report window: March 2025; the end bound is 00:00:00 of the last day.
DEFAULT_FROM = "2025-03-01 00:00:00"
DEFAULT_TO = "2025-03-31 00:00:00"


def _campaign_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true(F.col("was_clicked")).alias("clicks"),
        money_sum(F.col("ad_cost")).alias("total_spend"),
    )


def top_campaigns_by_ctr(fact: DataFrame, campaigns: DataFrame, advertisers: DataFrame,
                         date_from=DEFAULT_FROM, date_to=DEFAULT_TO, k: int = 5) -> DataFrame:
    """Campaigns with the highest rounded CTR percent in the window; no minimum volume.

    Only campaigns with an advertiser qualify.  Ties go to the lower campaign_id.
    """
    totals = _campaign_totals(fact.where(in_window(F.col("event_time"), date_from, date_to)))
    owned = campaigns.where(F.col("advertiser_id").isNotNull()).select("campaign_id", "campaign_name", "advertiser_id")
    named = lookup_join(lookup_join(totals, owned, "campaign_id", "inner"), advertisers, "advertiser_id", "inner")
    out = named.withColumn("ctr_percent", ctr_percent_half_up(F.col("clicks"), F.col("impressions")))
    return top_k(out, [F.col("ctr_percent").desc(), F.col("campaign_id").asc()], k).select(
        "campaign_id", "campaign_name", "advertiser_name", "impressions", "clicks", "total_spend", "ctr_percent")


def top_advertisers_by_spend(fact: DataFrame, campaigns: DataFrame, advertisers: DataFrame,
                             date_from=DEFAULT_FROM, date_to=DEFAULT_TO, k: int = 10) -> DataFrame:
    """Advertisers with the highest spend in the window; total_spent repeats total_spend."""
    totals = _campaign_totals(fact.where(in_window(F.col("event_time"), date_from, date_to)))
    owned = campaigns.where(F.col("advertiser_id").isNotNull()).select("campaign_id", "advertiser_id")
    named = lookup_join(lookup_join(totals, owned, "campaign_id", "inner"), advertisers, "advertiser_id", "inner")
    per_adv = named.groupBy("advertiser_name").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("total_spend").cast("decimal(20,2)").alias("total_spend"),
    ).withColumn("total_spent", F.col("total_spend"))
    return top_k(per_adv, [F.col("total_spend").desc_nulls_last(), F.col("advertiser_name").asc()], k)


def campaign_cost_efficiency(fact: DataFrame, campaigns: DataFrame,
                             date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """CPC (null without clicks) and CPM, half up at 2 places, for campaigns active in the window.

    Ordered by CPM ascending, then campaign_id.
    """
    totals = _campaign_totals(fact.where(in_window(F.col("event_time"), date_from, date_to)))
    names = campaigns.select("campaign_id", "campaign_name")
    out = lookup_join(totals, names, "campaign_id", "left").select(
        "campaign_id", "campaign_name",
        ratio_half_up(F.col("total_spend"), F.col("clicks"), 2).alias("cpc"),
        ratio_half_up(F.col("total_spend"), F.col("impressions"), 2, factor=1000).alias("cpm"),
    )
    return out.orderBy(F.col("cpm").asc(), F.col("campaign_id").asc())


def top_regions_by_revenue(fact: DataFrame, date_from=DEFAULT_FROM, date_to=DEFAULT_TO, k: int = 10) -> DataFrame:
    """Impression locations (compared exactly) with the most click revenue in the window."""
    clicked = fact.where(in_window(F.col("event_time"), date_from, date_to) & F.col("was_clicked"))
    per_loc = clicked.groupBy("location").agg(money_sum(F.col("ad_revenue")).alias("total_revenue"))
    return top_k(per_loc, [F.col("total_revenue").desc_nulls_last(), F.col("location").asc_nulls_last()], k)


def top_users_by_clicks(fact: DataFrame, k: int = 10) -> DataFrame:
    """Loaded users with the most clicks over all time; ties to the lower user_id."""
    per_user = fact.where(F.col("was_clicked")).groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    return top_k(per_user, [F.col("clicks").desc(), F.col("user_id").asc()], k)


def budget_consumption(campaigns: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Campaigns whose catalog spend share (budget - remaining) / budget is strictly above `threshold`.

    Compared unrounded in decimals; zero or null budgets drop out.  Impressions are not used.
    """
    spent = (F.col("budget") - F.col("remaining_budget")).cast("decimal(16,2)")
    share = F.try_divide(spent, F.col("budget"))
    out = campaigns.select("campaign_id", "campaign_name", "budget", spent.alias("spent"), share.alias("_share")) \
        .where(F.col("_share") > F.lit(threshold).cast("decimal(10,4)"))
    out = out.withColumn("percent_spent", F.round(F.col("_share") * F.lit(100), 2).cast("double")).drop("_share")
    return out.orderBy(F.col("percent_spent").desc(), F.col("campaign_id").asc())


def device_ctr(fact: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR percent per device (compared exactly, null one group), all time."""
    per_device = fact.groupBy("device").agg(
        F.count(F.lit(1)).alias("impressions"), count_true(F.col("was_clicked")).alias("clicks"))
    out = per_device.withColumn("ctr_percent", ctr_percent_half_up(F.col("clicks"), F.col("impressions")))
    return out.orderBy(F.col("ctr_percent").desc(), F.col("device").asc())


def budget_pacing(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Catalog-reported spend against spend recorded in impressions, per campaign row."""
    observed = fact.groupBy("campaign_id").agg(money_sum(F.col("ad_cost")).alias("_observed"))
    joined = lookup_join(campaigns.select("campaign_id", "campaign_name", "budget", "remaining_budget"),
                         observed, "campaign_id", "left")
    reported = (F.col("budget") - F.col("remaining_budget")).cast("decimal(16,2)")
    observed_spend = F.coalesce(F.col("_observed"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return joined.select(
        "campaign_id", "campaign_name", "budget", reported.alias("reported_spent"),
        observed_spend.alias("observed_spend"),
    ).withColumn("gap", (F.col("reported_spent") - F.col("observed_spend")).cast("decimal(21,2)"))


def campaign_return_on_spend(fact: DataFrame) -> DataFrame:
    """Revenue, spend and unrounded return on ad spend per campaign with impressions."""
    per_campaign = fact.groupBy("campaign_id").agg(
        money_sum(F.col("ad_revenue")).alias("total_revenue"), money_sum(F.col("ad_cost")).alias("total_spend"))
    roas = F.try_divide(F.col("total_revenue").cast("double"), F.col("total_spend").cast("double"))
    roas = F.when(F.col("total_spend") != 0, roas)
    return per_campaign.withColumn("roas", roas)


def campaign_flight_violations(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaigns billed for impressions dated outside their flight (a null bound never counts)."""
    per_day = fact.groupBy("campaign_id", F.to_date("event_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), money_sum(F.col("ad_cost")).alias("_spend"),
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
    flights = campaigns.select("campaign_id", "start_date", "end_date")
    joined = lookup_join(per_day, flights, "campaign_id", "inner")
    outside = (F.coalesce(F.col("_day") < F.col("start_date"), F.lit(False))
               | F.coalesce(F.col("_day") > F.col("end_date"), F.lit(False)))
    return joined.where(outside).groupBy("campaign_id").agg(
        F.sum("_n").cast("long").alias("impressions_outside"),
        F.sum("_spend").cast("decimal(20,2)").alias("spend_outside"),
        F.min("_first").alias("first_outside"),
        F.max("_last").alias("last_outside"),
    )


def interest_ctr(fact: DataFrame, user_interests: DataFrame, interests: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR percent by the interests of the viewing users.

    Impressions are first reduced to per-user totals, then spread over each
    user's interests, so the join fans out users, not impressions.
    """
    per_user = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), count_true(F.col("was_clicked")).alias("_c"))
    spread = per_user.join(user_interests, "user_id", "inner")
    per_interest = spread.groupBy("interest_id").agg(
        F.sum("_n").cast("long").alias("impressions"), F.sum("_c").cast("long").alias("clicks"))
    named = lookup_join(per_interest, interests, "interest_id", "inner")
    return named.select("interest_id", "interest_name", "impressions", "clicks",
                        ctr_percent_half_up(F.col("clicks"), F.col("impressions")).alias("ctr_percent"))


def audience_demographics_ctr(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR percent per (age band, gender) of the viewing users."""
    per_user = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), count_true(F.col("was_clicked")).alias("_c"))
    bands = users.select("user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "gender")
    joined = per_user.join(bands, "user_id", "inner")
    per_group = joined.groupBy("age_band", "gender").agg(
        F.sum("_n").cast("long").alias("impressions"), F.sum("_c").cast("long").alias("clicks"))
    return per_group.withColumn("ctr_percent", ctr_percent_half_up(F.col("clicks"), F.col("impressions")))


def fitting_viewers(fact: DataFrame, campaigns: DataFrame, users: DataFrame, campaign_interests: DataFrame,
                    user_interests: DataFrame) -> DataFrame:
    """Each (campaign_id, user_id) with impressions, their number `_n`, and whether the user `fits` the targeting."""
    pairs = fact.groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    wanted = campaign_interests.groupBy("campaign_id").agg(F.collect_set("interest_id").alias("_wanted"))
    liked = user_interests.groupBy("user_id").agg(F.collect_set("interest_id").alias("_liked"))
    targets = campaigns.select("campaign_id", "targeting_age_min", "targeting_age_max", "targeting_location_id")
    viewers = users.select("user_id", "age", "location_id")
    joined = lookup_join(pairs, targets, "campaign_id", "left")
    joined = lookup_join(joined, wanted, "campaign_id", "left")
    joined = lookup_join(joined, lookup_join(viewers, liked, "user_id", "left"), "user_id", "left")
    age_ok = ((F.col("targeting_age_min").isNull() | (F.col("age") >= F.col("targeting_age_min")))
              & (F.col("targeting_age_max").isNull() | (F.col("age") <= F.col("targeting_age_max"))))
    loc_ok = F.col("targeting_location_id").isNull() | (F.col("location_id") == F.col("targeting_location_id"))
    interest_ok = F.col("_wanted").isNull() | F.arrays_overlap("_wanted", "_liked")
    return joined.withColumn("fits", F.coalesce(age_ok & loc_ok & interest_ok, F.lit(False)))


def targeting_match_rate(fact: DataFrame, campaigns: DataFrame, users: DataFrame,
                         campaign_interests: DataFrame, user_interests: DataFrame) -> DataFrame:
    """Share of each campaign's impressions that reached users fitting its stated targeting.

    Age bounds, target location and (when the campaign names interests) at
    least one shared interest must all hold; a null bound or target states
    nothing, while a null user attribute fails a stated one.  Impressions are
    first reduced to (campaign, user) pairs, so a heavy viewer costs one row
    per campaign it saw.
    """
    pairs = fitting_viewers(fact, campaigns, users, campaign_interests, user_interests)
    per_campaign = pairs.groupBy("campaign_id").agg(
        F.sum("_n").cast("long").alias("impressions"),
        F.sum(F.when(F.col("fits"), F.col("_n")).otherwise(F.lit(0))).cast("long").alias("matched"))
    return per_campaign.withColumn("match_rate", F.col("matched").cast("double") / F.col("impressions").cast("double"))


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Daily impressions, clicks, spend, revenue, distinct active users and campaigns."""
    return fact.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions"),
        count_true(F.col("was_clicked")).alias("clicks"),
        money_sum(F.col("ad_cost")).alias("spend"),
        money_sum(F.col("ad_revenue")).alias("revenue"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("campaign_id").alias("active_campaigns"),
    )


def user_activity_summary(fact: DataFrame) -> DataFrame:
    """Per loaded user with impressions: impressions, clicks, sessions (device and day), first and last seen."""
    per_session = fact.groupBy("user_id", "device", F.to_date("event_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), count_true(F.col("was_clicked")).alias("_c"),
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
    return per_session.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("impressions"),
        F.sum("_c").cast("long").alias("clicks"),
        F.count(F.when(F.col("device").isNotNull(), F.lit(1))).cast("long").alias("sessions"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def click_latency_profile(fact: DataFrame) -> DataFrame:
    """Per campaign: timed clicks, exact median and max latency in seconds, clicks timed before the impression.

    The exact median comes from a per-campaign histogram of latencies, so the
    rows of a heavily clicked campaign are never gathered in one place.
    """
    timed = fact.where(F.col("was_clicked") & F.col("click_time").isNotNull()).select(
        "campaign_id", F.timestamp_diff("SECOND", F.col("event_time"), F.col("click_time")).alias("latency"))
    hist = timed.groupBy("campaign_id", "latency").agg(F.count(F.lit(1)).alias("_n"))
    by_latency = Window.partitionBy("campaign_id").orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy("campaign_id")
    cum = (hist.withColumn("_upto", F.sum("_n").over(by_latency))
               .withColumn("_total", F.sum("_n").over(totals)))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    return cum.groupBy("campaign_id").agg(
        F.max("_total").cast("long").alias("timed_clicks"),
        ((F.min(F.when(F.col("_upto") >= lo, F.col("latency"))).cast("double")
          + F.min(F.when(F.col("_upto") >= hi, F.col("latency"))).cast("double")) / 2).alias("median_latency"),
        F.max("latency").cast("long").alias("max_latency"),
        F.sum(F.when(F.col("latency") < 0, F.col("_n")).otherwise(F.lit(0))).cast("long").alias("early_clicks"),
    )



def campaign_frequency_profile(fact: DataFrame, heavy_frequency: int = 10) -> DataFrame:
    """How often each reached user saw a campaign: the input to frequency capping.

    Per campaign: users reached, impressions, mean and largest impressions per
    user, and the share of impressions that went to users who saw the
    campaign at least `heavy_frequency` times.  Impressions are reduced to
    (campaign, user) pairs first, so a heavy viewer is one row per campaign.
    """
    pairs = fact.groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_campaign = pairs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("users_reached"),
        F.sum("_n").cast("long").alias("impressions"),
        F.max("_n").cast("long").alias("max_frequency"),
        F.sum(F.when(F.col("_n") >= heavy_frequency, F.col("_n")).otherwise(F.lit(0))).cast("long").alias("_heavy"))
    return per_campaign.select(
        "campaign_id", "users_reached", "impressions",
        (F.col("impressions").cast("double") / F.col("users_reached").cast("double")).alias("mean_frequency"),
        "max_frequency",
        (F.col("_heavy").cast("double") / F.col("impressions").cast("double")).alias("heavy_share"))


def hourly_ctr_profile(fact: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR percent by hour of day (0-23) and device, over all days."""
    per_hour = fact.groupBy(F.hour("event_time").alias("hour"), "device").agg(
        F.count(F.lit(1)).alias("impressions"), count_true(F.col("was_clicked")).alias("clicks"))
    return per_hour.withColumn("ctr_percent", ctr_percent_half_up(F.col("clicks"), F.col("impressions")))

# The same reports stated in DuckDB SQL, as bodies over the model in relational_model.sql.
# Half-up rounding is written in integer arithmetic: round(n / d, 2) = (2n + d) // 2d hundredths.
_WINDOW_SQL = "event_time BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'"
_CTR_PERCENT_SQL = "CAST((20000 * clicks + impressions) // (2 * impressions) AS DOUBLE) / 100"

TOP_CAMPAIGNS_BY_CTR_SQL = f"""
SELECT t.campaign_id, c.campaign_name, a.advertiser_name, t.impressions, t.clicks, t.total_spend,
       {_CTR_PERCENT_SQL} AS ctr_percent
FROM (SELECT campaign_id, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks,
             CAST(sum(ad_cost) AS DECIMAL(20,2)) AS total_spend
      FROM ad_events WHERE {_WINDOW_SQL} GROUP BY campaign_id) t
JOIN campaigns c ON c.campaign_id = t.campaign_id
JOIN advertisers a ON a.advertiser_id = c.advertiser_id
ORDER BY ctr_percent DESC, t.campaign_id LIMIT 5"""

TOP_ADVERTISERS_BY_SPEND_SQL = f"""
SELECT a.advertiser_name, count(*) AS impressions, count(*) FILTER (WHERE e.was_clicked) AS clicks,
       CAST(sum(e.ad_cost) AS DECIMAL(20,2)) AS total_spend, CAST(sum(e.ad_cost) AS DECIMAL(20,2)) AS total_spent
FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
JOIN advertisers a ON a.advertiser_id = c.advertiser_id
WHERE {_WINDOW_SQL}
GROUP BY a.advertiser_name ORDER BY total_spend DESC NULLS LAST, a.advertiser_name LIMIT 10"""

CAMPAIGN_COST_EFFICIENCY_SQL = f"""
SELECT t.campaign_id, c.campaign_name,
       CASE WHEN clicks > 0 THEN CAST((2 * cents + clicks) // (2 * clicks) AS DOUBLE) / 100 END AS cpc,
       CAST((2000 * cents + impressions) // (2 * impressions) AS DOUBLE) / 100 AS cpm
FROM (SELECT campaign_id, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks,
             CAST(sum(ad_cost) * 100 AS BIGINT) AS cents
      FROM ad_events WHERE {_WINDOW_SQL} GROUP BY campaign_id) t
LEFT JOIN campaigns c ON c.campaign_id = t.campaign_id
ORDER BY cpm, t.campaign_id"""

TOP_REGIONS_BY_REVENUE_SQL = f"""
SELECT location, CAST(sum(ad_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM ad_events WHERE {_WINDOW_SQL} AND was_clicked
GROUP BY location ORDER BY total_revenue DESC NULLS LAST, location NULLS LAST LIMIT 10"""

TOP_USERS_BY_CLICKS_SQL = """
SELECT user_id, count(*) AS clicks FROM ad_events WHERE was_clicked
GROUP BY user_id ORDER BY clicks DESC, user_id LIMIT 10"""

BUDGET_CONSUMPTION_SQL = """
SELECT campaign_id, campaign_name, budget, spent,
       sign(spent_c) * sign(budget_c) * ((20000 * abs(spent_c) + abs(budget_c)) // (2 * abs(budget_c))) / 100.0
         AS percent_spent
FROM (SELECT campaign_id, campaign_name, budget, CAST(budget - remaining_budget AS DECIMAL(16,2)) AS spent,
             CAST((budget - remaining_budget) * 100 AS BIGINT) AS spent_c, CAST(budget * 100 AS BIGINT) AS budget_c
      FROM campaigns)
WHERE budget_c <> 0 AND spent_c * 10 * sign(budget_c) > 8 * budget_c * sign(budget_c)
ORDER BY percent_spent DESC, campaign_id"""

DEVICE_CTR_SQL = f"""
SELECT device, impressions, clicks, {_CTR_PERCENT_SQL} AS ctr_percent
FROM (SELECT device, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks
      FROM ad_events GROUP BY device)
ORDER BY ctr_percent DESC, device"""

BUDGET_PACING_SQL = """
SELECT c.campaign_id, c.campaign_name, c.budget, CAST(c.budget - c.remaining_budget AS DECIMAL(16,2)) AS reported_spent,
       CAST(coalesce(o.spend, 0) AS DECIMAL(20,2)) AS observed_spend,
       CAST(c.budget - c.remaining_budget - coalesce(o.spend, 0) AS DECIMAL(21,2)) AS gap
FROM campaigns c
LEFT JOIN (SELECT campaign_id, sum(ad_cost) AS spend FROM ad_events GROUP BY campaign_id) o
  ON o.campaign_id = c.campaign_id"""

CAMPAIGN_RETURN_ON_SPEND_SQL = """
SELECT campaign_id, CAST(sum(ad_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(ad_cost) AS DECIMAL(20,2)) AS total_spend,
       CASE WHEN sum(ad_cost) <> 0 THEN CAST(sum(ad_revenue) AS DOUBLE) / CAST(sum(ad_cost) AS DOUBLE) END AS roas
FROM ad_events GROUP BY campaign_id"""

CAMPAIGN_FLIGHT_VIOLATIONS_SQL = """
SELECT e.campaign_id, count(*) AS impressions_outside, CAST(sum(e.ad_cost) AS DECIMAL(20,2)) AS spend_outside,
       min(e.event_time) AS first_outside, max(e.event_time) AS last_outside
FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
WHERE coalesce(CAST(e.event_time AS DATE) < c.start_date, false)
   OR coalesce(CAST(e.event_time AS DATE) > c.end_date, false)
GROUP BY e.campaign_id"""

INTEREST_CTR_SQL = f"""
SELECT interest_id, interest_name, impressions, clicks, {_CTR_PERCENT_SQL} AS ctr_percent
FROM (SELECT i.interest_id, i.interest_name, count(*) AS impressions, count(*) FILTER (WHERE e.was_clicked) AS clicks
      FROM ad_events e JOIN user_interests ui ON ui.user_id = e.user_id
      JOIN interests i ON i.interest_id = ui.interest_id
      GROUP BY i.interest_id, i.interest_name)"""

AUDIENCE_DEMOGRAPHICS_CTR_SQL = f"""
SELECT age_band, gender, impressions, clicks, {_CTR_PERCENT_SQL} AS ctr_percent
FROM (SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, u.gender, count(*) AS impressions,
             count(*) FILTER (WHERE e.was_clicked) AS clicks
      FROM ad_events e JOIN users u ON u.user_id = e.user_id GROUP BY ALL)"""

TARGETING_MATCH_RATE_SQL = """
SELECT campaign_id, count(*) AS impressions, count(*) FILTER (WHERE ok) AS matched,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / count(*) AS match_rate
FROM (SELECT e.campaign_id,
             coalesce((c.targeting_age_min IS NULL OR u.age >= c.targeting_age_min)
                  AND (c.targeting_age_max IS NULL OR u.age <= c.targeting_age_max)
                  AND (c.targeting_location_id IS NULL OR u.location_id = c.targeting_location_id)
                  AND (NOT EXISTS (SELECT 1 FROM campaign_interests ci WHERE ci.campaign_id = e.campaign_id)
                       OR EXISTS (SELECT 1 FROM campaign_interests ci JOIN user_interests ui
                                  ON ui.interest_id = ci.interest_id
                                  WHERE ci.campaign_id = e.campaign_id AND ui.user_id = e.user_id)), false) AS ok
      FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
      LEFT JOIN users u ON u.user_id = e.user_id)
GROUP BY campaign_id"""

DAILY_KPIS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks,
       CAST(sum(ad_cost) AS DECIMAL(20,2)) AS spend, CAST(sum(ad_revenue) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT user_id) AS active_users, count(DISTINCT campaign_id) AS active_campaigns
FROM ad_events GROUP BY ALL"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks,
       count(DISTINCT CASE WHEN device IS NOT NULL THEN device || '|' || CAST(CAST(event_time AS DATE) AS VARCHAR) END)
         AS sessions,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ad_events GROUP BY user_id"""

CLICK_LATENCY_PROFILE_SQL = """
SELECT campaign_id, count(*) AS timed_clicks, CAST(median(latency) AS DOUBLE) AS median_latency,
       max(latency) AS max_latency, count(*) FILTER (WHERE latency < 0) AS early_clicks
FROM (SELECT campaign_id, date_diff('second', event_time, click_time) AS latency
      FROM ad_events WHERE was_clicked AND click_time IS NOT NULL)
GROUP BY campaign_id"""

CAMPAIGN_FREQUENCY_PROFILE_SQL = """
SELECT campaign_id, count(*) AS users_reached, CAST(sum(n) AS BIGINT) AS impressions,
       CAST(sum(n) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_frequency, CAST(max(n) AS BIGINT) AS max_frequency,
       CAST(sum(CASE WHEN n >= 10 THEN n ELSE 0 END) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS heavy_share
FROM (SELECT campaign_id, user_id, count(*) AS n FROM ad_events GROUP BY campaign_id, user_id)
GROUP BY campaign_id"""

HOURLY_CTR_PROFILE_SQL = f"""
SELECT hour, device, impressions, clicks, {_CTR_PERCENT_SQL} AS ctr_percent
FROM (SELECT CAST(hour(event_time) AS INTEGER) AS hour, device, count(*) AS impressions,
             count(*) FILTER (WHERE was_clicked) AS clicks
      FROM ad_events GROUP BY ALL)"""
