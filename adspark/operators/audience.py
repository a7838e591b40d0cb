"""Audiences over time: exposure, retention, reach, overlap, and what ads and budgets lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adspark.functions.metrics import count_true, ctr_percent_half_up
from adspark.operators.lookup import lookup_join, stored_lookup
from adspark.operators.ordered_groups import OrderedGroups, sums_between
from adspark.operators.reports import fitting_viewers
from adspark.session import materialize

# Ads seen so many days before a click take part in it.
ATTRIBUTION_DAYS = 7


def ctr_by_exposure(fact: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR percent by how often the user had then seen the campaign.

    A user's impressions of a campaign are numbered from 1 by (event_time,
    event_id).  They may spread over tasks, so a heavy viewer is no burden.
    """
    seen = fact.select(F.struct("user_id", "campaign_id").alias("pair"), "event_time", "event_id", "was_clicked")
    groups = OrderedGroups(seen, "pair", ["event_time", "event_id"])
    numbered = groups.running(groups.rows, "exposure", F.lit(1))
    return numbered.groupBy(F.col("exposure").cast("int").alias("exposure")).agg(
        F.count(F.lit(1)).alias("impressions"), count_true(F.col("was_clicked")).alias("clicks")).withColumn(
        "ctr_percent", ctr_percent_half_up(F.col("clicks"), F.col("impressions")))


def viewer_retention(fact: DataFrame) -> DataFrame:
    """Share of the users first seen in a week (from Monday) who have impressions in each week from then on.

    Impressions are reduced to the weeks in which a user was active before
    anything else.
    """
    day = F.to_date("event_time")
    weeks = fact.select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # A few rows per week; every user of a cohort is active in its first week.
    whole = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_since", whole.alias("cohort_users"), "active_users",
                         (F.col("active_users") / whole).alias("retention"))


def budget_exhaustion(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """When each overspent campaign went over its budget, and the impressions and spend beyond.

    Only impressions of overspent campaigns are put in order, and a campaign's
    impressions may spread over tasks.
    """
    cost = F.coalesce("ad_cost", F.lit(0).cast("decimal(10,2)"))
    spent = fact.groupBy("campaign_id").agg(F.sum(cost).cast("decimal(20,2)").alias("spent"))
    over = lookup_join(spent, campaigns.select("campaign_id", "budget"), "campaign_id", "inner").where("spent > budget")
    rows = lookup_join(fact.select("campaign_id", "event_time", "event_id", cost.alias("cost")), over, "campaign_id", "inner")
    groups = OrderedGroups(rows, "campaign_id", ["event_time", "event_id"])
    beyond = groups.running(groups.rows, "total", F.col("cost")).where("total > budget")
    return beyond.groupBy("campaign_id", "budget").agg(
        F.min("event_time").alias("exhausted_at"), F.count(F.lit(1)).alias("impressions_over"),
        (F.max("spent") - F.col("budget")).cast("decimal(21,2)").alias("overspend"))


def attribute_click_revenue(fact: DataFrame, campaigns: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Each campaign's revenue from its own clicks, and its share in all clicks that its ads came before.

    A click's revenue is shared equally by the impressions of the same user and
    advertiser in the `days` times 24 hours up to the click, itself included.
    """
    owners = campaigns.where("advertiser_id is not null").select("campaign_id", "advertiser_id")
    rows = lookup_join(fact, owners, "campaign_id", "inner").select(
        F.struct("user_id", "advertiser_id").alias("pair"), "campaign_id", F.col("event_time").alias("at"),
        F.col("event_id").alias("id"), "was_clicked", F.coalesce("ad_revenue", F.lit(0).cast("decimal(10,2)")).alias("revenue"))
    own = rows.groupBy("campaign_id").agg(F.sum(F.when(F.col("was_clicked"), F.col("revenue")).otherwise(0)).cast(
        "decimal(20,2)").alias("clicked_revenue"))
    window = F.make_dt_interval(days=F.lit(days))
    clicks = rows.where("was_clicked and revenue <> 0")
    concerned = lookup_join(rows, clicks.select("pair").distinct(), "pair", "left_semi")
    counts = sums_between(concerned.select("pair", "at", F.lit(1).cast("long").alias("n")),
                          clicks.select("id", "pair", (F.col("at") - window).alias("low"), F.col("at").alias("high")),
                          "pair", "n")
    shares = clicks.join(counts, "id").select(
        "pair", "at", (F.col("revenue").cast("decimal(16,2)") / F.col("n").cast("decimal(12,0)")).cast(
            "decimal(28,16)").alias("share"))
    credited = sums_between(shares, concerned.select("id", "pair", F.col("at").alias("low"), (F.col("at") + window).alias("high")),
                            "pair", "share")
    received = rows.select("id", "campaign_id").join(credited, "id").groupBy("campaign_id").agg(
        F.sum(F.col("share").cast("double")).alias("credited_revenue"))
    return own.join(received, "campaign_id", "left").fillna(0.0, ["credited_revenue"])


def advertiser_audience_overlap(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How many users saw ads of both of two advertisers, beside the size of each audience.

    Impressions are first reduced to the set of advertisers that a user saw, and
    users with the same set are counted together, so a pair is written once
    for all of them.
    """
    owners = campaigns.where("advertiser_id is not null").select("campaign_id", "advertiser_id")
    seen = lookup_join(fact.select("user_id", "campaign_id").distinct(), owners, "campaign_id", "inner")
    sets = materialize(seen.groupBy("user_id").agg(F.array_sort(F.collect_set("advertiser_id")).alias("seen"))
                       .groupBy("seen").agg(F.count(F.lit(1)).alias("users")))
    sizes = stored_lookup(sets.select("users", F.explode("seen").alias("advertiser")).groupBy("advertiser").agg(
        F.sum("users").alias("audience")))
    # Each advertiser of a set with those after it.
    pairs = sets.select("users", "seen", F.posexplode("seen").alias("place", "advertiser_a")).select(
        "users", "advertiser_a", F.explode(F.slice("seen", F.col("place") + 2, F.size("seen"))).alias("advertiser_b"))
    both = pairs.groupBy("advertiser_a", "advertiser_b").agg(F.sum("users").alias("shared_users"))
    for side in ("a", "b"):
        both = lookup_join(both, sizes.toDF(f"advertiser_{side}", f"audience_{side}"), f"advertiser_{side}", "inner")
    either = F.col("audience_a") + F.col("audience_b") - F.col("shared_users")
    return both.select("advertiser_a", "advertiser_b", "shared_users", "audience_a", "audience_b",
                       (F.col("shared_users") / either).alias("overlap"))


# Stands for any age or any location in the keys of `campaign_potential_reach`.
_ANY = -1

# Up to so many interests a campaign's audience is counted from the users who share each combination of them.
FEW_INTERESTS = 4


def _with_any(col: Column) -> Column:
    return F.explode(F.array(col, F.lit(_ANY)))


def _cells(people: DataFrame, key: str) -> DataFrame:
    """`users` summed by age, place and `key`, where age and place may each stand for any.

    Without an age or a location a user counts only where none is stated; null keys never match.
    """
    return (people.withColumn("age", _with_any(F.col("age"))).withColumn("place", _with_any(F.col("location_id")))
            .where("age is not null and place is not null").groupBy("age", "place", key).agg(F.sum("users").alias("users")))


def _interested(people: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What counts the people with at least one of the `wanted` interests, by age and place.

    Returns (wanted, part, sign) and (age, place, part, users): the people sought
    are the sum of sign times users.  For few interests the parts are their
    combinations, added and subtracted in turn, so that people and lists are
    never paired.  A longer list is a part by itself, and meets each kind of
    person who shares an interest with it.
    """
    few = wanted.where(F.size("wanted") <= FEW_INTERESTS)
    combinations = F.expr("aggregate(wanted, array(cast(array() as array<int>)), "
                          "(found, i) -> concat(found, transform(found, c -> array_append(c, i))))")
    parts = few.select("wanted", F.explode(combinations).alias("part")).where(F.size("part") > 0).withColumn(
        "sign", F.when(F.size("part") % 2 == 1, 1).otherwise(-1))
    needed = materialize(parts.select("part").distinct())
    kinds = ["age", "location_id", "liked", "users"]
    holders = people.select(*kinds, F.explode("liked").alias("i")).select(*kinds, F.array("i").alias("part"))
    counted = holders.join(needed, "part", "left_semi")
    for _ in range(FEW_INTERESTS - 1):
        further = F.explode(F.filter("liked", lambda i: i > F.element_at("part", -1)))
        holders = holders.select(*kinds, "part", further.alias("i")).select(
            *kinds, F.array_append("part", F.col("i")).alias("part")).join(needed, "part", "left_semi")
        counted = counted.unionByName(holders)
    many = wanted.where(F.size("wanted") > FEW_INTERESTS)
    meeting = many.select(F.col("wanted").alias("part"), F.explode("wanted").alias("i")).join(
        people.select(*kinds, F.explode("liked").alias("i")), "i").select(*kinds, "part").distinct()
    held = counted.unionByName(meeting).groupBy("age", "location_id", "part").agg(F.sum("users").alias("users"))
    return parts.unionByName(many.select("wanted", F.col("wanted").alias("part"), F.lit(1).alias("sign"))), _cells(held, "part")


def campaign_potential_reach(fact: DataFrame, campaigns: DataFrame, users: DataFrame, campaign_interests: DataFrame,
                             user_interests: DataFrame) -> DataFrame:
    """How many loaded users fit each campaign's targeting, and how many of those it has reached.

    Users and campaigns are never paired.  Users are counted by age, location
    and combinations of their interests; campaigns are looked up by each age in
    their range, their location and their interests (see `_interested`).
    """
    def sets(pairs: DataFrame, key: str, out: str) -> DataFrame:
        return pairs.groupBy(key).agg(F.array_sort(F.collect_set("interest_id")).alias(out))

    named = lookup_join(user_interests, campaign_interests.select("interest_id").distinct(), "interest_id", "left_semi")
    nothing = F.array().cast("array<int>")
    people = materialize(users.join(sets(named, "user_id", "liked"), "user_id", "left").groupBy(
        "age", "location_id", F.coalesce("liked", nothing).alias("liked")).agg(F.count(F.lit(1)).alias("users")))

    stated = F.col("targeting_age_min").isNotNull() | F.col("targeting_age_max").isNotNull()
    low, high = F.greatest(F.coalesce("targeting_age_min", F.lit(1)), F.lit(1)), F.least(
        F.coalesce("targeting_age_max", F.lit(119)), F.lit(119))
    ages = F.when(~stated, F.array(F.lit(_ANY))).when(low <= high, F.sequence(low, high)).otherwise(nothing)
    wanted = campaigns.select("campaign_id", F.coalesce("targeting_location_id", F.lit(_ANY)).alias("place"), ages.alias("ages")).join(
        sets(campaign_interests, "campaign_id", "wanted"), "campaign_id", "left")
    # Campaigns with the same targeting are looked up once.
    target = ["place", "ages", "wanted"]
    wanted = materialize(wanted)
    targets = wanted.select(*target).distinct().withColumn("age", F.explode("ages"))
    open_to_all = targets.where("wanted is null").join(_cells(people.withColumn("all", F.lit(1)), "all"), ["age", "place"])
    parts, held = _interested(people, materialize(wanted.where("wanted is not null").select("wanted").distinct()))
    # An audience of one age is counted once for all targets that it belongs to.
    audiences = targets.where("wanted is not null").select("age", "place", "wanted").distinct().join(parts, "wanted").join(
        held, ["age", "place", "part"]).groupBy("age", "place", "wanted").agg(F.sum(F.col("sign") * F.col("users")).alias("users"))
    choosy = targets.join(audiences, ["age", "place", "wanted"])
    eligible = open_to_all.select(*target, "users").unionByName(choosy.select(*target, "users")).groupBy(*target).agg(
        F.sum("users").alias("eligible_users"))
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"e.{c}")) for c in target]
    counted = wanted.alias("c").join(eligible.alias("e"), same[0] & same[1] & same[2], "left").select(
        "c.campaign_id", "e.eligible_users")
    reached = fitting_viewers(fact, campaigns, users, campaign_interests, user_interests).where("fits").groupBy(
        "campaign_id").agg(F.count(F.lit(1)).alias("reached_users"))
    return counted.join(reached, "campaign_id", "left").fillna(0, ["eligible_users", "reached_users"])


# The same results stated in DuckDB SQL, as bodies over the model in relational_model.sql.
CTR_BY_EXPOSURE_SQL = """
SELECT CAST(n AS INTEGER) AS exposure, count(*) AS impressions, count(*) FILTER (WHERE was_clicked) AS clicks,
       CAST(round(CAST(100 * count(*) FILTER (WHERE was_clicked) AS DECIMAL(30,8)) / count(*), 2) AS DOUBLE) AS ctr_percent
FROM (SELECT was_clicked, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY event_time, event_id) AS n
      FROM ad_events) GROUP BY n"""

VIEWER_RETENTION_SQL = """, weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM ad_events),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS weeks_since,
       s.n AS cohort_users, count(*) AS active_users, count(*) / s.n AS retention
FROM weeks w JOIN cohorts c ON c.user_id = w.user_id
JOIN (SELECT cohort_week, count(*) AS n FROM cohorts GROUP BY cohort_week) s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, w.week, s.n"""

BUDGET_EXHAUSTION_SQL = """
SELECT campaign_id, budget, min(event_time) AS exhausted_at, count(*) AS impressions_over,
       CAST(max(total) - budget AS DECIMAL(21,2)) AS overspend
FROM (SELECT e.campaign_id, c.budget, e.event_time, sum(coalesce(e.ad_cost, 0)) OVER (
        PARTITION BY e.campaign_id ORDER BY e.event_time, e.event_id ROWS UNBOUNDED PRECEDING) AS total
      FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id)
WHERE total > budget GROUP BY campaign_id, budget"""

ATTRIBUTE_CLICK_REVENUE_SQL = """, own AS (
  SELECT e.*, c.advertiser_id, coalesce(ad_revenue, 0) AS revenue
  FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id WHERE c.advertiser_id IS NOT NULL),
credit AS (
  SELECT s.campaign_id, k.revenue / count(*) OVER (PARTITION BY k.event_id) AS share
  FROM own k JOIN own s ON s.user_id = k.user_id AND s.advertiser_id = k.advertiser_id
   AND s.event_time BETWEEN k.event_time - INTERVAL 168 HOUR AND k.event_time WHERE k.was_clicked)
SELECT campaign_id, CAST(coalesce(sum(revenue) FILTER (WHERE was_clicked), 0) AS DECIMAL(20,2)) AS clicked_revenue,
       coalesce((SELECT sum(CAST(share AS DOUBLE)) FROM credit WHERE credit.campaign_id = own.campaign_id), 0) AS credited_revenue
FROM own GROUP BY campaign_id"""

ADVERTISER_AUDIENCE_OVERLAP_SQL = """, seen AS (
  SELECT DISTINCT c.advertiser_id, e.user_id FROM ad_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
  WHERE c.advertiser_id IS NOT NULL),
sizes AS (SELECT advertiser_id, count(*) AS n FROM seen GROUP BY advertiser_id)
SELECT p.*, x.n AS audience_a, y.n AS audience_b, shared_users / (x.n + y.n - shared_users) AS overlap
FROM (SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b, count(*) AS shared_users
      FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.advertiser_id < b.advertiser_id GROUP BY ALL) p
JOIN sizes x ON x.advertiser_id = advertiser_a JOIN sizes y ON y.advertiser_id = advertiser_b"""

CAMPAIGN_POTENTIAL_REACH_SQL = """, eligible AS (
  SELECT c.campaign_id, u.user_id FROM campaigns c JOIN users u
  ON (c.targeting_age_min IS NULL OR u.age >= c.targeting_age_min)
   AND (c.targeting_age_max IS NULL OR u.age <= c.targeting_age_max)
   AND (c.targeting_location_id IS NULL OR u.location_id = c.targeting_location_id)
   AND (c.campaign_id NOT IN (SELECT campaign_id FROM campaign_interests) OR (c.campaign_id, u.user_id) IN (
        SELECT (w.campaign_id, l.user_id) FROM campaign_interests w JOIN user_interests l ON l.interest_id = w.interest_id))),
reached AS (SELECT DISTINCT campaign_id, user_id FROM ad_events)
SELECT c.campaign_id, count(e.user_id) AS eligible_users, count(r.user_id) AS reached_users
FROM campaigns c LEFT JOIN eligible e ON e.campaign_id = c.campaign_id
LEFT JOIN reached r ON r.campaign_id = e.campaign_id AND r.user_id = e.user_id GROUP BY c.campaign_id"""
