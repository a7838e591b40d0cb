"""Batch jobs over the stored tables: load, roll up and refresh.

All tables of a warehouse lie in one store (see `adspark.sources.store`), so
each job changes everything that it touches at once: a stopped run changes
nothing, and a repeated one completes or repeats the same change.

* The relational model: eight tables and the quarantine `rejected_ad_events`,
  which keeps the delivered rows, by reason.  The fact `ad_events` lies by date.
* Five rollups: by date, spend by date and region, and the engagement history
  by user bucket, so that one user's history is read from one bucket.
* The engagement documents (see `adspark.plans.reporting`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark import schemas
from adspark.functions.text import split_tokens
from adspark.operators import dimensions as dims
from adspark.operators import merges, rollups
from adspark.operators.events import classify_events, fact_rows, quarantine_rows, used_columns
from adspark.operators.lookup import lookup_join, stored_lookup
from adspark.plans.model import Deliveries, RelationalModel
from adspark.session import materialize
from adspark.sources.store import Change, Layout, Store

# Buckets of users that the engagement history is stored by.
USER_BUCKETS = 32

# Columns of the stored tables without those that only serve storage.
COLUMNS = {
    "advertisers": ["advertiser_id", "advertiser_name"],
    "locations": ["location_id", "location_name"],
    "interests": ["interest_id", "interest_name"],
    "campaigns": schemas.CAMPAIGN_COLUMNS,
    "ad_events": schemas.FACT_COLUMNS,
    "rejected_ad_events": ["event_id", "campaign_name", "user_id", "reason"],
    "campaign_daily_performance": ["campaign_id", "event_date", "impressions", "clicks", "ctr"],
    "advertiser_daily_spend": ["advertiser_id", "spend_date", "total_spend"],
    "user_engagement_history": ["user_id", "event_time", "campaign_id", "ad_clicked"],
    "user_clicks_daily": ["click_date", "user_id", "clicks"],
    "advertiser_region_spend": ["region_name", "spend_date", "advertiser_id", "total_spend"],
}
ROLLUPS = list(COLUMNS)[-5:]

# The dimension behind each kind of name.
NAMED = {"advertiser": "advertisers", "location": "locations", "interest": "interests"}


def layouts() -> dict[str, Layout]:
    """How the partitioned tables are stored."""
    return {
        "ad_events": Layout(("event_date",)),
        "rejected_ad_events": Layout(("reason",)),
        "campaign_daily_performance": Layout(("event_date",), ("campaign_id",)),
        "advertiser_daily_spend": Layout(("spend_date",), ("advertiser_id",)),
        "user_engagement_history": Layout(("user_bucket",), ("user_id", F.desc("event_time"))),
        "user_clicks_daily": Layout(("click_date",), (F.desc("clicks"), "user_id")),
        "advertiser_region_spend": Layout(("spend_date", "region_name"), (F.desc("total_spend"), "advertiser_id")),
    }


class Warehouse(Store):
    """The store of a warehouse folder; `read` gives a table in its logical shape."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder.rstrip('/')}/tables", layouts())

    def read(self, name: str) -> DataFrame:
        return self.table(name, COLUMNS.get(name))

    def names(self) -> DataFrame:
        """All names with their ids: (dimension, id, name)."""
        return reduce(DataFrame.unionByName, [
            self.read(table).toDF("id", "name").select(F.lit(kind).alias("dimension"), "id", "name")
            for kind, table in NAMED.items()])


def user_bucket(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(USER_BUCKETS)).cast("int")


def _by_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("event_date", F.to_date("event_time"))


def load_relational_model(spark: SparkSession, deliveries: Deliveries, warehouse: str) -> DataFrame:
    """Read the raw deliveries, write the eight tables and the rejected events, report the counts.

    The load replaces everything stored before, also rollups and documents,
    whose ids belong to the earlier load.  Returns one row: inserted (fact
    rows) and skipped (rejected rows), counted from the stored tables.
    """
    store = store_model(RelationalModel.read(spark, deliveries, materialize_events=True), warehouse)
    rows = [store.table(name, []).select(F.lit(name).alias("name")) for name in ("ad_events", "rejected_ad_events")]
    return rows[0].unionByName(rows[1]).groupBy().agg(
        F.count_if(F.col("name") == "ad_events").alias("inserted"),
        F.count_if(F.col("name") == "rejected_ad_events").alias("skipped"))


def store_model(model: RelationalModel, warehouse: str, only: list[str] | None = None) -> Warehouse:
    """Store a model's tables (or `only` some of them) as the warehouse's first load."""
    store = Warehouse(model.raw_events.sparkSession, warehouse)
    tables = {name: df for name, df in model.tables().items() if only is None or name in only}
    for name in (*NAMED.values(), "campaigns"):
        if name in tables:
            tables[name] = tables[name].withColumn("load_number", F.lit(1))
    if "ad_events" in tables:
        tables["ad_events"] = _by_date(tables["ad_events"])
    if "rejected_ad_events" in tables:
        tables["rejected_ad_events"] = quarantine_rows(model.classified_events)
    store.commit(Change(replace=tables), afresh=True)
    return store


# Rollups ---------------------------------------------------------------------

def compute_rollups(fact: DataFrame, campaigns: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """The five rollups of a fact in their stored shape; three follow from the same totals by campaign and day."""
    days = materialize(rollups.campaign_days(fact))
    return {
        "campaign_daily_performance": rollups.campaign_daily_performance(fact, days),
        "advertiser_daily_spend": rollups.advertiser_daily_spend(fact, campaigns, days),
        "user_engagement_history": stored_history(fact),
        "user_clicks_daily": rollups.user_clicks_daily(fact),
        "advertiser_region_spend": rollups.advertiser_region_spend(fact, campaigns, locations, days),
    }


def stored_history(fact: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The engagement history of a fact, merged by (user_id, event_time) with `earlier` stored rows."""
    rows = fact.select("user_id", "event_time", "event_id", "campaign_id", F.col("was_clicked").alias("ad_clicked"))
    rows = rows if earlier is None else rows.unionByName(earlier.select(*rows.columns))
    return rollups.latest_impressions(rows).withColumn("user_bucket", user_bucket(F.col("user_id")))


def load_daily_rollups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the five rollups from the stored load and store them; returns (rollup, rows) read back."""
    store = Warehouse(spark, warehouse)
    store.commit(Change(replace=compute_rollups(store.read("ad_events"), store.read("campaigns"),
                                                store.read("locations"))))
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("rollup"), "rows")
              for name in ROLLUPS]
    return reduce(DataFrame.unionByName, counts)


def read_rollup(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A stored rollup in its logical shape and column order."""
    return Warehouse(spark, warehouse).read(name)


def user_history(spark: SparkSession, warehouse: str, user_id: int) -> DataFrame:
    """One user's stored impressions, newest first; only the user's bucket is read."""
    bucket = user_bucket(F.lit(user_id).cast("long"))
    rows = Warehouse(spark, warehouse).table("user_engagement_history").where(F.col("user_bucket") == bucket)
    return rows.where(F.col("user_id") == user_id).select(*COLUMNS["user_engagement_history"]).orderBy(F.desc("event_time"))


def _values(rows: DataFrame, column: str) -> list:
    """Distinct partition values, a list bounded by the calendar or by the number of buckets."""
    return sorted(r[0] for r in rows.select(column).distinct().collect())


def _refreshed(store: Warehouse, added: DataFrame, campaigns: DataFrame) -> Change:
    """How the stored rollups change when `added` events join the fact.

    The history only gains rows, except in buckets where an added impression
    has the user and time of a stored one; these are merged and rewritten.
    """
    if ROLLUPS[0] not in store:
        return Change()
    dates, locations = _values(_by_date(added), "event_date"), store.read("locations")
    fact = store.table("ad_events").where(F.col("event_date").isin(dates)).select(*schemas.FACT_COLUMNS)
    parts = {name: (df, dates) for name, df in
             compute_rollups(fact.unionByName(added), campaigns, locations).items()}
    history, instant = store.table("user_engagement_history"), ["user_id", "event_time"]
    buckets = _values(history.join(stored_lookup(added.select(*instant).distinct()), instant, "left_semi"), "user_bucket")
    merged = user_bucket(F.col("user_id")).isin(buckets)
    parts["user_engagement_history"] = (
        stored_history(added.where(merged), history.where(F.col("user_bucket").isin(buckets))), buckets)
    return Change(parts=parts, append={"user_engagement_history": stored_history(added.where(~merged))})


# Later deliveries ------------------------------------------------------------

def _judged(store: Warehouse, events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Impressions classified for the stored fact: an event id that it already holds is a repeated one."""
    rows = materialize(classify_events(events, campaigns, users))
    valid = stored_lookup(rows.where("reason is null").select("event_id"))
    # The fact is reduced to the delivery's ids before anything else, so that it need not move.
    loaded = store.table("ad_events", ["event_id"]).join(valid, "event_id", "left_semi").withColumn("_loaded", F.lit(True))
    judged = lookup_join(rows, loaded, "event_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_loaded"), "duplicate_event_id").otherwise(F.col("reason")))
    return materialize(used_columns(judged))


def _with_events(store: Warehouse, judged: DataFrame, campaigns: DataFrame) -> Change:
    """The change that brings accepted rows into the fact and the rollups, and rejected ones into the quarantine."""
    added = fact_rows(judged)
    change = _refreshed(store, added, campaigns)
    change.append |= {"ad_events": _by_date(added), "rejected_ad_events": quarantine_rows(judged)}
    return change


def apply_event_backfill(spark: SparkSession, warehouse: str, backfill: DataFrame, delivery: str = "backfill") -> list:
    """Merge a late impression delivery into the stored fact and refresh the rollups of the dates that gain events.

    Valid rows with unseen event ids join the fact, so loaded events keep
    their first version; all others join the quarantine with their reasons.
    Applying a delivery of the same name again changes nothing.  Returns the
    dates that gained events (a calendar-bounded list).
    """
    store = Warehouse(spark, warehouse)
    if store.applied(delivery):
        return []
    campaigns = store.read("campaigns")
    judged = _judged(store, backfill, campaigns, store.read("users"))
    store.commit(_with_events(store, judged, campaigns), applied=delivery)
    return _values(_by_date(fact_rows(judged)), "event_date")


def content_digest(*frames: DataFrame) -> str:
    """A name for a delivery by its rows, whatever their order."""
    def digest(df: DataFrame) -> str:
        row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in df.columns])
        rows, total = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).first()
        return f"{rows}:{total}"
    return " ".join(map(digest, frames))


def load_next_delivery(spark: SparkSession, warehouse: str, events: DataFrame, profiles: DataFrame,
                       catalog: DataFrame, delivery: str | None = None) -> bool:
    """Load a further delivery into the stored model; every id already given out keeps its meaning.

    New names, and each row of the catalog even under a known name, get the
    next ids after the highest of their kind.  Users, interests and events that
    are not stored yet are added.  A delivery is known by its name or, without
    one, by its content; a repeated one changes nothing.  Returns whether it
    was new.
    """
    store, delivery = Warehouse(spark, warehouse), delivery or content_digest(events, profiles, catalog)
    if store.applied(delivery):
        return False
    known, number = store.names(), 1 + _highest(store.table("campaigns"), "load_number", store.table("advertisers"))
    fresh = dims.new_names(known, dims.delivered_names(events, profiles, catalog))
    names = materialize(known.unionByName(fresh))
    tables = {kind: dims.pick_dimension(names, kind, *COLUMNS[table]) for kind, table in NAMED.items()}
    rows = dims.campaign_rows(catalog, tables["advertiser"], tables["location"])
    rows = rows.withColumn("campaign_id", F.col("campaign_id") + _highest(store.table("campaigns"), "campaign_id"))
    campaigns = store.read("campaigns").unionByName(dims.campaign_dimension(rows))
    stored = store.read("users")
    new_users = materialize(dims.user_dimension(profiles, tables["location"]).join(stored, "user_id", "left_anti"))
    users, pairs = stored.unionByName(new_users), store.read("user_interests")
    change = _with_events(store, _judged(store, events, campaigns, users), campaigns)
    change.append |= {
        **{table: dims.pick_dimension(fresh, kind, *COLUMNS[table]).withColumn("load_number", F.lit(number))
           for kind, table in NAMED.items()},
        "campaigns": dims.campaign_dimension(rows).withColumn("load_number", F.lit(number)),
        "campaign_interests": dims.campaign_interest_bridge(rows, tables["interest"]),
        "users": new_users,
        "user_interests": dims.user_interest_bridge(profiles, users, tables["interest"]).join(
            pairs, pairs.columns, "left_anti"),
    }
    store.commit(change, applied=delivery)
    return True


def _highest(rows: DataFrame, column: str, *more: DataFrame) -> int:
    return max(df.agg(F.max(column)).first()[0] or 0 for df in (rows, *more))


def entity_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every id given out: (entity, id, name, load_number) of advertisers, locations, interests and campaigns."""
    store = Warehouse(spark, warehouse)
    columns = {**{kind: (table, *COLUMNS[table]) for kind, table in NAMED.items()},
               "campaign": ("campaigns", "campaign_id", "campaign_name")}
    return reduce(DataFrame.unionByName, [
        store.table(table).select(F.lit(entity).alias("entity"), F.col(key).alias("id"), F.col(name).alias("name"),
                                  "load_number") for entity, (table, key, name) in columns.items()])


def apply_profile_delivery(spark: SparkSession, warehouse: str, updates: DataFrame) -> Warehouse:
    """Apply a later profile delivery to the stored users and their interests together.

    Per user the latest received valid row replaces the whole profile and all
    interests.  Interests not seen before get new ids.  Applying a delivery
    again leaves the same rows.
    """
    store = Warehouse(spark, warehouse)
    latest = materialize(merges.latest_profiles(updates, store.read("locations")))
    tokens = latest.select("user_id", F.explode(split_tokens(F.col("interests"))).alias("interest_name")).distinct()
    fresh = dims.new_names(store.names().where("dimension = 'interest'"), tokens.select(
        F.lit("interest").alias("dimension"), F.col("interest_name").alias("name")).distinct())
    number = _highest(store.table("interests"), "load_number")
    added = dims.pick_dimension(fresh, "interest", *COLUMNS["interests"])
    pairs = lookup_join(tokens, store.read("interests").unionByName(added), "interest_name", "inner")
    store.commit(Change(
        replace={"users": merges.replaced_by_key(store.read("users"), latest, ["user_id"]),
                 "user_interests": store.read("user_interests").join(latest, "user_id", "left_anti").unionByName(
                     pairs.select("user_id", "interest_id"))},
        append={"interests": added.withColumn("load_number", F.lit(number))}))
    return store


def users_with_interests(store: Warehouse) -> DataFrame:
    """The stored users, each with the names of their interests in ascending order."""
    named = lookup_join(store.read("user_interests"), store.read("interests"), "interest_id", "inner")
    lists = named.groupBy("user_id").agg(F.array_sort(F.collect_set("interest_name")).alias("interests"))
    return store.read("users").join(lists, "user_id", "left").withColumn(
        "interests", F.coalesce("interests", F.array().cast("array<string>")))


def replay_rejected_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Judge quarantined impressions again whose users are loaded by now; returns those that join the fact.

    The others stay in the quarantine with their new reason, so a second replay
    finds none.
    """
    store = Warehouse(spark, warehouse)
    waiting = store.table("rejected_ad_events").where("reason = 'unknown_user'")
    users, campaigns = store.read("users"), store.read("campaigns")
    again = materialize(waiting.join(users, "user_id", "left_semi").select("delivered.*"))
    judged = _judged(store, again, campaigns, users)
    change = _with_events(store, judged, campaigns)
    change.parts["rejected_ad_events"] = waiting.join(users, "user_id", "left_anti"), ["unknown_user"]
    store.commit(change)
    return fact_rows(judged)


def run_nightly_update(spark: SparkSession, warehouse: str, updates: DataFrame, backfill: DataFrame,
                       delivery: str = "backfill") -> Warehouse:
    """Profiles first, then the events that they make valid, then late impressions.

    Each step is a change of its own that can be repeated, so a stopped run is
    completed by running it again.
    """
    apply_profile_delivery(spark, warehouse, updates)
    replay_rejected_events(spark, warehouse)
    apply_event_backfill(spark, warehouse, backfill, delivery)
    return Warehouse(spark, warehouse)


def apply_cost_corrections(spark: SparkSession, warehouse: str, delivery: DataFrame) -> DataFrame:
    """Take over the prices that a later delivery gives for impressions already loaded; returns the corrections.

    An impression is the same when event id, campaign, user and time agree.
    The dates concerned are rewritten in the fact and in the spend rollups.
    """
    store = Warehouse(spark, warehouse)
    campaigns, same = store.read("campaigns"), ["event_id", "campaign_id", "user_id", "event_time"]
    sent = fact_rows(classify_events(delivery, campaigns, store.read("users"))).where("ad_cost is not null")
    corrections = stored_lookup(
        store.table("ad_events").join(sent.select(*same, F.col("ad_cost").alias("new_cost")), same)
        .where(~F.col("ad_cost").eqNullSafe(F.col("new_cost")))
        .select("event_id", "campaign_id", "event_date", F.col("ad_cost").alias("old_cost"), "new_cost"))
    dates = _values(corrections, "event_date")
    fact = store.table("ad_events").where(F.col("event_date").isin(dates))
    corrected = materialize(fact.join(corrections.select("event_id", "new_cost"), "event_id", "left").withColumn(
        "ad_cost", F.coalesce("new_cost", "ad_cost")).select(*fact.columns))
    parts = {"ad_events": (corrected, dates)}
    if ROLLUPS[0] in store:
        spend = compute_rollups(corrected, campaigns, store.read("locations"))
        parts |= {name: (spend[name], dates) for name in ("advertiser_daily_spend", "advertiser_region_spend")}
    store.commit(Change(parts=parts))
    return corrections


# Tables that name users, by the name that the report of an erasure gives them.
NAMING_USERS = {
    "users": "users", "user_interests": "user_interests", "ad_events": "ad_events",
    "rejected_events": "rejected_ad_events", "user_documents": "user_documents",
    "user_engagement_history": "user_engagement_history", "user_clicks_daily": "user_clicks_daily",
}


def erase_users(spark: SparkSession, warehouse: str, requests: DataFrame) -> DataFrame:
    """Remove all rows of the requested user ids; returns rows_erased and rows_left by table_name.

    Only the parts of a table that name such a user are rewritten.  The bodies
    of the users' sessions go with their documents.  Rows without a user stay,
    and so do rollups that name no user.
    """
    store, change, counts = Warehouse(spark, warehouse), Change(), []
    ids = materialize(requests.select("user_id").where("user_id is not null").distinct())
    for reported, name in [*NAMING_USERS.items(), (None, "session_documents")]:
        if name not in store:
            counts.append((reported, 0, 0))
            continue
        rows, by = store.table(name), store.layouts.get(name, Layout()).partition_by
        erased = rows.join(ids, "user_id", "left_semi").groupBy(*by[:1]).agg(F.count(F.lit(1)).alias("n")).collect()
        n = sum(r["n"] for r in erased)
        counts.append((reported, n, rows.count() - n))
        left = rows.join(ids, "user_id", "left_anti")
        if n and by:
            touched = [r[0] for r in erased]
            change.parts[name] = left.where(F.col(by[0]).isin(touched)), touched
        elif n:
            change.replace[name] = left
    store.commit(change)
    return spark.createDataFrame([c for c in counts if c[0]], "table_name string, rows_erased bigint, rows_left bigint")
