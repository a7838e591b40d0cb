"""The validated impression fact, its quarantine and duplicate analysis.

Every raw impression row is classified exactly once: it either becomes a
fact row or a rejection carrying the first rule it breaks, in this order:

1. ``unknown_campaign`` - no campaign with exactly this name;
2. ``unknown_user`` - user_id null or not a loaded user;
3. ``invalid_value`` - event_timestamp null, or a negative bid, cost or revenue;
4. ``duplicate_event_id`` - another row with this event_id passing 1-3 won,
   the winner having the smallest event_timestamp, ties going to the smallest
   row by all raw columns in order (nulls first).  Columns compare as they were
   delivered; the click time is read from its text once the winner is known.

Hence fact rows + rejected rows = raw rows, repeated rows counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.text import click_flag, parse_click_time
from adspark.operators.lookup import lookup_join, missing_keys, stored_lookup
from adspark.schemas import AD_EVENT_LOG, FACT_COLUMNS

RAW_COLUMNS = [f.name for f in AD_EVENT_LOG.fields]

# What the fact and the quarantine need of a classified row.
USED_COLUMNS = ["event_id", "campaign_name", "campaign_id", "user_id", "device", "location", "event_timestamp",
                "bid_amount", "ad_cost", "ad_revenue", "was_clicked", "click_timestamp", "reason"]

REASONS = ["unknown_campaign", "unknown_user", "invalid_value", "duplicate_event_id"]

# Largest number of copies of one repeated row that a single output row expands into.
COPY_CHUNK = 10_000


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """campaign_name -> highest campaign_id carrying it, so a repeated name cannot fan out a join."""
    return (campaigns.where(F.col("campaign_name").isNotNull())
            .groupBy("campaign_name").agg(F.max("campaign_id").alias("campaign_id")))


def precheck_reason(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Raw rows with campaign_id and the first failing row-local rule (null when all pass).

    Lookups are stored first, so that impressions need not move for them (see
    `stored_lookup`).  Users are looked up by the ids that are not loaded, which
    are few beside all users.
    """
    with_campaign = lookup_join(events, stored_lookup(campaign_lookup(campaigns)), "campaign_name", "left")
    with_user = lookup_join(with_campaign, missing_keys(events, users, "user_id").withColumn("_unknown_user", F.lit(True)), "user_id", "left")
    invalid = (F.col("event_timestamp").isNull() | (F.col("bid_amount") < 0)
               | (F.col("ad_cost") < 0) | (F.col("ad_revenue") < 0))
    reason = (F.when(F.col("campaign_id").isNull(), F.lit("unknown_campaign"))
              .when(F.col("user_id").isNull() | F.col("_unknown_user").isNotNull(), F.lit("unknown_user"))
              .when(F.coalesce(invalid, F.lit(False)), F.lit("invalid_value")))
    return with_user.withColumn("reason", reason).drop("_unknown_user")


def winner_order() -> list:
    """Order in which rows sharing an event_id compete: earliest first, then the smallest raw row."""
    return [F.col("event_timestamp").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]


def classify_events(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Every raw row with its campaign_id and `reason` (null when it becomes a fact row).

    Campaign and user checks are lookups (see `precheck_reason`).  Repeated ids
    are found by an aggregate over a hash of the event_id alone, combined
    map-side, so a hot id is reduced before its shuffle.  Rows of other ids are
    final after the lookups and move through no row shuffle; only rows of
    repeated ids, and the few that share a hash, are resolved (see
    `_resolve_repeats`).
    """
    checked = precheck_reason(events, campaigns, users)
    # Rows without an event_id share a hash too, so they compete as one id.
    id_hash = F.xxhash64("event_id").alias("_hash")
    repeated = stored_lookup(
        events.groupBy(id_hash).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash"))
    marked = lookup_join(checked.select("*", id_hash), repeated.withColumn("_rep", F.lit(True)), "_hash", "left")
    once = marked.where(F.col("_rep").isNull()).drop("_hash", "_rep")
    again = marked.where(F.col("_rep").isNotNull()).drop("_hash", "_rep")
    return once.unionByName(_resolve_repeats(again))


def _resolve_repeats(rows: DataFrame) -> DataFrame:
    """Classify the rows of repeated event ids: one winner per id among the rows passing 1-3.

    Identical rows are first counted as one version (combined map-side, so a
    hot group of copies is reduced before it moves); each id's winner is the
    smallest valid version in `winner_order`, a min over a struct that is also
    combined map-side.  Versions then meet their id's winner and are expanded
    back to their copies: the first copy of the winning version is the fact
    row and every other valid copy is a `duplicate_event_id` rejection.
    """
    cols = rows.columns
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rank_key = F.struct(F.col("event_timestamp").alias("_t"), *[F.col(c) for c in RAW_COLUMNS])
    winners = (versions.where(F.col("reason").isNull()).groupBy("event_id")
               .agg(F.min(rank_key).alias("_win")).withColumnRenamed("event_id", "_wid"))
    labelled = lookup_join(versions, winners, F.col("event_id").eqNullSafe(F.col("_wid")), "left")
    wins = (F.col("reason").isNull() & rank_key.eqNullSafe(F.col("_win"))).alias("_wins")
    # Copies are expanded in chunks of at most COPY_CHUNK rows spread over tasks, so a
    # version sent very many times builds no large array and is not expanded by one task.
    chunks = (labelled.select(*cols, wins, "_copies",
                              F.explode(F.sequence(F.lit(0).cast("long"),
                                                   F.floor((F.col("_copies") - 1) / COPY_CHUNK))).alias("_chunk"))
              .repartition("event_id", "_chunk"))
    first = F.col("_chunk") * COPY_CHUNK
    copies = chunks.select(
        *cols, "_wins",
        F.explode(F.sequence(first + 1, F.least(first + COPY_CHUNK, F.col("_copies")))).alias("_copy"))
    reason = (F.when(F.col("reason").isNull() & ~(F.col("_wins") & (F.col("_copy") == 1)),
                     F.lit("duplicate_event_id"))
              .otherwise(F.col("reason")))
    return copies.withColumn("reason", reason).select(*cols)


def used_columns(classified: DataFrame) -> DataFrame:
    """What the fact and the quarantine need of classified rows.

    A rejected row also keeps what was delivered, so that it can be judged
    again once more is known.
    """
    return classified.select(*USED_COLUMNS, F.when(F.col("reason").isNotNull(), F.struct(*RAW_COLUMNS)).alias("delivered"))


def fact_rows(classified: DataFrame, *more: str) -> DataFrame:
    """Accepted rows in the fact's shape, and `more` columns: click flag and time typed, denormalised columns dropped."""
    return classified.where(F.col("reason").isNull()).select(
        "event_id", "campaign_id", "user_id", "device",
        F.col("event_timestamp").alias("event_time"),
        "bid_amount", "ad_cost", "ad_revenue",
        click_flag(F.col("was_clicked")).alias("was_clicked"),
        parse_click_time(F.col("click_timestamp").cast("string")).alias("click_time"),
        "location", *more,
    ).select(*FACT_COLUMNS, *more)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Skipped rows with the raw event_id, campaign_name, user_id and the first broken rule."""
    return classified.where(F.col("reason").isNotNull()).select("event_id", "campaign_name", "user_id", "reason")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Skipped rows as they are stored: `rejected_rows` and the delivered columns."""
    return classified.where(F.col("reason").isNotNull()).select("event_id", "campaign_name", "user_id", "reason",
                                                                "delivered")


def ad_event_fact(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """The validated impression fact, one row per event_id."""
    return fact_rows(classify_events(events, campaigns, users))


def rejected_ad_events(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Every raw row the fact skips, with its reason."""
    return rejected_rows(classify_events(events, campaigns, users))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered two or more times: copies (rows) and versions (distinct rows).

    `events` holds the delivered values as they are (see read_ad_event_log_text),
    so versions compare all twenty columns exactly, null equal to null.
    versions = 1 means every copy is an exact re-send.  Both aggregation levels
    combine map-side: copies collapse into versions before the first shuffle
    (keyed on whole rows), and versions into ids before the second, so an id
    sent a great many times never lands in one task.
    """
    per_version = events.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy("event_id")
            .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("versions"))
            .where(F.col("copies") >= 2))


# The same results stated in DuckDB SQL, as bodies over the model in relational_model.sql.
AD_EVENT_FACT_SQL = "SELECT * FROM ad_events"
REJECTED_AD_EVENTS_SQL = "SELECT event_id, campaign_name, user_id, reason FROM rejected"
DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM ad_event_log GROUP BY ALL) AS v
GROUP BY event_id HAVING sum(n) >= 2"""
