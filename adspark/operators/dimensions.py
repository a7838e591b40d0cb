"""Dimensions and bridge tables of the relational model.

Names are compared exactly everywhere (case and white space matter).  Ids are
dense and stable for a given input: names are numbered from 1 in ascending
order of (character length, name in binary order), so `Advertiser_9` comes
before `Advertiser_10`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.functions.targeting import (
    target_age_max,
    target_age_min,
    target_country,
    target_interests,
)
from adspark.functions.text import split_tokens
from adspark.operators.ids import number_rows
from adspark.operators.lookup import lookup_join
from adspark.schemas import CAMPAIGN_COLUMNS, GENDERS, USER_COLUMNS


def _numbered_names(names: DataFrame, name_col: str, id_col: str) -> DataFrame:
    distinct = names.where(F.col(name_col).isNotNull()).distinct()
    keyed = distinct.withColumn("_len", F.length(name_col))
    return number_rows(keyed, ["_len", name_col], id_col).select(id_col, name_col)


def delivered_names(events: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct advertiser, location and interest names of a delivery: (dimension, name).

    The impression log, the largest input, is scanned once for both its
    advertiser and location names.
    """
    from_events = events.select(
        F.explode(F.array(
            F.struct(F.lit("advertiser").alias("dimension"), F.col("advertiser_name").alias("name")),
            F.struct(F.lit("location").alias("dimension"), F.col("location").alias("name")))).alias("n")
    ).select("n.*")
    from_profiles = profiles.select(
        F.explode(F.array_union(
            F.array(F.struct(F.lit("location").alias("dimension"), F.col("location").alias("name"))),
            F.transform(split_tokens(F.col("interests")),
                        lambda t: F.struct(F.lit("interest").alias("dimension"), t.alias("name"))))).alias("n")
    ).select("n.*")
    from_catalog = catalog.select(
        F.explode(F.array_union(
            F.array(F.struct(F.lit("advertiser").alias("dimension"), F.col("advertiser_name").alias("name"))),
            F.transform(target_interests(F.col("targeting_criteria")),
                        lambda t: F.struct(F.lit("interest").alias("dimension"), t.alias("name"))))).alias("n")
    ).select("n.*")
    return (from_events.unionByName(from_profiles).unionByName(from_catalog)
            .where(F.col("name").isNotNull()).distinct())


def _numbered(names: DataFrame) -> DataFrame:
    return number_rows(names.withColumn("_len", F.length("name")), ["_len", "name"], "id",
                       group_col="dimension").select("dimension", "id", "name")


def name_dimensions(events: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Advertiser, location and interest names numbered together: (dimension, id, name).

    Each dimension is numbered from 1 by (length, name), all three by one job.
    """
    return _numbered(delivered_names(events, profiles, catalog))


def new_names(known: DataFrame, names: DataFrame) -> DataFrame:
    """Ids for the (dimension, name) that `known` (dimension, id, name) lacks, after each dimension's highest id."""
    highest = known.groupBy("dimension").agg(F.max("id").alias("_highest"))
    numbered = _numbered(names.join(known, ["dimension", "name"], "left_anti"))
    # One row per dimension.
    return numbered.join(F.broadcast(highest), "dimension", "left").select(
        "dimension", (F.col("id") + F.coalesce("_highest", F.lit(0))).alias("id"), "name")


def pick_dimension(names: DataFrame, dimension: str, id_col: str, name_col: str) -> DataFrame:
    """One dimension out of `name_dimensions`."""
    return names.where(F.col("dimension") == F.lit(dimension)).select(
        F.col("id").alias(id_col), F.col("name").alias(name_col))


def parse_campaign_targeting(catalog: DataFrame) -> DataFrame:
    """Split each catalog row's targeting text into an age range, a country and interests.

    One row per catalog row.  Ages come from the first 'Age <n>-<m>', the country
    is the first listed country found as a substring (list order), and interests
    are the remaining comma tokens.  Null or empty text gives nulls and [].
    """
    text = F.col("targeting_criteria")
    return catalog.select(
        "campaign_name", "targeting_criteria",
        target_age_min(text).alias("age_min"),
        target_age_max(text).alias("age_max"),
        target_country(text).alias("country"),
        target_interests(text).alias("interests"),
    )


def advertiser_dimension(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct non-null advertiser name in impressions or the catalog, with an id."""
    names = events.select("advertiser_name").unionByName(catalog.select("advertiser_name"))
    return _numbered_names(names, "advertiser_name", "advertiser_id")


def location_dimension(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Every distinct non-null user home country or impression location, with an id.

    Targeting countries of the catalog are not a source.
    """
    names = (profiles.select(F.col("location").alias("location_name"))
             .unionByName(events.select(F.col("location").alias("location_name"))))
    return _numbered_names(names, "location_name", "location_id")


def interest_dimension(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct interest from user interest lists and parsed campaign targeting, with an id."""
    user_names = profiles.select(F.explode(split_tokens(F.col("interests"))).alias("interest_name"))
    campaign_names = catalog.select(
        F.explode(target_interests(F.col("targeting_criteria"))).alias("interest_name"))
    return _numbered_names(user_names.unionByName(campaign_names), "interest_name", "interest_id")


def valid_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows whose age is null or within 1..119; other rows are skipped."""
    return profiles.where(F.col("age").isNull() | F.col("age").between(1, 119))


def clean_gender(col) -> F.Column:
    """Gender kept only when exactly one of the enumerated values, else null."""
    return F.when(col.isin(*GENDERS), col)


def user_dimension(profiles: DataFrame, locations: DataFrame) -> DataFrame:
    """One validated profile per user, home location resolved to an id.

    Per user the first valid row wins, ordered by (age, gender, location,
    interests, signup_date) ascending with nulls first.  The choice is an
    aggregate (min over a struct), so it combines map-side before the shuffle.
    """
    first = (valid_profiles(profiles)
             .groupBy("user_id")
             .agg(F.min(F.struct("age", "gender", "location", "interests", "signup_date")).alias("p")))
    chosen = first.select(
        "user_id", F.col("p.age").alias("age"), clean_gender(F.col("p.gender")).alias("gender"),
        F.col("p.location").alias("location_name"), F.col("p.signup_date").alias("signup_date"))
    resolved = lookup_join(chosen, locations, "location_name", "left")
    return resolved.select(*USER_COLUMNS)


def user_interest_bridge(profiles: DataFrame, users: DataFrame, interests: DataFrame) -> DataFrame:
    """Distinct (user_id, interest_id) from every valid profile row of a loaded user."""
    tokens = (valid_profiles(profiles)
              .select("user_id", F.explode(split_tokens(F.col("interests"))).alias("interest_name"))
              .distinct())
    loaded = lookup_join(tokens, users.select("user_id"), "user_id", "left_semi")
    return lookup_join(loaded, interests, "interest_name", "inner").select("user_id", "interest_id").distinct()


def campaign_rows(catalog: DataFrame, advertisers: DataFrame, locations: DataFrame) -> DataFrame:
    """Catalog rows numbered as campaigns, with parsed targeting and resolved ids.

    Every catalog row gets its own id, repeated names and repeated rows
    included, numbered in ascending order of (name length, name and then every
    other catalog column), nulls first.  Rows breaking checks are kept.
    """
    order = ["_len", "campaign_name", "advertiser_name", "campaign_start_date", "campaign_end_date",
             "targeting_criteria", "ad_slot_size", "budget", "remaining_budget"]
    numbered = number_rows(catalog.withColumn("_len", F.length("campaign_name")), order, "campaign_id")
    text = F.col("targeting_criteria")
    parsed = numbered.select(
        "campaign_id", "campaign_name", "advertiser_name",
        F.col("campaign_start_date").alias("start_date"), F.col("campaign_end_date").alias("end_date"),
        "budget", "remaining_budget", "targeting_criteria", "ad_slot_size",
        target_age_min(text).alias("targeting_age_min"),
        target_age_max(text).alias("targeting_age_max"),
        target_country(text).alias("targeting_country"),
        target_interests(text).alias("targeting_interests"),
    )
    with_adv = lookup_join(parsed, advertisers, "advertiser_name", "left")
    target_locations = locations.select(F.col("location_name").alias("targeting_country"),
                                        F.col("location_id").alias("targeting_location_id"))
    return lookup_join(with_adv, target_locations, "targeting_country", "left")


def campaign_dimension(rows: DataFrame) -> DataFrame:
    """The campaigns table: declared columns of `campaign_rows`."""
    return rows.select(*CAMPAIGN_COLUMNS)


def campaign_interest_bridge(rows: DataFrame, interests: DataFrame) -> DataFrame:
    """Distinct (campaign_id, interest_id) for the interests named in each campaign's targeting."""
    named = rows.select("campaign_id", F.explode("targeting_interests").alias("interest_name"))
    return lookup_join(named, interests, "interest_name", "inner").select("campaign_id", "interest_id").distinct()


# The same tables stated in DuckDB SQL, as bodies over the model in relational_model.sql.
PARSE_CAMPAIGN_TARGETING_SQL = "SELECT campaign_name, targeting_criteria, age_min, age_max, country, interests FROM cat"
ADVERTISER_DIMENSION_SQL = "SELECT advertiser_id, advertiser_name FROM advertisers"
LOCATION_DIMENSION_SQL = "SELECT location_id, location_name FROM locations"
INTEREST_DIMENSION_SQL = "SELECT interest_id, interest_name FROM interests"
USER_DIMENSION_SQL = "SELECT user_id, age, gender, location_id, signup_date FROM users"
USER_INTEREST_BRIDGE_SQL = "SELECT user_id, interest_id FROM user_interests"
CAMPAIGN_DIMENSION_SQL = """
SELECT campaign_id, advertiser_id, campaign_name, start_date, end_date, budget, remaining_budget,
       targeting_age_min, targeting_age_max, targeting_location_id, ad_slot_size
FROM campaigns"""
CAMPAIGN_INTEREST_BRIDGE_SQL = "SELECT campaign_id, interest_id FROM campaign_interests"
