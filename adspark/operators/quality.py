"""Data-quality checks over the relational model.

`constraint_violations` states every primary-key, unique, not-null, check,
enumeration, length and foreign-key rule of the eight tables as a data job:
one output row per (table, rule, key) that breaks it.  A check on a null
value passes, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.operators.lookup import lookup_join, missing_keys
from adspark.schemas import GENDERS

VIOLATION_COLUMNS = ["table_name", "rule", "key"]


def _key(cols: list[str]) -> Column:
    return F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                               for c in cols])


def _row_rules(df: DataFrame, table: str, key_cols: list[str], rules: dict[str, Column]) -> DataFrame:
    """Rows breaking any row-local rule: one output row per broken rule.

    All rules of a table are evaluated in one pass: an array of the names of
    the rules a row fails is built and exploded.  A rule whose condition is
    null (a check on a null value) passes.
    """
    flags = [F.when(F.coalesce(~cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                     _key(key_cols).alias("key"))


def _unique(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    """Keys held by more than one row (rows with a null key part are left to the not-null rules)."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    repeated = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), _key(cols).alias("key"))


def _with_parent_flags(df: DataFrame, refs: dict[str, tuple[DataFrame, str]]) -> tuple[DataFrame, dict[str, Column]]:
    """Attach, per foreign key column, whether its parent row is missing; returns the frame and FK rules."""
    rules = {}
    for col, (parent, parent_col) in refs.items():
        flag = f"_lacks_{col}"
        orphans = missing_keys(df, parent.select(F.col(parent_col).alias(col)), col)
        df = lookup_join(df, orphans.withColumn(flag, F.lit(True)), col, "left")
        rules[f"foreign_key:{col}"] = F.col(flag).isNull()
    return df, rules


def _not_null(cols: list[str]) -> dict[str, Column]:
    return {f"not_null:{c}": F.col(c).isNotNull() for c in cols}


def _length(col: str, limit: int) -> Column:
    return F.length(F.col(col)) <= limit


def _table_rules(df: DataFrame, table: str, key_cols: list[str], rules: dict[str, Column],
                 refs: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    flagged, fk_rules = _with_parent_flags(df, refs or {})
    return _row_rules(flagged, table, key_cols, {**rules, **fk_rules})


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violated rule of the eight relational tables: table_name, rule, key.

    Per table: one pass for all row-local rules (not-null, check, enumeration,
    length and foreign keys, looked up by the keys without a parent) and
    one aggregation per primary-key or unique rule.
    """
    adv, loc, intr = tables["advertisers"], tables["locations"], tables["interests"]
    camp, users, ev = tables["campaigns"], tables["users"], tables["ad_events"]
    ui, ci = tables["user_interests"], tables["campaign_interests"]
    parts = [
        _unique(adv, "advertisers", ["advertiser_id"], "primary_key"),
        _unique(adv, "advertisers", ["advertiser_name"], "unique:advertiser_name"),
        _table_rules(adv, "advertisers", ["advertiser_id"], {
            **_not_null(["advertiser_id", "advertiser_name"]),
            "length:advertiser_name": _length("advertiser_name", 100)}),
        _unique(loc, "locations", ["location_id"], "primary_key"),
        _unique(loc, "locations", ["location_name"], "unique:location_name"),
        _table_rules(loc, "locations", ["location_id"], {
            **_not_null(["location_id", "location_name"]),
            "length:location_name": _length("location_name", 100)}),
        _unique(intr, "interests", ["interest_id"], "primary_key"),
        _unique(intr, "interests", ["interest_name"], "unique:interest_name"),
        _table_rules(intr, "interests", ["interest_id"], {
            **_not_null(["interest_id"]), "length:interest_name": _length("interest_name", 50)}),
        _unique(camp, "campaigns", ["campaign_id"], "primary_key"),
        _table_rules(camp, "campaigns", ["campaign_id"], {
            **_not_null(["campaign_id", "campaign_name"]),
            "length:campaign_name": _length("campaign_name", 100),
            "check:budget_non_negative": F.col("budget") >= 0,
            "check:remaining_budget_non_negative": F.col("remaining_budget") >= 0,
            "check:targeting_age_min_non_negative": F.col("targeting_age_min") >= 0,
            "check:targeting_age_max_at_most_120": F.col("targeting_age_max") <= 120,
            "length:ad_slot_size": _length("ad_slot_size", 50),
        }, {"advertiser_id": (adv, "advertiser_id"), "targeting_location_id": (loc, "location_id")}),
        _unique(users, "users", ["user_id"], "primary_key"),
        _table_rules(users, "users", ["user_id"], {
            **_not_null(["user_id", "gender"]),
            "check:age_between_1_and_119": (F.col("age") > 0) & (F.col("age") < 120),
            "enum:gender": F.col("gender").isin(*GENDERS),
        }, {"location_id": (loc, "location_id")}),
        _unique(ev, "ad_events", ["event_id"], "primary_key"),
        _table_rules(ev, "ad_events", ["event_id"], {
            **_not_null(["event_id", "campaign_id", "user_id", "was_clicked"]),
            "length:event_id": _length("event_id", 36),
            "length:device": _length("device", 50),
            "check:bid_amount_non_negative": F.col("bid_amount") >= 0,
            "check:ad_cost_non_negative": F.col("ad_cost") >= 0,
            "check:ad_revenue_non_negative": F.col("ad_revenue") >= 0,
        }, {"campaign_id": (camp, "campaign_id"), "user_id": (users, "user_id")}),
        _unique(ui, "user_interests", ["user_id", "interest_id"], "primary_key"),
        _table_rules(ui, "user_interests", ["user_id", "interest_id"], {},
                     {"user_id": (users, "user_id"), "interest_id": (intr, "interest_id")}),
        _unique(ci, "campaign_interests", ["campaign_id", "interest_id"], "primary_key"),
        _table_rules(ci, "campaign_interests", ["campaign_id", "interest_id"], {},
                     {"campaign_id": (camp, "campaign_id"), "interest_id": (intr, "interest_id")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def _measure(df: DataFrame, check: str, side: str, value: Column) -> DataFrame:
    return df.agg(value.cast("decimal(38,2)").alias("value")).select(
        F.lit(check).alias("check_name"), F.lit(side).alias("side"), "value")


def load_reconciliation(raw_rows: DataFrame, fact: DataFrame, rejected: DataFrame, campaign_daily: DataFrame,
                        user_clicks: DataFrame, advertiser_daily: DataFrame, advertiser_totals: DataFrame) -> DataFrame:
    """Three agreement checks between the load and the rollups: check_name, left_value, right_value, agrees.

    Each side is a single-row aggregate; the sides are stacked and paired by
    check name, so no table is joined to another.
    """
    rows = F.count(F.lit(1))
    parts = [
        _measure(raw_rows, "events_accounted", "left", rows),
        _measure(fact, "events_accounted", "right", rows),
        _measure(rejected, "events_accounted", "right", rows),
        _measure(campaign_daily, "clicks_agree", "left", F.sum("clicks")),
        _measure(user_clicks, "clicks_agree", "right", F.sum("clicks")),
        _measure(advertiser_daily, "spend_agrees", "left", F.sum("total_spend")),
        _measure(advertiser_totals, "spend_agrees", "right", F.sum("total_spend")),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    paired = stacked.groupBy("check_name").agg(
        F.sum(F.when(F.col("side") == "left", F.col("value"))).cast("decimal(38,2)").alias("left_value"),
        F.sum(F.when(F.col("side") == "right", F.col("value"))).cast("decimal(38,2)").alias("right_value"))
    agrees = F.coalesce(F.col("left_value") == F.col("right_value"),
                        F.col("left_value").isNull() & F.col("right_value").isNull())
    return paired.withColumn("agrees", agrees)
