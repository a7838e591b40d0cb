"""Impressions and advertiser pairs stay where they are while smaller tables are looked up, whatever the session's broadcast limit."""

import pytest

from adspark.operators import audience, events, quality
from adspark.operators.lookup import missing_keys, stored_lookup
from adspark.plans.model import RelationalModel
from adspark.session import materialize
from rows import campaign, catalog_df, event, events_df, profile, profiles_df


@pytest.fixture
def no_broadcasts(spark):
    """A session that broadcasts nothing by itself, as with lookups beyond its limit."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark
    spark.conf.set(name, limit)


def _moves_for_joins(df):
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def _model(spark):
    return RelationalModel(
        events_df(spark, [event("a"), event("b", user=2), event("c", user=3), event("d", campaign="None"),
                          event("e", campaign="Campaign_2")]),
        profiles_df(spark, [profile(1), profile(2)]),
        catalog_df(spark, [campaign(), campaign("Campaign_2", "Advertiser_2")]), materialize_events=True)


def test_impressions_are_judged_where_they_are(no_broadcasts):
    m = _model(no_broadcasts)
    judged = events.precheck_reason(m.raw_events, m.campaigns, m.users)
    assert not _moves_for_joins(judged)
    assert {r.event_id: r.reason for r in judged.collect()} == {
        "a": None, "b": None, "c": "unknown_user", "d": "unknown_campaign", "e": None}


def test_foreign_keys_are_checked_where_the_rows_are(no_broadcasts):
    tables = {name: materialize(df) for name, df in _model(no_broadcasts).tables().items()}
    tables["users"] = tables["users"].where("user_id = 1")
    found = quality.constraint_violations(tables)
    assert not _moves_for_joins(found)
    assert {tuple(r) for r in found.where("table_name = 'ad_events'").collect()} == {
        ("ad_events", "foreign_key:user_id", "event_id=b")}


def test_advertiser_pairs_are_not_moved_for_the_size_of_audiences(no_broadcasts):
    m = _model(no_broadcasts)
    shared = audience.advertiser_audience_overlap(m.fact, m.campaigns)
    assert not _moves_for_joins(shared)
    assert [tuple(r) for r in shared.collect()] == [(1, 2, 1, 2, 1, 0.5)]


def test_large_lookups_are_left_to_the_session(no_broadcasts):
    rows, few = no_broadcasts.range(9), no_broadcasts.range(3)
    assert not _moves_for_joins(rows.join(stored_lookup(few, small_rows=3), "id"))
    large = rows.join(stored_lookup(few, small_rows=2), "id")
    assert _moves_for_joins(large) and large.count() == 3


def test_missing_keys(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    assert [r.k for r in missing_keys(rows, spark.createDataFrame([(1,), (1,), (None,)], "k int"), "k").collect()] == [2]
