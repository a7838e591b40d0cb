"""Jobs that bring later deliveries into the stored model, on hand-made rows with known results."""

import datetime as dt
from decimal import Decimal

import pytest

from adspark import schemas
from adspark.plans import jobs
from adspark.plans.model import RelationalModel
from rows import T0, campaign, catalog_df, event, profile, profiles_df
from test_jobs import _rollups_match, _same


def _events(spark, rows):
    return spark.createDataFrame(rows, schemas.AD_EVENT_LOG_RAW)


def _updates(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_PROFILE_UPDATES)


EARLIER, LATER, DAY = T0 - dt.timedelta(hours=1), T0 + dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture
def warehouse(spark, scratch):
    """Users 1 and 2, one campaign; impressions e1 and e2 are loaded, those of users 8 and 9 and of nobody wait."""
    events = _events(spark, [
        event("e1", user=1, clicked="True"), event("e2", user=2, ts=T0 + DAY), event("w1", user=9, ts=LATER),
        event("w1", user=9, ts=EARLIER), event("e1", user=9), event("w2", user=9, cost="-1.00"), event("w3", user=8),
        event("w4", user=None), event("x1", campaign="nowhere")])
    model = RelationalModel(events, profiles_df(spark, [profile(1), profile(2, interests="Tea")]),
                            catalog_df(spark, [campaign()]), materialize_events=True)
    jobs.store_model(model, scratch)
    jobs.load_daily_rollups(spark, scratch)
    return scratch


def _reasons(store):
    return sorted((r.event_id, r.user_id, r.reason) for r in store.read("rejected_ad_events").collect())


def test_profiles_and_interests_change_together(spark, warehouse):
    late, later = T0 + DAY, T0 + 2 * DAY
    store = jobs.apply_profile_delivery(spark, warehouse, _updates(spark, [
        profile(1, interests="Chess,\t Gaming ,,Chess") + (later,), profile(1, interests="Lost") + (late,),
        profile(3, interests=None) + (late,), profile(3, interests="Gaming") + (late,), profile(2, age=0) + (later,)]))
    got = {r.user_id: list(r.interests) for r in jobs.users_with_interests(store).collect()}
    assert got == {1: ["Chess", "Gaming"], 2: ["Tea"], 3: []}
    assert {r.interest_name: r.interest_id for r in store.read("interests").collect()} == {
        "Tea": 1, "Gaming": 2, "Travel": 3, "Chess": 4}


def test_rejected_events_are_replayed_once(spark, warehouse):
    loaded = jobs.Warehouse(spark, warehouse).read("ad_events")
    jobs.apply_profile_delivery(spark, warehouse, _updates(spark, [profile(9) + (LATER,)]))
    recovered = jobs.replay_rejected_events(spark, warehouse).collect()
    assert [(r.event_id, r.user_id, r.event_time) for r in recovered] == [("w1", 9, EARLIER)]
    store = jobs.Warehouse(spark, warehouse)
    assert _reasons(store) == [("e1", 9, "duplicate_event_id"), ("w1", 9, "duplicate_event_id"),
                               ("w2", 9, "invalid_value"), ("w3", 8, "unknown_user"), ("w4", None, "unknown_user"),
                               ("x1", 1, "unknown_campaign")]
    assert loaded.exceptAll(store.read("ad_events")).isEmpty() and store.read("ad_events").count() == 3
    _rollups_match(store)
    assert jobs.replay_rejected_events(spark, warehouse).isEmpty()
    assert _reasons(jobs.Warehouse(spark, warehouse)) == _reasons(store)


def test_next_delivery_keeps_ids(spark, warehouse):
    first = {(r.entity, r.id): (r.name, r.load_number) for r in jobs.entity_ids(spark, warehouse).collect()}
    delivery = (
        _events(spark, [event("n1", user=4, campaign="B", location="Peru"), event("e1", user=1), event("n2", user=1)]),
        profiles_df(spark, [profile(4, location="UK", interests="Tea, Go"), profile(1, interests="Go")]),
        catalog_df(spark, [campaign("B", advertiser="A"), campaign(), campaign("B", advertiser="A", budget="5.00")]))
    assert jobs.load_next_delivery(spark, warehouse, *delivery)
    ids = {(r.entity, r.id): (r.name, r.load_number) for r in jobs.entity_ids(spark, warehouse).collect()}
    assert {k: v for k, v in ids.items() if v[1] == 1} == first
    assert {k: v[0] for k, v in ids.items() if v[1] == 2} == {
        ("advertiser", 2): "A", ("location", 2): "UK", ("location", 3): "Peru", ("interest", 4): "Go",
        ("campaign", 2): "B", ("campaign", 3): "B", ("campaign", 4): "Campaign_1"}
    store = jobs.Warehouse(spark, warehouse)
    fact = {r.event_id: r.campaign_id for r in store.read("ad_events").collect()}
    assert fact == {"e1": 1, "e2": 1, "n1": 3, "n2": 4}
    assert store.read("users").count() == 3 and ("e1", 1, "duplicate_event_id") in _reasons(store)
    assert sorted(r.interest_id for r in store.read("user_interests").where("user_id = 1").collect()) == [2, 3, 4]
    _rollups_match(store)
    # The same rows in another order are the same delivery.
    assert not jobs.load_next_delivery(spark, warehouse, *[df.repartition(3) for df in delivery])
    assert jobs.Warehouse(spark, warehouse).number == store.number


def test_cost_corrections(spark, warehouse):
    sent = _events(spark, [event("e1", cost="7.50"), event("e2", user=2, ts=T0, cost="9.00"), event("new", cost="3.00")])
    day = T0.date()
    got = [tuple(r) for r in jobs.apply_cost_corrections(spark, warehouse, sent).collect()]
    assert got == [("e1", 1, day, Decimal("1.00"), Decimal("7.50"))]
    store = jobs.Warehouse(spark, warehouse)
    assert {r.event_id: str(r.ad_cost) for r in store.read("ad_events").collect()} == {"e1": "7.50", "e2": "1.00"}
    _rollups_match(store)
    assert jobs.apply_cost_corrections(spark, warehouse, sent).isEmpty()


def test_erased_users_leave_every_table(spark, warehouse):
    requests = spark.createDataFrame([(1,), (1,), (9,), (77,), (None,)], "user_id long")
    spend = jobs.read_rollup(spark, warehouse, "advertiser_daily_spend").collect()
    report = {r.table_name: (r.rows_erased, r.rows_left) for r in jobs.erase_users(spark, warehouse, requests).collect()}
    assert report == {"users": (1, 1), "user_interests": (2, 1), "ad_events": (1, 1), "rejected_events": (5, 2),
                      "user_documents": (0, 0), "user_engagement_history": (1, 1), "user_clicks_daily": (1, 1)}
    store = jobs.Warehouse(spark, warehouse)
    assert _reasons(store) == [("w3", 8, "unknown_user"), ("w4", None, "unknown_user")]
    assert [r.event_id for r in store.read("ad_events").collect()] == ["e2"]
    assert store.read("advertiser_daily_spend").collect() == spend
    again = jobs.erase_users(spark, warehouse, requests).collect()
    assert all(r.rows_erased == 0 and r.rows_left == report[r.table_name][1] for r in again)


def test_nightly_update_can_be_repeated(spark, warehouse):
    updates = _updates(spark, [profile(9) + (LATER,)])
    late = _events(spark, [event("l1", user=9, ts=T0 - DAY), event("e1", cost="5.00"), event("l2", user=5)])
    first = jobs.run_nightly_update(spark, warehouse, updates, late)
    assert sorted(r.event_id for r in first.read("ad_events").collect()) == ["e1", "e2", "l1", "w1"]
    _rollups_match(first)
    second = jobs.run_nightly_update(spark, warehouse, updates, late)
    for name in ("ad_events", "rejected_ad_events", "users", "user_interests"):
        assert _same(first.read(name), second.read(name))


def test_history_of_one_user_reads_one_bucket(spark, warehouse):
    rows = jobs.user_history(spark, warehouse, 1)
    assert [tuple(r) for r in rows.collect()] == [(1, T0, 1, True)]
    read = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(user_bucket" in read and "pmod(" not in read


def test_late_impressions_join_the_history_without_rewriting_it(spark, warehouse):
    """Stored files stay, except in a bucket where a late impression has the user and time of a stored one."""
    before = jobs.Warehouse(spark, warehouse).parts("user_engagement_history")
    jobs.apply_event_backfill(spark, warehouse, _events(spark, [event("l1", user=1, ts=LATER)]), "new times")
    store = jobs.Warehouse(spark, warehouse)
    after = store.parts("user_engagement_history")
    assert all(set(folders) <= set(after[bucket]) for bucket, folders in before.items())
    _rollups_match(store)
    jobs.apply_event_backfill(spark, warehouse, _events(spark, [event("l2", user=1, ts=T0)]), "a stored time")
    store = jobs.Warehouse(spark, warehouse)
    assert store.parts("user_engagement_history") != after and store.read("user_engagement_history").count() == 3
    _rollups_match(store)
