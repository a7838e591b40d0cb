"""Hand-made edge cases of reports, documents, rollups and summaries."""

import datetime as dt

from adspark.operators import documents, merges, reports, rollups, summaries
from adspark.plans.model import RelationalModel
from rows import T0, campaign, catalog_df, event, events_df, profile, profiles_df


def _model(spark, raw, profiles=None, catalog=None):
    return RelationalModel(events_df(spark, raw), profiles_df(spark, profiles or [profile(1)]),
                           catalog_df(spark, catalog or [campaign()]))


def test_ctr_roundings(spark):
    raw = [event(f"e{i}", clicked="True" if i == 0 else "False") for i in range(32)]
    m = _model(spark, raw)
    assert reports.device_ctr(m.fact).collect()[0].ctr_percent == 3.13
    assert rollups.campaign_daily_performance(m.fact).collect()[0].ctr == 3.125
    assert summaries.campaign_summary(m.fact, m.campaigns).collect()[0].ctr == 0.0312


def test_device_ctr_example(spark):
    raw = [event(f"e{i}", clicked="True" if i < 34 else "False") for i in range(729)]
    assert reports.device_ctr(_model(spark, raw).fact).collect()[0].ctr_percent == 4.66


def test_cost_efficiency_examples(spark):
    raw = [event("a1", cost="1.00", clicked="True"), event("a2", cost="1.00"), event("a3", cost="0.99"),
           event("b1", campaign="Campaign_2", cost="0.40")]
    m = _model(spark, raw, catalog=[campaign(), campaign(name="Campaign_2")])
    got = [(r.campaign_name, r.cpc, r.cpm) for r in reports.campaign_cost_efficiency(m.fact, m.campaigns).collect()]
    assert got == [("Campaign_2", None, 400.0), ("Campaign_1", 2.99, 996.67)]


def test_window_end_is_inclusive_midnight(spark):
    end = dt.datetime(2025, 3, 31)
    raw = [event("in", ts=end), event("out", ts=end + dt.timedelta(seconds=1))]
    m = _model(spark, raw)
    assert [r.impressions for r in reports.top_campaigns_by_ctr(m.fact, m.campaigns, m.advertisers).collect()] == [1]


def test_budget_threshold_is_strict_and_unrounded(spark):
    cat = [campaign("C1", budget="100.00", remaining="20.00"), campaign("C2", budget="100.00", remaining="19.99"),
           campaign("C3", budget="0.00", remaining="0.00"), campaign("C4", budget="100.00", remaining="-5.00")]
    m = _model(spark, [event(campaign="C1")], catalog=cat)
    got = [(r.campaign_name, r.percent_spent) for r in reports.budget_consumption(m.campaigns).collect()]
    assert got == [("C4", 105.0), ("C2", 80.01)]


def test_ties_go_to_lower_campaign_id(spark):
    cat = [campaign(f"Campaign_{i}") for i in range(1, 7)]
    raw = [event(f"e{i}", campaign=f"Campaign_{i}", clicked="True") for i in range(1, 7)]
    m = _model(spark, raw, catalog=cat)
    got = [r.campaign_id for r in reports.top_campaigns_by_ctr(m.fact, m.campaigns, m.advertisers).collect()]
    assert got == [1, 2, 3, 4, 5]


def test_sessions_split_by_calendar_day(spark):
    d = dt.datetime(2025, 3, 10)
    raw = [event("a", ts=d.replace(hour=23, minute=59)), event("b", ts=d + dt.timedelta(days=1, minutes=1)),
           event("c", ts=d.replace(minute=1)), event("d", device=None), event("e", user=2)]
    imp = documents.engagement_impressions(events_df(spark, raw), profiles_df(spark, [profile(1)]))
    got = sorted((r.session_id, r.clicks) for r in documents.last_user_sessions(imp).collect())
    assert got == [("Mobile_2025-03-10", 0), ("Mobile_2025-03-11", 0)]


def test_documents_flatten_back_to_impressions(spark):
    raw = [event(f"e{i}", ts=T0 + dt.timedelta(minutes=i), clicked="True" if i % 3 == 0 else "False")
           for i in range(10)] + [event("z", user=2, campaign="Campaign_404")]
    imp = documents.engagement_impressions(events_df(spark, raw), profiles_df(spark, [profile(1), profile(2)]))
    docs = documents.session_documents(imp, part_size=3)
    assert docs.count() == 5
    for r in docs.collect():
        stamps = [i.timestamp for i in r.impressions]
        assert stamps == sorted(stamps)
    back = sorted(tuple(r) for r in documents.flatten_session_documents(docs).collect())
    assert back == sorted(tuple(r) for r in imp.collect())
    users = documents.user_documents(imp, profiles_df(spark, [profile(1), profile(2, interests=None)])).collect()
    assert sorted((u.user_id, list(u.interests)) for u in users) == [(1, ["Gaming", "Travel"]), (2, [])]


def test_hourly_clicks_merge_same_hour_across_days(spark):
    as_of = dt.datetime(2025, 4, 30)
    raw = [event("a", ts=as_of.replace(hour=3, minute=10), clicked="True"),
           event("b", ts=as_of.replace(day=29, hour=3, minute=10), clicked="True"),
           event("c", ts=as_of.replace(day=27), clicked="True")]
    imp = documents.engagement_impressions(events_df(spark, raw), profiles_df(spark, [profile(1)]))
    got = [(r.hour, r.clicks) for r in documents.hourly_campaign_clicks(imp, as_of, 48).collect()]
    assert got == [(3, 2)]


def test_fatigue_needs_five_unclicked(spark):
    raw = ([event(f"a{i}", campaign="A") for i in range(4)] + [event(f"b{i}", campaign="B") for i in range(5)]
           + [event(f"c{i}", campaign="C", clicked="True" if i == 0 else "False") for i in range(5)])
    imp = documents.engagement_impressions(events_df(spark, raw), profiles_df(spark, [profile(1)]))
    assert [(r.campaign_name, r.total_impressions) for r in documents.ad_fatigue_pairs(imp).collect()] == [("B", 5)]


def test_history_keeps_greatest_event_id_per_instant(spark):
    m = _model(spark, [event("a", clicked="True"), event("b")])
    rows = rollups.user_engagement_history(m.fact).collect()
    assert len(rows) == 1 and rows[0].ad_clicked is False


def test_region_rollup_needs_target_country(spark):
    cat = [campaign("C1", targeting="Gaming"), campaign("C2", targeting="Gaming, USA")]
    m = _model(spark, [event("a", campaign="C1"), event("b", campaign="C2")], catalog=cat)
    assert rollups.advertiser_daily_spend(m.fact, m.campaigns).collect()[0].total_spend == 2
    got = rollups.advertiser_region_spend(m.fact, m.campaigns, m.locations).collect()
    assert [(r.region_name, float(r.total_spend)) for r in got] == [("USA", 1.0)]


def test_summaries_zero_fill_and_unknown_ids(spark):
    cat = [campaign("C1"), campaign("C2", advertiser="Advertiser_2")]
    m = _model(spark, [event("a", campaign="C1", clicked="True")], catalog=cat)
    got = {r.campaign_id: (r.clicks, r.impressions, r.ctr, float(r.spend))
           for r in summaries.campaign_summary(m.fact, m.campaigns).collect()}
    assert sorted(got.values()) == [(0, 0, 0.0, 0.0), (1, 1, 1.0, 1.0)]
    assert summaries.campaign_summary(m.fact, m.campaigns, campaign_id=99).count() == 0
    spend = {r.advertiser_id: float(r.total_spend)
             for r in summaries.advertiser_summary(m.fact, m.campaigns, m.advertisers).collect()}
    assert sorted(spend.values()) == [0.0, 1.0]
    assert summaries.user_recent_clicks(m.fact, user_id=2).count() == 0


def test_recent_clicks_newest_first(spark):
    raw = [event(f"e{i:02d}", ts=T0 + dt.timedelta(minutes=i % 5), clicked="True") for i in range(12)]
    got = summaries.user_recent_clicks(_model(spark, raw).fact, n=4).collect()[0].engagements
    assert [e.event_time for e in got] == sorted([e.event_time for e in got], reverse=True)
    assert len(got) == 4


def test_insert_keeps_and_upsert_replaces(spark):
    existing = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new", 2), (2, "b1", 1), (2, "b2", 2)], "k int, v string, o int")
    ins = sorted(tuple(r) for r in merges.insert_missing(existing, incoming, ["k"], ["o"]).collect())
    ups = sorted(tuple(r) for r in merges.upsert_by_key(existing, incoming, ["k"], ["o"]).collect())
    assert ins == [(1, "old"), (2, "b1")]
    assert ups == [(1, "new"), (2, "b1")]
    assert sorted(tuple(r) for r in merges.upsert_by_key(
        merges.upsert_by_key(existing, incoming, ["k"], ["o"]), incoming, ["k"], ["o"]).collect()) == ups
