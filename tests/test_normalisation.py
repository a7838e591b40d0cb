"""Hand-made edge cases of parsing, ids, validation and the fact rules."""

import datetime as dt

from pyspark.sql import functions as F

from adspark.functions.text import click_flag, parse_click_time, split_tokens
from adspark.operators import dimensions, events
from adspark.operators.ids import number_rows
from adspark.plans.model import RelationalModel
from rows import T0, campaign, catalog_df, event, events_df, profile, profiles_df


def _parse(spark, texts):
    cat = catalog_df(spark, [campaign(name=f"C{i}", targeting=t) for i, t in enumerate(texts)])
    got = dimensions.parse_campaign_targeting(cat).orderBy("campaign_name").collect()
    return [(r.age_min, r.age_max, r.country, list(r.interests)) for r in got]


def test_targeting_parse(spark):
    got = _parse(spark, ["Age 18-35, Gaming, USA", "Gaming, India, UK", "Age 20-30, Agencies, France", "UKULELE",
                         None, "\tGaming,,  Travel ,", "Age 18-35", "", "Age 1-200, age 5-6, Agencies, Age, Age:5"])
    assert got == [
        (18, 35, "USA", ["Gaming"]),
        (None, None, "UK", ["Gaming"]),
        (20, 30, None, ["France"]),
        (None, None, "UK", ["UKULELE"]),
        (None, None, None, []),
        (None, None, None, ["Gaming", "Travel"]),
        (18, 35, None, []),
        (None, None, None, []),
        (1, 200, None, ["age 5-6"]),
    ]


def test_click_flag_and_time(spark):
    flags = ["True", "TRUE", "true", "1", "yes", "", None, "False", "true "]
    df = spark.createDataFrame([(f,) for f in flags], "f string")
    assert [r[0] for r in df.select(click_flag(F.col("f"))).collect()] == [
        True, True, True, False, False, False, False, False, False]
    times = ["2025-03-01 10:00:00", "N/A", "", None, "2025-02-30 10:00:00", "2025-03-01T10:00:00", "2025-03-01"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] for r in df.select(parse_click_time(F.col("t"))).collect()] == [
        dt.datetime(2025, 3, 1, 10, 0, 0), None, None, None, None, None, None]


def test_tokens_drop_empties_and_tabs(spark):
    df = spark.createDataFrame([("a,, b",), ("\tx ,y,",), (None,), ("",)], "s string")
    assert [list(r[0]) for r in df.select(split_tokens(F.col("s"))).collect()] == [["a", "b"], ["x", "y"], [], []]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    got = number_rows(df, ["k"], "rid", num_partitions=7).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, 1001))
    assert [r.k for r in got] == list(range(1000))


def test_dimension_ids_by_length_then_name(spark):
    ev = events_df(spark, [event(advertiser="Advertiser_10"), event(advertiser="Advertiser_9"),
                           event(advertiser=None), event(advertiser=" Advertiser_9")])
    cat = catalog_df(spark, [campaign(advertiser="Advertiser_2")])
    got = [(r.advertiser_id, r.advertiser_name)
           for r in dimensions.advertiser_dimension(ev, cat).orderBy("advertiser_id").collect()]
    assert got == [(1, "Advertiser_2"), (2, "Advertiser_9"), (3, " Advertiser_9"), (4, "Advertiser_10")]


def test_user_ages_and_first_profile(spark):
    prof = profiles_df(spark, [profile(1, 0), profile(2, 1), profile(3, 119), profile(4, 120), profile(5, None),
                               profile(6, 40, "F"), profile(7, 50, "Female"), profile(7, 20, "male"),
                               profile(8, -1), profile(8, 150)])
    locs = dimensions.location_dimension(prof, events_df(spark, [event()]))
    users = {r.user_id: r for r in dimensions.user_dimension(prof, locs).collect()}
    assert sorted(users) == [2, 3, 5, 6, 7]
    assert users[6].gender is None
    assert users[7].age == 20 and users[7].gender is None


def test_fact_rules_and_reasons(spark):
    later = T0 + dt.timedelta(hours=1)
    raw = [
        event("a", campaign="Campaign_404"),                      # unknown campaign
        event("b", user=99),                                      # unknown user
        event("c", user=None),                                    # null user
        event("d", cost="-1.00"),                                 # negative cost
        event("e", ts=None),                                      # no impression time
        event("f", ts=later, clicked="TRUE"), event("f", ts=T0, clicked="yes"),   # earliest wins
        event("g"), event("g"), event("g"),                       # exact re-sends
        event("h", campaign="campaign_1"),                        # case differs: unknown
        event("i", cost=None),                                    # null amounts pass
    ]
    model = RelationalModel(events_df(spark, raw), profiles_df(spark, [profile(1)]),
                            catalog_df(spark, [campaign()]))
    fact = {r.event_id: r for r in model.fact.collect()}
    rejected = sorted((r.event_id, r.reason) for r in model.rejected.collect())
    assert sorted(fact) == ["f", "g", "i"]
    assert fact["f"].event_time == T0 and fact["f"].was_clicked is False
    assert rejected == [("a", "unknown_campaign"), ("b", "unknown_user"), ("c", "unknown_user"),
                        ("d", "invalid_value"), ("e", "invalid_value"), ("f", "duplicate_event_id"),
                        ("g", "duplicate_event_id"), ("g", "duplicate_event_id"), ("h", "unknown_campaign")]
    assert len(fact) + len(rejected) == len(raw)


def test_hot_event_id_resolves_like_a_full_ranking(spark, monkeypatch):
    # A small expansion chunk so the copies of one version span several chunks.
    monkeypatch.setattr(events, "COPY_CHUNK", 4)
    early, late = T0 - dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=5)
    raw = ([event("hot", ts=late)] * 25 + [event("hot", ts=early, cost="2.00")] * 7
           + [event("hot", ts=early, cost="1.00")] * 9 + [event("hot", ts=T0 - dt.timedelta(hours=1), cost="-1.00")] * 3
           + [event(None, ts=late), event(None, ts=early), event(None, ts=early)]
           + [event(f"u{i}", ts=T0 + dt.timedelta(seconds=i)) for i in range(5)])
    model = RelationalModel(events_df(spark, raw), profiles_df(spark, [profile(1)]),
                            catalog_df(spark, [campaign()]))
    got = sorted(((r.event_id or ""), r.reason or "") for r in model.classified_events.collect())
    fact = {r.event_id: r for r in model.fact.collect()}

    # Brute force: per id, rows passing the row rules ranked by (time, whole row); the first wins.
    expected = []
    by_id = {}
    for row in raw:
        by_id.setdefault(row[0], []).append(row)
    for event_id, rows in by_id.items():
        valid = sorted((r for r in rows if r[14] >= 0), key=lambda r: (r[12], tuple("" if v is None else v for v in r)))
        expected += [((event_id or ""), "invalid_value") for r in rows if r[14] < 0]
        expected += [((event_id or ""), "")] + [((event_id or ""), "duplicate_event_id")] * (len(valid) - 1)
    assert got == sorted(expected)
    assert fact["hot"].event_time == early and str(fact["hot"].ad_cost) == "1.00"
    assert fact[None].event_time == early
    assert len(got) == len(raw)


def test_repeated_campaign_name_resolves_to_highest_id(spark):
    cat = catalog_df(spark, [campaign(budget="100.00"), campaign(budget="200.00")])
    model = RelationalModel(events_df(spark, [event("x")]), profiles_df(spark, [profile(1)]), cat)
    ids = {r.budget: r.campaign_id for r in model.campaigns.collect()}
    assert sorted(ids.values()) == [1, 2]
    assert [r.campaign_id for r in model.fact.collect()] == [max(ids.values())]


def test_duplicate_report_tells_resends_from_versions(spark, scratch):
    from adspark.sources.readers import read_ad_event_log_text
    from adspark import schemas
    rows = [event("a"), event("a"), event("b"), event("b", cost="2.00"), event("c"),
            event("d", click_ts="N/A"), event("d", click_ts="")]
    raw = spark.createDataFrame(rows, schemas.AD_EVENT_LOG_RAW)
    raw.write.mode("errorifexists").parquet(f"{scratch}/log")
    log = read_ad_event_log_text(spark, f"{scratch}/log")
    got = sorted(tuple(r) for r in events.duplicate_event_report(log).collect())
    assert got == [("a", 2, 1), ("b", 2, 2), ("d", 2, 2)]


def test_constraint_violations_report_each_broken_rule(spark):
    from adspark.operators.quality import constraint_violations
    from rows import T0
    adv = spark.createDataFrame([(1, "A"), (1, "B"), (2, None)], "advertiser_id int, advertiser_name string")
    loc = spark.createDataFrame([(1, "USA")], "location_id int, location_name string")
    intr = spark.createDataFrame([(1, "x" * 51)], "interest_id int, interest_name string")
    from decimal import Decimal
    camp = spark.createDataFrame([(1, 9, "C1", None, None, Decimal("-1.00"), Decimal("5.00"), 10, 130, 1, "300x250")],
                                 "campaign_id int, advertiser_id int, campaign_name string, start_date date, "
                                 "end_date date, budget decimal(15,2), remaining_budget decimal(15,2), "
                                 "targeting_age_min int, targeting_age_max int, targeting_location_id int, "
                                 "ad_slot_size string")
    users = spark.createDataFrame([(1, 0, "Other", 2, None)],
                                  "user_id bigint, age int, gender string, location_id int, signup_date date")
    ev = spark.createDataFrame([("e", 7, 1, "Mobile", T0, None, None, None, True, None, "USA")],
                               "event_id string, campaign_id int, user_id bigint, device string, "
                               "event_time timestamp_ntz, bid_amount decimal(10,2), ad_cost decimal(10,2), "
                               "ad_revenue decimal(10,2), was_clicked boolean, click_time timestamp_ntz, "
                               "location string")
    ui = spark.createDataFrame([(1, 1), (1, 1)], "user_id bigint, interest_id int")
    ci = spark.createDataFrame([(1, 5)], "campaign_id int, interest_id int")
    got = {(r.table_name, r.rule) for r in constraint_violations({
        "advertisers": adv, "locations": loc, "interests": intr, "campaigns": camp, "users": users,
        "ad_events": ev, "user_interests": ui, "campaign_interests": ci}).collect()}
    assert got == {
        ("advertisers", "primary_key"), ("advertisers", "not_null:advertiser_name"),
        ("interests", "length:interest_name"),
        ("campaigns", "check:budget_non_negative"), ("campaigns", "check:targeting_age_max_at_most_120"),
        ("campaigns", "foreign_key:advertiser_id"),
        ("users", "check:age_between_1_and_119"), ("users", "enum:gender"), ("users", "foreign_key:location_id"),
        ("ad_events", "foreign_key:campaign_id"),
        ("user_interests", "primary_key"), ("campaign_interests", "foreign_key:interest_id"),
    }


def test_ties_compare_delivered_values(spark):
    """Two copies at one time: the delivered click text decides, not the time read from it."""
    from adspark import schemas
    from adspark.operators.events import ad_event_fact
    rows = [event(click_ts=text, clicked="True", device=device)
            for text, device in (("N/A", "Mobile"), ("2025-03-10 12:00:00", "Mobile"))]
    log = spark.createDataFrame(rows, schemas.AD_EVENT_LOG_RAW)
    campaigns = spark.createDataFrame([(1, "Campaign_1")], "campaign_id int, campaign_name string")
    fact = ad_event_fact(log, campaigns, spark.createDataFrame([(1,)], "user_id long")).collect()
    assert [str(r.click_time) for r in fact] == ["2025-03-10 12:00:00"]


def test_impressions_stay_where_they_are_while_users_are_looked_up(spark):
    """Many loaded users are no reason to move impressions: only the few unknown ids are looked up."""
    users = spark.range(20_000).withColumnRenamed("id", "user_id")
    campaigns = spark.createDataFrame([(1, "Campaign_1")], "campaign_id int, campaign_name string")
    rows = events_df(spark, [event("a", user=5), event("b", user=20_000), event("c", user=None), event("d", campaign="None")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        judged = events.precheck_reason(rows, campaigns, users)
        assert "SortMergeJoin" not in judged._jdf.queryExecution().executedPlan().toString()
        assert {r.event_id: r.reason for r in judged.collect()} == {
            "a": None, "b": "unknown_user", "c": "unknown_user", "d": "unknown_campaign"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
