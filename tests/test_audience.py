"""Audience results on small facts whose answers are worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from adspark.operators import audience, recommendations
from rows import T0

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def _fact(spark, rows):
    """Rows of (event_id, campaign_id, user_id, event_time, cost, clicked, revenue)."""
    return spark.createDataFrame(
        [(e, c, u, t, cost and Decimal(cost), clicked, revenue and Decimal(revenue)) for e, c, u, t, cost, clicked, revenue in rows],
        "event_id string, campaign_id int, user_id long, event_time timestamp_ntz, ad_cost decimal(10,2), "
        "was_clicked boolean, ad_revenue decimal(10,2)")


def _campaigns(spark, rows):
    return spark.createDataFrame(
        [(c, a, low, high, place, budget and Decimal(budget)) for c, a, low, high, place, budget in rows],
        "campaign_id int, advertiser_id int, targeting_age_min int, targeting_age_max int, targeting_location_id int, "
        "budget decimal(15,2)")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_exposures_count_on_after_a_click(spark):
    fact = _fact(spark, [("b", 1, 1, T0, None, True, None), ("a", 1, 1, T0, None, False, None),
                         ("c", 1, 1, T0 + HOUR, None, True, None), ("d", 1, 2, T0, None, False, None),
                         ("e", 2, 1, T0, None, False, None)])
    assert _rows(audience.ctr_by_exposure(fact)) == [(1, 3, 0, 0.0), (2, 1, 1, 100.0), (3, 1, 1, 100.0)]


def test_retention_by_week(spark):
    monday = dt.datetime(2025, 3, 10)
    fact = _fact(spark, [(str(k), 1, u, monday + d * DAY, None, False, None)
                         for k, (u, d) in enumerate([(1, 0), (1, 6), (1, 7), (2, 3), (3, 7), (1, 21)])])
    first, second = monday.date(), (monday + 7 * DAY).date()
    assert _rows(audience.viewer_retention(fact)) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 3, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_budget_runs_out(spark):
    costs = ["6.00", "4.00", None, "3.00", "1.00"]
    fact = _fact(spark, [(f"e{k}", 1, 1, T0 + k * HOUR, c, False, None) for k, c in enumerate(costs)]
                 + [("x", 2, 1, T0, "5.00", False, None), ("y", 3, 1, T0, "5.00", False, None)])
    campaigns = _campaigns(spark, [(1, 1, None, None, None, "10.00"), (2, 1, None, None, None, "5.00"),
                                   (3, 1, None, None, None, None), (4, 1, None, None, None, "0.00")])
    assert _rows(audience.budget_exhaustion(fact, campaigns)) == [
        (1, Decimal("10.00"), T0 + 3 * HOUR, 2, Decimal("4.00"))]


def test_revenue_is_shared_with_earlier_ads(spark):
    fact = _fact(spark, [
        ("a1", 1, 1, T0, None, False, None), ("a2", 1, 1, T0 + HOUR, None, False, None),
        ("b", 2, 1, T0 + 7 * DAY, None, True, "9.00"), ("late", 1, 1, T0 + 7 * DAY + HOUR, None, False, None),
        ("early", 1, 1, T0 - HOUR, None, False, None), ("other", 3, 1, T0, None, True, "2.00"),
        ("nobody", 4, 1, T0, None, True, "5.00"), ("else", 1, 2, T0, None, False, None)])
    campaigns = _campaigns(spark, [(1, 1, *[None] * 4), (2, 1, *[None] * 4), (3, 2, *[None] * 4), (4, None, *[None] * 4)])
    got = _rows(audience.attribute_click_revenue(fact, campaigns))
    assert [r[:2] for r in got] == [(1, 0), (2, 9), (3, 2)]
    assert [r[2] for r in got] == pytest.approx([6, 3, 2])


def test_shared_audiences(spark):
    fact = _fact(spark, [(str(k), c, u, T0, None, False, None) for k, (c, u) in enumerate(
        [(1, 1), (1, 1), (2, 1), (2, 2), (1, 3), (3, 3), (4, 1), (5, 1), (5, 2)])])
    campaigns = _campaigns(spark, [(c, a, *[None] * 4) for c, a in [(1, 10), (2, 20), (3, 20), (4, None), (5, 30)]])
    assert _rows(audience.advertiser_audience_overlap(fact, campaigns)) == [
        (10, 20, 2, 2, 3, 2 / 3), (10, 30, 1, 2, 2, 1 / 3), (20, 30, 2, 3, 2, 2 / 3)]


def test_potential_reach(spark):
    users = spark.createDataFrame([(1, 20, 1), (2, 30, 1), (3, None, 1), (4, 40, None), (5, 30, 2)],
                                  "user_id long, age int, location_id int")
    likes = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (5, 8), (3, 7), (4, 9)], "user_id long, interest_id int")
    campaigns = _campaigns(spark, [
        (1, 1, None, None, None, None), (2, 1, 25, None, None, None), (3, 1, None, 30, 1, None),
        (4, 1, None, None, None, None), (5, 1, 20, 35, None, None), (6, 1, None, None, 3, None), (7, 1, 50, 40, None, None)])
    named = spark.createDataFrame([(4, 7), (4, 8), (5, 8)], "campaign_id int, interest_id int")
    fact = _fact(spark, [("a", 1, 4, T0, None, False, None), ("b", 5, 2, T0, None, False, None),
                         ("c", 5, 2, T0, None, False, None), ("d", 5, 1, T0, None, False, None)])
    assert _rows(audience.campaign_potential_reach(fact, campaigns, users, named, likes)) == [
        (1, 5, 1), (2, 3, 0), (3, 2, 0), (4, 4, 0), (5, 2, 1), (6, 0, 0), (7, 0, 0)]


def test_potential_reach_by_short_and_long_interest_lists(spark):
    """Made-up users and campaigns with up to eight of ten interests each, against every user checked by every campaign."""
    r = random.Random(3)
    people = {u: (r.choice([None, 20, 21]), r.choice([None, 1]), set(r.sample(range(10), r.randint(0, 8)))) for u in range(150)}
    wanted = {c: (r.choice([None, 21]), r.choice([None, 1]), set(r.sample(range(10), r.randint(0, 8)))) for c in range(1, 60)}
    got = audience.campaign_potential_reach(
        _fact(spark, [("a", 1, 1, T0, None, False, None)]).limit(0),
        _campaigns(spark, [(c, 1, age, None, place, None) for c, (age, place, _) in wanted.items()]),
        spark.createDataFrame([(u, age, place) for u, (age, place, _) in people.items()], "user_id long, age int, location_id int"),
        spark.createDataFrame([(c, i) for c, w in wanted.items() for i in w[2]], "campaign_id int, interest_id int"),
        spark.createDataFrame([(u, i) for u, p in people.items() for i in p[2]], "user_id long, interest_id int"))
    assert _rows(got) == [(c, sum((age is None or (a or 0) >= age) and (place is None or p == place) and (not likes or bool(likes & own))
                                  for a, p, own in people.values()), 0) for c, (age, place, likes) in wanted.items()]


def test_interest_lists_and_users_are_not_paired(spark):
    """All made-up users are of one age and place, so what is counted grows with the combinations that lists name."""
    lists = [[a, b] for a in range(40) for b in range(a + 1, 40)]
    people = spark.createDataFrame([(30, 1, one, 1) for one in lists], "age int, location_id int, liked array<int>, users long")
    parts, held = audience._interested(people, spark.createDataFrame([(one,) for one in lists], "wanted array<int>"))
    # Beside any age and any place; 780 lists with 780 kinds of users would make some 60,000 pairs.
    assert (parts.count(), held.count()) == (3 * len(lists), 4 * (len(lists) + 40))


def test_recommendations_follow_similar_users(spark):
    """Two made-up tastes: a user who clicked some campaigns of a taste is recommended its others."""
    rows, n = [], 0
    for user in range(60):
        for campaign in range(10):
            fits = campaign % 2 == user % 2
            if (user + campaign) % 5:  # Each user has yet to see some campaigns.
                rows.append((f"e{n}", campaign, user, T0, None, fits, None))
                n += 1
    rows += [(f"x{k}", 4, 1000, T0, None, False, None) for k in range(3)]
    users = spark.createDataFrame([(u,) for u in (*range(60), 1000, 1001)], "user_id long")
    got = recommendations.recommend_campaigns(_fact(spark, rows), users, k=5).collect()
    best = {u: [r.campaign_id for r in sorted(got, key=lambda r: r.place) if r.user_id == u] for u in (0, 1, 7, 1000, 1001)}
    assert all(len(c) == 5 for c in best.values()) and best[1000] == best[1001]
    for user in (0, 1, 7):
        assert {c % 2 for c in best[user]} == {user % 2}
    assert recommendations.recommend_campaigns(_fact(spark, rows).limit(0), users).count() == 0


def test_best_campaigns_by_factors(spark):
    """Made-up factors in several blocks: every user's k highest products are found."""
    draw = np.random.default_rng(7)
    users, campaigns = draw.normal(size=(700, 4)), draw.normal(size=(900, 4)) * draw.exponential(size=(900, 1))

    def frame(vectors):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")

    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)  # Several blocks of both.
    try:
        best = recommendations.best_by_factors(frame(users), frame(campaigns), 5)
        got = {r["viewer"]: [c["campaign_id"] for c in r["recommendations"]] for r in best.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    products = users.astype(np.float32) @ campaigns.astype(np.float32).T
    assert got == {i: np.argsort(-row)[:5].tolist() for i, row in enumerate(products)}
    few = recommendations.best_by_factors(frame(users[:3]), frame(campaigns[:2]), 5).collect()
    assert [len(r["recommendations"]) for r in few] == [2, 2, 2]
