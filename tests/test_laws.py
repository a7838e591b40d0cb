"""Laws that hold between results on the odd delivery (nulls, repeats, repeated keys)."""

import math

from pyspark.sql import functions as F

from adspark.operators import approx, click_model, quality, reports, rollups, summaries
from adspark.plans.model import Deliveries, RelationalModel
from conftest import data_folder

_model = {}


def model(spark):
    if "m" not in _model:
        _model["m"] = RelationalModel.read(spark, Deliveries.in_folder(data_folder("odd")), materialize_events=True)
    return _model["m"]


def test_reconciliation_agrees(spark):
    m = model(spark)
    checks = quality.load_reconciliation(
        m.raw_events, m.fact, m.rejected, rollups.campaign_daily_performance(m.fact), rollups.user_clicks_daily(m.fact),
        rollups.advertiser_daily_spend(m.fact, m.campaigns),
        summaries.advertiser_summary(m.fact, m.campaigns, m.advertisers)).collect()
    assert sorted(r.check_name for r in checks) == ["clicks_agree", "events_accounted", "spend_agrees"]
    assert all(r.agrees for r in checks)


def test_fact_does_not_depend_on_input_partitioning(spark):
    m = model(spark)
    shuffled = RelationalModel(m.raw_events.repartition(5), m.raw_profiles.repartition(3), m.raw_catalog.repartition(2))
    key = ["event_id"]
    assert m.fact.orderBy(*key).collect() == shuffled.fact.orderBy(*key).collect()


def test_constraint_violations_find_catalog_breaks(spark):
    m = model(spark)
    got = quality.constraint_violations(m.tables())
    rules = {r.rule for r in got.select("rule").distinct().collect()}
    assert {"check:targeting_age_max_at_most_120", "length:campaign_name"} <= rules
    assert got.where(F.col("table_name") == "ad_events").where(F.col("rule") == "primary_key").count() == 0


def test_approx_within_tolerance(spark):
    m = model(spark)
    exact = m.fact.groupBy("campaign_id").agg(F.count_distinct("user_id").alias("n"))
    est = approx.approx_campaign_reach(m.fact).join(exact, "campaign_id").collect()
    assert all(abs(r.reach - r.n) <= 0.05 * r.n for r in est)
    daily = m.fact.groupBy(F.to_date("event_time").alias("event_date")).agg(F.count_distinct("user_id").alias("n"))
    est = approx.approx_daily_active_users(m.fact).join(daily, "event_date").collect()
    assert all(abs(r.active_users - r.n) <= 0.05 * r.n for r in est)


def test_cost_quantiles_rank_bounds(spark):
    m = model(spark)
    got = {r.campaign_id: r for r in approx.approx_cost_quantiles(m.fact).collect()}
    costs = {}
    for r in m.fact.where(F.col("ad_cost").isNotNull()).select("campaign_id", "ad_cost").collect():
        costs.setdefault(r.campaign_id, []).append(r.ad_cost)
    for cid, values in costs.items():
        values.sort()
        n = len(values)
        slack = max(1, int(0.01 * n))
        for q, p in ((got[cid].p50, 0.5), (got[cid].p95, 0.95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_heavy_viewers(spark):
    m = model(spark)
    n = m.fact.count()
    exact = {r.user_id: r["count"] for r in m.fact.groupBy("user_id").count().collect()}
    got = {r.user_id: r.impressions_estimate for r in approx.approx_top_users_by_impressions(m.fact, 0.001).collect()}
    assert {u for u, c in exact.items() if c > 0.001 * n} <= set(got)
    assert all(exact[u] > 0.0005 * n and abs(got[u] - exact[u]) <= 0.0005 * n for u in got)


def test_click_model_beats_base_rate_on_holdout(spark):
    m = model(spark)
    scored = click_model.click_probability_model(m.fact, m.users).where("holdout").collect()
    base = sum(r.was_clicked for r in scored) / len(scored)

    def logloss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(math.log(p) if y else math.log(1 - p))
    model_loss = sum(logloss(r.click_probability, r.was_clicked) for r in scored) / len(scored)
    base_loss = sum(logloss(base, r.was_clicked) for r in scored) / len(scored)
    assert model_loss < base_loss


def test_report_plans_stay_in_the_jvm(spark):
    m = model(spark)
    for df in [reports.top_campaigns_by_ctr(m.fact, m.campaigns, m.advertisers), reports.device_ctr(m.fact),
               rollups.advertiser_region_spend(m.fact, m.campaigns, m.locations),
               reports.targeting_match_rate(m.fact, m.campaigns, m.users, m.campaign_interests, m.user_interests)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
