"""Stored tables, writers and the batch jobs on a small delivery."""

import csv
import dataclasses
import glob
import json
import os

import pytest

from adspark.operators import merges, rollups
from adspark.plans import jobs, model, reporting
from adspark.plans.model import Deliveries, read_backfill
from adspark.sources import writers
from adspark.sources.store import Change, Layout, Store
from conftest import data_folder


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _stop(*_, **__):
    raise InterruptedError


def test_report_csv_has_unnamed_zero_based_index(spark, scratch):
    df = spark.createDataFrame([(2, "b", None), (1, "a", 1.5)], "id int, name string, x double")
    path = f"{scratch}/r.csv"
    writers.write_report_csv(df, path, ["id"])
    with open(path) as fh:
        lines = list(csv.reader(fh))
    assert lines == [["", "id", "name", "x"], ["0", "1", "a", "1.5"], ["1", "2", "b", ""]]


def test_report_csv_keeps_all_rows_where_files_are_split(spark, scratch):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        writers.write_report_csv(spark.range(7), f"{scratch}/r.csv", ["id"])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    with open(f"{scratch}/r.csv") as fh:
        assert list(csv.reader(fh)) == [["", "id"]] + [[str(k), str(k)] for k in range(7)]


def test_json_keeps_nulls_and_formats_time(spark, scratch):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2025, 3, 1, 10, 0, 5), None)], "u int, t timestamp_ntz, s string")
    writers.write_result_json(df, f"{scratch}/j")
    lines = [ln for p in sorted(glob.glob(f"{scratch}/j/part-*")) for ln in open(p).read().splitlines() if ln]
    assert [json.loads(ln) for ln in lines] == [{"u": 1, "t": "2025-03-01 10:00:05", "s": None}]


def test_text_lines(spark, scratch):
    import datetime as dt
    from decimal import Decimal
    df = spark.createDataFrame([(5, dt.date(2025, 4, 1), Decimal("12.50"), None)],
                               "a int, d date, m decimal(20,2), n string")
    writers.write_result_text(df, f"{scratch}/t")
    lines = [ln for p in sorted(glob.glob(f"{scratch}/t/part-*")) for ln in open(p).read().splitlines() if ln]
    assert lines == ["(5, 2025-04-01, 12.50, null)"]


def test_load_is_repeatable_and_counts_add_up(spark, scratch):
    folder = data_folder("sf0.001")
    d = Deliveries.in_folder(folder)
    first = jobs.load_relational_model(spark, d, scratch).collect()[0]
    second = jobs.load_relational_model(spark, d, scratch).collect()[0]
    raw = spark.read.parquet(d.events).count()
    assert first == second and first.inserted + first.skipped == raw
    store = jobs.Warehouse(spark, scratch)
    assert all(name in store for name in (
        "advertisers", "locations", "interests", "campaigns", "users", "user_interests", "campaign_interests",
        "ad_events", "rejected_ad_events"))


def test_tables_of_a_store_change_together(spark, scratch, monkeypatch):
    layouts = {"days": Layout(("day", "kind"), ("k",))}
    store = Store(spark, f"{scratch}/s", layouts)
    days = spark.createDataFrame([("a", "x/ y", 1), ("a", "z", 2), ("b", "z", 3)], "day string, kind string, k int")
    store.commit(Change(replace={"days": days, "plain": spark.range(3)}))

    def rows():
        now = Store(spark, f"{scratch}/s", layouts)
        return sorted(tuple(r) for r in now.table("days", ["day", "kind", "k"]).collect()), now.table("plain").count()

    assert rows() == ([("a", "x/ y", 1), ("a", "z", 2), ("b", "z", 3)], 3)
    change = Change(parts={"days": (days.where("k = 2"), ["a", "b"])}, append={"plain": spark.range(2)})
    # A run that stops after its files are written changes neither table.
    monkeypatch.setattr("adspark.sources.store.json.dumps", _stop)
    with pytest.raises(InterruptedError):
        store.commit(change)
    monkeypatch.undo()
    open(f"{scratch}/s/manifests/2.json", "w").close()
    assert rows()[1] == 3
    other = Store(spark, f"{scratch}/s", layouts)
    other.commit(change, applied="second")
    assert rows() == ([("a", "z", 2)], 5) and Store(spark, f"{scratch}/s").applied("second")
    # The first object still holds the older state, so its next commit would undo the other's.
    with pytest.raises(Exception, match="exists"):
        store.commit(change)
    other.commit(Change(parts={"days": (days.limit(0), ["a"])}))
    assert rows() == ([], 5)


def test_changed_file_in_a_delivery_folder_is_noticed(spark, scratch):
    paths = {}
    for name in ("events", "profiles", "catalog"):
        paths[name] = f"{scratch}/{name}"
        spark.range(3).coalesce(1).write.parquet(paths[name])
    d = dataclasses.replace(Deliveries.in_folder(scratch), **paths)
    before = model._fingerprint(spark, d)
    assert model._fingerprint(spark, d) == before
    part = glob.glob(f"{paths['profiles']}/part-*")[0]
    os.utime(part, (1_000_000_000, 1_000_000_000))
    assert model._fingerprint(spark, d) != before


def test_profile_updates_are_stored_and_repeatable(spark, scratch):
    d = Deliveries.in_folder(data_folder("odd"))
    jobs.load_relational_model(spark, d, scratch).collect()
    store, updates = jobs.Warehouse(spark, scratch), model.read_profile_updates(spark, d)
    old = store.read("users")
    expected = merges.upsert_user_profiles(old, updates, store.read("locations"))
    once = jobs.apply_profile_delivery(spark, scratch, updates)
    assert _same(once.read("users"), expected) and not once.read("users").exceptAll(old).isEmpty()
    # Readers that opened the store before still see the old users.
    assert _same(store.read("users"), old)
    twice = jobs.apply_profile_delivery(spark, scratch, updates)
    for name in ("users", "user_interests", "interests"):
        assert _same(twice.read(name), once.read(name))


def test_backfill_merge_and_refresh(spark, scratch, monkeypatch):
    d = Deliveries.in_folder(data_folder("sf0.001"))
    jobs.load_relational_model(spark, d, scratch).collect()
    jobs.load_daily_rollups(spark, scratch).collect()
    before, backfill = jobs.Warehouse(spark, scratch), read_backfill(spark, d)
    loaded = before.read("ad_events")
    # A run that stops before its change is complete leaves everything to the next one.
    monkeypatch.setattr(Store, "commit", _stop)
    with pytest.raises(InterruptedError):
        jobs.apply_event_backfill(spark, scratch, backfill)
    monkeypatch.undo()
    dates = jobs.apply_event_backfill(spark, scratch, backfill)
    after = jobs.Warehouse(spark, scratch)
    merged = after.read("ad_events")
    added = merged.join(loaded, "event_id", "left_anti")
    assert sorted(r[0] for r in added.selectExpr("to_date(event_time)").distinct().collect()) == dates
    assert merged.count() == merged.select("event_id").distinct().count() > loaded.count()
    assert loaded.exceptAll(merged).isEmpty()
    rejected = after.read("rejected_ad_events").count() - before.read("rejected_ad_events").count()
    assert rejected + added.count() == backfill.count()
    assert jobs.apply_event_backfill(spark, scratch, backfill) == []
    assert jobs.Warehouse(spark, scratch).number == after.number
    # Only the dates that gained events are rewritten.
    for name in ("campaign_daily_performance", "user_clicks_daily", "advertiser_daily_spend"):
        old, new = before.parts(name), after.parts(name)
        assert {day for day in new if new[day] != old.get(day)} == {str(day) for day in dates}
    _rollups_match(after)


def _rollups_match(store):
    """The stored rollups equal those of the stored fact."""
    for name, df in jobs.compute_rollups(store.read("ad_events"), store.read("campaigns"), store.read("locations")).items():
        assert _same(store.read(name), df.select(*jobs.COLUMNS[name])), name


def test_report_sets_write_every_file(spark, scratch):
    folder = data_folder("sf0.001")
    d = Deliveries.in_folder(folder)
    jobs.load_relational_model(spark, d, scratch).collect()
    jobs.load_daily_rollups(spark, scratch).collect()
    assert reporting.run_campaign_reports(spark, scratch, f"{scratch}/reports").count() == 7
    assert len(glob.glob(f"{scratch}/reports/*.csv")) == 7
    got = reporting.run_rollup_queries(spark, scratch, f"{scratch}/text").collect()
    assert len(got) == 5
    reporting.load_user_documents(spark, d.events, d.profiles, scratch)
    assert reporting.run_engagement_queries(spark, scratch, f"{scratch}/json").count() == 5
