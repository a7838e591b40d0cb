"""Readers bind impressions by position and profiles and catalogs by header name."""

import datetime as dt

from adspark.sources import readers
from rows import event


def test_event_csv_binds_by_position(spark, scratch):
    path = f"{scratch}/events.csv"
    header = ",".join(f"col{i}" for i in range(20))  # header names are ignored
    r = event("e1", click_ts="2025-03-01 10:00:05")
    line = ",".join("" if v is None else str(v) for v in r)
    bad = ",".join("" if v is None else str(v) for v in event("e2", click_ts="N/A"))
    with open(path, "w") as fh:
        fh.write(header + "\n" + line + "\n" + bad + "\n")
    got = readers.read_ad_event_log(spark, path, fmt="csv").orderBy("event_id").collect()
    assert [g.event_id for g in got] == ["e1", "e2"]
    assert got[0].click_timestamp == dt.datetime(2025, 3, 1, 10, 0, 5) and got[1].click_timestamp is None
    assert got[0].user_id == 1 and str(got[0].ad_cost) == "1.00"


def test_profiles_by_name_with_extra_columns_and_bad_values(spark, scratch):
    path = f"{scratch}/users.csv"
    with open(path, "w") as fh:
        fh.write("Extra,interests,user_id,age,gender,location,signup_date\n")
        fh.write('x,"Gaming, Travel",7,abc, Male ,usa,2024-01-02\n')
    got = readers.read_user_profiles(spark, path, fmt="csv").collect()[0]
    assert (got.user_id, got.age, got.gender, got.location, got.interests) == (7, None, " Male ", "usa",
                                                                               "Gaming, Travel")
    assert got.signup_date == dt.date(2024, 1, 2)


def test_csv_text_is_kept_exactly(spark, scratch):
    texts = [None, "", " edge\t", 'a "quote", comma', "line\nbreak", "win\r\nbreak", "bare\rreturn", '"', "\\", "#x", "é\n\n,"]
    path = f"{scratch}/profiles.csv"
    with open(path, "w", newline="") as fh:
        fh.write("interests,location,signup_date,user_id,gender,age\n")
        for k, text in enumerate(texts):
            field = "" if text is None else '"' + text.replace('"', '""') + '"'
            fh.write(f"{field},{field},2024-01-02,{k},,30\n")
    got = {r.user_id: (r.interests, r.location, r.gender) for r in readers.read_user_profiles(spark, path, "csv").collect()}
    assert got == {k: (text, text, None) for k, text in enumerate(texts)}


def test_parquet_rows_are_kept(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{folder}/ad_event_log.parquet")
    assert readers.read_ad_event_log(spark, f"{folder}/ad_event_log.parquet").count() == raw.count()
