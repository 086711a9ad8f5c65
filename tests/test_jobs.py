"""Batch jobs on a small store: ingest, transform, retries, resets, merges and table care."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runtally.operators.series import daily_history
from runtally.plans import jobs as J
from runtally.sources import marks as M
from runtally.sources.store import SeriesStore, Snapshot
from runtally.sources.tables import CASES, DAILY, DEATHS, JOB_MARKS
from runtally.streaming.refresh import FEED_DOC_SCHEMA

T0 = dt.datetime(2022, 6, 3, 9, 0, tzinfo=dt.timezone.utc)


def doc(doc_id, measure, day_offset, series: dict, status=200):
    """An invented feed response: country -> {area: {date: total}}."""
    body = json.dumps({c: {a: {"population": 1000, "dates": d} for a, d in areas.items()}
                       for c, areas in series.items()})
    return (doc_id, measure, T0 + dt.timedelta(days=day_offset), "https://feed.test/h?bloc=b1", status, body)


def feeds(spark):
    cases = {"A": {"All": {"2022-06-01": 10, "2022-06-02": 12}, "R1": {"2022-06-01": 4, "2022-06-02": 5}},
             "B": {"All": {"2022-06-01": 7, "2022-06-02": 6}}}
    cases_late = {"A": {"All": {"2022-06-02": 99, "2022-06-03": 15}, "R1": {"2022-06-03": 6}},
                  "B": {"All": {"2022-06-03": 9}}}
    deaths = {"A": {"All": {"2022-06-01": 1, "2022-06-02": 1, "2022-06-03": 2}, "R1": {"2022-06-02": 0}},
              "B": {"All": {"2022-06-01": 0, "2022-06-02": 0, "2022-06-03": 1}}}
    rows = [doc(1, "confirmed", 0, cases), doc(2, "confirmed", 1, cases_late), doc(3, "deaths", 1, deaths),
            (4, "deaths", T0, "https://feed.test/h?bloc=b1", 503, None)]
    return spark.createDataFrame(rows, FEED_DOC_SCHEMA)


def tracked(spark, extra=()):
    return spark.createDataFrame([("A", True, dt.date(2020, 1, 1)), ("B", True, dt.date(2020, 1, 1)),
                                  ("A", True, dt.date(2020, 1, 1)), ("Gone", False, dt.date(2020, 1, 1)),
                                  *extra], "country string, active boolean, added_on date")


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    s = SeriesStore(spark, root).create_tables()
    # Older raw history before the feed window, made up for the test.
    s.append(CASES, spark.createDataFrame([("2022-05-31", 8, "A", "All"), ("2022-05-30", 3, "B", "All")],
                                          "obs_date string, number_of_cases bigint, country string, region string"))
    s.append(DEATHS, spark.createDataFrame([("2022-05-31", 1, "A", "All"), ("2022-05-30", 0, "B", "All")],
                                           "obs_date string, number_of_deaths bigint, country string, region string"))
    s.set_marks({M.CASES_STAGE: "2022-05-31", M.DEATHS_STAGE: "2022-05-31", M.TRANSFORM_STAGE: "2022-05-31"})
    return s


def keyed(df, value):
    return {(r["obs_date"], r["country"], r["region"]): r[value] for r in df.collect()}


def test_ingest_appends_new_days_once_and_advances_mark(spark, store):
    res = J.ingest_feed(store, feeds(spark), tracked(spark), "confirmed")
    got = keyed(store.table(CASES).where(F.col("obs_date") > "2022-05-31"), "number_of_cases")
    # earliest fetch wins on a disagreement (2022-06-02 stays 12, not 99)
    assert got[("2022-06-02", "A", "All")] == 12
    assert got[("2022-06-03", "A", "All")] == 15
    assert len(got) == 9
    assert res.mark == "2022-06-03" and store.mark(M.CASES_STAGE) == "2022-06-03"
    before = store.table(CASES).count()
    again = J.ingest_feed(store, feeds(spark), tracked(spark), "confirmed")
    assert not again.written and store.table(CASES).count() == before
    assert store.table("feed_rejects").count() == 0


def test_missing_active_country_fails_before_writing(spark, store):
    with pytest.raises(J.MissingCountries, match="Norway"):
        J.ingest_feed(store, feeds(spark), tracked(spark, [("Norway", True, dt.date(2021, 1, 1))]), "confirmed")
    assert store.table(CASES).count() == 2
    assert store.mark(M.CASES_STAGE) == "2022-05-31"


def test_every_missing_country_is_named_and_nothing_is_written(spark, store):
    names = [f"Land{i:02d}" for i in range(25)]  # invented
    bad = spark.createDataFrame([(77, "confirmed", dt.datetime(2022, 6, 4), "u", 500, None)], feeds(spark).schema)
    with pytest.raises(J.MissingCountries) as failed:
        J.ingest_feed(store, feeds(spark).unionAll(bad),
                      tracked(spark, [(n, True, dt.date(2021, 1, 1)) for n in names]), "confirmed")
    assert failed.value.countries == names and all(n in str(failed.value) for n in names)
    assert "feed_rejects" not in store.table_names() or store.table("feed_rejects").count() == 0


def test_replaced_table_survives_a_new_catalog(spark, store):
    store.replace(CASES, store.table(CASES).limit(1))
    store.replace(CASES, store.table(CASES).unionAll(store.table(CASES)).unionAll(store.table(CASES)))
    again = SeriesStore(spark, store.root).create_tables()
    assert again.table(CASES).count() == 3


class StopBeforeMark(SeriesStore):
    """Stands in for a job that stops after writing rows, before storing its mark."""

    def set_marks(self, marks):
        raise RuntimeError("simulated stop")


def test_retry_after_write_without_mark_adds_no_duplicates(spark, store):
    stopping = StopBeforeMark(spark, store.root)
    with pytest.raises(RuntimeError):
        J.ingest_feed(stopping, feeds(spark), tracked(spark), "confirmed")
    assert store.mark(M.CASES_STAGE) == "2022-05-31"
    J.ingest_feed(store, feeds(spark), tracked(spark), "confirmed")
    rows = store.table(CASES)
    assert rows.count() == rows.select("obs_date", "country", "region").distinct().count() == 11
    assert store.mark(M.CASES_STAGE) == "2022-06-03"


def test_transform_after_mark_equals_full_history(spark, store):
    J.ingest_feed(store, feeds(spark), tracked(spark), "confirmed")
    J.ingest_feed(store, feeds(spark), tracked(spark), "deaths")
    res = J.append_increments(store)
    full = daily_history(store.table(CASES), store.table(DEATHS))
    want = keyed(full.where(F.col("obs_date") > "2022-05-31"), "number_of_cases_daily")
    assert keyed(store.table(DAILY), "number_of_cases_daily") == want
    # the first new day is measured against the seed on the mark, not against zero
    assert want[("2022-06-01", "A", "All")] == 2
    assert res.mark == store.mark(M.TRANSFORM_STAGE) == "2022-06-03"
    again = J.append_increments(store)
    assert not again.written and store.table(DAILY).count() == len(want)


def test_invalid_mark_is_rejected(spark, store):
    store.set_marks({M.TRANSFORM_STAGE: "2022-03-13' OR '1'='1"})
    with pytest.raises(M.InvalidMark):
        J.append_increments(store)
    assert store.table(DAILY).count() == 0


def test_catch_up_equals_one_transform(spark, store):
    J.ingest_feed(store, feeds(spark), tracked(spark), "confirmed")
    J.ingest_feed(store, feeds(spark), tracked(spark), "deaths")
    steps = J.catch_up(store)
    assert [s.mark for s in steps] == ["2022-06-01", "2022-06-02", "2022-06-03"]
    full = daily_history(store.table(CASES), store.table(DEATHS)).where(F.col("obs_date") > "2022-05-31")
    assert keyed(store.table(DAILY), "number_of_deaths_daily") == keyed(full, "number_of_deaths_daily")


def test_reset_and_reload_is_idempotent(spark, store):
    first = keyed(J.reset_and_reload(store, feeds(spark), tracked(spark)), "number_of_cases_daily")
    raw = store.table(CASES).count()
    second = keyed(J.reset_and_reload(store, feeds(spark), tracked(spark)), "number_of_cases_daily")
    assert first == second and store.table(CASES).count() == raw
    assert {r["stage"]: r["mark"] for r in store.marks().collect()} == {
        M.CASES_STAGE: "2022-06-03", M.DEATHS_STAGE: "2022-06-03", M.TRANSFORM_STAGE: "2022-06-03"}


def test_ingest_after_a_reset_compares_only_days_that_feeds_cover(spark, store, monkeypatch):
    read, after = Snapshot.table, []
    monkeypatch.setattr(Snapshot, "table", lambda self, table, **k: after.append((table, k.get("after"))) or read(self, table, **k))
    store.reset_marks()
    J.ingest_feed(store, feeds(spark), tracked(spark), "confirmed")
    assert (CASES, "2022-06-01") in after
    assert store.table(CASES).count() == 11


def test_merge_revised_is_idempotent(spark, store):
    once = sorted(tuple(r) for r in J.merge_revised(store, feeds(spark), tracked(spark)).collect())
    twice = sorted(tuple(r) for r in J.merge_revised(store, feeds(spark), tracked(spark)).collect())
    assert once == twice
    assert ("2022-06-02", 99, "A", "All") in once  # the newest document wins


def test_append_by_name_and_skip_empty(spark, store):
    batch = spark.createDataFrame([("R9", 4, "C", "2022-06-09")],
                                  "region string, number_of_cases bigint, country string, obs_date string")
    store.append(CASES, batch)
    files = sorted(os.listdir(f"{store.root}/{CASES}"))
    assert not store.append(CASES, batch.limit(0))
    assert sorted(os.listdir(f"{store.root}/{CASES}")) == files
    row = store.table(CASES).where(F.col("country") == "C").collect()[0]
    assert (row["obs_date"], row["number_of_cases"], row["region"]) == ("2022-06-09", 4, "R9")


def test_drop_removes_data_and_state_survives_reattach(spark, store):
    store.drop(CASES)
    assert CASES not in store.table_names()
    store.create_tables()
    assert store.table(CASES).count() == 0
    again = SeriesStore(spark, store.root).create_tables()
    assert again.mark(M.DEATHS_STAGE) == "2022-05-31"
    assert again.table(JOB_MARKS).count() == 3


def test_merge_replaces_matched_days_once_and_keeps_the_rest(spark, store):
    # Made-up stored rows: a repeated matched day, a malformed date and an old day.
    store.append(CASES, spark.createDataFrame(
        [("2022-06-02", 50, "A", "All"), ("2022-06-02", 51, "A", "All"), (" 2022-06-02", 1, "A", "All"),
         ("2022-06-02", 7, "Gone", "All")],
        "obs_date string, number_of_cases bigint, country string, region string"))
    merged = sorted(tuple(r) for r in J.merge_revised(store, feeds(spark), tracked(spark)).collect())
    assert [r for r in merged if r[0] == "2022-06-02" and r[2] == "A" and r[3] == "All"] == [
        ("2022-06-02", 99, "A", "All")]
    assert (" 2022-06-02", 1, "A", "All") in merged
    assert ("2022-06-02", 7, "Gone", "All") in merged
    assert ("2022-05-30", 3, "B", "All") in merged and ("2022-05-31", 8, "A", "All") in merged
    assert len(merged) == 4 + 9  # four untouched rows plus one row per published series-day
