"""Restated history, merged files and the daily schedule against full recomputation on small stores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from runtally.plans import jobs as J
from runtally.plans import schedule
from runtally.plans.jobs import MissingCountries
from runtally.session import new_work_dir
from runtally.sources import marks as M
from runtally.sources.store import SeriesStore
from runtally.sources.tables import CASES, DAILY, DEATHS, FEED_DOCS, JOB_MARKS, RUN_LOG, TRACKED, read
from tests.test_jobs import doc, feeds, tracked


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def filled(spark, source):
    store = SeriesStore(spark, new_work_dir(spark, "store")).create_tables()
    for t in (CASES, DEATHS, JOB_MARKS):
        store.replace(t, read(spark, source, t))
    return store


def later_documents(spark):
    """Made-up documents of four fetch days."""
    more = [doc(10, "confirmed", 2, {"A": {"All": {"2022-06-04": 20}}}),  # B is missing on this day
            doc(11, "deaths", 2, {"A": {"All": {"2022-06-04": 2}}, "B": {"All": {"2022-06-04": 1}}}),
            doc(12, "confirmed", 3, {"A": {"All": {"2022-06-04": 20, "2022-06-05": 21}}, "B": {"All": {"2022-06-04": 9}}}),
            doc(13, "deaths", 3, {"A": {"All": {"2022-06-04": 2, "2022-06-05": 2}}, "B": {"All": {"2022-06-04": 1}}})]
    return feeds(spark).where("doc_id <> 1").unionAll(spark.createDataFrame(more, feeds(spark).schema))


def test_runs_take_up_what_earlier_ones_left(spark):
    docs = later_documents(spark)
    root = new_work_dir(spark, "store")
    SeriesStore(spark, root).create_tables()
    got = [tuple(r) for r in schedule.replay_schedule(spark, root, docs, tracked(spark)).orderBy("run_date").collect()]
    assert got == [("2022-06-03", "cases", 0, 0, 0, None, None, None),
                   ("2022-06-04", None, 4, 7, 3, "2022-06-03", "2022-06-03", "2022-06-03"),
                   ("2022-06-05", "cases", 0, 0, 0, "2022-06-03", "2022-06-03", "2022-06-03"),
                   ("2022-06-06", None, 3, 3, 3, "2022-06-05", "2022-06-05", "2022-06-05")]
    store = SeriesStore(spark, root)
    assert store.table(RUN_LOG).where("run_date = '2022-06-05' AND error LIKE '%B%'").count() == 1
    last = docs.where(F.col("fetched_at") >= F.lit(dt.datetime(2022, 6, 6, tzinfo=dt.timezone.utc)))
    schedule.scheduled_run(store, last, tracked(spark), "again")
    again = store.table(RUN_LOG).where("run_date = 'again'").first()
    assert (again.failed_step, again.case_rows, again.death_rows, again.daily_rows) == (None, 0, 0, 0)


@pytest.fixture
def store(spark):
    return SeriesStore(spark, new_work_dir(spark, "store")).create_tables()


def test_marks_advance_to_the_latest_written_day_and_reset_to_none(spark, store):
    batch = spark.createDataFrame([("2022-06-02",), ("2022-06-04",), ("2022-06-03",)], "obs_date string")
    assert J.advance_mark(store, M.CASES_STAGE, batch) == "2022-06-04" == store.mark(M.CASES_STAGE)
    assert J.advance_mark(store, M.CASES_STAGE, batch.limit(0)) is None
    assert store.mark(M.CASES_STAGE) == "2022-06-04" and store.table(JOB_MARKS).count() == 1
    store.reset_marks()
    assert M.stored_marks(store.table(JOB_MARKS)) == dict.fromkeys(M.STAGES)
    assert {r["mark"] for r in store.marks().collect()} == {M.DEFAULT_MARK} and store.table(JOB_MARKS).count() == 4


def test_a_second_daily_run_adds_nothing(spark, store):
    assert J.daily_run(store, feeds(spark), tracked(spark)).written
    before = {t: rows(store.table(t)) for t in (CASES, DEATHS, DAILY)}
    assert all(before.values())
    again = J.daily_run(store, feeds(spark), tracked(spark))
    assert not again.written and again.appended == 0
    assert {t: rows(store.table(t)) for t in before} == before


def state(store):
    """Everything that runs leave, without the times at which they wrote it."""
    tables = {t: rows(store.table(t)) for t in (CASES, DEATHS, DAILY)}
    return tables | {"marks": M.stored_marks(store.table(JOB_MARKS)), "runs": rows(schedule.run_history(store))}
