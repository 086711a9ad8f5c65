"""Feed streams: day-by-day batches, a stop and restart, compared with the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from runtally.plans import jobs as J
from runtally.sources import feeds as FD
from runtally.sources import marks as M
from runtally.sources.store import SeriesStore
from runtally.sources.tables import CASES, DAILY
from runtally.streaming import refresh as S

T0 = dt.datetime(2022, 6, 2, 9, 0, tzinfo=dt.timezone.utc)


def _doc(doc_id, measure, day, series):
    body = json.dumps({c: {"All": {"dates": d}} for c, d in series.items()})
    return (doc_id, measure, T0 + dt.timedelta(days=day, minutes=doc_id), "u?bloc=b1", 200, body)


def docs(spark):
    """Three fetch days of invented documents; day 2 revises a total downwards."""
    rows = [
        _doc(1, "confirmed", 0, {"A": {"2022-06-01": 10}, "B": {"2022-06-01": 3}}),
        _doc(2, "deaths", 0, {"A": {"2022-06-01": 1}, "B": {"2022-06-01": 0}}),
        _doc(3, "confirmed", 1, {"A": {"2022-06-01": 10, "2022-06-02": 8}, "B": {"2022-06-02": 5}}),
        _doc(4, "deaths", 1, {"A": {"2022-06-02": 1}, "B": {"2022-06-02": 1}}),
        _doc(5, "confirmed", 2, {"A": {"2022-06-03": 12}, "B": {"2022-06-01": 2, "2022-06-03": 5}}),
        _doc(6, "deaths", 2, {"A": {"2022-06-03": 2}, "B": {"2022-06-03": 1}}),
    ]
    return spark.createDataFrame(rows, S.FEED_DOC_SCHEMA)


def tracked(spark):
    return spark.createDataFrame([("A", True), ("B", True)], "country string, active boolean")


def new_store(spark):
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    s = SeriesStore(spark, tempfile.mkdtemp(prefix="store-", dir=base)).create_tables()
    s.set_marks({st: "2022-05-31" for st in M.STAGES})
    return s


def land(df, landing, day):
    df.where(FD.utc_day("fetched_at") == F.lit(T0.date() + dt.timedelta(days=day))) \
      .coalesce(1).write.mode("append").parquet(landing)


def rows(df):
    return sorted(tuple(r) for r in df.select("obs_date", "country", "region", "number_of_cases_daily",
                                              "number_of_deaths_daily").collect())


@pytest.fixture
def folders(spark):
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    return tempfile.mkdtemp(prefix="landing-", dir=base), tempfile.mkdtemp(prefix="cp-", dir=base)


def test_refresh_stream_restart_matches_daily_runs(spark, folders):
    landing, cp = folders
    d = docs(spark)
    streamed = new_store(spark)
    for days in ([0, 1], [2]):
        for day in days:
            land(d, landing, day)
        q = S.run_feed_refresh(streamed, landing, cp, tracked(spark))
        q.awaitTermination()
    again = S.run_feed_refresh(streamed, landing, cp, tracked(spark))
    again.awaitTermination()

    batch = new_store(spark)
    for day in range(3):
        J.daily_run(batch, d.where(FD.utc_day("fetched_at") == F.lit(T0.date() + dt.timedelta(days=day))),
                    tracked(spark))
    assert rows(streamed.table(DAILY)) == rows(batch.table(DAILY))
    # the late 2022-06-01 entry of B on day 2 is dropped, as in the daily job
    assert streamed.table(CASES).where("country = 'B' AND obs_date = '2022-06-01'").count() == 1
    alerts = rows(streamed.table(S.ALERTS))
    assert alerts == [("2022-06-02", "A", "All", -2, 0)]
    # A new checkpoint reads every file again; nothing is lost and nothing comes twice.
    land(d, landing, 2)
    S.run_feed_refresh(streamed, landing, cp + "-new", tracked(spark)).awaitTermination()
    assert rows(streamed.table(DAILY)) == rows(batch.table(DAILY))
    assert rows(streamed.table(S.ALERTS)) == alerts


def test_alerts_survive_a_stop_after_the_mark(spark, folders, monkeypatch):
    landing, cp = folders
    d = docs(spark)
    store = new_store(spark)
    for day in range(3):
        land(d, landing, day)

    def stop(store):
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as m:
        m.setattr(S, "raise_alerts", stop)
        with pytest.raises(Exception, match="simulated stop"):
            S.run_feed_refresh(store, landing, cp, tracked(spark)).awaitTermination()
    S.run_feed_refresh(store, landing, cp, tracked(spark)).awaitTermination()
    assert rows(store.table(S.ALERTS)) == [("2022-06-02", "A", "All", -2, 0)]
