"""Approximate summaries within their error bounds; forecast and anomaly scores on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from runtally.operators import approx, model
from runtally.plans import reports
from runtally.sources import tables as T
from tests.conftest import data_dir


def test_top_series_is_exact(spark):
    source = data_dir("sf0.01")
    d = reports.daily(spark, source)
    weights = sorted(((r[2], r[0], r[1]) for r in d.groupBy("country", "region")
                      .agg(F.sum("number_of_cases_daily")).collect()), reverse=True)
    got = {(r[0], r[1]): r[2] for r in approx.top_series(d, 20).collect()}
    assert len(got) == 20
    cutoff = weights[19][0]
    assert all(w >= cutoff for (c, rg), w in got.items())
    assert all((c, rg) in got for w, c, rg in weights if w > cutoff)


def _series(days, level, trend, weekly, noise, seed):
    rnd = random.Random(seed)
    start = dt.date(2021, 1, 4)
    return [((start + dt.timedelta(days=i)).isoformat(),
             max(0, int(level + trend * i + weekly[(i % 7)] + rnd.gauss(0, noise)))) for i in range(days)]


def test_forecast_beats_naive_on_held_out_week(spark):
    # Made-up national series with a trend and a weekly reporting pattern.
    weekly = [40, 35, 30, 30, 25, -70, -90]
    rows = []
    for k, (lvl, tr) in enumerate([(200, 1.5), (500, -2.0), (80, 0.3)]):
        rows += [(d, f"C{k}", "All", v, 0) for d, v in _series(84, lvl, tr, weekly, 8, k)]
    df = spark.createDataFrame(rows, "obs_date string, country string, region string, "
                                     "number_of_cases_daily long, number_of_deaths_daily long")
    cut = "2021-03-21"
    train, test = df.where(F.col("obs_date") <= cut), df.where(F.col("obs_date") > cut)
    fc = {(r["country"], r["forecast_date"]): r["forecast_cases"] for r in model.forecast_next_week(train).collect()}
    truth = {(r["country"], r["obs_date"]): r["number_of_cases_daily"] for r in test.collect()
             if (r["country"], r["obs_date"]) in fc}
    assert len(truth) == 21
    last_week = {(r["country"], r["obs_date"]): r["number_of_cases_daily"] for r in train.collect()}
    naive = {k: last_week[(k[0], (dt.date.fromisoformat(k[1]) - dt.timedelta(days=7)).isoformat())] for k in truth}
    mae = sum(abs(fc[k] - v) for k, v in truth.items()) / len(truth)
    mae_naive = sum(abs(naive[k] - v) for k, v in truth.items()) / len(truth)
    assert mae < mae_naive


def test_anomaly_scores_flag_injected_spikes(spark):
    # A made-up series with two injected reporting errors.
    rows = _series(120, 300, 0.5, [10, 5, 0, 0, -5, -5, -5], 12, 7)
    spikes = {30: 5000, 75: -900}
    data = [(d, "A", "All", spikes.get(i, v), 3) for i, (d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "obs_date string, country string, region string, "
                                     "number_of_cases_daily long, number_of_deaths_daily long")
    flagged = {r["obs_date"] for r in model.anomaly_scores(df).where("flagged").collect()}
    spike_days = {rows[i][0] for i in spikes}
    assert spike_days <= flagged
    assert len(flagged - spike_days) <= 3


def test_every_increment_is_scored(spark):
    # Made-up series of one, three and forty days.
    data = [(f"2021-01-{d + 1:02d}" if d < 31 else f"2021-02-{d - 30:02d}", name, "All", 10 + d % 3, 1)
            for name, days in (("A", 1), ("B", 3), ("C", 40)) for d in range(days)]
    data[3] = (*data[3][:3], 9000, 1)  # the last of B's three days
    df = spark.createDataFrame(data, "obs_date string, country string, region string, "
                                     "number_of_cases_daily long, number_of_deaths_daily long")
    got = model.anomaly_scores(df).collect()
    assert len(got) == 44 and all(r["cases_score"] is not None and r["deaths_score"] is not None for r in got)
    assert [(r["country"], r["obs_date"]) for r in got if r["flagged"]] == [("B", "2021-01-03")]


def test_forecast_learns_from_days_long_past(spark):
    # A made-up series that reported for a month, fell silent for a year and then gave two days.
    days = [dt.date(2020, 3, 2) + dt.timedelta(days=i) for i in range(28)] + [dt.date(2021, 4, 5), dt.date(2021, 4, 6)]
    df = spark.createDataFrame([(d.isoformat(), "A", "All", 100, 0) for d in days],
                               "obs_date string, country string, region string, "
                               "number_of_cases_daily long, number_of_deaths_daily long")
    got = model.forecast_next_week(df).orderBy("days_ahead").collect()
    assert [r["days_ahead"] for r in got] == list(range(1, 8)) and got[0]["forecast_date"] == "2021-04-07"
    assert all(r["history_rows"] == 30 and abs(r["forecast_cases"] - 100) < 1e-3 for r in got)


def test_baselines_are_sorted_as_plain_numbers(spark):
    """Sorting by a comparison function takes most of the time on large tables; missing increments don't need it."""
    # A made-up series of ten days, three of them without a case increment.
    data = [(f"2021-01-{d:02d}", "A", "All", None if d in (2, 3, 4) else d, 1) for d in range(1, 11)]
    df = spark.createDataFrame(data, "obs_date string, country string, region string, "
                                     "number_of_cases_daily long, number_of_deaths_daily long")
    scores = model.anomaly_scores(df)
    assert "lambdafunction(if" not in scores._jdf.queryExecution().optimizedPlan().toString()
    got = {r["obs_date"][-2:]: r["cases_score"] for r in scores.collect()}
    # The 10th has 1, 5, 6, 7, 8, 9 and three unknown days before it, which count as the largest: median 8, median distance 3.
    assert got["02"] == 0 and math.isclose(got["10"], 2 / (3 * 1.4826))
