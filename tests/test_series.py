"""Running totals to daily increments: a hand-traced example, edge cases and laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runtally.functions.dates import is_valid_date, month_name_to_key
from runtally.operators import reports as R
from runtally.operators.series import (daily_history, joined_series, seed_rows_exact, seed_rows_latest,
                                       seeded_daily)

CASE_SCHEMA = "obs_date string, number_of_cases bigint, country string, region string"
DEATH_SCHEMA = "obs_date string, number_of_deaths bigint, country string, region string"

# (country, day, total cases, total deaths, expected daily cases, expected daily deaths);
# a calendar gap, a month boundary and a downward revision, traced by hand.
GOLDEN = [
    ("Austria", "2020-01-22", 1, 0, 1, 0), ("Austria", "2020-01-23", 3, 0, 2, 0),
    ("Austria", "2020-01-31", 10, 1, 7, 1), ("Austria", "2020-02-01", 15, 3, 5, 2),
    ("Greece", "2020-01-22", 0, 0, 0, 0), ("Greece", "2020-01-23", 4, 1, 4, 1),
    ("Greece", "2020-01-31", 9, 1, 5, 0), ("Greece", "2020-02-01", 7, 2, -2, 1),
    ("Italy", "2020-01-22", 5, 1, 5, 1), ("Italy", "2020-01-23", 12, 2, 7, 1),
    ("Italy", "2020-01-31", 30, 6, 18, 4), ("Italy", "2020-02-01", 50, 9, 20, 3),
]


def frames(spark, rows=GOLDEN):
    c = spark.createDataFrame([(d, tc, k, "All") for k, d, tc, *_ in rows], CASE_SCHEMA)
    d = spark.createDataFrame([(d, td, k, "All") for k, d, _, td, *_ in rows], DEATH_SCHEMA)
    return c, d


def daily_map(df):
    return {(r["country"], r["obs_date"]): (r["number_of_cases_daily"], r["number_of_deaths_daily"])
            for r in df.collect()}


def test_golden_increments(spark):
    got = daily_map(daily_history(*frames(spark)))
    assert got == {(k, d): (ec, ed) for k, d, _, _, ec, ed in GOLDEN}


def test_golden_reports(spark):
    d = daily_history(*frames(spark))
    latest = {r["country"]: tuple(r)[2:] for r in R.latest_day(d).collect()}
    assert latest["Italy"] == ("2020-02-01", 20, 3)
    month = {(r["country"], r["yearmo"]): tuple(r)[3:] for r in R.monthly_totals(d).collect()}
    assert month[("Italy", "2020-01")] == (30, 6)
    rows = [tuple(r) for r in R.range_breakdown(d, "Italy", "All", "2020-01-23", "2020-01-31").collect()]
    assert rows == [("2020-01-23", 7, 1), ("2020-01-31", 18, 4)]
    tot = {r["country"]: tuple(r)[2:] for r in R.range_totals(d, "2020-01-23", "2020-01-31").collect()}
    assert tot["Italy"] == (25, 5)
    assert R.range_totals(d, "2020-02-01", "2020-01-01").count() == 0
    assert R.monthly_totals(d.where(F.col("obs_date") > "2022")).count() == 0


def test_series_start_from_own_total_not_a_neighbour(spark):
    rows = [r for r in GOLDEN if not (r[0] == "Greece" and r[1] == "2020-01-22")]
    assert daily_map(daily_history(*frames(spark, rows)))[("Greece", "2020-01-23")] == (4, 1)


def test_null_total_zeroes_that_day_and_the_next(spark):
    c, d = frames(spark)
    c = c.withColumn("number_of_cases", F.when((F.col("country") == "Italy") & (F.col("obs_date") == "2020-01-23"),
                                               F.lit(None)).otherwise(F.col("number_of_cases")))
    got = daily_map(daily_history(c, d))
    assert [got[("Italy", x)][0] for x in ["2020-01-22", "2020-01-23", "2020-01-31", "2020-02-01"]] == [5, 0, 0, 20]


def test_day_missing_in_one_table_drops_out(spark):
    c, d = frames(spark)
    d = d.where(~((F.col("country") == "Italy") & (F.col("obs_date") == "2020-01-23")))
    got = daily_map(daily_history(c, d))
    assert ("Italy", "2020-01-23") not in got
    assert got[("Italy", "2020-01-31")] == (25, 5)


def test_repeats_reloads_and_bad_dates(spark):
    # Made-up dirty rows: an exact repeat, a reload with another total, a null
    # reload, malformed dates and a name that differs only by a trailing space.
    c = spark.createDataFrame([
        ("2020-01-01", 5, "A", "All"), ("2020-01-01", 5, "A", "All"), ("2020-01-02", 7, "A", "All"),
        ("2020-01-02", 9, "A", "All"), ("2020-01-02", None, "A", "All"), ("2020-1-3", 100, "A", "All"),
        (" 2020-01-03", 100, "A", "All"), ("2020/01/03", 100, "A", "All"), ("2020-01-03T00:00:00", 1, "A", "All"),
        ("2020-02-30", 1, "A", "All"), ("2020-01-03", 12, "A ", "All"), ("2020-01-03", 11, "A", "All"),
    ], CASE_SCHEMA)
    d = spark.createDataFrame([(x, 0, k, "All") for x, k in [("2020-01-01", "A"), ("2020-01-02", "A"),
                                                          ("2020-01-03", "A"), ("2020-01-03", "A ")]],
                              DEATH_SCHEMA)
    got = daily_map(daily_history(c, d))
    assert got == {("A", "2020-01-01"): (5, 0), ("A", "2020-01-02"): (4, 0), ("A", "2020-01-03"): (2, 0),
                   ("A ", "2020-01-03"): (12, 0)}


def test_seeds_exact_and_latest(spark):
    j = joined_series(*frames(spark))
    assert seed_rows_exact(j, "2020-01-24").count() == 0
    latest = {r["country"]: r["obs_date"] for r in seed_rows_latest(j, "2020-01-24").collect()}
    assert latest == {"Austria": "2020-01-23", "Greece": "2020-01-23", "Italy": "2020-01-23"}


def test_valid_date_rule(spark):
    texts = ["2021-03-05", "2021-3-5", "2021/03/05", " 2021-03-05", "2021-03-05T00:00:00", "2021-02-29",
             "2020-02-29", None, "", "20210305"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(is_valid_date("t")).collect()]
    assert got == [True, False, False, False, False, False, True, False, False, False]


def test_month_names(spark):
    pairs = [("2021", "Mar"), ("2021", "mar"), ("2021", "MAR"), ("2021", "March"), ("2021", " Mar"),
             ("21", "Mar"), (None, "Mar"), ("2021", None), ("2021", "Dec")]
    got = [r[0] for r in spark.createDataFrame(pairs, "y string, m string")
           .select(month_name_to_key("y", "m")).collect()]
    assert got == ["2021-03", "2021-03", "2021-03", None, None, None, None, None, "2021-12"]


series_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 40),
              st.one_of(st.none(), st.integers(0, 500)), st.integers(0, 50)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows=series_rows, split=st.integers(0, 40))
def test_incremental_equals_full_history(spark, rows, split):
    base = dt.date(2020, 1, 1)
    day = {i: (base + dt.timedelta(days=i)).isoformat() for i in range(41)}
    c = spark.createDataFrame([(day[i], t, k, "All") for k, i, t, _ in rows], CASE_SCHEMA)
    d = spark.createDataFrame([(day[i], t, k, "All") for k, i, _, t in rows], DEATH_SCHEMA)
    full = daily_map(daily_history(c, d))
    mark = day[split]
    j = joined_series(c, d)
    inc = daily_map(seeded_daily(j.where(F.col("obs_date") > mark), seed_rows_latest(j, mark), mark))
    assert inc == {k: v for k, v in full.items() if k[1] > mark}
    totals = {}
    for k, i, t, _ in rows:
        totals.setdefault((k, i), []).append(t)
    for k in {k for k, *_ in rows}:
        days = sorted(i for (kk, i) in totals if kk == k)
        if all(x is not None for (kk, i), v in totals.items() if kk == k for x in v):
            last = max(totals[(k, days[-1])])
            assert sum(v[0] for (kk, _), v in full.items() if kk == k) == last


def test_all_null_month_sums_to_zero(spark):
    # A made-up clean table read from elsewhere, with null daily values.
    clean = spark.createDataFrame([("2020-03-01", "A", "All", None, None), ("2020-03-02", "A", "All", None, 1)],
                                  "obs_date string, country string, region string, "
                                  "number_of_cases_daily bigint, number_of_deaths_daily bigint")
    assert [tuple(r)[3:] for r in R.monthly_totals(clean).collect()] == [(0, 1)]
