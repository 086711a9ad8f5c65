"""Physical-plan checks: filters reach the scans, one exchange per raw table, no Python."""

from __future__ import annotations

import re

import pytest

from runtally.plans import audits, reports
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_rebuild_reduces_before_shuffling(spark):
    """Raw rows move once, to their series; they are combined per series-day there and never move again."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(reports.monthly_report(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    assert len(exchanges) == 1, p
    assert re.match(r"country#\d+, region#\d+, \d+", exchanges[0]), exchanges
    above, below = p.split("Exchange hashpartitioning(country")
    assert "partial_max" in above and "Aggregate" not in below, p
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


SORTED_BEFORE_MOVING = [
    reports.daily,
    reports.rolling_7day_average,
    reports.monthly_fatality_ratio,
    reports.monthly_report,
    reports.weekly_totals,
    reports.latest_day_report,
    reports.negative_increment_audit,
    reports.range_totals_report,
    reports.dashboard_request_batch,
    audits.increments_sum_check,
    reports.sorted_preview,
]


@pytest.mark.parametrize("query", SORTED_BEFORE_MOVING, ids=lambda q: q.__name__)
def test_rows_move_sorted_by_series(spark, query):
    """Rows of a series lie side by side when they are shuffled, so that their names compress."""
    p = plan(query(spark, data_dir("sf0.01")))
    assert re.search(r"REPARTITION_BY_COL[^\n]*\n[^\n]*Sort \[xxhash64\(country#\d+, region#\d+", p), p


def test_series_filter_reaches_the_scan(spark):
    df = reports.range_breakdown_report(spark, data_dir("sf0.01"))
    p = plan(df)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", p)
    assert pushed and all("EqualTo(country,Ostravalle)" in f and "EqualTo(region,All)" in f for f in pushed), p
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    assert sorted(schemas) == [
        "struct<obs_date:string,number_of_cases:bigint,country:string,region:string>",
        "struct<obs_date:string,number_of_deaths:bigint,country:string,region:string>"], schemas


def test_mark_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F

    from runtally.operators.series import joined_series
    from runtally.sources import tables as T
    src = data_dir("sf0.01")
    span = F.col("obs_date") > F.lit("2022-06-20")
    p = plan(joined_series(T.cases(spark, src).where(span), T.deaths(spark, src).where(span)))
    assert p.count("GreaterThan(obs_date,2022-06-20)") == 2, p


def test_bound_mark_reaches_the_scan(spark):
    from runtally.plans import incremental
    src = data_dir("sf0.01")
    p = plan(incremental.scan_after_mark(spark, src))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", p)
    assert len(pushed) == 2 and all("GreaterThan(obs_date," in f for f in pushed), p
