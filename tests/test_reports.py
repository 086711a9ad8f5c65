"""Report jobs against the same results stated in SQL and run in DuckDB."""

from __future__ import annotations

import pytest

from runtally.plans import reports as P
from tests.conftest import assert_same, data_dir

CASES = [
    (P.transform_full_history, P.TRANSFORM_FULL_HISTORY_SQL),
    (P.latest_day_report, P.LATEST_DAY_REPORT_SQL),
    (P.monthly_report, P.MONTHLY_REPORT_SQL),
    (P.range_totals_report, P.RANGE_TOTALS_REPORT_SQL),
    (P.range_breakdown_report, P.RANGE_BREAKDOWN_REPORT_SQL),
    (P.filter_country_month, P.FILTER_COUNTRY_MONTH_SQL),
    (P.headline_metrics, P.HEADLINE_METRICS_SQL),
    (P.sorted_preview, P.SORTED_PREVIEW_SQL),
    (P.weekly_totals, P.WEEKLY_TOTALS_SQL),
    (P.rolling_7day_average, P.ROLLING_7DAY_AVERAGE_SQL),
    (P.monthly_fatality_ratio, P.MONTHLY_FATALITY_RATIO_SQL),
    (P.top_countries_by_month, P.TOP_COUNTRIES_BY_MONTH_SQL),
    (P.peak_day_per_country, P.PEAK_DAY_PER_COUNTRY_SQL),
    (P.negative_increment_audit, P.NEGATIVE_INCREMENT_AUDIT_SQL),
    (P.series_gap_report, P.SERIES_GAP_REPORT_SQL),
    (P.tracked_national_daily, P.TRACKED_NATIONAL_DAILY_SQL),
    (P.dashboard_request_batch, P.DASHBOARD_REQUEST_BATCH_SQL),
    (P.month_name_key, P.MONTH_NAME_TO_KEY_SQL),
    (P.weekly_growth_rate, P.WEEKLY_GROWTH_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same(job(spark, source), source, sql)
