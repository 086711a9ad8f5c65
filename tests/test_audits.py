"""Audits and read-only incremental views against the same results stated in SQL."""

from __future__ import annotations

import pytest

from runtally.plans import audits as A
from runtally.plans import incremental as I
from runtally.sources import marks as M
from tests.conftest import assert_same, data_dir

CASES = [
    (A.cumulative_to_daily, A.CUMULATIVE_TO_DAILY_SQL),
    (A.align_case_death_series, A.ALIGN_CASE_DEATH_SERIES_SQL),
    (A.duplicate_key_audit, A.DUPLICATE_KEY_AUDIT_SQL),
    (A.unmatched_days_audit, A.UNMATCHED_DAYS_AUDIT_SQL),
    (A.data_quality_summary, A.DATA_QUALITY_SUMMARY_SQL),
    (A.increments_sum_check, A.INCREMENTS_SUM_CHECK_SQL),
    (A.region_vs_national_check, A.REGION_VS_NATIONAL_CHECK_SQL),
    (A.quarantined_rows, A.QUARANTINE_BAD_DATES_SQL),
    (A.max_observed_date, A.MAX_OBSERVED_DATE_SQL),
    (A.table_row_counts, A.TABLE_ROW_COUNTS_SQL),
    (M.read_watermarks, M.READ_WATERMARKS_SQL),
    (I.seed_rows_exact_at_mark, I.SEED_ROWS_EXACT_SQL),
    (I.seed_rows_latest_at_mark, I.SEED_ROWS_LATEST_SQL),
    (I.seeded_daily_delta, I.SEEDED_DAILY_DELTA_SQL),
    (I.iterative_seed_lookback, I.ITERATIVE_SEED_LOOKBACK_SQL),
    (I.transform_new_rows, I.TRANSFORM_NEW_INCREMENTS_SQL),
    (I.scan_after_mark, I.SCAN_AFTER_MARK_SQL),
    (I.parameterized_mark_sql, I.PARAMETERIZED_MARK_SQL_SQL),
    (I.mark_lag_report, I.MARK_LAG_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same(job(spark, source), source, sql)
