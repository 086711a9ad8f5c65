"""Report jobs over a source folder of raw tables.

Each job rebuilds the clean daily data D from the raw running totals (see
``runtally.operators.series``) and applies one report.  The SQL constants
state the same results in plain SQL over the raw tables; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.dates import month_name_to_key, month_key
from runtally.operators import reports as R
from runtally.operators.series import CASES_DAILY, DEATHS_DAILY, SERIES, daily_history
from runtally.sources import tables as T

NATIONAL_COUNTRY = "Ostravalle"
NATIONAL_REGION = "All"
RANGE_START = "2021-01-15"
RANGE_END = "2021-06-30"
REPORT_MONTH = "2021-03"


def daily(spark: SparkSession, source: str) -> DataFrame:
    """The clean daily data D rebuilt from a source's raw tables."""
    return daily_history(T.cases(spark, source), T.deaths(spark, source))


# Reduced raw series, their join and per-series increments, in SQL.
DAILY_HISTORY_SQL = """
WITH c AS (
  SELECT obs_date, country, region, max(number_of_cases) AS number_of_cases
  FROM case_totals
  WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(obs_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY obs_date, country, region
), d AS (
  SELECT obs_date, country, region, max(number_of_deaths) AS number_of_deaths
  FROM death_totals
  WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(obs_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY obs_date, country, region
), j AS (
  SELECT c.obs_date, c.country, c.region, number_of_cases, number_of_deaths
  FROM c JOIN d ON c.obs_date = d.obs_date AND c.country = d.country AND c.region = d.region
), daily AS (
  SELECT obs_date, country, region,
    CAST(CASE WHEN lag(obs_date) OVER w IS NULL THEN coalesce(number_of_cases, 0)
         ELSE coalesce(number_of_cases - lag(number_of_cases) OVER w, 0) END AS BIGINT)
      AS number_of_cases_daily,
    CAST(CASE WHEN lag(obs_date) OVER w IS NULL THEN coalesce(number_of_deaths, 0)
         ELSE coalesce(number_of_deaths - lag(number_of_deaths) OVER w, 0) END AS BIGINT)
      AS number_of_deaths_daily
  FROM j WINDOW w AS (PARTITION BY country, region ORDER BY obs_date)
)"""

TRANSFORM_FULL_HISTORY_SQL = DAILY_HISTORY_SQL + "\nSELECT * FROM daily"


def latest_day_report(spark: SparkSession, source: str) -> DataFrame:
    """Every series' own latest day with its daily cases and deaths."""
    return R.latest_day(daily(spark, source))


LATEST_DAY_REPORT_SQL = DAILY_HISTORY_SQL + """
SELECT country, region, obs_date AS date, number_of_cases_daily, number_of_deaths_daily
FROM daily QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY obs_date DESC) = 1"""


def monthly_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly sums of daily cases and deaths per series: the flagship report."""
    return R.monthly_totals(daily(spark, source))


MONTHLY_REPORT_SQL = DAILY_HISTORY_SQL + """
SELECT substr(obs_date, 1, 7) AS yearmo, country, region,
       CAST(sum(number_of_cases_daily) AS BIGINT) AS number_of_cases_monthly,
       CAST(sum(number_of_deaths_daily) AS BIGINT) AS number_of_deaths_monthly
FROM daily GROUP BY 1, 2, 3"""


def range_totals_report(spark: SparkSession, source: str) -> DataFrame:
    """Per-series sums over the report range, both ends included."""
    return R.range_totals(daily(spark, source), RANGE_START, RANGE_END)


RANGE_TOTALS_REPORT_SQL = DAILY_HISTORY_SQL + f"""
SELECT country, region,
       CAST(sum(number_of_cases_daily) AS BIGINT) AS number_of_cases_custom,
       CAST(sum(number_of_deaths_daily) AS BIGINT) AS number_of_deaths_custom
FROM daily WHERE obs_date BETWEEN '{RANGE_START}' AND '{RANGE_END}' GROUP BY 1, 2"""


def range_breakdown_report(spark: SparkSession, source: str) -> DataFrame:
    """Day-by-day rows of the national series of the report country in the range."""
    return R.range_breakdown(daily(spark, source), NATIONAL_COUNTRY, NATIONAL_REGION,
                             RANGE_START, RANGE_END)


RANGE_BREAKDOWN_REPORT_SQL = DAILY_HISTORY_SQL + f"""
SELECT obs_date AS date, number_of_cases_daily, number_of_deaths_daily FROM daily
WHERE country = '{NATIONAL_COUNTRY}' AND region = '{NATIONAL_REGION}'
  AND obs_date BETWEEN '{RANGE_START}' AND '{RANGE_END}'
ORDER BY date"""


def filter_country_month(spark: SparkSession, source: str) -> DataFrame:
    """All rows of every series of the report country in the report month."""
    return R.country_month(daily(spark, source), NATIONAL_COUNTRY, REPORT_MONTH)


FILTER_COUNTRY_MONTH_SQL = DAILY_HISTORY_SQL + f"""
SELECT * FROM daily WHERE country = '{NATIONAL_COUNTRY}'
  AND obs_date BETWEEN '{REPORT_MONTH}-01' AND '{REPORT_MONTH}-31'"""


def headline_metrics(spark: SparkSession, source: str) -> DataFrame:
    """The dashboard's headline figures for the national series of the report country."""
    return R.headline(daily(spark, source), NATIONAL_COUNTRY, NATIONAL_REGION,
                      REPORT_MONTH, RANGE_START, RANGE_END)


HEADLINE_METRICS_SQL = DAILY_HISTORY_SQL + f"""
SELECT arg_max(obs_date, obs_date) AS latest_date,
       arg_max(number_of_cases_daily, obs_date) AS latest_cases,
       arg_max(number_of_deaths_daily, obs_date) AS latest_deaths,
       CAST(sum(number_of_cases_daily) FILTER (WHERE substr(obs_date, 1, 7) = '{REPORT_MONTH}') AS BIGINT) AS month_cases,
       CAST(sum(number_of_deaths_daily) FILTER (WHERE substr(obs_date, 1, 7) = '{REPORT_MONTH}') AS BIGINT) AS month_deaths,
       CAST(sum(number_of_cases_daily) FILTER (WHERE obs_date BETWEEN '{RANGE_START}' AND '{RANGE_END}') AS BIGINT) AS range_cases,
       CAST(sum(number_of_deaths_daily) FILTER (WHERE obs_date BETWEEN '{RANGE_START}' AND '{RANGE_END}') AS BIGINT) AS range_deaths
FROM daily WHERE country = '{NATIONAL_COUNTRY}' AND region = '{NATIONAL_REGION}'
GROUP BY country, region"""


def sorted_preview(spark: SparkSession, source: str) -> DataFrame:
    """The first five clean rows by country, date and region, all descending."""
    return R.sorted_preview(daily(spark, source), 5)


SORTED_PREVIEW_SQL = DAILY_HISTORY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY country DESC, obs_date DESC, region DESC) AS INTEGER) AS position,
       obs_date, country, region, number_of_cases_daily, number_of_deaths_daily
FROM daily ORDER BY country DESC, obs_date DESC, region DESC LIMIT 5"""


def weekly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per-series sums for each Monday-started week with rows."""
    return R.weekly_totals(daily(spark, source))


WEEKLY_TOTALS_SQL = DAILY_HISTORY_SQL + """
SELECT country, region, strftime(date_trunc('week', CAST(obs_date AS DATE)), '%Y-%m-%d') AS week_start,
       CAST(sum(number_of_cases_daily) AS BIGINT) AS cases,
       CAST(sum(number_of_deaths_daily) AS BIGINT) AS deaths
FROM daily GROUP BY 1, 2, 3"""


def rolling_7day_average(spark: SparkSession, source: str) -> DataFrame:
    """Trailing seven-calendar-day averages of both daily values for every row."""
    return R.rolling_average(daily(spark, source), 7)


ROLLING_7DAY_AVERAGE_SQL = DAILY_HISTORY_SQL + """
SELECT obs_date, country, region,
  sum(number_of_cases_daily) OVER w / 7.0 AS avg_cases_7d,
  sum(number_of_deaths_daily) OVER w / 7.0 AS avg_deaths_7d
FROM daily
WINDOW w AS (PARTITION BY country, region ORDER BY CAST(obs_date AS DATE)
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def monthly_fatality_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Deaths per reported case of each series and month."""
    return R.fatality_ratio(R.monthly_totals(daily(spark, source)))


MONTHLY_FATALITY_RATIO_SQL = DAILY_HISTORY_SQL + """
, m AS (SELECT substr(obs_date, 1, 7) AS yearmo, country, region,
               sum(number_of_cases_daily) AS c, sum(number_of_deaths_daily) AS d
        FROM daily GROUP BY 1, 2, 3)
SELECT yearmo, country, region, CASE WHEN c > 0 THEN CAST(d AS DOUBLE) / c END AS fatality_ratio FROM m"""


def top_countries_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Each month's ten national series with the most cases, ties kept."""
    return R.top_countries(R.monthly_totals(daily(spark, source)), 10)


TOP_COUNTRIES_BY_MONTH_SQL = DAILY_HISTORY_SQL + """
, m AS (SELECT substr(obs_date, 1, 7) AS yearmo, country, CAST(sum(number_of_cases_daily) AS BIGINT) AS cases
        FROM daily WHERE region = 'All' GROUP BY 1, 2)
SELECT * FROM (SELECT yearmo, CAST(rank() OVER (PARTITION BY yearmo ORDER BY cases DESC) AS INTEGER) AS rank,
                      country, cases FROM m) WHERE rank <= 10"""


def peak_day_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Each series' day with the most daily cases, earliest on ties."""
    return R.peak_day(daily(spark, source))


PEAK_DAY_PER_COUNTRY_SQL = DAILY_HISTORY_SQL + """
SELECT country, region, obs_date AS peak_date, number_of_cases_daily AS peak_cases FROM daily
QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY number_of_cases_daily DESC, obs_date) = 1"""


def negative_increment_audit(spark: SparkSession, source: str) -> DataFrame:
    """Every clean row with a negative case or death increment."""
    return R.negative_increments(daily(spark, source))


NEGATIVE_INCREMENT_AUDIT_SQL = DAILY_HISTORY_SQL + """
SELECT * FROM daily WHERE number_of_cases_daily < 0 OR number_of_deaths_daily < 0"""


def series_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """Calendar gaps between consecutive reported days of each series."""
    return R.series_gaps(daily(spark, source))


SERIES_GAP_REPORT_SQL = DAILY_HISTORY_SQL + """
, p AS (SELECT country, region, CAST(obs_date AS DATE) AS d,
               lag(CAST(obs_date AS DATE)) OVER (PARTITION BY country, region ORDER BY obs_date) AS prev
        FROM daily)
SELECT country, region, strftime(prev + 1, '%Y-%m-%d') AS gap_start, strftime(d - 1, '%Y-%m-%d') AS gap_end,
       CAST(d - prev - 1 AS INTEGER) AS missing_days
FROM p WHERE d - prev > 1"""


def transform_full_history(spark: SparkSession, source: str) -> DataFrame:
    """The clean daily table, rebuilt from full history (read-only form)."""
    return daily(spark, source)


def tracked_national_daily(spark: SparkSession, source: str) -> DataFrame:
    """Clean rows of national series whose country has an active tracked entry.

    Increments come from the full series first; the country filter then
    passes below the window to the scans.  The tracked list is made distinct
    so repeated entries cannot repeat rows.
    """
    active = (T.read(spark, source, T.TRACKED).where(F.col("active"))
              .select("country").distinct())
    d = daily(spark, source).where(F.col("region") == "All")
    return d.join(active, "country", "left_semi").select(*d.columns)


TRACKED_NATIONAL_DAILY_SQL = DAILY_HISTORY_SQL + """
SELECT * FROM daily WHERE region = 'All'
  AND country IN (SELECT country FROM tracked_countries WHERE active)"""


def dashboard_request_batch(spark: SparkSession, source: str) -> DataFrame:
    """Answer every stored dashboard request: latest day, month sums and range sums.

    Each request is joined once to its own series' clean rows (at most one
    per calendar day) and all three answers come from one aggregation per
    request: the latest row, and sums restricted to the requested month and
    range.  The clean data is computed once; a request's joined rows sit in
    one task, so the aggregation is combined there before its shuffle.  A
    series asked for by very many requests is a skewed join key, which
    adaptive execution splits.
    """
    d = daily(spark, source)
    req = T.read(spark, source, T.REQUESTS).select(
        "request_id", "country", F.coalesce("region", F.lit("All")).alias("region"),
        month_name_to_key("year", "month_name").alias("yearmo"),
        F.date_format("range_start", "yyyy-MM-dd").alias("rs"),
        F.date_format("range_end", "yyyy-MM-dd").alias("re"))
    rows = req.join(d, SERIES, "left")
    in_month = month_key("obs_date") == F.col("yearmo")
    in_range = F.col("obs_date").between(F.col("rs"), F.col("re"))
    last = F.max_by(F.struct("obs_date", CASES_DAILY, DEATHS_DAILY), "obs_date")
    return (rows.groupBy("request_id")
            .agg(last.alias("l"),
                 F.sum(F.when(in_month, F.col(CASES_DAILY))).alias("month_cases"),
                 F.sum(F.when(in_month, F.col(DEATHS_DAILY))).alias("month_deaths"),
                 F.sum(F.when(in_range, F.col(CASES_DAILY))).alias("range_cases"),
                 F.sum(F.when(in_range, F.col(DEATHS_DAILY))).alias("range_deaths"))
            .select("request_id", F.col("l.obs_date").alias("latest_date"),
                    F.col(f"l.{CASES_DAILY}").alias("latest_cases"),
                    F.col(f"l.{DEATHS_DAILY}").alias("latest_deaths"),
                    "month_cases", "month_deaths", "range_cases", "range_deaths"))


DASHBOARD_REQUEST_BATCH_SQL = DAILY_HISTORY_SQL + """
, r AS (
  SELECT request_id, country, coalesce(region, 'All') AS region,
    CASE WHEN regexp_full_match(year, '[0-9]{4}')
          AND lower(month_name) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
         THEN year || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(month_name)) AS VARCHAR), 2, '0')
    END AS yearmo,
    strftime(range_start, '%Y-%m-%d') AS rs, strftime(range_end, '%Y-%m-%d') AS re
  FROM report_requests)
SELECT r.request_id,
  (SELECT max(obs_date) FROM daily x WHERE x.country = r.country AND x.region = r.region) AS latest_date,
  (SELECT arg_max(number_of_cases_daily, obs_date) FROM daily x WHERE x.country = r.country AND x.region = r.region) AS latest_cases,
  (SELECT arg_max(number_of_deaths_daily, obs_date) FROM daily x WHERE x.country = r.country AND x.region = r.region) AS latest_deaths,
  (SELECT CAST(sum(number_of_cases_daily) AS BIGINT) FROM daily x WHERE x.country = r.country AND x.region = r.region AND substr(x.obs_date, 1, 7) = r.yearmo) AS month_cases,
  (SELECT CAST(sum(number_of_deaths_daily) AS BIGINT) FROM daily x WHERE x.country = r.country AND x.region = r.region AND substr(x.obs_date, 1, 7) = r.yearmo) AS month_deaths,
  (SELECT CAST(sum(number_of_cases_daily) AS BIGINT) FROM daily x WHERE x.country = r.country AND x.region = r.region AND x.obs_date BETWEEN r.rs AND r.re) AS range_cases,
  (SELECT CAST(sum(number_of_deaths_daily) AS BIGINT) FROM daily x WHERE x.country = r.country AND x.region = r.region AND x.obs_date BETWEEN r.rs AND r.re) AS range_deaths
FROM r"""


def month_name_key(spark: SparkSession, source: str) -> DataFrame:
    """Each request's ``yyyy-MM`` month key, or null when it names no month."""
    return T.read(spark, source, T.REQUESTS).select(
        "request_id", month_name_to_key("year", "month_name").alias("yearmo"))


MONTH_NAME_TO_KEY_SQL = """
SELECT request_id,
  CASE WHEN regexp_full_match(year, '[0-9]{4}')
        AND lower(month_name) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
       THEN year || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(month_name)) AS VARCHAR), 2, '0')
  END AS yearmo
FROM report_requests"""


def weekly_growth_rate(spark: SparkSession, source: str) -> DataFrame:
    """Week-over-week change of weekly national cases per country.

    ``prev_cases`` is the previous calendar week's sum when that week has
    rows; ``growth`` is ``(cases - prev_cases) / prev_cases`` when the
    previous sum is positive, else null.  The lag runs per country over at
    most one row per week, on data already partitioned by series.
    """
    weekly = R.weekly_totals(daily(spark, source).where(F.col("region") == "All"))
    w = Window.partitionBy("country").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(F.datediff(F.to_date("week_start"), F.to_date(prev_week)) == 7, F.lag("cases").over(w))
    return (weekly.select("country", "week_start", "cases", prev.alias("prev_cases"))
            .select("country", "week_start", "cases", "prev_cases",
                    F.when(F.col("prev_cases") > 0,
                           (F.col("cases") - F.col("prev_cases")) / F.col("prev_cases").cast("double"))
                    .alias("growth")))


WEEKLY_GROWTH_RATE_SQL = DAILY_HISTORY_SQL + """
, w AS (SELECT country, strftime(date_trunc('week', CAST(obs_date AS DATE)), '%Y-%m-%d') AS week_start,
               CAST(sum(number_of_cases_daily) AS BIGINT) AS cases
        FROM daily WHERE region = 'All' GROUP BY 1, 2)
SELECT a.country, a.week_start, a.cases, b.cases AS prev_cases,
       CASE WHEN b.cases > 0 THEN (a.cases - b.cases) / CAST(b.cases AS DOUBLE) END AS growth
FROM w a LEFT JOIN w b
  ON a.country = b.country AND CAST(b.week_start AS DATE) = CAST(a.week_start AS DATE) - INTERVAL 7 DAY"""
