"""Read-only views of the incremental machinery over a source folder.

Marks come from the source's state table (``job_marks``) and are bound as
literal values, never spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.dates import day_number, is_valid_date
from runtally.operators.series import (joined_series, rows_after,
                                       seed_rows_exact, seed_rows_latest, seeded_daily, valid_rows)
from runtally.plans import jobs as J
from runtally.plans.audits import VALID_DATE_SQL
from runtally.plans.reports import DAILY_HISTORY_SQL
from runtally.sources import marks as M
from runtally.sources import tables as T


def transform_mark(spark: SparkSession, source: str) -> str:
    """The stored transform mark; raises ``InvalidMark`` when it is not a date."""
    return M.mark_of(T.read(spark, source, T.JOB_MARKS), M.TRANSFORM_STAGE)


def _joined(spark: SparkSession, source: str) -> DataFrame:
    return joined_series(T.cases(spark, source), T.deaths(spark, source))


def seed_rows_exact_at_mark(spark: SparkSession, source: str) -> DataFrame:
    """Joined totals of each series on exactly the stored transform mark."""
    return seed_rows_exact(_joined(spark, source), transform_mark(spark, source))


def seed_rows_latest_at_mark(spark: SparkSession, source: str) -> DataFrame:
    """Each series' latest joined totals on or before the stored transform mark."""
    return seed_rows_latest(_joined(spark, source), transform_mark(spark, source))


def seeded_daily_delta(spark: SparkSession, source: str) -> DataFrame:
    """Increments after the mark seeded only by rows on exactly the mark date."""
    mark = transform_mark(spark, source)
    j = _joined(spark, source)
    return seeded_daily(rows_after(j, mark), seed_rows_exact(j, mark), mark)


def iterative_seed_lookback(spark: SparkSession, source: str) -> DataFrame:
    """Seeds for the series with rows after the mark, found by widening look-back windows."""
    mark = transform_mark(spark, source)
    c, d = T.cases(spark, source), T.deaths(spark, source)
    span = F.col("obs_date") > F.lit(mark)
    needed = joined_series(c.where(span), d.where(span))
    return J.lookback_seeds(c, d, mark, needed)


def transform_new_rows(spark: SparkSession, source: str) -> DataFrame:
    """The rows the incremental transform would append, without writing them."""
    return J.increments_after(T.cases(spark, source), T.deaths(spark, source),
                              transform_mark(spark, source))


# Raw rows of both measures with valid dates after a mark; the mark is a bound
# parameter (:mark), never text spliced into the statement.
SCAN_AFTER_MARK_STATEMENT = """
SELECT 'case_totals' AS source, obs_date, country, region, number_of_cases AS total
FROM {cases}
WHERE obs_date > :mark AND obs_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
  AND try_to_date(obs_date, 'yyyy-MM-dd') IS NOT NULL
UNION ALL
SELECT 'death_totals' AS source, obs_date, country, region, number_of_deaths AS total
FROM {deaths}
WHERE obs_date > :mark AND obs_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
  AND try_to_date(obs_date, 'yyyy-MM-dd') IS NOT NULL
"""


def scan_after_mark(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows of both measures with valid dates strictly after the transform mark.

    Runs SQL with the mark bound as a named parameter; the comparison still
    reaches the Parquet scans as a pushed filter.
    """
    mark = transform_mark(spark, source)
    return spark.sql(SCAN_AFTER_MARK_STATEMENT, args={"mark": mark},
                     cases=T.cases(spark, source), deaths=T.deaths(spark, source))


def parameterized_mark_sql(spark: SparkSession, source: str) -> DataFrame:
    """For every mark ever stored: is it a date, and how many case rows lie after it.

    Marks are handled as values, so quotes or SQL in a mark are just text.
    Case rows are first counted per date; dates and valid marks are then
    stacked and a running sum in descending date order gives, at each mark,
    the rows dated strictly after it (a mark sorts before a date equal to
    it).  Both inputs are bounded: one row per calendar day and per stored
    mark, whatever the data volume.
    """
    marks = (T.read(spark, source, T.JOB_MARKS).where(F.col("mark").isNotNull())
             .select("mark").distinct()
             .select("mark", is_valid_date("mark").alias("valid")))
    per_day = (valid_rows(T.cases(spark, source)).groupBy("obs_date")
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("obs_date").alias("key"), F.lit(1).alias("kind"), "n"))
    probes = marks.where(F.col("valid")).select(F.col("mark").alias("key"), F.lit(0).alias("kind"),
                                                F.lit(0).cast("bigint").alias("n"))
    order = Window.orderBy(F.col("key").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = (per_day.unionByName(probes)
               .select("key", "kind", F.sum("n").over(order).alias("rows_after"))
               .where(F.col("kind") == 0).select(F.col("key").alias("mark"), "rows_after"))
    return (marks.join(counted, "mark", "left")
            .select("mark", "valid", F.when(F.col("valid"), F.col("rows_after")).alias("rows_after")))


PARAMETERIZED_MARK_SQL_SQL = f"""
WITH m AS (SELECT DISTINCT mark FROM job_marks WHERE mark IS NOT NULL),
v AS (SELECT mark, coalesce(regexp_full_match(mark, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND try_strptime(mark, '%Y-%m-%d') IS NOT NULL, false) AS valid FROM m)
SELECT mark, valid,
  CASE WHEN valid THEN (SELECT count(*) FROM case_totals WHERE {VALID_DATE_SQL} AND obs_date > v.mark) END AS rows_after
FROM v"""


def mark_lag_report(spark: SparkSession, source: str) -> DataFrame:
    """How many days each stage's mark trails the latest date of its source data."""
    marks = M.current_marks(T.read(spark, source, T.JOB_MARKS))
    c = valid_rows(T.cases(spark, source)).agg(F.max("obs_date").alias("m")).select(
        F.lit(M.CASES_STAGE).alias("stage"), "m")
    d = valid_rows(T.deaths(spark, source)).agg(F.max("obs_date").alias("m")).select(
        F.lit(M.DEATHS_STAGE).alias("stage"), "m")
    j = _joined(spark, source).agg(F.max("obs_date").alias("m")).select(
        F.lit(M.TRANSFORM_STAGE).alias("stage"), "m")
    tops = c.unionByName(d).unionByName(j)
    lag = F.when(F.col("valid") & F.col("m").isNotNull(), day_number("m") - day_number("mark"))
    return (marks.join(tops, "stage", "left")
            .select("stage", "mark", F.col("m").alias("source_max_date"), lag.cast("int").alias("lag_days")))


MARK_LAG_REPORT_SQL = DAILY_HISTORY_SQL + f"""
, s(stage) AS (VALUES ('last_date_cases'), ('last_date_deaths'), ('last_date_cases_deaths')),
l AS (SELECT stage, arg_max_null(mark, seq) AS mark FROM job_marks GROUP BY stage),
mk AS (SELECT s.stage, coalesce(l.mark, '2020-01-01') AS mark FROM s LEFT JOIN l USING (stage)),
src AS (SELECT 'last_date_cases' AS stage, (SELECT max(obs_date) FROM case_totals WHERE {VALID_DATE_SQL}) AS m
        UNION ALL SELECT 'last_date_deaths', (SELECT max(obs_date) FROM death_totals WHERE {VALID_DATE_SQL})
        UNION ALL SELECT 'last_date_cases_deaths', (SELECT max(obs_date) FROM j))
SELECT mk.stage, mk.mark, src.m AS source_max_date,
  CAST(CASE WHEN try_strptime(mk.mark, '%Y-%m-%d') IS NOT NULL
             AND regexp_full_match(mk.mark, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND src.m IS NOT NULL
       THEN date_diff('day', CAST(mk.mark AS DATE), CAST(src.m AS DATE)) END AS INTEGER) AS lag_days
FROM mk JOIN src USING (stage)"""


def _mark_cte() -> str:
    return """
, l AS (SELECT arg_max_null(mark, seq) AS mark FROM job_marks WHERE stage = 'last_date_cases_deaths'),
mk AS (SELECT coalesce((SELECT mark FROM l), '2020-01-01') AS m)"""


SEED_ROWS_EXACT_SQL = DAILY_HISTORY_SQL + _mark_cte() + """
SELECT * FROM j WHERE obs_date = (SELECT m FROM mk)"""

SEED_ROWS_LATEST_SQL = DAILY_HISTORY_SQL + _mark_cte() + """
SELECT * FROM j WHERE obs_date <= (SELECT m FROM mk)
QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY obs_date DESC) = 1"""

ITERATIVE_SEED_LOOKBACK_SQL = DAILY_HISTORY_SQL + _mark_cte() + """
SELECT * FROM j WHERE obs_date <= (SELECT m FROM mk)
  AND (country, region) IN (SELECT country, region FROM j WHERE obs_date > (SELECT m FROM mk))
QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY obs_date DESC) = 1"""

SEEDED_DAILY_DELTA_SQL = DAILY_HISTORY_SQL + _mark_cte() + """
, st AS (SELECT * FROM j WHERE obs_date >= (SELECT m FROM mk)),
dd AS (
  SELECT obs_date, country, region,
    CAST(CASE WHEN lag(obs_date) OVER w IS NULL THEN coalesce(number_of_cases, 0)
         ELSE coalesce(number_of_cases - lag(number_of_cases) OVER w, 0) END AS BIGINT) AS number_of_cases_daily,
    CAST(CASE WHEN lag(obs_date) OVER w IS NULL THEN coalesce(number_of_deaths, 0)
         ELSE coalesce(number_of_deaths - lag(number_of_deaths) OVER w, 0) END AS BIGINT) AS number_of_deaths_daily
  FROM st WINDOW w AS (PARTITION BY country, region ORDER BY obs_date))
SELECT * FROM dd WHERE obs_date > (SELECT m FROM mk)"""

TRANSFORM_NEW_INCREMENTS_SQL = DAILY_HISTORY_SQL + _mark_cte() + """
SELECT * FROM daily WHERE obs_date > (SELECT m FROM mk)"""

SCAN_AFTER_MARK_SQL = f"""
WITH l AS (SELECT arg_max_null(mark, seq) AS mark FROM job_marks WHERE stage = 'last_date_cases_deaths'),
mk AS (SELECT coalesce((SELECT mark FROM l), '2020-01-01') AS m)
SELECT 'case_totals' AS source, obs_date, country, region, number_of_cases AS total FROM case_totals
WHERE {VALID_DATE_SQL} AND obs_date > (SELECT m FROM mk)
UNION ALL
SELECT 'death_totals', obs_date, country, region, number_of_deaths FROM death_totals
WHERE {VALID_DATE_SQL} AND obs_date > (SELECT m FROM mk)"""
