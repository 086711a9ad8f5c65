"""Data-quality audits of the raw running-total tables.

The raw tables are dirty by nature (retried loads, reloads with other totals,
null totals, malformed dates, downward revisions).  These jobs count and list
that dirt so an operator can see what the clean table silently absorbs.
Counts per series-day or series send every raw row to the task of its series once;
all later steps find them there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.dates import is_valid_date
from runtally.operators.series import (CASES_DAILY, CASES_TOTAL, DAY_KEY, DEATHS_DAILY,
                                       DEATHS_TOTAL, SERIES, by_series, increment, joined_series, reduce_totals,
                                       series_days, single_measure_daily, to_daily, valid_rows)
from runtally.plans.reports import DAILY_HISTORY_SQL
from runtally.sources import tables as T

VALID_DATE_SQL = ("(regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "AND try_strptime(obs_date, '%Y-%m-%d') IS NOT NULL)")


def _raw(spark: SparkSession, source: str):
    """(table name, DataFrame, measure column) for both raw tables."""
    return [(T.CASES, T.cases(spark, source), CASES_TOTAL),
            (T.DEATHS, T.deaths(spark, source), DEATHS_TOTAL)]


def _as_total(df: DataFrame, name: str, measure: str) -> DataFrame:
    return df.select(F.lit(name).alias("source"), "obs_date", "country", "region",
                     F.col(measure).alias("total"))


def cumulative_to_daily(spark: SparkSession, source: str) -> DataFrame:
    """Daily case increments from the case table alone, without the join."""
    return single_measure_daily(T.cases(spark, source), CASES_TOTAL, CASES_DAILY)


CUMULATIVE_TO_DAILY_SQL = f"""
WITH c AS (SELECT obs_date, country, region, max(number_of_cases) AS t FROM case_totals
           WHERE {VALID_DATE_SQL} GROUP BY 1, 2, 3)
SELECT obs_date, country, region,
  CAST(CASE WHEN lag(obs_date) OVER w IS NULL THEN coalesce(t, 0) ELSE coalesce(t - lag(t) OVER w, 0) END AS BIGINT)
    AS number_of_cases_daily
FROM c WINDOW w AS (PARTITION BY country, region ORDER BY obs_date)"""


def align_case_death_series(spark: SparkSession, source: str) -> DataFrame:
    """Raw case and death rows with valid dates, inner-joined as stored.

    Repeats are kept, so a series-day stored m times in one table and n
    times in the other gives m * n rows.  Rows move once, to the task of their
    series-day.  Each side is counted there per total, so that the join meets no
    repeated copies; the pairs are expanded after it.
    """
    def counted(df: DataFrame, measure: str) -> DataFrame:
        return (valid_rows(df).select(*DAY_KEY, measure).repartition(*DAY_KEY).groupBy(*DAY_KEY, measure)
                .agg(F.count(F.lit(1)).alias(f"n_{measure}")))

    pairs = counted(T.cases(spark, source), CASES_TOTAL).join(
        counted(T.deaths(spark, source), DEATHS_TOTAL), DAY_KEY, "inner")
    copies = (F.col(f"n_{CASES_TOTAL}") * F.col(f"n_{DEATHS_TOTAL}")).cast("int")
    return (pairs.select(*DAY_KEY, CASES_TOTAL, DEATHS_TOTAL,
                         F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy"))
            .drop("_copy"))


ALIGN_CASE_DEATH_SERIES_SQL = f"""
SELECT c.obs_date, c.country, c.region, c.number_of_cases, d.number_of_deaths
FROM (SELECT * FROM case_totals WHERE {VALID_DATE_SQL}) c
JOIN (SELECT * FROM death_totals WHERE {VALID_DATE_SQL}) d
  ON c.obs_date = d.obs_date AND c.country = d.country AND c.region = d.region"""


def duplicate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Series-days stored more than once, with how many distinct totals they carry."""
    rows = reduce(DataFrame.unionByName, [_as_total(valid_rows(df), name, measure)
                                          for name, df, measure in _raw(spark, source)])
    return (by_series(rows).groupBy("source", *DAY_KEY, "total").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("source", *DAY_KEY).agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_totals"))
            .where(F.col("row_count") > 1))


DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT 'case_totals' AS source, obs_date, country, region, count(*) AS row_count,
       count(DISTINCT number_of_cases) + max(CASE WHEN number_of_cases IS NULL THEN 1 ELSE 0 END) AS distinct_totals
FROM case_totals WHERE {VALID_DATE_SQL} GROUP BY 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'death_totals', obs_date, country, region, count(*),
       count(DISTINCT number_of_deaths) + max(CASE WHEN number_of_deaths IS NULL THEN 1 ELSE 0 END)
FROM death_totals WHERE {VALID_DATE_SQL} GROUP BY 2, 3, 4 HAVING count(*) > 1"""


def unmatched_days_audit(spark: SparkSession, source: str) -> DataFrame:
    """Series-days that only one raw table has; the join drops them silently.

    Both tables are reduced in one aggregation over their stacked rows, so
    no outer join is needed.
    """
    days = series_days(T.cases(spark, source), T.deaths(spark, source))
    return (days.where(F.col("in_cases") != F.col("in_deaths"))
            .select(*DAY_KEY, F.when(F.col("in_cases"), F.lit("cases")).otherwise(F.lit("deaths"))
                    .alias("present_in")))


UNMATCHED_DAYS_AUDIT_SQL = f"""
WITH c AS (SELECT DISTINCT obs_date, country, region FROM case_totals WHERE {VALID_DATE_SQL}),
d AS (SELECT DISTINCT obs_date, country, region FROM death_totals WHERE {VALID_DATE_SQL})
SELECT *, 'cases' AS present_in FROM (SELECT * FROM c EXCEPT SELECT * FROM d)
UNION ALL
SELECT *, 'deaths' FROM (SELECT * FROM d EXCEPT SELECT * FROM c)"""


def data_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """One line of dirt counts per raw table.

    Each table is read once and its rows move once. They are counted per distinct row, then
    per series-day, whose greatest totals give the table's own daily increments.
    """
    def total(c: Column, name: str) -> Column:
        return F.coalesce(F.sum(c.cast("bigint")), F.lit(0).cast("bigint")).alias(name)

    lines = []
    for name, df, measure in _raw(spark, source):
        distinct = by_series(_as_total(df, name, measure)).groupBy(*DAY_KEY, "total").agg(F.count(F.lit(1)).alias("copies"))
        days = distinct.groupBy(*DAY_KEY).agg(
            F.sum("copies").alias("n"), F.count(F.lit(1)).alias("n_distinct"), F.max("total").alias("total"),
            F.sum(F.when(F.col("total").isNull(), F.col("copies")).otherwise(0)).alias("n_null")).withColumn("valid", is_valid_date("obs_date"))
        daily = increment("total", Window.partitionBy(*SERIES, "valid").orderBy("obs_date"))
        valid = F.col("valid")
        lines.append(days.withColumn("daily", daily).agg(
            total(F.col("n"), "total_rows"), total(F.when(~valid, F.col("n")), "bad_dates"), total(F.col("n_null"), "null_totals"),
            total(F.col("n") - F.col("n_distinct"), "repeated_rows"), total(valid & (F.col("n_distinct") > 1), "conflicting_keys"),
            total(valid & (F.col("daily") < 0), "negative_days")).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, lines)


def _quality_sql(table: str, measure: str) -> str:
    return f"""
SELECT '{table}' AS source,
  (SELECT count(*) FROM {table}) AS total_rows,
  (SELECT count(*) FROM {table} WHERE NOT coalesce({VALID_DATE_SQL}, false)) AS bad_dates,
  (SELECT count(*) FROM {table} WHERE {measure} IS NULL) AS null_totals,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {VALID_DATE_SQL} GROUP BY obs_date, country, region
     HAVING count(DISTINCT {measure}) + max(CASE WHEN {measure} IS NULL THEN 1 ELSE 0 END) > 1)) AS conflicting_keys,
  (SELECT count(*) FROM (
     SELECT CASE WHEN lag(obs_date) OVER w IS NULL THEN coalesce(t, 0) ELSE coalesce(t - lag(t) OVER w, 0) END AS v
     FROM (SELECT obs_date, country, region, max({measure}) AS t FROM {table} WHERE {VALID_DATE_SQL} GROUP BY 1, 2, 3)
     WINDOW w AS (PARTITION BY country, region ORDER BY obs_date)) WHERE v < 0) AS negative_days"""


DATA_QUALITY_SUMMARY_SQL = (_quality_sql("case_totals", "number_of_cases") + "\nUNION ALL\n"
                            + _quality_sql("death_totals", "number_of_deaths"))


def increments_sum_check(spark: SparkSession, source: str) -> DataFrame:
    """Per series: last joined totals, sums of daily values and a null flag.

    Totals ride along through the increment window, so one aggregation over
    the already series-partitioned rows gives every column.
    """
    rows = to_daily(joined_series(T.cases(spark, source), T.deaths(spark, source)), keep_totals=True)
    last = F.max_by(F.struct(CASES_TOTAL, DEATHS_TOTAL), "obs_date")
    return (rows.groupBy(*SERIES)
            .agg(last.alias("l"), F.sum(CASES_DAILY).alias("sum_cases"),
                 F.sum(DEATHS_DAILY).alias("sum_deaths"),
                 F.max(F.col(CASES_TOTAL).isNull() | F.col(DEATHS_TOTAL).isNull()).alias("has_null"))
            .select(*SERIES, F.col(f"l.{CASES_TOTAL}").alias("last_cases"), "sum_cases",
                    F.col(f"l.{DEATHS_TOTAL}").alias("last_deaths"), "sum_deaths", "has_null"))


INCREMENTS_SUM_CHECK_SQL = DAILY_HISTORY_SQL + """
, lastj AS (SELECT country, region, arg_max_null(number_of_cases, obs_date) AS last_cases,
                   arg_max_null(number_of_deaths, obs_date) AS last_deaths,
                   bool_or(number_of_cases IS NULL OR number_of_deaths IS NULL) AS has_null
            FROM j GROUP BY 1, 2),
s AS (SELECT country, region, CAST(sum(number_of_cases_daily) AS BIGINT) AS sum_cases,
             CAST(sum(number_of_deaths_daily) AS BIGINT) AS sum_deaths FROM daily GROUP BY 1, 2)
SELECT country, region, last_cases, sum_cases, last_deaths, sum_deaths, has_null
FROM lastj JOIN s USING (country, region)"""


def region_vs_national_check(spark: SparkSession, source: str) -> DataFrame:
    """National total against the sum of regional totals, per country and day.

    Grouping is by (country, day), with partial aggregation before the
    shuffle, so a country with many regions sends one partial row per task.
    """
    r = reduce_totals(T.cases(spark, source), CASES_TOTAL)
    national = F.col("region") == "All"
    g = (r.groupBy("country", "obs_date")
         .agg(F.max(national).alias("has_national"),
              F.max(F.when(national, F.col(CASES_TOTAL))).alias("national_total"),
              F.count(F.when(~national, F.lit(1))).alias("region_rows"),
              F.sum(F.when(~national, F.col(CASES_TOTAL))).alias("regions_total")))
    return (g.where(F.col("has_national") & (F.col("region_rows") > 0))
            .select("country", "obs_date", "national_total", "regions_total",
                    (F.col("national_total") - F.col("regions_total")).alias("difference")))


REGION_VS_NATIONAL_CHECK_SQL = f"""
WITH r AS (SELECT obs_date, country, region, max(number_of_cases) AS t FROM case_totals
           WHERE {VALID_DATE_SQL} GROUP BY 1, 2, 3),
n AS (SELECT country, obs_date, t AS national_total FROM r WHERE region = 'All'),
g AS (SELECT country, obs_date, CAST(sum(t) AS BIGINT) AS regions_total FROM r WHERE region <> 'All' GROUP BY 1, 2)
SELECT country, obs_date, national_total, regions_total, national_total - regions_total AS difference
FROM n JOIN g USING (country, obs_date)"""


def quarantined_rows(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows of both tables whose obs_date is not a valid date, repeats kept."""
    parts = [_as_total(df.where(~is_valid_date("obs_date")), name, measure)
             for name, df, measure in _raw(spark, source)]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_BAD_DATES_SQL = f"""
SELECT 'case_totals' AS source, obs_date, country, region, number_of_cases AS total
FROM case_totals WHERE NOT coalesce({VALID_DATE_SQL}, false)
UNION ALL
SELECT 'death_totals', obs_date, country, region, number_of_deaths
FROM death_totals WHERE NOT coalesce({VALID_DATE_SQL}, false)"""


def max_observed_date(spark: SparkSession, source: str) -> DataFrame:
    """Latest valid date of each raw table and how many series reach it."""
    parts = []
    for name, df, _ in _raw(spark, source):
        per_day = (valid_rows(df).groupBy("obs_date")
                   .agg(F.count_distinct("country", "region").alias("series_at_max")))
        parts.append(per_day.orderBy(F.col("obs_date").desc()).limit(1)
                     .select(F.lit(name).alias("source"), F.col("obs_date").alias("max_obs_date"),
                             "series_at_max"))
    return reduce(DataFrame.unionByName, parts)


MAX_OBSERVED_DATE_SQL = f"""
SELECT 'case_totals' AS source, m AS max_obs_date,
  (SELECT count(*) FROM (SELECT DISTINCT country, region FROM case_totals WHERE obs_date = m)) AS series_at_max
FROM (SELECT max(obs_date) AS m FROM case_totals WHERE {VALID_DATE_SQL})
UNION ALL
SELECT 'death_totals', m,
  (SELECT count(*) FROM (SELECT DISTINCT country, region FROM death_totals WHERE obs_date = m))
FROM (SELECT max(obs_date) AS m FROM death_totals WHERE {VALID_DATE_SQL})"""


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row counts of every input table, repeats and nulls included."""
    parts = [T.read(spark, source, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in T.INPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in T.INPUT_TABLES)
