"""Dashboard reports over the clean daily table.

Every function takes the daily DataFrame (columns of ``DAILY_COLUMNS``) and
returns a lazy DataFrame.  Series filters on country and region pass below the
increment window down to the raw-table scans; date filters stay above it,
because a day's increment needs the day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.dates import day_number, month_key, week_start
from runtally.operators.series import CASES_DAILY, DAILY_COLUMNS, DEATHS_DAILY, SERIES

MONTHLY_COLUMNS = ["yearmo", "country", "region",
                   "number_of_cases_monthly", "number_of_deaths_monthly"]


def latest_day(daily: DataFrame) -> DataFrame:
    """Each series' own latest day and that day's two daily values."""
    last = F.max_by(F.struct("obs_date", CASES_DAILY, DEATHS_DAILY), "obs_date")
    return (daily.groupBy(*SERIES).agg(last.alias("l"))
            .select(*SERIES, F.col("l.obs_date").alias("date"),
                    F.col(f"l.{CASES_DAILY}").alias(CASES_DAILY),
                    F.col(f"l.{DEATHS_DAILY}").alias(DEATHS_DAILY)))


def _total(c: str):
    """Sum that is 0, not null, over rows whose values are all null (a clean table read
    from elsewhere may hold nulls; the rebuilt one never does)."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Sums of both daily values per series and calendar month with rows."""
    return (daily.groupBy(month_key("obs_date").alias("yearmo"), *SERIES)
            .agg(_total(CASES_DAILY).alias("number_of_cases_monthly"),
                 _total(DEATHS_DAILY).alias("number_of_deaths_monthly"))
            .select(*MONTHLY_COLUMNS))


def in_range(start: str, end: str):
    """Inclusive text-date range; empty when start is after end."""
    return F.col("obs_date").between(F.lit(start), F.lit(end))


def range_totals(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Sums per series over ``start``..``end`` inclusive; series without rows are absent."""
    return (daily.where(in_range(start, end)).groupBy(*SERIES)
            .agg(_total(CASES_DAILY).alias("number_of_cases_custom"),
                 _total(DEATHS_DAILY).alias("number_of_deaths_custom")))


def series_rows(daily: DataFrame, country: str, region: str = "All") -> DataFrame:
    return daily.where((F.col("country") == F.lit(country)) & (F.col("region") == F.lit(region)))


def range_breakdown(daily: DataFrame, country: str, region: str, start: str, end: str) -> DataFrame:
    """One series' rows in a date range, in date order; missing days are not filled."""
    return (series_rows(daily, country, region).where(in_range(start, end))
            .select(F.col("obs_date").alias("date"), CASES_DAILY, DEATHS_DAILY)
            .orderBy("date"))


def country_month(daily: DataFrame, country: str, yearmo: str) -> DataFrame:
    """All rows of every series of one country in one ``yyyy-MM`` month."""
    first, last = f"{yearmo}-01", f"{yearmo}-31"
    return (daily.where((F.col("country") == F.lit(country)) & in_range(first, last))
            .select(*DAILY_COLUMNS))


def headline(daily: DataFrame, country: str, region: str, yearmo: str,
             start: str, end: str) -> DataFrame:
    """Latest day, one month's sums and one range's sums of a single series.

    One row, or none when the series has no rows; a part without rows is null.
    """
    month = month_key("obs_date") == F.lit(yearmo)
    rng = in_range(start, end)
    last = F.max_by(F.struct("obs_date", CASES_DAILY, DEATHS_DAILY), "obs_date")
    return (series_rows(daily, country, region).groupBy(*SERIES)
            .agg(last.alias("l"),
                 F.sum(F.when(month, F.col(CASES_DAILY))).alias("month_cases"),
                 F.sum(F.when(month, F.col(DEATHS_DAILY))).alias("month_deaths"),
                 F.sum(F.when(rng, F.col(CASES_DAILY))).alias("range_cases"),
                 F.sum(F.when(rng, F.col(DEATHS_DAILY))).alias("range_deaths"))
            .select(F.col("l.obs_date").alias("latest_date"),
                    F.col(f"l.{CASES_DAILY}").alias("latest_cases"),
                    F.col(f"l.{DEATHS_DAILY}").alias("latest_deaths"),
                    "month_cases", "month_deaths", "range_cases", "range_deaths"))


def sorted_preview(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by country, date and region, all descending, with a position.

    A distributed top-k: each task keeps its own best ``n`` rows before the
    single final merge, so nothing but ``n`` rows per task moves.
    """
    order = [F.col("country").desc(), F.col("obs_date").desc(), F.col("region").desc()]
    top = daily.select(*DAILY_COLUMNS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      *DAILY_COLUMNS)


def weekly_totals(daily: DataFrame) -> DataFrame:
    """Sums per series and Monday-started week with rows."""
    return (daily.groupBy(*SERIES, week_start("obs_date").alias("week_start"))
            .agg(F.sum(CASES_DAILY).alias("cases"), F.sum(DEATHS_DAILY).alias("deaths")))


def rolling_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day sums divided by ``days``; absent days count 0."""
    w = (Window.partitionBy(*SERIES).orderBy(day_number("obs_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("obs_date", *SERIES,
                        (F.sum(CASES_DAILY).over(w) / F.lit(float(days))).alias(f"avg_cases_{days}d"),
                        (F.sum(DEATHS_DAILY).over(w) / F.lit(float(days))).alias(f"avg_deaths_{days}d"))


def fatality_ratio(monthly: DataFrame) -> DataFrame:
    """Deaths per case of each monthly row; null unless the cases sum is positive."""
    cases, deaths = F.col("number_of_cases_monthly"), F.col("number_of_deaths_monthly")
    return monthly.select("yearmo", *SERIES,
                          F.when(cases > 0, deaths.cast("double") / cases).alias("fatality_ratio"))


def top_countries(monthly: DataFrame, k: int = 10) -> DataFrame:
    """Per month, national series ranked by cases; ranks up to ``k`` with ties kept.

    The rank filter lets Spark cut each month to its top rows inside every
    task before the shuffle (a window group limit).
    """
    w = Window.partitionBy("yearmo").orderBy(F.col("number_of_cases_monthly").desc())
    national = monthly.where(F.col("region") == "All")
    return (national.select("yearmo", F.rank().over(w).alias("rank"), "country",
                            F.col("number_of_cases_monthly").alias("cases"))
            .where(F.col("rank") <= k))


def peak_day(daily: DataFrame) -> DataFrame:
    """Each series' day with the most daily cases, the earliest on ties."""
    best = F.min(F.struct((-F.col(CASES_DAILY)).alias("neg"), "obs_date", CASES_DAILY))
    return (daily.groupBy(*SERIES).agg(best.alias("b"))
            .select(*SERIES, F.col("b.obs_date").alias("peak_date"),
                    F.col(f"b.{CASES_DAILY}").alias("peak_cases")))


def negative_increments(daily: DataFrame) -> DataFrame:
    """Rows whose case or death increment is below zero."""
    return daily.where((F.col(CASES_DAILY) < 0) | (F.col(DEATHS_DAILY) < 0)).select(*DAILY_COLUMNS)


def series_gaps(daily: DataFrame) -> DataFrame:
    """Calendar gaps between consecutive rows of each series."""
    w = Window.partitionBy(*SERIES).orderBy("obs_date")
    day = day_number("obs_date")
    prev = F.lag(day).over(w)
    gaps = daily.select(*SERIES, day.alias("d"), prev.alias("p")).where(F.col("d") - F.col("p") > 1)
    return gaps.select(*SERIES,
                       F.date_format(F.date_from_unix_date(F.col("p") + 1), "yyyy-MM-dd").alias("gap_start"),
                       F.date_format(F.date_from_unix_date(F.col("d") - 1), "yyyy-MM-dd").alias("gap_end"),
                       (F.col("d") - F.col("p") - 1).cast("int").alias("missing_days"))
