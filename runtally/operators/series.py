"""Running totals to daily increments, in full or from a stored mark.

A *series* is one (country, region) pair, compared as exact text.  Raw tables
hold one running total per series and day, dirty: repeated rows, reloads with
other totals, null totals and malformed dates.  The steps here are

1. reduce a raw table to one total per valid series-day (greatest non-null),
2. keep the series-days both tables have (an inner join on series and day),
3. take per-series differences in date order.

Partitioning: the two raw tables are stacked and their rows move once, each to
the task of its series.  There they are combined per series-day, which also pairs
the two measures (no join), and the increment window finds them in place.  Raw rows
are not combined before that shuffle: nearly every series-day is stored once per
table, so a table of them in every scan task would save no rows and spill to
disk.  Repeated copies take time in their series' task, but no memory.  A series is
bounded by the calendar, so no window partition grows with the data; a
country holding many regions is spread over many tasks because the key
includes the region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.dates import is_valid_date

SERIES = ["country", "region"]
DAY_KEY = ["obs_date", "country", "region"]
CASES_TOTAL = "number_of_cases"
DEATHS_TOTAL = "number_of_deaths"
CASES_DAILY = "number_of_cases_daily"
DEATHS_DAILY = "number_of_deaths_daily"
MEASURES = [(CASES_TOTAL, CASES_DAILY), (DEATHS_TOTAL, DEATHS_DAILY)]
DAILY_COLUMNS = ["obs_date", "country", "region", CASES_DAILY, DEATHS_DAILY]
JOINED_COLUMNS = ["obs_date", "country", "region", CASES_TOTAL, DEATHS_TOTAL]

DEFAULT_MARK = "2020-01-01"


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows whose obs_date is a valid ``yyyy-MM-dd`` date."""
    return raw.where(is_valid_date("obs_date"))


def by_series(rows: DataFrame) -> DataFrame:
    """All rows of a series in one task, so that grouping them by series or series-day moves none again."""
    return rows.repartition(*SERIES)


def reduce_totals(raw: DataFrame, measure: str) -> DataFrame:
    """One total per valid series-day: the greatest non-null, null if all are null."""
    return (by_series(valid_rows(raw).select(*DAY_KEY, measure))
            .groupBy(*DAY_KEY).agg(F.max(measure).alias(measure)))


def align(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Inner join of two series tables on series and day; unmatched days drop out."""
    return cases.join(deaths, DAY_KEY, "inner").select(*JOINED_COLUMNS)


def _tagged(raw: DataFrame, measure: str) -> DataFrame:
    """Valid rows of one raw table in the shape shared by both."""
    return valid_rows(raw).select(*DAY_KEY, F.col(measure).alias("total"), F.lit(measure == CASES_TOTAL).alias("is_case"))


def _any_row(condition: Column) -> Column:
    """Whether the condition holds for any row of a group."""
    return F.coalesce(F.first(F.when(condition, True), ignorenulls=True), F.lit(False))


def series_days(cases_raw: DataFrame, deaths_raw: DataFrame) -> DataFrame:
    """Both raw tables reduced per series-day in one aggregation, with presence flags.

    Stacking the two tables and aggregating once lines the measures up without a join.
    Rows are sorted by series before they move. Neighbours then repeat each other's names,
    which compresses to a third at any number of series. The flags use ``first``, as Spark
    drops a sort that only order-free aggregates like ``max`` follow.
    """
    stacked = _tagged(cases_raw, CASES_TOTAL).unionByName(_tagged(deaths_raw, DEATHS_TOTAL))
    case = F.col("is_case")
    return (by_series(stacked.sortWithinPartitions(F.xxhash64(*SERIES))).groupBy(*DAY_KEY)
            .agg(F.max(F.when(case, F.col("total"))).alias(CASES_TOTAL), F.max(F.when(~case, F.col("total"))).alias(DEATHS_TOTAL),
                 _any_row(case).alias("in_cases"), _any_row(~case).alias("in_deaths")))


def joined_series(cases_raw: DataFrame, deaths_raw: DataFrame) -> DataFrame:
    """Reduced case and death totals of the series-days both tables have (an inner join)."""
    days = series_days(cases_raw, deaths_raw)
    return days.where(F.col("in_cases") & F.col("in_deaths")).select(*JOINED_COLUMNS)


def increment(total: str, window) -> Column:
    """Daily value of a running total within ``window`` (series in date order).

    The total minus the previous row's total, 0 when either is null; the first
    row of a series keeps its own total, 0 when null.  Negative values stay.
    """
    first = F.lag("obs_date").over(window).isNull()
    return F.when(first, F.coalesce(F.col(total), F.lit(0).cast("bigint"))).otherwise(
        F.coalesce(F.col(total) - F.lag(total).over(window), F.lit(0).cast("bigint")))


def series_window():
    return Window.partitionBy(*SERIES).orderBy("obs_date")


def to_daily(totals: DataFrame, measures: Sequence[tuple[str, str]] = tuple(MEASURES),
             *, keep_totals: bool = False) -> DataFrame:
    """Per-series differences of each running total, one row per input row."""
    w = series_window()
    out = totals.select(*DAY_KEY, *[c for c, _ in measures],
                        *[increment(c, w).alias(d) for c, d in measures])
    if keep_totals:
        return out
    return out.drop(*[c for c, _ in measures])


def daily_history(cases_raw: DataFrame, deaths_raw: DataFrame) -> DataFrame:
    """The clean table rebuilt from full history: one row per joined series-day."""
    return to_daily(joined_series(cases_raw, deaths_raw)).select(*DAILY_COLUMNS)


def single_measure_daily(raw: DataFrame, total: str, daily: str) -> DataFrame:
    """Daily increments of one raw table on its own, without the join."""
    return to_daily(reduce_totals(raw, total), [(total, daily)]).select(
        "obs_date", "country", "region", daily)


# --- seeds and the incremental delta -------------------------------------------------

def seed_rows_exact(joined: DataFrame, mark: str) -> DataFrame:
    """Joined rows dated exactly on the mark: seeds taken from the mark day only."""
    return joined.where(F.col("obs_date") == F.lit(mark)).select(*JOINED_COLUMNS)


def seed_rows_latest(joined: DataFrame, mark: str) -> DataFrame:
    """Each series' latest joined row on or before the mark (one full look back)."""
    latest = F.max_by(F.struct(*JOINED_COLUMNS), "obs_date")
    return (joined.where(F.col("obs_date") <= F.lit(mark))
            .groupBy(*SERIES).agg(latest.alias("s")).select("s.*"))


def seeded_daily(new_rows: DataFrame, seeds: DataFrame, mark: str) -> DataFrame:
    """Daily values for rows after the mark, measured against the seed rows.

    The seeds are stacked by column name under the new rows, differenced per
    series, then dropped.  A series without a seed starts from its own total.
    """
    stacked = new_rows.select(*JOINED_COLUMNS).unionByName(seeds.select(*JOINED_COLUMNS))
    return to_daily(stacked).where(F.col("obs_date") > F.lit(mark)).select(*DAILY_COLUMNS)


def rows_after(joined: DataFrame, mark: str) -> DataFrame:
    return joined.where(F.col("obs_date") > F.lit(mark))
