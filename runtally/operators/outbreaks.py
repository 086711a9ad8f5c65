"""Estimates and outbreak figures that need every calendar day of a series.

Reporting days differ: some series report daily, some once a week, and revisions take
back earlier cases. ``daily_estimates`` makes such series comparable. The others work on
the clean daily rows of national series. Every window is over one series, which the
calendar bounds, and all of them keep the series as their key, so rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.dates import day_number, is_valid_date
from runtally.operators.series import CASES_DAILY, CASES_TOTAL, DAY_KEY, DEATHS_DAILY, DEATHS_TOTAL, SERIES, by_series

PER, HIGH_RATE, WEEK = 100_000, 50, 7
LAGS, LEAST_PAIRS, TIE = 42, 30, 1e-9
PASSED_ON = [k * (2 / 3) ** k for k in range(1, 15)]
"""How likely an infection is passed on 1 to 14 days later, up to a common factor."""


def day_text(day: Column | str) -> Column:
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")


def daily_estimates(cases_raw: DataFrame, deaths_raw: DataFrame) -> DataFrame:
    """One estimate per measure, series and calendar day between its first and last known totals.

    A known day's total is lowered to the smallest total of that or any later day, which takes
    revisions off the days before them. What it then rises over the previous known day is
    shared equally among the days since. The first day holds everything before it.
    """
    measures = [("confirmed", cases_raw, CASES_TOTAL), ("deaths", deaths_raw, DEATHS_TOTAL)]
    rows = [raw.where(is_valid_date("obs_date") & F.col(total).isNotNull())
            .select(F.lit(name).alias("measure"), *DAY_KEY, F.col(total).alias("total")) for name, raw, total in measures]
    known = by_series(rows[0].unionAll(rows[1])).groupBy("measure", *DAY_KEY).agg(F.max("total").alias("total"))
    back = Window.partitionBy("measure", *SERIES).orderBy(F.desc("obs_date"))  # latest day first
    lowered = known.select("measure", *SERIES, day_number("obs_date").alias("day"), F.lead(day_number("obs_date")).over(back).alias("before"),
                           F.min("total").over(back.rowsBetween(Window.unboundedPreceding, 0)).alias("total"), "obs_date")
    rise = F.col("total") - F.coalesce(F.lead("total").over(back), F.lit(0))
    shared = lowered.select("measure", *SERIES, "day", F.coalesce("before", F.col("day") - 1).alias("before"), rise.alias("rise"))
    each = shared.select("*", F.explode(F.sequence(F.col("before") + 1, "day")).alias("at"))
    return each.select("measure", *SERIES, day_text("at").alias("obs_date"),
                       (F.col("rise") / (F.col("day") - F.col("before"))).alias("daily_estimate"),
                       (F.col("at") == F.col("day")).alias("reported"))


def reproduction(estimates: DataFrame) -> DataFrame:
    """How many people one infected person infects, per series and day, from daily estimates of its cases.

    A week's cases over those expected from the cases of the two weeks before each of its
    days; null if none were expected. Starts three weeks after a series' first day, which holds
    all earlier cases. Every calendar day has a row, so a week's expected cases are the weighted sums
    of the weeks that began 1 to 14 days earlier.
    """
    own = Window.partitionBy(*SERIES).orderBy("obs_date")
    weekly = estimates.select(*DAY_KEY, F.row_number().over(own).alias("n"),
                              F.sum("daily_estimate").over(own.rowsBetween(1 - WEEK, 0)).alias("cases_7d"))
    expected = sum(F.lag("cases_7d", k).over(own) * (w / sum(PASSED_ON)) for k, w in enumerate(PASSED_ON, 1))
    return (weekly.withColumn("expected", expected).where(F.col("n") > 3 * WEEK)
            .select("country", "region", "obs_date", "cases_7d", F.try_divide("cases_7d", "expected").alias("reproduction_number")))


def national(daily: DataFrame) -> DataFrame:
    """Daily cases and deaths of the national series, by day number."""
    return daily.where(F.col("region") == "All").select(
        "country", day_number("obs_date").alias("day"), F.col(CASES_DAILY).alias("cases"), F.col(DEATHS_DAILY).alias("deaths"))


def outbreaks(daily: DataFrame, populations: DataFrame) -> DataFrame:
    """Unbroken runs of days with more than ``HIGH_RATE`` cases a week per ``PER`` inhabitants.

    ``populations`` has one row per ``country``; countries without one are left out.
    """
    own = Window.partitionBy("country").orderBy("day")
    rows = national(daily).join(populations.select("country", "population"), "country")
    gap = F.coalesce(F.lead("day").over(own) - 1, F.col("day"))
    filled = rows.withColumn("until", gap).select(
        "country", "population", F.explode(F.sequence("day", "until")).alias("at"), "day", "cases").select(
        "country", "population", F.col("at").alias("day"), F.when(F.col("at") == F.col("day"), F.col("cases")).otherwise(0).alias("cases"))
    weekly = filled.withColumn("weekly", F.sum("cases").over(own.rangeBetween(1 - WEEK, 0)))
    high = weekly.where(F.col("weekly") * PER > F.col("population") * HIGH_RATE)
    runs = high.withColumn("run", F.col("day") - F.row_number().over(own))  # the same for days in a row
    peak = F.max(F.struct("weekly", (-F.col("day")).alias("back"), "population"))
    found = runs.groupBy("country", "run").agg(F.min("day").alias("start"), F.max("day").alias("end"),
                                               F.sum("cases").alias("cases"), peak.alias("peak"))
    return found.select("country", day_text("start").alias("start_date"), day_text("end").alias("end_date"), "cases",
                        day_text(-F.col("peak.back")).alias("peak_date"),
                        (F.col("peak.weekly") * PER / F.col("peak.population")).alias("peak_rate"))


def lag_profile(daily: DataFrame) -> DataFrame:
    """Per country and delay in days, how closely deaths follow cases, and which delay fits best.

    Every day looks up the deaths of the ``LAGS`` days after it in one window; all delays are
    then counted in one aggregation, without a join.
    """
    ahead = Window.partitionBy("country").orderBy("day").rangeBetween(0, LAGS)
    rows = national(daily).select("country", "day", "cases", F.map_from_entries(
        F.collect_list(F.struct("day", "deaths")).over(ahead)).alias("later"))
    pairs = rows.select("country", "day", "cases", "later", F.explode(F.sequence(F.lit(0), F.lit(LAGS))).alias("lag_days"))
    deaths = F.try_element_at("later", F.col("day") + F.col("lag_days"))
    pairs = pairs.select("country", "lag_days", deaths.cast("double").alias("deaths"),
                         F.when(deaths.isNotNull(), F.col("cases")).cast("double").alias("cases"))
    varied = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    found = pairs.groupBy("country", "lag_days").agg(F.count("deaths").alias("n_pairs"), F.when(varied, F.try_divide(
        F.covar_pop("cases", "deaths"), F.stddev_pop("cases") * F.stddev_pop("deaths"))).alias("correlation"))
    country = Window.partitionBy("country")
    usable = F.when(F.col("n_pairs") >= LEAST_PAIRS, F.col("correlation"))
    close = found.withColumn("close", usable >= F.max(usable).over(country) - TIE)
    best = F.min(F.when(F.col("close"), F.col("lag_days"))).over(country)
    return close.select("country", "lag_days", "n_pairs", "correlation",
                        F.coalesce(F.col("lag_days") == best, F.lit(False)).alias("best"))
