"""Learned per-series patterns: a next-week forecast and increment anomaly scores.

Both models are fitted per series with built-in aggregate and window
functions, so they run inside Spark's generated code with no Python workers.

Forecast.  Daily case increments are modelled per national series as a
weekday profile on top of a linear trend, fitted on all of the series' history.
A day counts half as much as one ``half_life`` days later, so recent weeks lead:

* the trend is a weighted least-squares line over day numbers;
* the weekday profile is the weighted mean residual per weekday;
* the forecast for each of the seven days after the series' last reported
  day is trend plus profile, floored at zero (cases do not fall).

Anomaly score.  Each increment is compared with a robust baseline of the
same series: the median of its trailing ``window`` reported rows and their
median absolute deviation.  The score is ``|x - median| / (1.4826 * MAD)``
(about a z-score for normal noise); a score above ``threshold`` flags a
likely reporting error.  The baseline excludes the current row, so a spike
cannot hide itself.  At the start of a series the rows that follow help out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.dates import day_number
from runtally.operators.series import CASES_DAILY, DEATHS_DAILY, SERIES

HALF_LIFE = 14.0
HORIZON = 7
MAD_SCALE = 1.4826
UNKNOWN = 2 ** 62
"""A missing increment in sorted lists, above every real one."""
FIRST_DAY = 18_262
"""2020-01-01 as a day number."""


def forecast_next_week(daily: DataFrame, half_life: float = HALF_LIFE, horizon: int = HORIZON) -> DataFrame:
    """Seven-day forecast of daily cases after each national series' last day.

    Weighted sums per weekday are all that the fit needs.  Every step keeps the
    series as its key, so the rows stay where the daily increments were made.
    """
    day = day_number("obs_date")
    last = F.max(day).over(Window.partitionBy(*SERIES))
    rows = (daily.where(F.col("region") == "All")
            .select(*SERIES, last.alias("last"), (day - last).cast("double").alias("t"),
                    F.dayofweek(F.date_from_unix_date(day)).alias("weekday"), F.col(CASES_DAILY).cast("double").alias("y"))
            .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life)))
    by_weekday = rows.groupBy(*SERIES, "weekday").agg(
        F.max("last").alias("last"), F.count("*").alias("n"), F.sum("w").alias("w"),
        F.sum(F.col("w") * F.col("t")).alias("t"), F.sum(F.col("w") * F.col("y")).alias("y"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("tt"), F.sum(F.col("w") * F.col("t") * F.col("y")).alias("ty"))
    means = F.struct("weekday", F.struct(F.try_divide("t", "w").alias("t"), F.try_divide("y", "w").alias("y")))
    fitted = (by_weekday.groupBy(*SERIES)
              .agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(means)).alias("means"),
                   *[F.sum(c).alias(c) for c in ("w", "t", "y", "tt", "ty")])
              .withColumn("slope", F.coalesce(F.try_divide(F.col("w") * F.col("ty") - F.col("t") * F.col("y"),
                                                           F.col("w") * F.col("tt") - F.col("t") * F.col("t")), F.lit(0.0)))
              .withColumn("level", (F.col("y") - F.col("slope") * F.col("t")) / F.col("w")))
    date = F.date_from_unix_date(F.col("last") + F.col("ahead"))
    ahead = (fitted.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("own", F.try_element_at("means", F.dayofweek(date))))
    season = F.col("own.y") - F.col("level") - F.col("slope") * F.col("own.t")
    trend = F.col("level") + F.col("slope") * F.col("ahead")
    return ahead.select("country", F.date_format(date, "yyyy-MM-dd").alias("forecast_date"),
                        F.col("ahead").alias("days_ahead"),
                        F.greatest(F.lit(0.0), trend + F.coalesce(season, F.lit(0.0))).alias("forecast_cases"),
                        F.col("n").alias("history_rows"))


def backtest(daily: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """The next-week forecast as it would have been at every month's end, beside what was reported.

    A month's first seven days are the targets, so a target's day of the month is how far
    ahead it lies. The fit's weighted sums run along each series, in total and by weekday;
    each month takes them as they stood after the last row before it. So all month ends
    are fitted in one pass, and no later row has a part in them. A day's weight is counted
    from 2020 on, which holds for some decades either way; only ratios of weights matter.
    """
    order = Window.partitionBy("country").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    date = F.date_from_unix_date("day")
    rows = (daily.where(F.col("region") == "All")
            .select("country", day_number("obs_date").alias("day"), F.col(CASES_DAILY).alias("actual"))
            .withColumns({"t": (F.col("day") - FIRST_DAY).cast("double"), "weekday": F.dayofweek(date),
                          "month": F.year(date) * 12 + F.month(date), "horizon": F.dayofmonth(date)})
            .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life)))
    terms = {"w": F.col("w"), "t": F.col("w") * F.col("t"), "y": F.col("w") * F.col("actual"),
             "tt": F.col("w") * F.col("t") * F.col("t"), "ty": F.col("w") * F.col("t") * F.col("actual")}
    sums = [F.sum(term).over(so_far).alias(name) for name, term in terms.items()]
    own = F.array(*[F.struct(*[F.sum(F.when(F.col("weekday") == d, terms[name])).over(so_far).alias(name) for name in "wty"])
                    for d in range(1, 8)]).alias("own")
    known = F.max(F.struct("day", "state")).over(Window.partitionBy("country").orderBy("month")
                                                 .rangeBetween(Window.unboundedPreceding, -1))
    a_week_ago = F.max("actual").over(order.rangeBetween(-HORIZON, -HORIZON))
    targets = (rows.withColumn("state", F.struct(*sums, own)).withColumns({"known": known["state"], "naive": a_week_ago})
               .where((F.col("horizon") <= HORIZON) & F.col("known").isNotNull())
               .select("country", "day", "t", "horizon", "actual", "naive", "known.*", F.get("known.own", F.col("weekday") - 1).alias("same"))
               .toDF("country", "day", "at", "horizon", "actual", "naive", "w", "t", "y", "tt", "ty", "own", "same"))
    slope = F.coalesce(F.try_divide(F.col("w") * F.col("ty") - F.col("t") * F.col("y"),
                                    F.col("w") * F.col("tt") - F.col("t") * F.col("t")), F.lit(0.0))
    fitted = targets.withColumn("slope", slope).withColumn("level", (F.col("y") - F.col("slope") * F.col("t")) / F.col("w"))
    season = (F.col("same.y") - F.col("slope") * F.col("same.t")) / F.col("same.w") - F.col("level")
    forecast = F.col("level") + F.col("slope") * F.col("at") + F.coalesce(season, F.lit(0.0))
    return fitted.select("country", F.date_format(F.date_from_unix_date(F.col("day") - F.col("horizon")), "yyyy-MM-dd").alias("origin_date"),
                         "horizon", "actual", "naive", F.greatest(F.lit(0.0), forecast).alias("forecast"))


def anomaly_scores(daily: DataFrame, window: int = 28, threshold: float = 5.0,
                   min_history: int = 7) -> DataFrame:
    """Robust anomaly score of every daily case and death increment against its series.

    Rows with fewer than ``min_history`` earlier rows are also compared with as many
    that follow.  The only row of a series has nothing to differ from and scores 0.
    """
    order = Window.partitionBy(*SERIES).orderBy("obs_date")
    both = (CASES_DAILY, DEATHS_DAILY)
    columns = ["obs_date", *SERIES, *both]
    listed = daily.select(*columns, *[
        F.collect_list(F.coalesce(c, F.lit(UNKNOWN))).over(order.rowsBetween(*rows)).alias(name + c)
        for c in both for name, rows in (("before_", (-window, -1)), ("after_", (1, min_history)))])

    def near(c: str) -> Column:
        """The baseline in order. Numbers without nulls sort fastest, so an unknown increment is the largest."""
        before = F.col(f"before_{c}")
        return F.sort_array(F.when(F.size(before) >= min_history, before).otherwise(F.concat(before, f"after_{c}")))

    def median(ordered: str) -> Column:
        found = F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int"))
        return F.when(found < UNKNOWN // 2, found)

    def apart(c: str) -> Column:
        return F.sort_array(F.transform(f"near_{c}", lambda value: F.abs(value - F.coalesce(f"middle_{c}", F.lit(0)))))

    def score(c: str) -> Column:
        spread = F.greatest(median(f"apart_{c}") * MAD_SCALE, F.lit(1.0))
        return F.coalesce(F.abs(F.col(c) - F.col(f"middle_{c}")) / spread, F.lit(0.0))

    ordered = listed.select(*columns, *[near(c).alias(f"near_{c}") for c in both])
    middles = ordered.select("*", *[median(f"near_{c}").alias(f"middle_{c}") for c in both])
    spreads = middles.select("*", *[apart(c).alias(f"apart_{c}") for c in both])
    scored = spreads.select(*columns, score(CASES_DAILY).alias("cases_score"), score(DEATHS_DAILY).alias("deaths_score"))
    return scored.withColumn("flagged", F.greatest("cases_score", "deaths_score") > threshold)
