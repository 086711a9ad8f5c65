"""Approximate aggregates over the daily data, with bounded error.

* Distinct series per day use HyperLogLog++ (``approx_count_distinct``) over
  a 64-bit hash of the series key; the sketch merges partially per task, so
  a hot day never gathers its rows in one place.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
  the ``accuracy`` setting bounds the rank error at ``n / accuracy``.
* The heaviest series are found exactly: a partial-then-final sum per series
  followed by a distributed top-k, which is both cheaper than a sketch and
  within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.operators.series import CASES_DAILY, SERIES

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def series_per_day(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct series (country, region) with a row on each day."""
    key = F.xxhash64("country", "region")
    return raw.groupBy("obs_date").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_series"))


def increment_quantiles(daily: DataFrame, qs=(0.5, 0.9), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles of daily cases per national series."""
    national = daily.where(F.col("region") == "All")
    pct = F.percentile_approx(CASES_DAILY, list(qs), accuracy)
    return (national.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("q"))
            .select("country", "n", *[F.col("q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(qs)]))


def top_series(daily: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` series with the greatest summed daily cases."""
    weights = daily.groupBy(*SERIES).agg(F.sum(CASES_DAILY).alias("w"))
    return (weights.orderBy(F.col("w").desc(), *SERIES).limit(k)
            .select(*SERIES, F.col("w").cast("double").alias("approx_total")))
