"""The daily batch jobs: ingest feeds, append increments, rebuild, reset, backfill.

Every job works on a ``SeriesStore`` and is safe to re-run:

* Marks are read once to the driver, validated as dates and used as bound
  literals, so a mark holding SQL text can never change a filter.
* A batch is materialized with ``checkpoint()`` (in the cluster's shared
  checkpoint folder) before it is written, so the rows written, the rows
  counted and the new mark all come from one computation and a lost
  executor cannot make them disagree.
* Before appending, a batch is anti-joined with the target rows dated after
  the mark.  A crash between a write and its mark therefore cannot
  duplicate rows when the job is retried; the new mark comes from the batch
  *before* that anti-join, so the retry still stores it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from runtally.operators.series import (CASES_TOTAL, DAY_KEY, DEATHS_TOTAL, SERIES,
                                       daily_history, joined_series, seed_rows_latest,
                                       seeded_daily)
from runtally.sources import feeds as FD
from runtally.sources import marks as M
from runtally.sources.store import SeriesStore, Snapshot, redone_on_conflict, stored_month
from runtally.sources.tables import CASES, DAILY, DEATHS, REJECTS

log = logging.getLogger(__name__)

FEED_TARGETS = {
    "confirmed": (CASES, CASES_TOTAL, M.CASES_STAGE),
    "deaths": (DEATHS, DEATHS_TOTAL, M.DEATHS_STAGE),
}

# Look-back windows for seeds, in days before the mark: the mark day itself,
# then the week, month and year before it, then all older history.
SEED_WINDOWS = (0, 7, 31, 366)


class MissingCountries(RuntimeError):
    """Active tracked countries that no accepted feed document carries."""

    def __init__(self, measure: str, countries: list[str]):
        self.countries = countries
        super().__init__(f"{measure} feed lacks tracked countries: {', '.join(countries)}")


@dataclass
class BatchResult:
    """What a job appended: its rows, whether it wrote, and the mark it stored."""

    rows: DataFrame
    written: bool
    mark: str | None
    rejected: int = 0  # documents newly listed in ``feed_rejects``
    appended: int = 0  # rows that were not stored before


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _checkpoint_counted(df: DataFrame) -> tuple[DataFrame, str | None, int]:
    """Materialize a batch and get its latest obs_date and row count in the same pass."""
    seen = Observation()
    kept = df.observe(seen, F.max("obs_date").alias("top"), F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    stats = seen.get
    return kept, stats["top"], int(stats["n"])


def _max_date(df: DataFrame) -> str | None:
    return df.agg(F.max("obs_date")).collect()[0][0]


def shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


# --- ingest ---------------------------------------------------------------------------

def feed_rows(decoded: DataFrame, tracked: DataFrame, measure: str) -> DataFrame:
    """One row per series-day of the measure's accepted documents, for active countries.

    Where documents disagree on a series-day, the earliest fetch wins, then
    the smallest doc_id.  Raises ``MissingCountries`` when an active country
    appears in no accepted document.  Pass materialized documents, so the
    country check and the entries do not parse the bodies twice.
    """
    active = tracked.where(F.col("active")).select("country").distinct()
    by_country = FD.countries(decoded).join(active, "country", "left_semi")
    missing = active.join(by_country.select("country").distinct(), "country", "left_anti")
    names = [r["country"] for r in missing.orderBy("country").collect()]
    if names:
        raise MissingCountries(measure, names)
    first = F.min_by("total", F.struct("fetched_at", "doc_id"))
    return FD.entries_of(by_country).groupBy(*DAY_KEY).agg(first.alias("total"))


@redone_on_conflict
def ingest_feed(store: SeriesStore, feed_docs: DataFrame, tracked: DataFrame, measure: str) -> BatchResult:
    """Flatten landed documents of one measure into its raw table, after the stored mark.

    Fails before it writes anything if an active country is missing.  Rejected
    documents are listed in ``feed_rejects``.  Nothing is written and
    the mark stays when no entry lies after the mark.
    """
    table, column, stage = FEED_TARGETS[measure]
    decoded = _checkpoint(FD.decode(feed_docs.where(F.col("measure") == measure)).drop("body"))
    rows = feed_rows(decoded, tracked, measure)
    rejected = record_rejects(store, decoded)
    now, mark = store.snapshot(), store.mark(stage)
    after, new_mark, _ = _checkpoint_counted(
        rows.where(F.col("obs_date") > F.lit(mark))
        .select("obs_date", F.col("total").alias(column), "country", "region"))
    if new_mark is None:
        return BatchResult(after, False, mark, rejected)
    first = after.agg(F.min("obs_date")).first()[0]  # feeds cover recent days, so older rows needn't be compared
    stored = now.table(table, after=first).where(F.col("obs_date").between(F.lit(first), F.lit(new_mark))).select(*DAY_KEY)
    fresh, _, n_fresh = _checkpoint_counted(after.join(stored, DAY_KEY, "left_anti")
                                            .select("obs_date", column, "country", "region"))
    written = store.append(table, fresh, rows=n_fresh, since=now)
    store.set_marks({stage: new_mark})
    return BatchResult(fresh, written, new_mark, rejected, n_fresh)


def record_rejects(store: SeriesStore, decoded: DataFrame) -> int:
    """Append newly rejected documents to ``feed_rejects``; return how many there are."""
    store.create_table(REJECTS)
    rejects = (decoded.where(~F.col("accepted"))
               .select("doc_id", "measure", "http_status", F.current_timestamp().alias("noted_at"))
               .join(store.table(REJECTS).select("doc_id"), "doc_id", "left_anti"))
    rejects = _checkpoint(rejects)
    count = rejects.count()
    if store.append(REJECTS, rejects, rows=count):
        log.warning("%d rejected feed documents are listed in %s", count, REJECTS)
    return count


# --- transform ------------------------------------------------------------------------

def lookback_seeds(cases_raw: DataFrame, deaths_raw: DataFrame, mark: str, needed: DataFrame,
                   windows=SEED_WINDOWS) -> DataFrame:
    """Each needed series' latest joined row on or before the mark.

    Looks at the mark day first, then at widening windows further back, each
    time only for series not found yet; date filters reach the Parquet scans,
    so recent seeds never read old history.  Stops when every series is found
    or history before the mark is exhausted.
    """
    remaining = _checkpoint(needed.select(*SERIES).distinct())
    left = remaining.count()
    found: list[DataFrame] = []
    bounds = [shift(mark, -w) for w in windows]
    spans = [(bounds[0], mark)] + [(lo, shift(prev, -1)) for prev, lo in zip(bounds, bounds[1:])]
    spans.append((None, shift(bounds[-1], -1)))
    for lo, hi in spans:
        if left == 0:
            break
        span = F.col("obs_date") <= F.lit(hi)
        if lo is not None:
            span = span & (F.col("obs_date") >= F.lit(lo))
        joined = joined_series(cases_raw.where(span), deaths_raw.where(span))
        latest = _checkpoint(seed_rows_latest(joined.join(remaining, SERIES, "left_semi"), hi))
        found.append(latest)
        left -= latest.count()
        remaining = remaining.join(latest.select(*SERIES), SERIES, "left_anti")
    if not found:
        return seed_rows_latest(joined_series(cases_raw.limit(0), deaths_raw.limit(0)), mark)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def increments_after(cases_raw: DataFrame, deaths_raw: DataFrame, mark: str,
                     until: str | None = None) -> DataFrame:
    """Daily rows for joined days after the mark (and up to ``until``), seeded by look-back."""
    span = F.col("obs_date") > F.lit(mark)
    if until is not None:
        span = span & (F.col("obs_date") <= F.lit(until))
    new_rows = joined_series(cases_raw.where(span), deaths_raw.where(span))
    new_rows = _checkpoint(new_rows)
    seeds = lookback_seeds(cases_raw, deaths_raw, mark, new_rows)
    return seeded_daily(new_rows, seeds, mark)


@redone_on_conflict
def append_increments(store: SeriesStore, until: str | None = None) -> BatchResult:
    """Append daily rows for joined days after the stored transform mark, then advance it.

    An invalid stored mark raises ``InvalidMark`` before anything is read or
    written.  When the mark is already past every joined day nothing is
    written and the mark stays.
    """
    now, mark = store.snapshot(), store.mark(M.TRANSFORM_STAGE)
    rows, new_mark, _ = _checkpoint_counted(
        increments_after(now.table(CASES), now.table(DEATHS), mark, until))
    if new_mark is None:
        return BatchResult(rows, False, mark)
    stored = now.table(DAILY, after=mark).where(F.col("obs_date") > F.lit(mark)).select(*DAY_KEY)
    fresh, _, n_fresh = _checkpoint_counted(rows.join(stored, DAY_KEY, "left_anti"))
    written = store.append(DAILY, fresh, rows=n_fresh, since=now, unchanged=(CASES, DEATHS))
    store.set_marks({M.TRANSFORM_STAGE: new_mark})
    return BatchResult(rows, written, new_mark, appended=n_fresh)


@redone_on_conflict
def rebuild_daily(store: SeriesStore) -> DataFrame:
    """Replace the clean table from full history, in one switch, and store its latest date as the mark."""
    now = store.snapshot()
    store.replace(DAILY, daily_history(now.table(CASES), now.table(DEATHS)), since=now, unchanged=(CASES, DEATHS))
    table = store.table(DAILY)
    top = _max_date(table)
    if top is not None:
        store.set_marks({M.TRANSFORM_STAGE: top})
    return table


@redone_on_conflict
def catch_up(store: SeriesStore) -> list[BatchResult]:
    """Append the clean rows one joined date at a time from the stored mark.

    The increments after the mark are computed once (they do not depend on
    how the dates are split), then each date is appended on its own and the
    mark advanced to it, so a stop between steps resumes at the stored mark.
    """
    now, mark = store.snapshot(), store.mark(M.TRANSFORM_STAGE)
    rows = _checkpoint(increments_after(now.table(CASES), now.table(DEATHS), mark))
    days = [r[0] for r in rows.select("obs_date").distinct().orderBy("obs_date").collect()]
    results = []
    for day in days:
        now = store.snapshot()
        batch = rows.where(F.col("obs_date") == F.lit(day))
        stored = now.table(DAILY, after=day).where(F.col("obs_date") == F.lit(day)).select(*DAY_KEY)
        written = store.append(DAILY, batch.join(stored, DAY_KEY, "left_anti"), since=now)
        store.set_marks({M.TRANSFORM_STAGE: day})
        results.append(BatchResult(batch, written, day))
    return results


# --- whole runs -----------------------------------------------------------------------

def daily_run(store: SeriesStore, feed_docs: DataFrame, tracked: DataFrame) -> BatchResult:
    """Ensure tables, ingest cases, ingest deaths, then append new increments.

    A failing step raises and stops the run; later steps do not write.
    """
    store.create_tables()
    ingest_feed(store, feed_docs, tracked, "confirmed")
    ingest_feed(store, feed_docs, tracked, "deaths")
    return append_increments(store)


def reset_and_reload(store: SeriesStore, feed_docs: DataFrame, tracked: DataFrame) -> DataFrame:
    """Clear the marks, reload both feeds without duplicating raw rows, rebuild the clean table."""
    store.reset_marks()
    ingest_feed(store, feed_docs, tracked, "confirmed")
    ingest_feed(store, feed_docs, tracked, "deaths")
    return rebuild_daily(store)


def newest_published(decoded: DataFrame, tracked: DataFrame, measure: str) -> DataFrame:
    """Per series-day of active countries, the total in the newest document carrying it."""
    active = tracked.where(F.col("active")).select("country").distinct()
    newest = F.max_by("total", F.struct("fetched_at", "doc_id"))
    return (FD.entries(decoded.where(F.col("measure") == measure))
            .join(active, "country", "left_semi")
            .groupBy(*DAY_KEY).agg(newest.alias("total")))


def changed_totals(now: Snapshot, decoded: DataFrame, tracked: DataFrame, measure: str) -> DataFrame:
    """The published series-days whose stored rows aren't one row with the newest published total.

    Feeds cover recent days, so only the stored months of the published days are read.
    """
    table, column, _ = FEED_TARGETS[measure]
    source = _checkpoint(newest_published(decoded, tracked, measure))
    lo, hi = source.agg(F.min("obs_date"), F.max("obs_date")).first()
    days = F.col("obs_date").between(F.lit(lo), F.lit(hi))
    stored = (now.table(table, after=lo).where(days).groupBy(*DAY_KEY)
              .agg(F.count(F.lit(1)).alias("copies"), F.max(column).alias("stored")))
    same = (F.col("copies") == 1) & F.col("stored").eqNullSafe(F.col("total"))
    return _checkpoint(source.join(stored, DAY_KEY, "left").where(~F.coalesce(same, F.lit(False)))
                       .select("obs_date", F.col("total").alias(column), "country", "region"))


def with_changes(now: Snapshot, table: str, changed: DataFrame) -> tuple[list[str], DataFrame]:
    """The months that changed rows fall in, and all rows of these months with the changed ones in place."""
    months = [r[0] for r in changed.select(stored_month()).distinct().collect()]
    kept = now.table(table, months=months).join(changed.select(*DAY_KEY), DAY_KEY, "left_anti")
    return months, kept.unionByName(changed)


@redone_on_conflict
def merge_revised(store: SeriesStore, feed_docs: DataFrame, tracked: DataFrame,
                  measure: str = "confirmed") -> DataFrame:
    """Upsert the newest published totals into a raw table in one commit.

    Matched series-days become one row with the newest total; new series-days
    are inserted; other rows, repeats and invalid dates included, stay.  Only
    months in which something changes are written again.
    """
    now, table = store.snapshot(), FEED_TARGETS[measure][0]
    changed = changed_totals(now, FD.decode(feed_docs.where(F.col("measure") == measure)), tracked, measure)
    if not changed.isEmpty():
        store.rewrite(now, {table: with_changes(now, table, changed)}, unchanged=(table,))
    return store.table(table)


def advance_mark(store: SeriesStore, stage: str, batch: DataFrame) -> str | None:
    """Store the latest date of a written batch as a stage's mark; an empty batch stores nothing."""
    top = _max_date(batch)
    if top is not None:
        store.set_marks({stage: top})
    return top

