"""The daily schedule: one run per day, each starting from what storage holds.

A run ingests the day's case documents, then its death documents, then appends new
clean rows. A step that fails ends the run; what the steps before it wrote stays, and
the next day's run takes up from there. Every run adds a row to the ``run_log`` table.
The row names the folders that the run wrote, so ``withdraw_day`` can take them back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.operators.series import CASES_DAILY, DAY_KEY, DEATHS_DAILY
from runtally.plans import jobs as J
from runtally.sources import feeds as FD
from runtally.sources import marks as M
from runtally.sources.commits import written_as
from runtally.sources.store import SERIES_TABLES, SeriesStore, Snapshot, redone_on_conflict
from runtally.sources.tables import DAILY, JOB_MARKS, REJECTS, RUN_LOG

log = logging.getLogger(__name__)


def scheduled_run(store: SeriesStore, feed_docs: DataFrame, tracked: DataFrame, run_date: str) -> None:
    """Run one day and log the rows it appended, the step that failed, if any, and the marks it left."""
    store.create_tables([*SERIES_TABLES, RUN_LOG])
    known = store.log.made()
    steps = {"cases": lambda: J.ingest_feed(store, feed_docs, tracked, "confirmed"),
             "deaths": lambda: J.ingest_feed(store, feed_docs, tracked, "deaths"),
             "transform": lambda: J.append_increments(store)}
    appended, failed, error = dict.fromkeys(steps, 0), None, None
    for step, run in steps.items():
        try:
            appended[step] = run().appended
        except Exception as problem:  # whatever stops a step is logged and must not stop later days
            log.exception("run of %s: step %s failed", run_date, step)
            failed, error = step, f"{type(problem).__name__}: {problem}"
            break
    marks = M.stored_marks(store.table(JOB_MARKS))
    row = (run_date, failed, *appended.values(), *(marks.get(stage) for stage in M.STAGES), error, dt.datetime.now(dt.UTC),
           sorted((store.log.made() - known) & written(store.snapshot())))
    store.append(RUN_LOG, store.spark.createDataFrame([row], store.ddl[RUN_LOG]), rows=1)


def replay_schedule(spark: SparkSession, root: str, feed_docs: DataFrame, tracked: DataFrame) -> DataFrame:
    """One run per UTC fetch day, in order, on that day's documents only; returns the log of runs.

    Every run opens the store anew, so it knows only what earlier runs left in storage.
    """
    day = FD.utc_day("fetched_at")
    for (fetched,) in feed_docs.select(day.alias("day")).distinct().orderBy("day").collect():
        scheduled_run(SeriesStore(spark, root), feed_docs.where(day == F.lit(fetched)), tracked, fetched.isoformat())
    return run_history(SeriesStore(spark, root).create_tables([RUN_LOG]))


def run_history(store: SeriesStore) -> DataFrame:
    """Every logged run: its day, failed step, appended rows and the marks after it."""
    return store.table(RUN_LOG).drop("error", "finished_at", "folders")


def written(now: Snapshot) -> set[str]:
    """The folders that the writes behind all tables made."""
    return {written_as(folder) for parts in now.folders.values() for folder in parts}


@redone_on_conflict
def withdraw_day(store: SeriesStore, feed_docs: DataFrame, tracked: DataFrame, day: str) -> DataFrame:
    """Undo the run of a fetch day whose documents were withdrawn; return the clean rows that change.

    Runs only add folders, and the log names them. A branch of the store without the
    folders of that day's and all later runs repeats the later runs on their own documents;
    its tables and marks then become the store's in one commit. Rows that other jobs added
    stay. The returned rows have the old and the new values, null where there was or is no
    row. A day without a run changes nothing. If a correction or a merge of files has since
    rewritten rows of these runs, they can't be told apart any more, and the job fails
    before it changes anything.
    """
    store.create_tables([*SERIES_TABLES, RUN_LOG, REJECTS])
    now = store.snapshot()
    log_rows = now.table(RUN_LOG)
    undone = log_rows.where(F.col("run_date") >= day).select("run_date", "folders").collect()  # one row per run
    if day not in {run["run_date"] for run in undone}:
        return changed_rows(store, [], [])
    gone = {folder for run in undone for folder in run["folders"]}
    if not gone <= written(now):
        raise RuntimeError(f"rows that runs since {day} stored were rewritten and can't be withdrawn")
    side = store.branch({t: [f for f in parts if written_as(f) not in gone] for t, parts in now.folders.items()})
    side.replace(RUN_LOG, log_rows.where(F.col("run_date") < day))
    fetched = FD.utc_day("fetched_at")
    later = feed_docs.where(fetched > F.lit(day).cast("date")).select(fetched.alias("day")).distinct()
    for (date,) in later.orderBy("day").collect():
        scheduled_run(side, feed_docs.where(fetched == F.lit(date)), tracked, date.isoformat())
    gained = store.publish(side, now)
    return changed_rows(store, [f for f in now.folders[DAILY] if written_as(f) in gone], gained[DAILY])


def changed_rows(store: SeriesStore, old: list[str], new: list[str]) -> DataFrame:
    """The series-days whose daily values differ between two sets of folders of the clean table."""
    sides = [store.read(DAILY, parts).withColumn("new", F.lit(is_new)) for is_new, parts in ((False, old), (True, new))]
    values = [F.max(F.when(F.col("new") == is_new, F.col(column))).alias(f"{age}_{name}")
              for column, name in ((CASES_DAILY, "cases"), (DEATHS_DAILY, "deaths"))
              for age, is_new in (("old", False), ("new", True))]
    both = sides[0].unionByName(sides[1]).groupBy(*DAY_KEY).agg(*values)
    same = F.col("old_cases").eqNullSafe(F.col("new_cases")) & F.col("old_deaths").eqNullSafe(F.col("new_deaths"))
    return both.where(~same).checkpoint()
