"""The job's tables under one root folder, safe to write from several processes.

``SeriesStore`` owns the two raw running-total tables, the clean
``daily_increments`` table and the append-only ``job_marks`` state table, all
stored as Parquet. Tables of observation days keep each month in folders of its
own, so a job that corrects some days rewrites their months only, and a job that
needs recent days opens no older files.

* ``append`` matches columns by name and skips an empty batch without
  creating a file;
* ``replace`` swaps all rows that a table had when its new rows were computed;
* ``rewrite`` swaps whole months of one or more tables in a single commit;
* readers get the tables as of one commit (see ``runtally.sources.commits``),
  and a new process finds the latest one in storage.

Writes whose rows were computed from a ``Snapshot`` pass it on. If another
process changed those tables meanwhile, they raise ``Conflict`` instead of
storing rows that no longer fit; ``redone_on_conflict`` runs a job again then.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.dates import is_valid_date, month_key
from runtally.sources import marks as M
from runtally.sources.commits import Change, CommitLog, Conflict, Folders
from runtally.sources.tables import CASES, DAILY, DEATHS, JOB_MARKS, TABLE_DDL

SERIES_TABLES = [CASES, DEATHS, DAILY, JOB_MARKS]
MONTH = "_month"
NO_MONTH = "other"
"""The folder name of rows whose ``obs_date`` is no valid date."""


def _columns(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def month_of(folder: str) -> str | None:
    """The month whose rows a folder holds; None for tables without observation days."""
    return folder.rsplit(f"{MONTH}=", 1)[1] if f"{MONTH}=" in folder else None


def stored_month():
    """The month folder that a row belongs to."""
    return F.when(is_valid_date("obs_date"), month_key("obs_date")).otherwise(NO_MONTH)


def redone_on_conflict(job: Callable, tries: int = 10) -> Callable:
    """``job``, run again from the start when another process changed what it read."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        for _ in range(tries - 1):
            try:
                return job(*args, **kwargs)
            except Conflict:
                continue
        return job(*args, **kwargs)

    return run


@dataclass
class Snapshot:
    """All tables as one commit left them."""

    store: SeriesStore
    folders: Folders

    def table(self, table: str, after: str | None = None, months: list[str] | None = None) -> DataFrame:
        """The table's rows; with ``after``, without the months before that date, with ``months``, only these."""
        parts = self.folders[table]
        if after is not None:
            parts = [p for p in parts if (month_of(p) or after) >= after[:7]]
        if months is not None:
            parts = [p for p in parts if month_of(p) in months]
        return self.store.read(table, parts)


class SeriesStore:
    """The job's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, extra_tables: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)
        self.ddl = {**TABLE_DDL, **(extra_tables or {})}

    # --- tables ---------------------------------------------------------------------

    def create_tables(self, tables=None) -> SeriesStore:
        """Create every table that does not exist yet; a repeat does nothing."""
        missing = set(tables or SERIES_TABLES) - set(self.table_names())
        if missing:
            self.log.commit({t: Change() for t in sorted(missing)})
        return self

    def create_table(self, table: str) -> None:
        self.create_tables([table])

    def list_tables(self) -> DataFrame:
        return self.spark.createDataFrame([(t,) for t in self.table_names()], "tableName string")

    def table_names(self) -> list[str]:
        return sorted(self.log.current())

    def drop(self, table: str) -> None:
        """Drop a table with its rows, so re-creating it starts empty.

        Files that this store object wrote are deleted; ``unused`` lists those of other processes.
        """
        folders = self.log.current().get(table, [])
        self.log.commit({table: None})
        for folder in folders:
            self.log.discard(folder)

    # --- reads ----------------------------------------------------------------------

    def read(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.ddl[table])
        return self.spark.read.schema(self.ddl[table]).parquet(*[f"{self.root}/{f}" for f in folders])

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self.log.current())

    def table(self, table: str) -> DataFrame:
        """The table as it stands now."""
        return self.snapshot().table(table)

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run SQL over the tables under their names, all as of one commit; ``args`` are bound as values."""
        now = self.snapshot()
        for t in now.folders:
            now.table(t).createOrReplaceTempView(t)
        return self.spark.sql(query, args=args)

    def row_counts(self) -> DataFrame:
        now = self.snapshot()
        parts = [now.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in sorted(now.folders)]
        return functools.reduce(DataFrame.unionByName, parts)

    # --- writes ---------------------------------------------------------------------

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        """The batch's columns, by name, in the table's order and types."""
        cols = _columns(self.ddl[table])
        missing = {c for c, _ in cols} - set(df.columns)
        extra = set(df.columns) - {c for c, _ in cols}
        if missing or extra:
            raise ValueError(f"columns of the batch do not match {table}: missing {sorted(missing)}, "
                             f"unexpected {sorted(extra)}")
        return df.select(*[F.col(c).cast(t) for c, t in cols])

    def write_folders(self, table: str, df: DataFrame, arranged: bool = False) -> list[str]:
        """Write rows into new folders, not yet part of the table, and name these.

        Rows of a month are brought together first, which keeps files few; a large
        month is split over several tasks. ``arranged`` rows are written as they come.
        """
        rows, folder = self._conform(table, df), self.log.new_folder(table)
        path = f"{self.root}/{folder}"
        if "obs_date" not in rows.columns:
            rows.hint("rebalance").write.parquet(path)
            return [folder]
        rows = rows.withColumn(MONTH, stored_month())
        (rows if arranged else rows.hint("rebalance", MONTH)).write.partitionBy(MONTH).parquet(path)
        months = [f"{folder}/{name}" for name in self.log.names(folder) if name.startswith(f"{MONTH}=")]
        if not months:
            self.log.discard(folder)
        return months

    def commit(self, changes: dict[str, Change]) -> None:
        """Commit written folders; those of a failed commit are deleted."""
        try:
            self.log.commit(changes)
        except BaseException:
            for change in changes.values():
                for folder in change.added:
                    self.log.discard(folder)
            raise

    def append(self, table: str, df: DataFrame, rows: int | None = None, since: Snapshot | None = None,
               unchanged: tuple[str, ...] = ()) -> bool:
        """Append a batch by column name; an empty batch writes nothing and returns False.

        ``rows``, when the caller already counted the batch, saves the emptiness check.
        With ``since``, the table and those in ``unchanged`` must be as that snapshot has them.
        """
        by_month = "obs_date" in self._conform(table, df).columns
        if rows == 0 or (rows is None and not by_month and df.isEmpty()):
            return False
        added = self.write_folders(table, df)
        if not added:  # no month has a row; asking first would compute the batch twice
            return False
        changes = {t: Change(base=since.folders[t]) for t in ((table, *unchanged) if since else ())}
        changes.setdefault(table, Change()).added = added
        self.commit(changes)
        return True

    def replace(self, table: str, df: DataFrame, since: Snapshot | None = None,
                unchanged: tuple[str, ...] = ()) -> None:
        """Put the new rows in place of all old ones at once.

        Pass the snapshot that the new rows were computed from, if any; the table and
        those in ``unchanged`` must still be as it has them. Without it, the rows that
        the table has now are replaced.
        """
        old = (since or self.snapshot()).folders[table]
        changes = {t: Change(base=since.folders[t]) for t in ((table, *unchanged) if since else ())}
        change = changes.setdefault(table, Change())
        change.removed, change.added = old, self.write_folders(table, df)
        self.commit(changes)

    def rewrite(self, since: Snapshot, rows: dict[str, tuple[list[str], DataFrame]],
                unchanged: tuple[str, ...] = (), arranged: bool = False) -> None:
        """Replace whole months of several tables in one commit.

        ``rows`` has, per table, the months to replace and all rows that these shall hold.
        Tables named in ``unchanged`` must be as the snapshot has them; the others may
        have gained rows, which stay.
        """
        changes = {t: Change(base=since.folders[t]) for t in unchanged}
        for table, (months, new) in rows.items():
            change = changes.setdefault(table, Change())
            change.removed = [f for f in since.folders[table] if month_of(f) in months]
            change.added = self.write_folders(table, new, arranged)
        self.commit(changes)

    def branch(self, folders: Folders) -> SeriesStore:
        """A store over the same files whose tables start with these folders.

        Nobody sees what it commits until ``publish`` takes it over.
        """
        side = SeriesStore(self.spark, self.root)
        side.ddl, side.log = self.ddl, CommitLog(self.spark, self.root, uuid.uuid4().hex[:12])
        side.log.commit({table: Change(added=parts) for table, parts in folders.items()})
        return side

    def publish(self, side: SeriesStore, since: Snapshot) -> Folders:
        """Make the branch's tables this store's, in one commit; return the folders that each one gained.

        Its tables must still be as ``since`` has them.
        """
        changes = {}
        for table, parts in side.log.current().items():
            now = since.folders.get(table, [])
            changes[table] = Change(added=sorted(set(parts) - set(now)), removed=sorted(set(now) - set(parts)), base=now)
        self.log.commit(changes)
        return {table: change.added for table, change in changes.items()}

    def unused(self, older_than: float = 0) -> list[str]:
        """Folders that no table has had for ``older_than`` seconds, as full paths."""
        return [f"{self.root}/{f}" for f in self.log.unused(older_than)]

    def remove_unused(self, older_than: float = 3600) -> list[str]:
        """Delete rows that were replaced more than ``older_than`` seconds ago.

        Readers may go on with the tables that they opened for that long; pass 0 only where
        nobody else reads. Only files that this store object wrote are deleted; the paths of
        all others are returned.
        """
        return [f"{self.root}/{f}" for f in self.log.remove_unused(older_than)]

    # --- marks ----------------------------------------------------------------------

    def marks(self) -> DataFrame:
        return M.current_marks(self.table(JOB_MARKS))

    def mark(self, stage: str) -> str:
        return M.mark_of(self.table(JOB_MARKS), stage)

    @redone_on_conflict
    def set_marks(self, marks: dict[str, str | None]) -> None:
        """Append one state row per stage, numbered after every existing row."""
        now = self.snapshot()
        rows = M.mark_rows(self.spark, marks, M.next_seq(now.table(JOB_MARKS)))
        self.append(JOB_MARKS, rows, rows=len(marks), since=now)

    def reset_marks(self) -> None:
        """Append a null mark per stage: the next runs start from the default mark."""
        self.set_marks({s: None for s in M.STAGES})
