"""High-water marks kept in an append-only state table.

The state table has columns ``stage, mark, seq, set_at``.  A stage's current
mark is the mark of its highest-``seq`` row; a null mark records a reset.  The
table is only ever appended to, so a reader never races a rewrite, and the
whole history of marks stays available for audits.  It holds a few rows per
stage and day, so reading it and bringing three marks to the driver is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.dates import is_valid_date

CASES_STAGE = "last_date_cases"
DEATHS_STAGE = "last_date_deaths"
TRANSFORM_STAGE = "last_date_cases_deaths"
STAGES = [CASES_STAGE, DEATHS_STAGE, TRANSFORM_STAGE]
DEFAULT_MARK = "2020-01-01"


class InvalidMark(ValueError):
    """A stored mark that is not a ``yyyy-MM-dd`` date; it is never used in a filter."""


def current_marks(job_marks: DataFrame, stages=tuple(STAGES), default: str = DEFAULT_MARK) -> DataFrame:
    """One row per stage: its current mark (default when reset or absent) and validity."""
    spark = job_marks.sparkSession
    wanted = spark.createDataFrame([(s,) for s in stages], "stage string")
    latest = (job_marks.where(F.col("stage").isin(list(stages)))
              .groupBy("stage").agg(F.max_by("mark", "seq").alias("mark")))
    mark = F.coalesce(F.col("mark"), F.lit(default))
    return (wanted.join(latest, "stage", "left")
            .select("stage", mark.alias("mark"), is_valid_date(mark).alias("valid")))


def stored_marks(job_marks: DataFrame) -> dict[str, str | None]:
    """Each stage's current mark as it is stored: null after a reset, absent if it never had one."""
    latest = job_marks.groupBy("stage").agg(F.max_by("mark", "seq").alias("mark"))
    return {r["stage"]: r["mark"] for r in latest.collect()}


def mark_of(job_marks: DataFrame, stage: str, default: str = DEFAULT_MARK) -> str:
    """A stage's current mark as a driver-side value; raises on an invalid mark."""
    row = current_marks(job_marks, [stage], default).collect()[0]
    if not row["valid"]:
        raise InvalidMark(f"stored mark for {stage} is not a yyyy-MM-dd date: {row['mark']!r}")
    return row["mark"]


def next_seq(job_marks: DataFrame) -> int:
    top = job_marks.agg(F.max("seq")).collect()[0][0]
    return 0 if top is None else int(top) + 1


def mark_rows(spark: SparkSession, marks: dict[str, str | None], first_seq: int) -> DataFrame:
    """State rows for new marks, in the order given, numbered from ``first_seq``."""
    rows = [(stage, mark, first_seq + i) for i, (stage, mark) in enumerate(marks.items())]
    return (spark.createDataFrame(rows, "stage string, mark string, seq bigint")
            .withColumn("set_at", F.current_timestamp()))


def read_watermarks(spark: SparkSession, source: str) -> DataFrame:
    """Each stage's current mark from a source folder's state table."""
    from runtally.sources.tables import JOB_MARKS, read
    return current_marks(read(spark, source, JOB_MARKS))


READ_WATERMARKS_SQL = """
WITH s(stage) AS (VALUES ('last_date_cases'), ('last_date_deaths'), ('last_date_cases_deaths')),
l AS (SELECT stage, arg_max_null(mark, seq) AS mark FROM job_marks GROUP BY stage)
SELECT s.stage, coalesce(l.mark, '2020-01-01') AS mark,
  coalesce(regexp_full_match(coalesce(l.mark, '2020-01-01'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(coalesce(l.mark, '2020-01-01'), '%Y-%m-%d') IS NOT NULL, false) AS valid
FROM s LEFT JOIN l USING (stage)"""
