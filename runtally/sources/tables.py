"""Reading the job's input tables from a folder of Parquet files.

A *source* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Every reader returns a lazy DataFrame, so the column
pruning and filters that later steps apply reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASES = "case_totals"
DEATHS = "death_totals"
FEED_DOCS = "feed_docs"
JOB_MARKS = "job_marks"
TRACKED = "tracked_countries"
REQUESTS = "report_requests"
DAILY = "daily_increments"
REJECTS = "feed_rejects"
RUN_LOG = "run_log"
QUARANTINE = "quarantine"

INPUT_TABLES = [CASES, DEATHS, FEED_DOCS, JOB_MARKS, TRACKED, REQUESTS]

# Column layout of each table of the job, in stored order.
TABLE_DDL = {
    CASES: "obs_date STRING, number_of_cases BIGINT, country STRING, region STRING",
    DEATHS: "obs_date STRING, number_of_deaths BIGINT, country STRING, region STRING",
    DAILY: ("obs_date STRING, country STRING, region STRING, "
            "number_of_cases_daily BIGINT, number_of_deaths_daily BIGINT"),
    JOB_MARKS: "stage STRING, mark STRING, seq BIGINT, set_at TIMESTAMP",
    RUN_LOG: ("run_date STRING, failed_step STRING, case_rows BIGINT, death_rows BIGINT, daily_rows BIGINT, "
              "case_mark STRING, death_mark STRING, daily_mark STRING, error STRING, finished_at TIMESTAMP, "
              "folders ARRAY<STRING>"),
    QUARANTINE: "source STRING, obs_date STRING, country STRING, region STRING, total BIGINT",
    REJECTS: "doc_id BIGINT, measure STRING, http_status INT, noted_at TIMESTAMP",
}


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One input table of a source folder."""
    return spark.read.parquet(table_path(source, name))


def cases(spark: SparkSession, source: str) -> DataFrame:
    return read(spark, source, CASES)


def deaths(spark: SparkSession, source: str) -> DataFrame:
    return read(spark, source, DEATHS)
