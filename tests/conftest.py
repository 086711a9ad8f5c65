"""Shared fixtures: one local Spark session and DuckDB over the same tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["case_totals", "death_totals", "feed_docs", "job_marks",
          "tracked_countries", "report_requests"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="runtally-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small():
    """The smallest generated table folder."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(pdf: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None:
            return None
        if isinstance(v, float):
            if math.isnan(v):
                return None
            return round(v, 9)
        if isinstance(v, pd.Timestamp):
            return v.tz_localize(None) if v.tzinfo else v
        if hasattr(v, "item"):
            v = v.item()
            if isinstance(v, float):
                return round(v, 9)
        return v
    rows = [tuple(cell(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalize(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
                     .astype(object).where(lambda x: pd.notna(x), None))


def duck_rows(source: str, sql: str) -> list[tuple]:
    pdf = duck(source).sql(sql).df().astype(object)
    return normalize(pdf.where(pd.notna(pdf), None))


def assert_same(df, source: str, sql: str):
    got, want = spark_rows(df), duck_rows(source, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
