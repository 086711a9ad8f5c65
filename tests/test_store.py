"""The store under several writers: no row is lost, readers see whole commits, old files go when unused."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from runtally.session import new_work_dir
from runtally.sources import marks as M
from runtally.sources.store import SeriesStore
from runtally.sources.tables import CASES, DEATHS


def cases(spark, *rows):
    return spark.createDataFrame(rows, "obs_date string, number_of_cases bigint, country string, region string")


def totals(df):
    return sorted(r["number_of_cases"] for r in df.collect())


@pytest.fixture
def root(spark):
    root = new_work_dir(spark, "store").removeprefix("file:")
    SeriesStore(spark, root).create_tables()
    return root


def test_an_append_after_another_writer_replaced_the_table_is_kept(spark, root):
    one, other = SeriesStore(spark, root), SeriesStore(spark, root)
    one.append(CASES, cases(spark, ("2022-06-01", 1, "A", "All")))
    other.replace(CASES, cases(spark, ("2022-06-01", 2, "A", "All")))
    one.append(CASES, cases(spark, ("2022-06-02", 3, "A", "All")))
    assert totals(SeriesStore(spark, root).table(CASES)) == [2, 3]


def test_an_append_computes_its_batch_once(spark, root):
    computed = spark.sparkContext.accumulator(0)

    def seen(total):
        computed.add(1)
        return total

    batch = cases(spark, *((f"2022-06-0{n}", n, "A", "All") for n in range(1, 6)))
    SeriesStore(spark, root).append(CASES, batch.withColumn("number_of_cases", F.udf(seen, "bigint")("number_of_cases")))
    assert computed.value == 5


def test_a_stop_before_the_switch_changes_nothing(spark, root, monkeypatch):
    store = SeriesStore(spark, root)
    store.append(CASES, cases(spark, ("2022-06-01", 1, "A", "All")))

    def stop(old, new):
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as m:
        m.setattr(store.log, "_advance", stop)
        with pytest.raises(RuntimeError):
            store.replace(CASES, cases(spark, ("2022-06-01", 2, "A", "All")))
    again = SeriesStore(spark, root).create_tables()
    assert totals(again.table(CASES)) == [1]
    again.append(CASES, cases(spark, ("2022-06-02", 3, "A", "All")))
    assert totals(store.table(CASES)) == [1, 3]


def test_readers_keep_the_tables_they_opened(spark, root):
    store = SeriesStore(spark, root)
    store.append(CASES, cases(spark, ("2022-06-01", 1, "A", "All")))
    opened = store.table(CASES)
    store.replace(CASES, cases(spark, ("2022-06-01", 2, "A", "All")))
    assert store.remove_unused(older_than=3600) == [] and totals(opened) == [1]
    foreign = SeriesStore(spark, root)
    left = foreign.remove_unused(older_than=0)
    assert len(left) == 1 and os.path.exists(left[0])  # only its maker deletes it
    assert store.remove_unused(older_than=0) == [] and not os.path.exists(left[0])
    assert totals(store.table(CASES)) == [2]


def test_sql_sees_all_tables_of_one_commit(spark, root):
    store = SeriesStore(spark, root)
    store.append(CASES, cases(spark, ("2022-06-01", 1, "A", "All"), ("2022-06-03", 4, "A", "All")))
    found = store.sql(f"SELECT number_of_cases FROM {CASES} WHERE obs_date > :mark AND obs_date NOT IN "
                      f"(SELECT obs_date FROM {DEATHS})", {"mark": "2022-06-01"})
    assert totals(found) == [4]


def test_marks_of_two_writers_are_numbered_apart(spark, root):
    one, other = SeriesStore(spark, root), SeriesStore(spark, root)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda s: s.set_marks({M.CASES_STAGE: "2022-06-01"}), (one, other)))
    assert sorted(r["seq"] for r in one.table("job_marks").collect()) == [0, 1]
