"""Fetching feed URLs: spread over tasks, landed once, failures visible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from runtally.sources import fetch

URLS = "request_id long, measure string, source_url string"


@pytest.fixture
def urls(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.json").write_text(f'{{"A": {{"All": {{"dates": {{"2022-06-01": {i}}}}}}}}}')
    return spark.createDataFrame([(i, "confirmed", (tmp_path / f"{i}.json").as_uri()) for i in range(40)], URLS)


def test_requests_are_spread_over_tasks(urls):
    per_task = fetch.fetch(urls, tasks=4).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == 4 and sum(r["count"] for r in per_task) == 40
    assert fetch.fetch(urls).select(F.spark_partition_id()).distinct().count() > 1


def test_landed_requests_are_not_made_again(spark, urls, tmp_path):
    landed = fetch.land(urls.where("request_id < 30"), str(tmp_path / "landed"))
    assert landed.count() == 30
    for i in range(30):
        (tmp_path / f"{i}.json").write_text("changed since")
    again = fetch.land(urls, str(tmp_path / "landed"), landed, on_error="fail").collect()
    assert sorted(r["doc_id"] for r in again) == list(range(40))
    assert all(r["http_status"] == 200 and r["body"].startswith("{") for r in again)
