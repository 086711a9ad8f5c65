"""The structure of feed documents, on bodies made up for the test."""

from __future__ import annotations

import datetime as dt

from runtally.sources.structure import structure_profile
from runtally.streaming.refresh import FEED_DOC_SCHEMA

T0 = dt.datetime(2022, 6, 3, 23, 30, tzinfo=dt.timezone.utc)
DAY = dt.date(2022, 6, 3)


def profile(spark, *bodies, status=200):
    rows = [(n, "deaths", T0, "https://feed.test/h", status, body) for n, body in enumerate(bodies)]
    found = structure_profile(spark.createDataFrame(rows, FEED_DOC_SCHEMA)).collect()
    assert all(r.measure == "deaths" and r.fetch_day == DAY for r in found)
    assert len({(r.path, r.json_type) for r in found}) == len(found)
    return {(r.path, r.json_type): (r.document_count, r.value_count) for r in found}


def test_values_are_counted_by_path_and_type(spark):
    body = ('{"A": {"All": {"population": 5, "dates": {"2022-06-01": 1, "2022-06-02": null}},'
            ' "R\\u00e9": {"dates": {"x": 2.5}}, "S": {"dates": [1, {"k": true}]}}, "B": {"All": {"population": "5"}}}')
    assert profile(spark, body, body, '{"C": [[]]}') == {
        ("{country}", "object"): (2, 4), ("{country}/All", "object"): (2, 4), ("{country}/{region}", "object"): (2, 4),
        ("{country}/All/population", "number"): (2, 2), ("{country}/All/population", "string"): (2, 2),
        ("{country}/All/dates", "object"): (2, 2), ("{country}/All/dates/{date}", "number"): (2, 2),
        ("{country}/All/dates/{date}", "null"): (2, 2), ("{country}/{region}/dates", "object"): (2, 2),
        ("{country}/{region}/dates/{date}", "number"): (2, 2), ("{country}/{region}/dates", "array"): (2, 2),
        ("{country}/{region}/dates/[]", "number"): (2, 2), ("{country}/{region}/dates/[]", "object"): (2, 2),
        ("{country}/{region}/dates/[]/k", "boolean"): (2, 2),
        ("{country}", "array"): (1, 1), ("{country}/[]", "array"): (1, 1)}


def test_odd_bodies(spark):
    assert profile(spark, None, "", "[1]", "7", '{"A": NaN}', '{"A": 1} x', '{"A": {"All"') == {}
    assert profile(spark, '{"A": 1}', status=500) == {}
    long_number = "9" * 5000
    assert profile(spark, '{"A": {"B": 1}, "A": "last"}', f'{{"A": {long_number}}}', "{}") == {
        ("{country}", "string"): (1, 1), ("{country}", "number"): (1, 1)}
    # Two ways to the same path count as one value each, in one document.
    assert profile(spark, '{"A": {"All": {"a/b": 1, "a": {"b": 2}}}}')["{country}/All/a/b", "number"] == (1, 2)
    assert profile(spark, '{"A": {"All": {"\\ud800": 1}}}')["{country}/All/?", "number"] == (1, 1)
