"""Feed decoding and flattening against a plain-Python reading of the same documents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from runtally.sources import feeds as FD
from runtally.streaming.refresh import FEED_DOC_SCHEMA
from tests import plain_feed as ref

T0 = dt.datetime(2022, 6, 29, 9, 0, tzinfo=dt.timezone.utc)

# Invented feed responses covering the awkward shapes: repeated keys, escaped
# names, cut-off bodies, error statuses, non-object members and bad date keys.
ODD_BODIES = [
    (1, "confirmed", 200, '{"A": {"All": {"population": 10, "dates": {"2022-06-01": 1, "2022-06-02": 3}}}}'),
    (2, "confirmed", 200, '{"A": {"All": {"dates": {"2022-06-01": 1, "2022-06-01": 2}}}, '
                          '"A": {"X": {"dates": {"2022-06-03": null}}}}'),
    (3, "confirmed", 200, '{"B\\u00e9": {"All": {"dates": {"2022-6-5": 4, "2022-06-05": 5.0, "2022-02-30": 1}}}}'),
    (4, "deaths", 200, '{"A": {"All": {"dates": {"2022-06'),
    (5, "deaths", 429, None),
    (6, "deaths", 500, "rate limited"),
    (7, "deaths", 200, '{"A": 5}'),
    (8, "deaths", 200, '{"A": {"All": 5}}'),
    (9, "deaths", 200, '{"A": {"All": {"dates": 5}, "R": {"population": 3}}}'),
    (10, "confirmed", 200, "[1, 2]"),
    (11, "confirmed", 200, "{}"),
    (12, "confirmed", 200, '{"Bé": {"All": {"dates": {"2022-06-05": 7}}, "All": {"dates": {"2022-06-06": 8}}}}'),
    (13, "deaths", 200, '{"A": {"All": {"dates": {"2022-06-01": 1}}}} trailing'),
    (14, "deaths", 200, "{'A': {'All': {'dates': {'2022-06-01': 1}}}}"),
    (15, "deaths", 200, '{"A": {"All": "{}"}}'),
    (16, "deaths", 200, '{"A": {"All": {"dates": "{\\"2022-06-01\\": 1}"}}}'),
    (17, "deaths", 200, '{"A": {}}] {"B": {}}'),
    (18, "deaths", 200, '{"A": {}}, {"B": {}}'),
    (19, "deaths", 200, '{"A": null}'),
    (20, "deaths", 200, ""),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, m, T0 + dt.timedelta(hours=i), f"https://feed.test/h?bloc=b{i % 2}&from=2022-06-01", s, b)
            for i, m, s, b in ODD_BODIES]
    return spark.createDataFrame(rows, FEED_DOC_SCHEMA)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_decode_counts_invented_documents(odd_docs):
    got = _sorted([tuple(r) for r in FD.document_counts(FD.decode(odd_docs)).collect()])
    want = _sorted(ref.counts(_rows(odd_docs)))
    assert got == want


def test_flatten_invented_documents(odd_docs):
    got = _sorted([tuple(r) for r in FD.entries(FD.decode(odd_docs))
                   .select("doc_id", "measure", "country", "region", "obs_date", "total").collect()])
    want = _sorted(ref.entries(_rows(odd_docs)))
    assert got == want
    # escaped and plain spellings are the same country; the repeated key keeps its last value
    assert (12, "confirmed", "Bé", "All", "2022-06-06", 8) in got
    assert (2, "confirmed", "A", "X", "2022-06-03", None) in got
    assert not [g for g in got if g[0] == 2 and g[3] == "All"]


def test_a_repeated_key_costs_no_more_than_another(spark):
    # A made-up document of 20,000 dates, the first one repeated at the end.
    days = [(dt.date(1970, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(20_000)]
    dates = ", ".join(f'"{day}": {i}' for i, day in enumerate([*days, days[0]]))
    docs = spark.createDataFrame([(1, "confirmed", T0, "u", 200, f'{{"A": {{"All": {{"dates": {{{dates}}}}}}}}}')],
                                 FEED_DOC_SCHEMA)
    found = {r["obs_date"]: r["total"] for r in FD.entries(FD.decode(docs)).select("obs_date", "total").collect()}
    assert len(found) == 20_000 and found[days[0]] == 20_000


def test_missing_tracked_countries(spark, odd_docs):
    tracked = spark.createDataFrame(
        [("A", True), ("Bé", False), ("Bé", True), ("Zed", False), ("Zed", False), ("A ", True)],
        "country string, active boolean")
    present = FD.country_keys(FD.decode(odd_docs)).select("measure", "country").distinct()
    t = (tracked.groupBy("country").agg(F.max("active").alias("active"))
         .select(F.explode(F.array(F.lit("confirmed"), F.lit("deaths"))).alias("measure"), "country", "active"))
    got = sorted(tuple(r) for r in t.join(present, ["measure", "country"], "left_anti").collect())
    assert got == [("confirmed", "A ", True), ("confirmed", "Zed", False),
                   ("deaths", "A ", True), ("deaths", "Bé", True), ("deaths", "Zed", False)]


def test_document_folder_reads_whole_files(spark, tmp_path):
    # Two invented documents, one spread over several lines.
    (tmp_path / "a.json").write_text('{"A": {"All": {"dates": {"2022-06-01": 1}}}}')
    (tmp_path / "b.json").write_text('{\n "B": {\n  "All": {"dates": {"2022-06-01": 2,\n "2022-06-02": 3}}}\n}\n')
    docs = FD.read_document_folder(spark, str(tmp_path), "confirmed")
    got = sorted(tuple(r) for r in FD.entries(FD.decode(docs)).select("country", "obs_date", "total").collect())
    assert got == [("A", "2022-06-01", 1), ("B", "2022-06-01", 2), ("B", "2022-06-02", 3)]
