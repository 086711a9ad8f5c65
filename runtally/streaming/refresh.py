"""Structured Streaming over landed feed documents.

Feed responses are landed as Parquet files in a folder, those of one fetch
day together, in one file or several.  A file stream over that folder drives the same
batch jobs the daily run uses, once per micro-batch, through
``foreachBatch``:

* ``run_case_ingest``: each batch ingests its case documents;
* ``run_feed_refresh``: each batch ingests both measures, then appends new
  increments, and raises an alert for every appended negative increment;
* ``run_latest_view``: a stateful aggregation keeps each series' latest
  published day and running total, merged into a view table per batch.

Exactly once: the stream's checkpoint records which files each batch read,
so a restart resumes after the last finished batch.  A batch that was
applied but not yet committed when the stream stopped is replayed; every
job it runs is idempotent (marks and anti-joins), so the replay changes
nothing.  Alerts have a mark of their own: they are raised from the stored
increments after it, so a stop between the two loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runtally.operators.series import CASES_DAILY, DAILY_COLUMNS, DAY_KEY, DEATHS_DAILY
from runtally.plans import jobs as J
from runtally.sources import feeds as FD
from runtally.sources.marks import TRANSFORM_STAGE
from runtally.sources.store import SERIES_TABLES, SeriesStore
from runtally.sources.tables import DAILY

FEED_DOC_SCHEMA = ("doc_id BIGINT, measure STRING, fetched_at TIMESTAMP, source_url STRING, "
                   "http_status INT, body STRING")
ALERT_MARKS = "alert_marks"
ALERTS = "negative_alerts"
VIEW = "latest_published"
EXTRA_TABLES = {
    ALERT_MARKS: "mark STRING, set_at TIMESTAMP",
    ALERTS: ("obs_date STRING, country STRING, region STRING, "
             "number_of_cases_daily BIGINT, number_of_deaths_daily BIGINT, raised_at TIMESTAMP"),
    VIEW: "country STRING, region STRING, latest_date STRING, total BIGINT, "
          "fetched_micros BIGINT, doc_id BIGINT",
}


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed feed documents as a stream; files are taken oldest first, all that wait or so many at once."""
    stream = spark.readStream.schema(FEED_DOC_SCHEMA)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(landing)


def _prepare(store: SeriesStore) -> None:
    store.ddl.update(EXTRA_TABLES)
    store.create_tables([*SERIES_TABLES, *EXTRA_TABLES])


def _by_fetch_day(batch: DataFrame) -> Iterator[DataFrame]:
    """The batch's documents one UTC fetch day at a time, however many files a day came in."""
    docs = batch.checkpoint(eager=True)
    day = FD.utc_day("fetched_at")
    for (one,) in docs.select(day.alias("day")).distinct().orderBy("day").collect():
        yield docs.where(day.eqNullSafe(F.lit(one)))


def _set_alert_mark(store: SeriesStore, mark: str) -> None:
    store.append(ALERT_MARKS, store.spark.range(1).select(F.lit(mark).alias("mark"),
                                                          F.current_timestamp().alias("set_at")), rows=1)


def _alert_mark(store: SeriesStore) -> str | None:
    return store.table(ALERT_MARKS).agg(F.max("mark")).first()[0]


def _start(stream: DataFrame, fn, checkpoint: str, name: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .queryName(name)
            .trigger(availableNow=True)
            .start())


def raise_alerts(store: SeriesStore) -> None:
    """Append one alert per negative increment stored after the alerts' own mark, never twice."""
    rows = store.table(DAILY).where(F.col("obs_date") > F.lit(_alert_mark(store)))
    negative = rows.where((F.col(CASES_DAILY) < 0) | (F.col(DEATHS_DAILY) < 0)).select(*DAILY_COLUMNS)
    fresh = negative.join(store.table(ALERTS).select(*DAY_KEY), DAY_KEY, "left_anti")
    store.append(ALERTS, fresh.withColumn("raised_at", F.current_timestamp()))
    top = rows.agg(F.max("obs_date")).first()[0]
    if top is not None:
        _set_alert_mark(store, top)


def run_feed_refresh(store: SeriesStore, landing: str, checkpoint: str, tracked: DataFrame,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Start the refresh stream: per fetch day, ingest both measures, append increments, alert.

    Increments stored before the first start raise no alerts.
    """
    _prepare(store)
    if _alert_mark(store) is None:
        _set_alert_mark(store, store.mark(TRANSFORM_STAGE))

    def apply(batch: DataFrame, epoch: int) -> None:
        for docs in _by_fetch_day(batch):
            J.ingest_feed(store, docs, tracked, "confirmed")
            J.ingest_feed(store, docs, tracked, "deaths")
            J.append_increments(store)
            raise_alerts(store)

    return _start(feed_stream(store.spark, landing, files_per_batch), apply, checkpoint, "feed_refresh")


def run_case_ingest(store: SeriesStore, landing: str, checkpoint: str, tracked: DataFrame,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Start the case-ingest stream: per fetch day, ingest its case documents."""
    _prepare(store)

    def apply(batch: DataFrame, epoch: int) -> None:
        for docs in _by_fetch_day(batch):
            J.ingest_feed(store, docs, tracked, "confirmed")

    return _start(feed_stream(store.spark, landing, files_per_batch), apply, checkpoint, "case_ingest")


def latest_state(entries: DataFrame) -> DataFrame:
    """Per confirmed series: the greatest day, with the total of its earliest carrier.

    The pick is a maximum over (day, -fetch time, -doc_id, total), so merging
    partial results in any order gives the same answer; Spark keeps the
    running maximum per series in its state store.
    """
    pick = F.max(F.struct(F.col("obs_date"), (-F.unix_micros("fetched_at")).alias("neg_fetch"),
                          (-F.col("doc_id")).alias("neg_doc"), F.col("total")))
    return (entries.where(F.col("measure") == "confirmed")
            .groupBy("country", "region").agg(pick.alias("p"))
            .select("country", "region", F.col("p.obs_date").alias("latest_date"),
                    F.col("p.total").alias("total"), (-F.col("p.neg_fetch")).alias("fetched_micros"),
                    (-F.col("p.neg_doc")).alias("doc_id")))


def run_latest_view(store: SeriesStore, landing: str, checkpoint: str,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Start the latest-day view: stateful per-series maximum, upserted into a view table."""
    _prepare(store)
    entries = FD.entries(FD.decode(feed_stream(store.spark, landing, files_per_batch)))

    def upsert(changed: DataFrame, epoch: int) -> None:
        changed = changed.checkpoint(eager=True)
        now = store.snapshot()
        kept = now.table(VIEW).join(changed.select("country", "region"), ["country", "region"], "left_anti")
        store.replace(VIEW, kept.unionByName(changed), since=now)

    return (latest_state(entries).writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .queryName("latest_view")
            .trigger(availableNow=True)
            .start())


def view(store: SeriesStore) -> DataFrame:
    return store.table(VIEW).select("country", "region", "latest_date", "total")
