"""Fetching feed URLs on the executors and landing each response once.

The URL table is spread over tasks and each task fetches its URLs with the
standard library (``http(s)://`` and ``file://`` alike), inside
``mapInPandas``, so requests run in parallel on the cluster rather than on
the driver.  A task retry repeats its requests, so responses are landed
(written) once, keyed by request id, and every later step parses the landed
copy instead of fetching again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = ("request_id BIGINT, measure STRING, source_url STRING, fetched_at TIMESTAMP, "
                  "http_status INT, body STRING, error STRING")


def _fetcher(timeout: float, fail: bool):
    """The per-partition fetch loop.

    It refers to nothing of this package, only to the standard library and
    pandas, so executors can run it without the package installed.
    """
    def run(batches):
        import http.client
        import urllib.error
        import urllib.request

        import pandas as pd

        for pdf in batches:
            for request_id, measure, url in pdf.itertuples(index=False):
                code, text, err = None, None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        code = getattr(resp, "status", None) or 200
                        text = resp.read().decode("utf-8")
                except urllib.error.HTTPError as e:
                    code, err = e.code, str(e)
                    text = e.read().decode("utf-8", "replace") or None
                except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as e:
                    code, err = 0, str(e)
                if fail and not 200 <= code < 400:
                    raise RuntimeError(f"fetch failed for {url}: {err or code}")
                yield pd.DataFrame({  # one response at a time, however large they are
                    "request_id": [request_id], "measure": [measure], "source_url": [url],
                    "fetched_at": [pd.Timestamp(dt.datetime.now(dt.timezone.utc))],
                    "http_status": [code], "body": [text], "error": [err]})
    return run


def fetch(urls: DataFrame, tasks: int | None = None, timeout: float = 60.0,
          on_error: str = "record") -> DataFrame:
    """Fetch every URL of ``urls`` (request_id, measure, source_url) on the executors.

    ``tasks`` requests run at a time, by default as many as the cluster has cores.
    ``on_error="record"`` keeps failed requests as rows with their status, 0
    where no usable response came, and error text; ``"fail"`` makes the job
    fail on the first of them.
    """
    tasks = tasks or max(2, urls.sparkSession.sparkContext.defaultParallelism)
    return (urls.select("request_id", "measure", "source_url").repartition(tasks, "request_id", "source_url")
            .mapInPandas(_fetcher(timeout, on_error == "fail"), FETCHED_SCHEMA))


def land(urls: DataFrame, path: str, landed: DataFrame | None = None, **options) -> DataFrame:
    """Fetch the requests that ``landed`` doesn't hold yet and append them to a Parquet folder.

    ``landed`` is an earlier result of this function; ``options`` are those of ``fetch``.
    Failed requests are landed as well; to try one again, give it a new id.  Returns all
    landed responses in the feed-document layout, with ``error``; parsing reads
    these, never the network again.
    """
    new = urls.dropDuplicates(["request_id"])
    if landed is not None:
        new = new.join(landed.select(F.col("doc_id").alias("request_id")), "request_id", "left_anti")
    fetch(new, **options).write.mode("append").parquet(path)
    return (urls.sparkSession.read.parquet(path)
            .select(F.col("request_id").alias("doc_id"), "measure", "fetched_at", "source_url",
                    "http_status", "body", "error"))
