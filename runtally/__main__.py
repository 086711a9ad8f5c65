"""Command line: run the daily job or write a report.

    python -m runtally daily-run --store ROOT --feed-docs PATH --tracked PATH
    python -m runtally rebuild --store ROOT
    python -m runtally clean-raw --store ROOT
    python -m runtally report NAME --source DIR --out PATH

``spark-submit`` works the same way (``spark-submit -m`` is not available, so
submit this file).  Jobs that write need ``spark.checkpoint.dir``.  ``--master`` before the
command runs it on another Spark master than the one set in the environment.
"""

from __future__ import annotations

import argparse
import json

from runtally.plans import jobs, reports, upkeep
from runtally.session import build_session
from runtally.sources.store import SeriesStore

REPORTS = {
    "monthly": reports.monthly_report,
    "latest-day": reports.latest_day_report,
    "range-totals": reports.range_totals_report,
    "weekly": reports.weekly_totals,
    "rolling-7day": reports.rolling_7day_average,
    "dashboard-requests": reports.dashboard_request_batch,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="runtally")
    parser.add_argument("--master", help="Spark master, such as local[*]; by default the configured one")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="ingest both feeds, then append new daily increments")
    run.add_argument("--store", required=True)
    run.add_argument("--feed-docs", required=True, help="Parquet folder of landed feed responses")
    run.add_argument("--tracked", required=True, help="Parquet folder of tracked countries")
    rebuild = sub.add_parser("rebuild", help="overwrite the clean table from full history")
    rebuild.add_argument("--store", required=True)
    clean = sub.add_parser("clean-raw", help="set raw rows without a valid date aside and drop repeated rows")
    clean.add_argument("--store", required=True)
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "daily-run":
        store = SeriesStore(spark, args.store)
        result = jobs.daily_run(store, spark.read.parquet(args.feed_docs), spark.read.parquet(args.tracked))
        print(json.dumps({"written": result.written, "mark": result.mark}))
    elif args.command == "rebuild":
        store = SeriesStore(spark, args.store).create_tables()
        jobs.rebuild_daily(store)
        print(json.dumps({"mark": store.mark("last_date_cases_deaths")}))
    elif args.command == "clean-raw":
        upkeep.clean_raw_tables(SeriesStore(spark, args.store))
    else:
        REPORTS[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
