"""Command line: ``python -m gridledger <job> ...`` (or the same module under spark-submit).

Jobs:

* ``daily``     one day's ingest of landed pages into a warehouse
* ``backfill``  load one-day history pages of a date range into the series
* ``stream``    process every landed file since the last run (pages, or snapshots)
* ``clean``     clean the stored operator series; save series (Parquet) and log (JSON)
* ``report``    print the dashboard views for a date range and grain
"""

from __future__ import annotations

import argparse
import datetime as dt

from gridledger.plans import cleaning, dashboard, ingest
from gridledger.session import build_session
from gridledger.sources.tables import read_table
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.payload_stream import compact_landed_pages, current_series, stream_daily_runs
from gridledger.streaming.snapshot_stream import incremental_ingest


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _warehouse(spark, args) -> Warehouse:
    base = args.tables
    return Warehouse.open(
        spark, args.warehouse,
        snapshot_base=read_table(spark, base, "raw_snapshots") if base else None,
        timezone_base=read_table(spark, base, "timezone_series") if base else None,
        respondent_base=read_table(spark, base, "respondent_series") if base else None,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridledger")
    parser.add_argument("--master", help="Spark master; the cluster's default when omitted")
    jobs = parser.add_subparsers(dest="job", required=True)

    daily = jobs.add_parser("daily", help="one day's ingest")
    daily.add_argument("--payloads", required=True, help="folder holding api_payloads.parquet")
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--tables", help="folder of existing stored tables to adopt")
    daily.add_argument("--as-of", type=_date, default=dt.date.today())

    backfill = jobs.add_parser("backfill", help="history load of a date range")
    backfill.add_argument("--payloads", required=True)
    backfill.add_argument("--warehouse", required=True)
    backfill.add_argument("--tables")
    backfill.add_argument("--start", type=_date, required=True)
    backfill.add_argument("--end", type=_date, required=True)

    stream = jobs.add_parser("stream", help="process newly landed files")
    stream.add_argument("--kind", choices=["pages", "snapshots"], required=True)
    stream.add_argument("--landing", required=True, help="folder files land in")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--tables")

    compact = jobs.add_parser("compact", help="compact what the stream of pages has landed")
    compact.add_argument("--warehouse", required=True)

    clean = jobs.add_parser("clean", help="clean the stored operator series")
    clean.add_argument("--tables", required=True)
    clean.add_argument("--output", required=True)

    report = jobs.add_parser("report", help="print the dashboard views")
    report.add_argument("--tables", required=True)
    report.add_argument("--start", type=_date)
    report.add_argument("--end", type=_date)
    report.add_argument("--grain", default="daily")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.job == "daily":
        ingest.ingest_day(_warehouse(spark, args), read_table(spark, args.payloads, "api_payloads"), args.as_of)
    elif args.job == "backfill":
        rejects = ingest.backfill(_warehouse(spark, args), read_table(spark, args.payloads, "api_payloads"),
                                  args.start, args.end)
        rejects.show(truncate=False)
    elif args.job == "stream":
        warehouse = _warehouse(spark, args)
        checkpoint = f"{warehouse.root}/_checkpoint_{args.kind}"
        if args.kind == "pages":
            stream_daily_runs(warehouse, args.landing, checkpoint)
            current_series(warehouse).write.mode("overwrite").partitionBy("series").parquet(f"{warehouse.root}/current_series")
        else:
            incremental_ingest(warehouse, args.landing, checkpoint)
    elif args.job == "compact":
        compact_landed_pages(Warehouse.open(spark, args.warehouse))
    elif args.job == "clean":
        series = read_table(spark, args.tables, "respondent_series")
        cleaning.clean_and_save(series, "respondent", args.output)
    elif args.job == "report":
        filters = dashboard.ReportFilters(start=args.start, end=args.end, grain=args.grain)
        views = dashboard.build_report(read_table(spark, args.tables, "respondent_series"),
                                       read_table(spark, args.tables, "timezone_series"), filters)
        for name, frame in views.items():
            print(f"== {name}")
            frame.show(50, truncate=False)


if __name__ == "__main__":
    main()
