"""Command line: run one job over a data folder, or drain a landing folder into a stream job.

    python -m daybook --list
    python -m daybook daily_ledger /data/shop --show 20
    python -m daybook product_ranking /data/shop --out /reports/ranking --format parquet
    python -m daybook stream daily_stats --source /landing/tickets --store /state/daily --checkpoint /ckpt/daily
"""

from __future__ import annotations

import argparse
import inspect

from daybook import jobs
from daybook.session import build_session


def job_names() -> list[str]:
    """Every runnable job: functions of jobs.py taking (spark, data_dir) and returning a DataFrame."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
            names.append(name)
    return sorted(names)


STREAMS = ("daily_stats", "daily_stats_approx", "hourly_profile", "daily_ledger", "dedup_requests",
           "ingest_sale_requests", "request_outcomes_by_day", "off_hours_alerts", "catalog_changes")


def run_stream(argv: list[str]) -> int:
    """Drain the files waiting in a landing folder through one stream job (availableNow)."""
    from daybook.sources import Tables
    from daybook.streaming import catalog as catalog_streams
    from daybook.streaming import requests as request_streams
    from daybook.streaming import tickets as ticket_streams

    parser = argparse.ArgumentParser(prog="python -m daybook stream")
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument("--source", required=True, help="landing folder of the stream's table")
    parser.add_argument("--expenses-source", help="landing folder of expenses (daily_ledger)")
    parser.add_argument("--catalog", help="data folder holding products.parquet (request streams; catalog_changes: also tickets.parquet)")
    parser.add_argument("--store", required=True, help="folder of the job's tables")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    n = args.max_files_per_trigger
    if args.name == "daily_stats":
        ticket_streams.run_daily_stats(spark, args.source, args.store, args.checkpoint, n)
    elif args.name == "daily_stats_approx":
        ticket_streams.run_daily_stats_approx(spark, args.source, args.store, args.checkpoint, n)
    elif args.name == "hourly_profile":
        ticket_streams.run_hourly_profile(spark, args.source, args.store, args.checkpoint, n)
    elif args.name == "daily_ledger":
        if not args.expenses_source:
            parser.error("daily_ledger needs --expenses-source")
        ticket_streams.run_daily_ledger(spark, args.source, args.expenses_source, args.store,
                                        args.checkpoint, n)
    elif args.name == "off_hours_alerts":
        request_streams.run_off_hours_alerts(spark, args.source, args.store, args.checkpoint, n)
    else:
        if not args.catalog:
            parser.error(f"{args.name} needs --catalog")
        tables = Tables.load(spark, args.catalog)
        if args.name == "catalog_changes":
            catalog_streams.run_catalog_changes(spark, args.source, tables.products, tables.tickets,
                                                args.store, args.checkpoint, n)
            return 0
        outputs = {"dedup_requests": ("requests",), "ingest_sale_requests": ("assessed",),
                   "request_outcomes_by_day": ("outcomes",)}[args.name]
        request_streams.run_intake(spark, args.source, tables.products, args.store, args.checkpoint,
                                   outputs, n)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m daybook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    import sys
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["stream"]:
        return run_stream(argv[1:])
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job ({', '.join(names)}) and a data folder")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
