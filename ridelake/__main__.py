"""Command line: run one job on a folder of input tables, or load and report on a named trip table.

    python -m ridelake list
    python -m ridelake run clean_trips --input /data/trips_base [--output /data/out] [--show 20]
    python -m ridelake load lake trips --source /data/raw [--glob "*.parquet"] [--mode replace]
    python -m ridelake report lake trips [--every "2 minutes" --log /data/trip_reports]

With ``--output`` the result is written there as Parquet (replacing it);
otherwise the first ``--show`` rows are printed. ``report`` prints the trips per
day once, or appends them to a log table at every interval until it is stopped.
"""

from __future__ import annotations

import argparse
import sys

from ridelake.plans import (load_jobs, model_jobs, passenger_queries, planning_jobs, profile_queries,
                            quality_jobs, trip_queries, trip_windows)
from ridelake.session import build_session
from ridelake.sinks.tables import TableRef

_MODULES = [trip_queries, trip_windows, profile_queries, passenger_queries, load_jobs, model_jobs,
            quality_jobs, planning_jobs]


def jobs() -> dict:
    """Every job of the form ``job(spark, base_dir)`` by name."""
    out = {}
    for module in _MODULES:
        for name in getattr(module, "__dict__"):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = fn.__code__.co_varnames[:fn.__code__.co_argcount]
                if params[:2] == ("spark", "base_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--input", required=True, help="folder with one Parquet file per table")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    load = sub.add_parser("load")
    load.add_argument("--source", required=True, help="folder with raw trip files, or one file")
    load.add_argument("--glob", default="*.parquet", help="which files of the folder to read")
    load.add_argument("--mode", default="replace", choices=["replace", "overwrite", "append"],
                      help="replace the table, only the dates loaded, or nothing")
    report = sub.add_parser("report")
    report.add_argument("--every", help="report again at this interval, e.g. '2 minutes'")
    report.add_argument("--log", help="folder of the log table that repeated reports are added to")
    for command in (load, report):
        command.add_argument("database")
        command.add_argument("table")
    for command in (run, load, report):
        command.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the cluster's")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.command == "report" and bool(args.every) != bool(args.log):
        parser.error("--every and --log go together")
    spark = build_session(master=args.master)
    if args.command == "load":
        load_jobs.load_named_table(spark, args.database, args.table, args.source, args.mode, args.glob)
        return 0
    if args.command == "report":
        counts = load_jobs.report_named_table(spark, args.database, args.table)
        if args.every:
            log = TableRef(f"{args.database}.{args.table}_reports", f"{args.log.rstrip('/')}/reports", ())
            load_jobs.schedule_daily_report(spark, f"{args.database}.{args.table}", log, f"{args.log.rstrip('/')}/timer",
                                            args.every).awaitTermination()
        for row in counts.toLocalIterator():
            print(row["request_date"], row["row_count"])
        return 0
    result = table[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
