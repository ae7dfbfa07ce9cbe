"""Command line: ``python -m basketflow <job> --data DIR [options]``.

``stream-land`` runs the continuous lander: it watches a folder where event
lines arrive as text files, stamps each line's arrival time and appends it
to one directory per arrival (or, with ``--by purchase``, purchase) day.

``stream-parse`` continuously parses text files landed under ``--source`` (both
day-directory layouts) into a typed purchase table at ``--out``, sending
rejected lines with their reason to ``--quarantine``.

``run-reports`` is the scheduled job: it loads the landed lines once, sets
rejected lines aside, prints the purchase count and the top categories,
products and countries, and (with ``--jdbc-url``) exports the three top
reports, emptying each table first and keeping its key. Any other job name
from ``basketflow.plans`` runs that job and shows its result.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from basketflow.plans import run
from basketflow.streaming import events as streaming

JOB_MODULES = ["purchases", "clients", "sales", "blocks", "event_log", "facts", "releases", "retention", "snapshots", "catalog", "generate", "streams"]


def _find_job(name: str):
    for mod in JOB_MODULES:
        module = importlib.import_module(f"basketflow.plans.{mod}")
        job = getattr(module, name.replace("-", "_"), None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketflow")
    parser.add_argument("job", help="run-reports, or the name of a job such as top_countries")
    parser.add_argument("--data", help="folder holding the tables (<name>.parquet)")
    parser.add_argument("--source", help="stream-land: folder where new text files of event lines arrive")
    parser.add_argument("--out", help="stream-land: landing folder")
    parser.add_argument("--checkpoint", help="stream-land: checkpoint folder (shared storage)")
    parser.add_argument("--quarantine", help="stream-parse: folder for rejected lines")
    parser.add_argument("--by", choices=["arrival", "purchase"], default="arrival")
    parser.add_argument("--every", type=int, default=0, help="stream-land: seconds between batches; 0 = drain and stop")
    parser.add_argument("--lines", nargs="*", help="landed text files or globs to read instead of event_lines")
    parser.add_argument("-n", type=int, default=10, help="report size")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--table-prefix", default="")
    parser.add_argument("--settings", help="run-reports settings file (key = value); flags given here override it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"basketflow {args.job}").getOrCreate()
    if args.job == "stream-land":
        if not (args.source and args.out and args.checkpoint):
            raise SystemExit("stream-land needs --source, --out and --checkpoint")
        trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
        lines = streaming.read_line_stream(spark, args.source, file_format="text", schema="value STRING")
        if args.by == "arrival":
            queries = [streaming.land_by_arrival_day(streaming.stamp_arrival(lines), args.out, args.checkpoint, trigger)]
        else:
            queries = streaming.land_by_purchase_day(
                lines, args.out, f"{args.out.rstrip('/')}_quarantine", args.checkpoint, trigger
            )
        for q in queries:
            q.awaitTermination()
        return
    if args.job == "stream-parse":
        if not (args.source and args.out and args.quarantine and args.checkpoint):
            raise SystemExit("stream-parse needs --source, --out, --quarantine and --checkpoint")
        trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
        lines = streaming.read_landed_line_stream(spark, args.source)
        for q in streaming.parse_with_quarantine(lines, args.out, args.quarantine, args.checkpoint, trigger):
            q.awaitTermination()
        return
    if not args.data:
        raise SystemExit("--data is required")
    if args.job == "run-reports":
        props = {
            k: v
            for k, v in {"user": args.jdbc_user, "password": args.jdbc_password, "driver": args.jdbc_driver}.items()
            if v
        }
        settings = run.read_settings(args.settings) if args.settings else run.ReportSettings(n=args.n)
        overrides = {
            "line_paths": args.lines,
            "jdbc_url": args.jdbc_url,
            "table_prefix": args.table_prefix or None,
        }
        for key, value in overrides.items():
            if value:
                setattr(settings, key, value)
        if not args.settings:
            settings.n = args.n
        settings.jdbc_properties.update(props)
        run.run_reports(spark, args.data, settings)
    else:
        _find_job(args.job)(spark, args.data).show(args.n, truncate=False)


if __name__ == "__main__":
    main()
