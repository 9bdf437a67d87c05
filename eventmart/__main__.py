"""Command line: ``python -m eventmart <command> ...``.

* ``ingest``: run the three topic streams into their stages until one stops
  (or, with ``--available-now``, until everything available is staged).
* ``load``: load one event day of every topic from the stages into the core
  tables; yesterday (UTC) by default; ``--mode replace`` rewrites the day.
* ``report``: run a named batch job over a folder of tables and write or
  show the result.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from eventmart.functions import parse_load_date
from eventmart.plans import activity, discovery, load, pipeline, quality, reports
from eventmart.session import ensure_utc
from eventmart.sources.broker import read_kafka_stream, read_landing_stream
from eventmart.sources.core import CoreTable, create_core_tables
from eventmart.streaming import ingest
from eventmart.topics import TOPICS

# Batch jobs available to ``report``: each takes (spark, tables folder).
REPORTS = {
    fn.__name__: fn
    for module in (pipeline, reports, activity, quality, discovery)
    for fn in vars(module).values()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not fn.__name__.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "tables")
}


def _session(app: str) -> SparkSession:
    return ensure_utc(SparkSession.builder.appName(app).getOrCreate())


def _ingest(args: argparse.Namespace) -> int:
    spark = _session("eventmart-ingest")
    streams = {}
    for name in args.topics:
        t = TOPICS[name]
        if args.bootstrap_servers:
            streams[t] = read_kafka_stream(spark, args.bootstrap_servers, name,
                                           max_offsets_per_trigger=args.max_offsets_per_trigger)
        else:
            streams[t] = read_landing_stream(spark, f"{args.landing.rstrip('/')}/{name}", args.files_per_trigger)
    trigger = None if args.available_now else args.trigger
    queries = ingest.start_ingest(spark, streams, args.stage_root, trigger)
    ingest.supervise(spark, queries, bounded=args.available_now)
    return 0


def _load(args: argparse.Namespace) -> int:
    day = parse_load_date(args.day) if args.day else None
    if args.day and day is None:
        print(f"not a dd.mm.yyyy day: {args.day}", file=sys.stderr)
        return 2
    day = day or (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
    spark = _session("eventmart-load")
    stages = {n: ingest.stage_paths(args.stage_root, TOPICS[n])[0] for n in args.topics}
    cores = {n: CoreTable(f"{args.core_root.rstrip('/')}/{n}", TOPICS[n]) for n in args.topics}
    if args.completed:
        results = [r for n in args.topics for r in load.load_completed_days(spark, stages[n], cores[n])]
    elif args.mode == load.REPLACE:
        results = [load.load_day(spark, stages[n], cores[n], day, load.REPLACE) for n in args.topics]
    else:
        results = load.load_day_all_topics(spark, stages, cores, day)
    for r in results:
        print(f"{r.topic}\t{r.day}\t{r.outcome}\t{r.rows_written}\t{r.mark_after}" + (f"\t{r.reason}" if r.reason else ""))
    if args.namespace:
        create_core_tables(spark, args.namespace, cores)
    return 1 if any(r.outcome == load.FAILED for r in results) else 0


def _report(args: argparse.Namespace) -> int:
    spark = _session(f"eventmart-{args.job}")
    df = REPORTS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventmart")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="stream broker topics into their day-partitioned stages")
    p.add_argument("--stage-root", required=True, help="folder holding <topic>/data and <topic>/checkpoints")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--bootstrap-servers", help="Kafka bootstrap servers")
    src.add_argument("--landing", help="folder holding <topic>/ folders of broker-record Parquet files")
    p.add_argument("--topics", nargs="+", default=list(TOPICS), choices=list(TOPICS))
    p.add_argument("--trigger", default=ingest.DEFAULT_TRIGGER)
    p.add_argument("--available-now", action="store_true", help="stage what is available, then stop")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--files-per-trigger", type=int)
    p.set_defaults(run=_ingest)

    p = sub.add_parser("load", help="load one event day of every topic into the core tables")
    p.add_argument("--stage-root", required=True)
    p.add_argument("--core-root", required=True, help="folder holding one core table folder per topic")
    p.add_argument("--day", help="dd.mm.yyyy; yesterday (UTC) when omitted")
    p.add_argument("--completed", action="store_true",
                   help="load every staged day whose late records have arrived, instead of one day")
    p.add_argument("--mode", choices=[load.APPEND, load.REPLACE], default=load.APPEND)
    p.add_argument("--topics", nargs="+", default=list(TOPICS), choices=list(TOPICS))
    p.add_argument("--namespace", help="also register the core tables in this catalog namespace")
    p.set_defaults(run=_load)

    p = sub.add_parser("report", help="run a batch job over a folder of tables")
    p.add_argument("job", choices=sorted(REPORTS))
    p.add_argument("tables", help="folder holding the <table>.parquet inputs")
    p.add_argument("--out", help="write the result here as Parquet instead of showing it")
    p.add_argument("--rows", type=int, default=20)
    p.set_defaults(run=_report)

    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
