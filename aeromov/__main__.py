"""Command-line entry: run one analysis, the full refresh, a merge run or the stream ingest.

    python -m aeromov list
    python -m aeromov import /incoming/reports /incoming/aeropuertos.csv /data/deliveries
    python -m aeromov query top_routes /data/deliveries --out /shared/out/top_routes
    python -m aeromov refresh /data/deliveries /shared/aeromov-tables
    python -m aeromov merge /data/deliveries /shared/store --run-size 50
    python -m aeromov ingest /shared/landing /shared/store /shared/checkpoints/ingest

Under ``spark-submit`` the submitted session is used; ``--local`` starts a
local one with the recommended settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from aeromov.plans import incremental, jobs, refresh
from aeromov.plans.catalog import Catalog
from aeromov.session import RECOMMENDED_CONF, local_session
from aeromov.sources import files
from aeromov.sources.raw import RawTables, table_path
from aeromov.streaming import ingest


def _analyses() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def _session(local: bool) -> SparkSession:
    if local:
        return local_session()
    builder = SparkSession.builder.appName("aeromov")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aeromov", description=__doc__.splitlines()[0])
    parser.add_argument("--local", action="store_true", help="start a local session")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    imp = sub.add_parser("import", help="read a folder of delivered files into the three raw tables")
    imp.add_argument("reports_root")
    imp.add_argument("airport_file")
    imp.add_argument("out")
    q = sub.add_parser("query", help="run one analysis")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--published", metavar="TABLES", help="read the conformed tables that a refresh wrote to this folder")
    r = sub.add_parser("refresh", help="rebuild and publish every table")
    r.add_argument("folder")
    r.add_argument("out")
    b = sub.add_parser("quarantine", help="publish the rows with unreadable dates next to the refreshed tables")
    b.add_argument("folder")
    b.add_argument("out")
    m = sub.add_parser("merge", help="apply pending deliveries to a delivery store")
    m.add_argument("folder")
    m.add_argument("store")
    m.add_argument("--run-size", type=int, default=None)
    i = sub.add_parser("ingest", help="apply the deliveries that landed, then stop")
    i.add_argument("landing")
    i.add_argument("store")
    i.add_argument("checkpoint")
    args = parser.parse_args(argv)

    analyses = _analyses()
    if args.command == "list":
        for name, fn in sorted(analyses.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = _session(args.local)
    if args.command == "import":
        raw = files.read_delivery_folder(spark, args.reports_root, args.airport_file)
        for name, df in (("report_files", raw.report_files), ("report_lines", raw.report_lines),
                         ("airport_directory", raw.airport_directory)):
            df.write.mode("overwrite").parquet(table_path(args.out, name))
    elif args.command == "query":
        source = Catalog.published(spark, args.folder, args.published) if args.published else args.folder
        df = analyses[args.name](spark, source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "refresh":
        refresh.refresh_all_reports(spark, args.folder, out_dir=args.out).show(100, truncate=False)
    elif args.command == "quarantine":
        refresh.publish_quarantine(spark, args.folder, args.out).show(20, truncate=False)
    elif args.command == "merge":
        raw = RawTables.read(spark, args.folder)
        applied = incremental.merge_deliveries(spark, raw.report_files, raw.report_lines, args.store, args.run_size)
        print(f"applied {applied} deliveries")
    elif args.command == "ingest":
        ingest.run_report_ingest(spark, args.landing, args.store, args.checkpoint)


if __name__ == "__main__":
    main()
