"""Command line for schedulers: ``python -m tripmart <command> ...``.

Commands:

- ``ingest --data DIR --target PATH [--pattern GLOB] [--mode errorifexists|overwrite|append]``:
  validate every trip file of DIR that fits the pattern, load them, print the
  load report.
- ``marts --raw PATH --zones FILE --warehouse PATH``: build fct_trips, dim_zones
  and agg_daily_stats from the ingested raw table and the zone lookup (CSV seed
  or Parquet) and print the data checks; exits 1 when a check fails (the tables
  stay written). ``--data DIR`` reads all trip files and the lookup of DIR instead.
- ``dashboard --warehouse PATH [--start DATE] [--end DATE] [--zone NAME]... [--output PATH]``:
  print or write the dashboard reports from the marts.
- ``monitor --warehouse PATH --as-of "YYYY-MM-DD HH:MM:SS" --summary PATH``:
  run the monitors on the written fact, write the daily summary CSV and print
  fired alerts; exits 2 on an empty fact.
- ``report NAME --data DIR [--output PATH]``: run a named query and print it,
  or write it as Parquet to PATH.

The Spark session comes from the environment (``spark-submit`` or a local
default); jobs that need scratch space use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart.jobs import ingest, marts, monitoring, warehouse
from tripmart.operators.filters import report_slice
from tripmart.operators.reports import dashboard
from tripmart.plans import checks, jobs, reports, requests
from tripmart.plans.model import ZONE_TABLE, MartModel, table_path
from tripmart.sources import trip_files_in, union_trip_files

_QUERY_MODULES = (reports, checks, requests, jobs)


def named_query(name: str):
    """The query function ``name`` of the plans modules."""
    for module in _QUERY_MODULES:
        query = getattr(module, name, None)
        if callable(query) and not name.startswith("_") and getattr(query, "__module__", "") == module.__name__:
            return query
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("ingest")
    load.add_argument("--data", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--pattern", default="yellow_trips_*.parquet")
    load.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    build = commands.add_parser("marts")
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--raw")
    build.add_argument("--zones")
    build.add_argument("--warehouse", required=True)
    view = commands.add_parser("dashboard")
    view.add_argument("--warehouse", required=True)
    view.add_argument("--start", default="1000-01-01")
    view.add_argument("--end", default="9000-12-31")
    view.add_argument("--zone", action="append")
    view.add_argument("--output")
    watch = commands.add_parser("monitor")
    watch.add_argument("--warehouse", required=True)
    watch.add_argument("--as-of", required=True)
    watch.add_argument("--summary", required=True)
    report = commands.add_parser("report")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--output")
    args = parser.parse_args(argv)
    if args.command == "marts" and args.raw and not args.zones:
        parser.error("--raw needs --zones")

    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    if args.command == "ingest":
        ingest.ingest(spark, trip_files_in(spark, args.data, args.pattern), args.target, args.mode).show(truncate=False)
        return 0
    if args.command == "marts":
        raw = ingest.read_raw_table(spark, args.raw) if args.raw else union_trip_files(spark, trip_files_in(spark, args.data))
        zones = warehouse.read_zones(spark, args.zones or table_path(args.data, ZONE_TABLE))
        result = marts.build_marts(spark, raw, zones, args.warehouse).collect()
        for row in result:
            print(f"{row.model}.{row.column} {row.check}: {row.failures} failing, passed={row.passed}")
        return 0 if all(row.passed for row in result) else 1
    if args.command == "dashboard":
        rows = MartModel.from_warehouse(spark, args.warehouse).zone_rows
        view = dashboard(report_slice(rows, args.start, args.end, args.zone))
        if args.output:
            view.write.mode("errorifexists").parquet(args.output)
        else:
            view.show(view.count(), truncate=False)
        return 0
    if args.command == "monitor":
        fact = marts.read_fact(spark, f"{args.warehouse}/fct_trips")
        try:
            alerts = monitoring.monitor(spark, fact, args.as_of, args.summary).collect()
        except monitoring.EmptyFact as error:
            print(error, file=sys.stderr)
            return 2
        for alert in alerts:
            print(f"{alert.check}: observed {alert.observed}, threshold {alert.threshold}: {alert.message}")
        return 0
    result = named_query(args.name)(spark, args.data)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
