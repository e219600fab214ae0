"""Command line: run one layer step for one route, or the whole flow.

    spark-submit --py-files chiptime.zip chiptime/cli.py STEP ROUTE --input DIR --output DIR
    python -m chiptime.cli STEP ROUTE --input DIR --output DIR

STEP is ``bronze``, ``silver``, ``gold`` or ``all`` (raw inputs to gold for
every route in one job); ROUTE is ``10KM``, ``25KM`` or ``ALL``. ``--input``
holds the raw tables (``<table>.parquet``, or ``<table>.json`` exports with
``--format json``). Any failure ends the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chiptime.plans import jobs
from chiptime.plans.core import RaceData, routes_of
from chiptime.settings import normalize_route_arg
from chiptime.sources.files import scan_json
from chiptime.sources.tables import read_table


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Command-line arguments of a step."""
    p = argparse.ArgumentParser(prog="chiptime", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("step", choices=["bronze", "silver", "gold", "all"])
    p.add_argument("route", nargs="?", default="ALL")
    p.add_argument("--input", required=True, help="folder of raw input tables")
    p.add_argument("--output", required=True, help="root folder of the bronze, silver and gold layers")
    p.add_argument("--format", default="parquet", choices=["parquet", "json"], help="format of the raw inputs")
    p.add_argument("--single-file", action="store_true", help="write each gold route as one part file")
    return p.parse_args(argv)


def tag_places_of(spark: SparkSession, args: argparse.Namespace):
    """Which place each sheet tag names, per route: configuration read from the input."""
    if args.format == "json":
        return scan_json(spark, f"{args.input.rstrip('/')}/tag_places.json")
    return read_table(spark, args.input, "tag_places")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the chosen step for the chosen route."""
    route = normalize_route_arg(args.route)
    sources = jobs.standard_sources(args.format, route=route)
    if args.step == "bronze":
        jobs.bronze_ingest(spark, args.input, args.output, route, sources).show(truncate=False)
    elif args.step == "silver":
        data = RaceData(jobs.load_bronze(spark, args.output, route, tag_places_of(spark, args)))
        jobs.silver_layer(data, args.output, route)
    elif args.step == "gold":
        jobs.gold_publish(spark, args.output, route, single_file=args.single_file)
    else:
        all_sources = jobs.standard_sources(args.format, route="ALL")
        jobs.all_routes_to_gold(spark, args.input, args.output, all_sources, tag_places=tag_places_of(spark, args))
    print(f"{args.step} {route} done ({', '.join(routes_of(route))})")


def main(argv: list[str] | None = None) -> int:
    """Run a step; return 0 on success and 1 on any failure."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"chiptime-{args.step}").getOrCreate()
    try:
        run(spark, args)
    except Exception as exc:
        print(f"{args.step} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
