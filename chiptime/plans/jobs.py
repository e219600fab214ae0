"""The layer jobs: land bronze, build silver, publish gold, and merge late scans.

Every job writes through Spark to a root folder the caller names; reruns
replace their own route's folders and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chiptime.operators.dimensions import filter_route
from chiptime.operators.normalize import earliest_app_scans, enrich_app_scans
from chiptime.operators.quality import landed_with_lineage
from chiptime.operators.reconcile import (
    SILVER_COLUMNS,
    complete_roster,
    correction_audit,
    dedup_by_priority,
    preview,
    union_sources,
)
from chiptime.operators.timeline import gold_timeline
from chiptime.plans.core import RaceData, routes_of
from chiptime.settings import DEFAULT_EVENT, EventSettings, normalize_route_arg
from chiptime.sources.batches import read_newest, write_batch
from chiptime.sources.files import DECLARED_SCHEMAS, SourceSpec, filter_sheet, scan_source
from chiptime.sources.layers import (
    GOLD_SCHEMA,
    count_rows,
    layer_path,
    scan_gold,
    scan_layer,
    scan_route_table,
    sink_json_lines,
    sink_parquet,
    write_route_tables,
)
from chiptime.sources.tables import read_table

# How the documents of all routes are written.
GOLD_FILES = {"ignoreNullFields": "true", "compression": "gzip"}


def standard_sources(fmt: str = "parquet", event: EventSettings = DEFAULT_EVENT, route: str = "ALL") -> list[SourceSpec]:
    """Sources of a run of ``route``: four app exports and the route's sheets.

    With ``fmt='parquet'`` every input is a ``<table>.parquet`` file and sheet
    rows come from ``sheet_times.parquet``; with ``fmt='json'`` the app
    exports are ``<table>.json`` files and the sheets one workbook folder.
    """
    ext = "parquet" if fmt == "parquet" else "json"
    specs = [SourceSpec(f"{t}.{ext}", fmt, t) for t in ("routes", "stages", "runners", "checkins")]
    sheet_path, sheet_fmt = ("sheet_times.parquet", "parquet") if fmt == "parquet" else ("workbooks", "xlsx")
    specs += [SourceSpec(sheet_path, sheet_fmt, s.table, s.sheet) for s in event.sheets_for(route)]
    return specs


def ingest_sources(
    spark: SparkSession,
    input_root: str,
    sources: Sequence[SourceSpec],
    ingested_at: dt.datetime,
) -> dict[str, DataFrame]:
    """Read each source by its format into a named table, stamped with lineage.

    JSON exports are read with their declared schema for the known fields
    (extra fields are kept); sheet sources keep only their sheet's rows.
    """
    tables = {}
    for spec in sources:
        df = scan_source(spark, input_root, spec, DECLARED_SCHEMAS.get(spec.table))
        if spec.sheet is not None and "sheet" in df.columns:
            df = filter_sheet(df, spec.sheet)
        tables[spec.table] = landed_with_lineage(df, ingested_at, spec.path)
    return tables


def bronze_ingest(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    route: str = "ALL",
    sources: Sequence[SourceSpec] | None = None,
    ingested_at: dt.datetime | None = None,
    event: EventSettings = DEFAULT_EVENT,
) -> DataFrame:
    """Land the inputs of a run of ``route`` under ``bronze/<route>/<table>``.

    Each table keeps its input columns and gains ``ingested_at`` (one
    timestamp for the whole run) and ``source_file`` (the input's path
    relative to ``input_root``). Only this route's folders are replaced.
    Returns (table_name, row_count) read back from the written tables.
    """
    r = normalize_route_arg(route, event)
    specs = list(sources) if sources is not None else standard_sources("parquet", event, r)
    at = ingested_at or dt.datetime.now(dt.timezone.utc)
    tables = ingest_sources(spark, input_root, specs, at)
    paths = write_route_tables(tables, output_root, "bronze", r)
    return count_rows(spark, paths)


def load_bronze(
    spark: SparkSession, root: str, route: str, tag_places: DataFrame, event: EventSettings = DEFAULT_EVENT
) -> dict[str, DataFrame]:
    """Reload a route's bronze tables as the inputs of the silver step.

    ``tag_places`` (which place each sheet tag stands for) is configuration
    rather than a landed input, so the caller supplies it.
    """
    r = normalize_route_arg(route, event)
    t = scan_layer(spark, root, "bronze", r, ("routes", "stages", "runners", "checkins"))
    sheets = list(scan_layer(spark, root, "bronze", r, [s.table for s in event.sheets_for(r)]).values())
    t["sheet_times"] = union_sources(*sheets)
    t["tag_places"] = tag_places
    return t


def silver_layer(data: RaceData, output_root: str, route: str = "ALL", verbose: bool = True) -> DataFrame:
    """Build and write the silver tables of a run of ``route``.

    Writes runners, checkpoints, checkins and the correction audit under
    ``silver/<route>/``, replacing only that route's folders, prints the
    runner, scan and correction counts and up to twenty audit rows in full
    (read back from the written audit), and returns the stored checkins. The
    deduplicated scans feed both the checkins and the audit, so they are
    persisted for the duration of the writes and released afterwards.
    """
    spark = data.checkins.sparkSession
    r = normalize_route_arg(route, data.event)
    deduped = data.deduped(r).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "runners": filter_route(data.roster, "route", r, data.event),
            "checkpoints": filter_route(data.checkpoints, "checkpoint_route", r, data.event),
            "checkins": filter_route(complete_roster(deduped, data.roster), "corrected_route", r, data.event),
            "corrections": correction_audit(deduped),
        }
        paths = write_route_tables(tables, output_root, "silver", r)
    finally:
        deduped.unpersist()
    if verbose:
        counts = {row["table_name"]: row["row_count"] for row in count_rows(spark, paths).collect()}
        print(
            f"silver {r}: {counts['runners']} runners, {counts['checkins']} scans, "
            f"{counts['corrections']} corrections"
        )
        if counts["corrections"]:
            preview(spark.read.parquet(paths["corrections"])).show(truncate=False)
    return scan_route_table(spark, output_root, "silver", r, "checkins")


def gold_publish(
    spark: SparkSession,
    root: str,
    route: str = "ALL",
    event: EventSettings = DEFAULT_EVENT,
    single_file: bool = False,
    verbose: bool = True,
) -> DataFrame:
    """Publish gold JSON Lines for each route of a run from its stored silver.

    ``ALL`` publishes every sheet route. Each route's folder ``gold/<route>``
    is replaced on its own. Returns (route, bib, checkpoints) read back from
    the published files.
    """
    out = None
    for r in routes_of(route, event):
        silver = scan_route_table(spark, root, "silver", r, "checkins")
        path = layer_path(root, "gold", r)
        sink_json_lines(gold_timeline(silver, event), path, single_file)
        docs = scan_gold(spark, path).select(F.lit(r).alias("route"), "bib", "checkpoints")
        if verbose:
            print(f"gold {r}: {docs.count()} documents")
        out = docs if out is None else out.unionByName(docs)
    return out


def all_routes_to_gold(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    sources: Sequence[SourceSpec] | None = None,
    ingested_at: dt.datetime | None = None,
    event: EventSettings = DEFAULT_EVENT,
    tag_places: DataFrame | None = None,
) -> DataFrame:
    """Raw inputs to gold for every route in one job.

    Lands bronze for ALL, reconciles all routes with every sheet in one pass,
    writes silver partitioned by route and gzipped gold JSON Lines partitioned by
    route (``gold_all/route=<name>``), each step reading the previous step's
    stored output. Every route named in the routes table is published,
    including routes without a station sheet. Reruns overwrite all three.
    ``tag_places`` defaults to the ``tag_places`` Parquet table of the input.
    """
    bronze_ingest(spark, input_root, output_root, "ALL", sources, ingested_at, event)
    if tag_places is None:
        tag_places = read_table(spark, input_root, "tag_places")
    data = RaceData(load_bronze(spark, output_root, "ALL", tag_places, event), event)
    silver_root = f"{output_root.rstrip('/')}/silver_all"
    silver = complete_roster(data.deduped("ALL"), data.roster)
    sink_parquet(silver, f"{silver_root}/checkins", by="corrected_route")
    sink_parquet(data.roster, f"{silver_root}/runners", by="route")
    sink_parquet(data.checkpoints, f"{silver_root}/checkpoints", by="checkpoint_route")
    gold = documents_by_route(spark.read.parquet(f"{silver_root}/checkins"), data.routes, event)
    gold_root = f"{output_root.rstrip('/')}/gold_all"
    gold.write.mode("overwrite").partitionBy("route").options(**GOLD_FILES).json(gold_root)
    return scan_gold_partitioned(spark, gold_root)


def documents_by_route(silver: DataFrame, routes: DataFrame, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Gold documents (route, bib, checkpoints) of every route named in the routes table."""
    names = routes.select(F.col("name").alias("corrected_route"))
    scans = silver.filter(F.col("corrected_route").isNotNull()).join(names, "corrected_route", "left_semi")
    return gold_timeline(scans, event, by=("corrected_route",)).withColumnRenamed("corrected_route", "route")


def scan_gold_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Gold documents of every route from a route-partitioned folder."""
    schema = StructType([*GOLD_SCHEMA.fields, StructField("route", StringType())])
    return spark.read.schema(schema).json(path).select("route", "bib", "checkpoints")


# -- merging late scans into a stored silver table -----------------------------------


def write_mergeable_silver(data: RaceData, path: str, route: str = "ALL") -> None:
    """Store the silver scans of a run of ``route`` as the first batch, for later merges by runner."""
    write_batch(complete_roster(data.deduped(route), data.roster, keep_priority=True), path, 0)


def merge_scans_into_silver(
    data: RaceData,
    path: str,
    new_checkins: DataFrame,
    batch: int,
    route: str = "ALL",
) -> None:
    """Merge newly received app scans into stored silver as batch ``batch`` (1, 2, ...).

    Only runners with a new scan change. For each, the candidates are the app scans
    kept in earlier batches, its new app scans (earliest per checkpoint) and its
    sheet scans, deduplicated by priority as in a full run; its null-padded
    roster row goes away once it has a scan. A pair whose sheet time outranked the app
    gets that time from the sheets again. Merging a batch again replaces it.
    """
    spark, event = new_checkins.sparkSession, data.event
    fresh = enrich_app_scans(earliest_app_scans(new_checkins), data.roster, data.checkpoints, event.app_priority, data.small_lookups)
    touched = fresh.select("runner_id").distinct()
    previous = read_newest(spark, path, ["runner_id"], before=batch, among=touched).filter(F.col("source_priority") == event.app_priority)
    previous = previous.select(
        "runner_id", "bibNumber", "checkpoint_id", "sequenceOrder", "place_key", "scannedAt", "corrected_route",
        F.lit(False).alias("was_corrected"), F.lit(None).cast("string").alias("correction_note"), "source_priority",
    )
    sheets = data.sheet_scans(route).join(touched, "runner_id", "left_semi")
    best = dedup_by_priority(union_sources(fresh, previous, sheets))
    runners = data.roster.join(touched, "runner_id", "left_semi")
    write_batch(complete_roster(best, runners, keep_priority=True), path, batch)


def read_merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stored silver scans in the silver column layout."""
    return read_newest(spark, path, ["runner_id"]).select(*SILVER_COLUMNS)
