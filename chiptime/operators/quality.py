"""Data-quality reports on the raw inputs, for the timing crew.

Reports that count per key aggregate in two levels (first per key and id,
then per key), so repeated rows and a key holding a large share of the table
are combined map-side before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.functions.clock import clock_parts, ntz_micros, parse_scan_time
from chiptime.operators.dimensions import checkpoint_dim
from chiptime.operators.joins import hint_broadcast, join_splitting_hot_keys, lookup_tables_fit
from chiptime.operators.normalize import sheet_routes, tag_lookup, with_sheet_clock, with_sheet_places
from chiptime.settings import DEFAULT_EVENT, EventSettings

SHEET_COLUMNS = ["workbook", "sheet", "rowNumber", "BIB", "Time", "Tag"]


def parse_scan_times(checkins: DataFrame) -> DataFrame:
    """Each scan's id, raw time text and parsed UTC time (null unless exact format)."""
    return checkins.select("id", F.col("scannedAt").alias("scannedAt_raw"), parse_scan_time("scannedAt").alias("scannedAt"))


def junk_scan_times(checkins: DataFrame) -> DataFrame:
    """Scans whose time cannot be read, all columns kept (repeats included)."""
    return checkins.filter(parse_scan_time("scannedAt").isNull())


def conflicting_scan_ids(checkins: DataFrame) -> DataFrame:
    """Scan ids seen with different contents: rows per id and distinct versions.

    Distinct full rows are counted first (nulls equal nulls), then versions
    per id, so exact repeats collapse map-side.
    """
    versions = checkins.groupBy(*checkins.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def late_scan_report(checkins: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per stage, scans that reached the server more than ``threshold_seconds`` late."""
    scanned = parse_scan_time("scannedAt")
    delay = F.unix_micros("receivedAt") - ntz_micros(scanned)
    late = checkins.select("checkpoint", "id", delay.alias("delay_us")).filter(
        F.col("delay_us") > F.lit(threshold_seconds * 1_000_000)
    )
    per_id = late.groupBy("checkpoint", "id").agg(F.count(F.lit(1)).alias("n"), F.max("delay_us").alias("d"))
    return per_id.groupBy("checkpoint").agg(
        F.sum("n").alias("late_rows"),
        F.count(F.lit(1)).alias("late_ids"),
        F.floor(F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def unknown_runner_scans(checkins: DataFrame, runners: DataFrame) -> DataFrame:
    """Per runner value not on the roster (null included): rows, ids, first and last receipt.

    The unknown values are found first, from the runner column alone, so only their
    scans are shuffled and not the whole log.
    """
    known = runners.select(F.col("id").alias("known_id"))
    values = checkins.select(F.col("runner").alias("stray")).distinct()
    strays = values.join(known, F.col("stray") == F.col("known_id"), "left_anti")
    strays = strays.checkpoint()  # read once to be counted and once to be joined
    strays = hint_broadcast(strays, lookup_tables_fit(strays))
    scans = checkins.join(strays, F.col("runner").eqNullSafe(F.col("stray")), "left_semi")
    per_id = scans.groupBy("runner", "id").agg(
        F.count(F.lit(1)).alias("n"), F.min("receivedAt").alias("lo"), F.max("receivedAt").alias("hi")
    )
    return per_id.groupBy("runner").agg(
        F.sum("n").alias("scan_rows"),
        F.count(F.lit(1)).alias("scan_ids"),
        F.min("lo").alias("first_received"),
        F.max("hi").alias("last_received"),
    )


def duplicate_scan_pairs(checkins: DataFrame) -> DataFrame:
    """(runner, stage) pairs with two or more distinct scan ids, and their time spread."""
    t = checkins.filter(F.col("runner").isNotNull() & F.col("checkpoint").isNotNull()).select(
        "runner", "checkpoint", "id", parse_scan_time("scannedAt").alias("at")
    )
    per_id = t.groupBy("runner", "checkpoint", "id").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    return (
        per_id.groupBy("runner", "checkpoint")
        .agg(F.count(F.lit(1)).alias("scans"), F.min("lo").alias("first_scan"), F.max("hi").alias("last_scan"))
        .filter(F.col("scans") >= 2)
    )


def bib_collisions(roster: DataFrame) -> DataFrame:
    """Bibs held by several runners, plus one row for runners with no bib."""
    return (
        roster.groupBy("bibNumber")
        .agg(F.count(F.lit(1)).alias("runners"), F.sort_array(F.collect_list("runner_id")).alias("runner_ids"))
        .filter(F.col("bibNumber").isNull() | (F.col("runners") >= 2))
    )


def _timed_sheet_rows(sheet_times: DataFrame, event: EventSettings) -> DataFrame:
    names = [s.sheet for s in event.sheets]
    return sheet_times.filter(F.col("sheet").isin(names))


def unknown_bib_sheet_rows(sheet_times: DataFrame, roster: DataFrame, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Sheet rows whose bib text is null or matches no roster bib exactly."""
    bibs = roster.select(F.col("bibNumber").alias("known_bib")).filter(F.col("known_bib").isNotNull()).distinct()
    rows = _timed_sheet_rows(sheet_times, event).select(*SHEET_COLUMNS)
    # rows without a bib match nothing; they need not meet in one partition to find out
    unmatched = rows.filter(F.col("BIB").isNotNull()).join(bibs, F.col("BIB") == F.col("known_bib"), "left_anti")
    return unmatched.unionByName(rows.filter(F.col("BIB").isNull()))


def mapped_tags(tag_places: DataFrame, checkpoints: DataFrame, broadcast: bool = False) -> DataFrame:
    """(route, tag) pairs whose place has a checkpoint on that route."""
    tp = tag_lookup(tag_places)
    cp = checkpoints.select(F.col("checkpoint_route").alias("r"), F.col("place_key").alias("p"))
    return hint_broadcast(
        tp.join(cp, (F.col("tp_route") == F.col("r")) & (F.col("tp_place") == F.col("p")), "left_semi").select(
            "tp_route", "tp_tag"
        ),
        broadcast,
    )


def unmapped_tag_sheet_rows(
    sheet_times: DataFrame,
    tag_places: DataFrame,
    stages: DataFrame,
    routes: DataFrame,
    event: EventSettings = DEFAULT_EVENT,
    broadcast: bool = False,
) -> DataFrame:
    """Sheet rows whose tag names no checkpoint of the sheet's route."""
    ok = mapped_tags(tag_places, checkpoint_dim(stages, routes, broadcast), broadcast)
    rows = sheet_routes(sheet_times, event.sheets)
    cond = (F.col("sheet_route") == F.col("tp_route")) & (F.col("Tag") == F.col("tp_tag"))
    return rows.join(ok, cond, "left_anti").select(*SHEET_COLUMNS)


def unreadable_clock_sheet_rows(sheet_times: DataFrame) -> DataFrame:
    """Sheet rows dropped because the minutes of their time cannot be read."""
    return sheet_times.filter(F.col("Time").isNotNull() & clock_parts("Time")[1].isNull())


def sheet_tag_places(
    sheet_times: DataFrame, tag_places: DataFrame, event: EventSettings = DEFAULT_EVENT, broadcast: bool = False
) -> DataFrame:
    """Every sheet row with the place its tag stands for on the sheet's route."""
    route = None
    for s in event.sheets:
        route = (F.when if route is None else route.when)(F.col("sheet") == s.sheet, F.lit(s.route))
    rows = sheet_times.withColumn("sheet_route", route)
    return with_sheet_places(rows, tag_places, broadcast).select("workbook", "sheet", "rowNumber", "Tag", "place")


def sheet_clock_times(sheet_times: DataFrame, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Readable sheet clocks as event-day local time and as UTC."""
    return (
        with_sheet_clock(sheet_times, event)
        .filter(F.col("clock_minutes").isNotNull())
        .select("workbook", "sheet", "rowNumber", "Time", "local_time", "scannedAt")
    )


def landed_with_lineage(df: DataFrame, ingested_at, source_file: str) -> DataFrame:
    """Every row unchanged plus the run's ingest time (UTC if it names no zone) and the source path."""
    if ingested_at.tzinfo is None:
        ingested_at = ingested_at.replace(tzinfo=dt.timezone.utc)
    return df.withColumns(
        {"ingested_at": F.lit(ingested_at).cast("timestamp"), "source_file": F.lit(source_file)}
    )


def scans_with_runner_names(checkins: DataFrame, runners: DataFrame) -> DataFrame:
    """Every scan with its runner's name (null for unknown runners).

    Scans of a runner holding a large share of all scans are joined to a
    broadcast of that runner's row, the rest by an ordinary shuffle join.
    """
    names = runners.select(F.col("id").alias("runner_key"), "name")
    return join_splitting_hot_keys(checkins, names, "runner", "runner_key", "left").drop("runner_key")

