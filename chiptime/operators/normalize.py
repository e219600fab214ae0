"""Turn app scans and station spreadsheet rows into one shape of scan rows.

A scan row is (runner_id, bibNumber, checkpoint_id, sequenceOrder, place_key,
scannedAt, corrected_route, was_corrected, correction_note, source_priority),
with ``scannedAt`` a UTC ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chiptime.functions.clock import (
    anchor_clock,
    clock_hour_is_integer,
    clock_parts,
    local_to_utc,
    parse_scan_time,
)
from chiptime.functions.scans import resolve_route, route_mismatch
from chiptime.functions.text import correction_note
from chiptime.operators.joins import hint_broadcast, join_splitting_hot_keys
from chiptime.settings import DEFAULT_EVENT, EventSettings, SheetSpec

SCAN_COLUMNS = [
    "runner_id",
    "bibNumber",
    "checkpoint_id",
    "sequenceOrder",
    "place_key",
    "scannedAt",
    "corrected_route",
    "was_corrected",
    "correction_note",
    "source_priority",
]

SHEET_NOTE = "Excel Import"


def _lookup_checkpoints(checkpoints: DataFrame, broadcast: bool) -> DataFrame:
    """Checkpoint dimension with prefixed names."""
    return hint_broadcast(
        checkpoints.select(
            F.col("checkpoint_id").alias("cp_id"),
            F.col("checkpoint_route").alias("cp_route"),
            F.col("sequenceOrder").alias("cp_seq"),
            F.col("checkpoint_name").alias("cp_name"),
            F.col("place_key").alias("cp_place"),
        ),
        broadcast,
    )


def app_scan_times(checkins: DataFrame) -> DataFrame:
    """App scans as (runner_id, checkpoint_id, scannedAt) with the time parsed."""
    return checkins.select(
        F.col("runner").alias("runner_id"),
        F.col("checkpoint").alias("checkpoint_id"),
        parse_scan_time("scannedAt").alias("scannedAt"),
    )


def earliest_app_scans(checkins: DataFrame) -> DataFrame:
    """One app scan per (runner, checkpoint): the earliest time, null last.

    App scans of one pair differ only in time, so when scans are deduplicated
    by priority the earliest is the only one that can win. Reducing first lets
    Spark combine rows map-side before any shuffle, so a scanner tag holding a
    large share of all rows costs one row per task and checkpoint. ``min``
    skips nulls, so a pair whose times are all unreadable keeps a null time.
    """
    t = app_scan_times(checkins).filter(F.col("runner_id").isNotNull())
    return t.groupBy("runner_id", "checkpoint_id").agg(F.min("scannedAt").alias("scannedAt"))


def enrich_app_scans(
    scans: DataFrame,
    runners: DataFrame,
    checkpoints: DataFrame,
    priority: int = DEFAULT_EVENT.app_priority,
    broadcast: bool = False,
    split_hot_runners: bool = False,
) -> DataFrame:
    """Attach roster and course data to (runner_id, checkpoint_id, scannedAt) rows.

    Scans of runners not on the roster are dropped. The checkpoint id is kept
    as scanned even when unknown. A scan at a checkpoint of another route than
    the runner's registered one is moved to the checkpoint's route and flagged.
    ``broadcast`` sends the checkpoint dimension to every task; the roster
    is never broadcast whole since it grows with the event. With
    ``split_hot_runners`` (for unreduced scans) the rows of a runner holding a
    large share of all scans, such as a scanner test tag, are joined to a
    broadcast of that runner's roster row instead of piling into one task.
    """
    cp = _lookup_checkpoints(checkpoints, broadcast)
    r = runners.select(F.col("runner_id").alias("r_id"), "bibNumber", F.col("route").alias("registered_route"))
    if split_hot_runners:
        with_runner = join_splitting_hot_keys(scans, r, "runner_id", "r_id", "inner")
    else:
        with_runner = scans.join(r, F.col("runner_id") == F.col("r_id"), "inner")
    joined = with_runner.join(cp, F.col("checkpoint_id") == F.col("cp_id"), "left")
    moved = route_mismatch(F.col("cp_route"), F.col("registered_route"))
    return joined.select(
        "runner_id",
        "bibNumber",
        "checkpoint_id",
        F.col("cp_seq").alias("sequenceOrder"),
        F.col("cp_place").alias("place_key"),
        "scannedAt",
        resolve_route(F.col("cp_route"), F.col("registered_route")).alias("corrected_route"),
        moved.alias("was_corrected"),
        F.when(moved, correction_note(F.col("registered_route"), F.col("cp_route"), F.col("cp_name"))).alias(
            "correction_note"
        ),
        F.lit(priority).cast("int").alias("source_priority"),
    )


def normalize_app_scans(
    checkins: DataFrame, runners: DataFrame, checkpoints: DataFrame, broadcast: bool = False,
    app_priority: int = DEFAULT_EVENT.app_priority,
) -> DataFrame:
    """Every app scan of a known runner as a scan row (repeated scans kept)."""
    return enrich_app_scans(
        app_scan_times(checkins), runners, checkpoints, app_priority, broadcast, split_hot_runners=True
    )


def _sheet_case(sheets: Sequence[SheetSpec], value) -> Column:
    """Per-sheet constant chosen by the row's sheet name; null for other sheets."""
    expr = None
    for s in sheets:
        v = F.lit(value(s))
        expr = F.when(F.col("sheet") == s.sheet, v) if expr is None else expr.when(F.col("sheet") == s.sheet, v)
    return expr


def sheet_routes(sheet_times: DataFrame, sheets: Sequence[SheetSpec]) -> DataFrame:
    """Rows of the given sheets with their route and priority; others dropped."""
    names = [s.sheet for s in sheets]
    if not names:
        return sheet_times.limit(0).withColumns({"sheet_route": F.lit(None).cast("string"), "priority": F.lit(0)})
    return sheet_times.filter(F.col("sheet").isin(names)).withColumns(
        {
            "sheet_route": _sheet_case(sheets, lambda s: s.route),
            "priority": _sheet_case(sheets, lambda s: s.priority).cast("int"),
        }
    )


def tag_lookup(tag_places: DataFrame, broadcast: bool = False) -> DataFrame:
    """(route, tag) -> place, one row per pair."""
    return hint_broadcast(
        tag_places.select(F.col("route").alias("tp_route"), F.col("tag").alias("tp_tag"), F.col("place").alias("tp_place"))
        .dropDuplicates(["tp_route", "tp_tag"]),
        broadcast,
    )


def with_sheet_places(rows: DataFrame, tag_places: DataFrame, broadcast: bool = False) -> DataFrame:
    """Add ``place`` for the row's Tag under its sheet's route (exact match)."""
    tp = tag_lookup(tag_places, broadcast)
    cond = (F.col("sheet_route") == F.col("tp_route")) & (F.col("Tag") == F.col("tp_tag"))
    return rows.join(tp, cond, "left").drop("tp_route", "tp_tag").withColumnRenamed("tp_place", "place")


def with_sheet_clock(rows: DataFrame, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Add hours, minutes, local_time and UTC scannedAt from the dotted Time."""
    hours, minutes = clock_parts("Time")
    local = anchor_clock(event.event_day, F.col("clock_hours"), F.col("clock_minutes"))
    return rows.withColumns({"clock_hours": hours, "clock_minutes": minutes}).withColumns(
        {"local_time": local}
    ).withColumn("scannedAt", local_to_utc(F.col("local_time"), event.zone))


def sheet_scan_candidates(
    sheet_times: DataFrame,
    tag_places: DataFrame,
    event: EventSettings = DEFAULT_EVENT,
    sheets: Sequence[SheetSpec] | None = None,
    strict: bool = False,
    keep: Sequence[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Readable sheet rows as (BIB, sheet_route, priority, place, scannedAt, *keep).

    Rows whose minutes cannot be read are dropped; in strict mode so are rows
    whose hour is not an integer (otherwise they read as hour 0).
    """
    specs = event.sheets if sheets is None else tuple(sheets)
    rows = with_sheet_clock(sheet_routes(sheet_times, specs), event).filter(F.col("clock_minutes").isNotNull())
    if strict:
        rows = rows.filter(clock_hour_is_integer("Time"))
    rows = with_sheet_places(rows, tag_places, broadcast).filter(F.col("place").isNotNull())
    return rows.select("BIB", "sheet_route", "priority", "place", "scannedAt", *keep)


def earliest_sheet_scans(candidates: DataFrame) -> DataFrame:
    """One candidate per (BIB, route, priority, place): the earliest time.

    Only the earliest can win deduplication, and reducing before the roster
    join lets Spark combine rows of a busy bib map-side.
    """
    return candidates.groupBy("BIB", "sheet_route", "priority", "place").agg(F.min("scannedAt").alias("scannedAt"))


def enrich_sheet_scans(
    candidates: DataFrame,
    runners: DataFrame,
    checkpoints: DataFrame,
    match: str = "route",
    keep: Sequence[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Resolve sheet candidates to runners (by bib text) and checkpoints (by place).

    ``match='route'`` joins a place only to the checkpoint of the sheet's own
    route; ``match='place'`` joins it to that place on every route, as a
    per-route run that filters afterwards would see it.
    """
    if match not in ("route", "place"):
        raise ValueError("match must be 'route' or 'place'")
    cp = _lookup_checkpoints(checkpoints, broadcast)
    cond = F.col("place") == F.col("cp_place")
    if match == "route":
        cond = cond & (F.col("cp_route") == F.col("sheet_route"))
    r = runners.select("runner_id", "bibNumber")
    joined = candidates.join(r, F.col("BIB") == F.col("bibNumber"), "inner").join(cp, cond, "inner")
    return joined.select(
        "runner_id",
        "bibNumber",
        F.col("cp_id").alias("checkpoint_id"),
        F.col("cp_seq").alias("sequenceOrder"),
        F.col("cp_place").alias("place_key"),
        "scannedAt",
        F.col("cp_route").alias("corrected_route"),
        F.lit(True).alias("was_corrected"),
        F.lit(SHEET_NOTE).alias("correction_note"),
        F.col("priority").alias("source_priority"),
        *keep,
    )


def normalize_sheet_scans(
    sheet_times: DataFrame,
    tag_places: DataFrame,
    runners: DataFrame,
    checkpoints: DataFrame,
    event: EventSettings = DEFAULT_EVENT,
    sheets: Sequence[SheetSpec] | None = None,
    strict: bool = False,
    match: str = "route",
    keep: Sequence[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Every readable sheet row as scan rows, one per matching runner and checkpoint."""
    cands = sheet_scan_candidates(sheet_times, tag_places, event, sheets, strict, keep, broadcast)
    return enrich_sheet_scans(cands, runners, checkpoints, match, keep, broadcast)
