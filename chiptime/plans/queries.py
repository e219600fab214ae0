"""Named queries over a folder of event tables.

Each function takes a Spark session and the folder holding the tables
(``routes``, ``stages``, ``tag_places``, ``runners``, ``checkins``,
``sheet_times`` as ``<name>.parquet``) and returns a DataFrame. Queries that
write layers put them under the session's shared folder
(``spark.checkpoint.dir``) in a subfolder per input folder, so reruns
replace their own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiptime.functions.clock import ntz_micros, parse_scan_time
from chiptime.functions.text import place_key
from chiptime.operators import changes, course, quality, roster, trace
from chiptime.operators.dimensions import checkpoint_stages, filter_route, orphan_route_refs as orphan_refs
from chiptime.operators.joins import lookup_tables_fit
from chiptime.operators.normalize import earliest_app_scans, enrich_app_scans
from chiptime.operators.reconcile import SILVER_COLUMNS, complete_roster, correction_audit as audit_of, dedup_by_priority, number_in_order, preview
from chiptime.operators.timeline import flatten_timeline, gold_timeline as timeline_of, timeline_json_lines
from chiptime.plans import jobs, publishing
from chiptime.plans.core import RaceData, routes_of
from chiptime.settings import DEFAULT_EVENT, normalize_route_arg
from chiptime.sources.layers import layer_path, scan_route_table, sink_parquet
from chiptime.sources.tables import read_table
from chiptime.sources.workspace import output_root


# A moment at which some have finished and others are on the course.
MID_RACE = dt.datetime(2025, 12, 6, 1, tzinfo=dt.timezone.utc)


def _data(spark: SparkSession, root: str) -> RaceData:
    return RaceData.from_folder(spark, root)


# -- dimensions and normalization ---------------------------------------------------


def checkpoint_dim(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint stages with route name and place key."""
    return _data(spark, root).checkpoints


def runner_dim(spark: SparkSession, root: str) -> DataFrame:
    """Roster with the bib as text and the registered route name."""
    return _data(spark, root).roster


def checkpoint_stages_query(spark: SparkSession, root: str) -> DataFrame:
    """Stages whose type is exactly 'checkpoint', all columns."""
    return checkpoint_stages(read_table(spark, root, "stages"))


def stage_place_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every stage's place key."""
    return read_table(spark, root, "stages").select("id", "name", place_key("name").alias("place_key"))


def silver_runners_by_route(spark: SparkSession, root: str, route: str = "10KM") -> DataFrame:
    """Silver roster of one route (every runner for ALL)."""
    return filter_route(_data(spark, root).roster, "route", route)


def silver_checkpoints_by_route(spark: SparkSession, root: str, route: str = "10KM") -> DataFrame:
    """Silver checkpoints of one route (every checkpoint for ALL)."""
    return filter_route(_data(spark, root).checkpoints, "checkpoint_route", route)


def orphan_route_refs(spark: SparkSession, root: str) -> DataFrame:
    """Stages and runners whose route is null or unknown."""
    d = _data(spark, root)
    return orphan_refs(d.stages, d.runners, d.routes, d.small_lookups)


def parse_scan_times(spark: SparkSession, root: str) -> DataFrame:
    """Raw and parsed scan time of every app scan."""
    return quality.parse_scan_times(read_table(spark, root, "checkins"))


def normalize_app_scans(spark: SparkSession, root: str) -> DataFrame:
    """App scans of known runners as scan rows, repeats kept."""
    return _data(spark, root).app_scans()


def normalize_sheet_scans(spark: SparkSession, root: str) -> DataFrame:
    """Readable rows of both station sheets as scan rows."""
    return _data(spark, root).sheet_scans("ALL")


def strict_sheet_scans(spark: SparkSession, root: str) -> DataFrame:
    """Sheet scans, dropping rows whose hour is not an integer."""
    return _data(spark, root).sheet_scans("ALL", strict=True)


def sheet_tag_places(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet row's tag resolved to a place on the sheet's route."""
    d = _data(spark, root)
    return quality.sheet_tag_places(d.sheet_times, d.tag_places, broadcast=d.small_lookups)


def sheet_clock_times(spark: SparkSession, root: str) -> DataFrame:
    """Readable station clocks as local and UTC times."""
    return quality.sheet_clock_times(read_table(spark, root, "sheet_times"))


def union_scan_sources(spark: SparkSession, root: str) -> DataFrame:
    """App scans and both sheets' scans, duplicates kept."""
    return _data(spark, root).all_scans("ALL")


def dedup_scans_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """One scan row per runner and checkpoint by source priority."""
    return _data(spark, root).deduped("ALL")


def reconcile_scans(spark: SparkSession, root: str) -> DataFrame:
    """Silver scans of all routes with every roster runner present."""
    return _data(spark, root).reconciled("ALL")


def reconcile_scans_place_match(spark: SparkSession, root: str) -> DataFrame:
    """Silver scans where sheet rows match their place on every route."""
    return _data(spark, root).reconciled("ALL", match="place")


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Kept scans from a sheet or moved to another route."""
    return _data(spark, root).corrections("ALL")


def preview_corrections(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Up to twenty audit rows, after printing the number of corrections."""
    path = f"{output_root(spark, root, 'reports')}/corrections"
    sink_parquet(_data(spark, root).corrections("ALL"), path)  # computed once for the count and the rows
    audit = spark.read.parquet(path)
    print(f"corrections: {audit.count()}")
    return preview(audit, n)


def sorted_silver_scans(spark: SparkSession, root: str) -> DataFrame:
    """All silver scans numbered in publication order."""
    return number_in_order(_data(spark, root).reconciled("ALL"))


# -- gold -----------------------------------------------------------------------------


def gold_timeline(spark: SparkSession, root: str, route: str = "ALL") -> DataFrame:
    """One document per bib with its timed checkpoints in course order."""
    return _data(spark, root).gold(route)


def gold_timeline_flat(spark: SparkSession, root: str) -> DataFrame:
    """Gold timelines as one row per element."""
    return flatten_timeline(_data(spark, root).gold("ALL"))


def _layers_root(spark: SparkSession, root: str, job: str) -> str:
    """Layer root of one job over ``root``; each job keeps its own, so jobs never overwrite each other."""
    return output_root(spark, root, job)


def bronze_ingest(spark: SparkSession, root: str, route: str = "ALL") -> DataFrame:
    """Land a run's inputs as bronze Parquet with lineage; rows per landed table."""
    return jobs.bronze_ingest(spark, root, _layers_root(spark, root, "bronze_ingest"), route)


def silver_layer(spark: SparkSession, root: str, route: str = "ALL") -> DataFrame:
    """Write a run's silver tables and return its stored scans."""
    return jobs.silver_layer(_data(spark, root), _layers_root(spark, root, "silver_layer"), route)


def gold_publish(spark: SparkSession, root: str, route: str = "ALL") -> DataFrame:
    """Build silver for each route of the run, publish gold JSON Lines per route."""
    data, out = _data(spark, root), _layers_root(spark, root, "gold_publish")
    for r in routes_of(route):
        jobs.silver_layer(data, out, r)
    return jobs.gold_publish(spark, out, route)


def gold_json_lines(spark: SparkSession, root: str, route: str = "ALL") -> DataFrame:
    """The published JSON Lines text per route and bib, written under gold/<route>."""
    data, out = _data(spark, root), _layers_root(spark, root, "gold_json_lines")
    parts = None
    for r in routes_of(route):
        silver = jobs.silver_layer(data, out, r, verbose=False)
        path = layer_path(out, "gold", r)
        timeline_json_lines(timeline_of(silver)).select("line").write.mode("overwrite").text(path)
        lines = spark.read.text(path).select(
            F.lit(r).alias("route"), F.get_json_object("value", "$.bib").alias("bib"), F.col("value").alias("line")
        )
        parts = lines if parts is None else parts.unionByName(lines)
    return parts


def all_routes_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Raw inputs to gold for every route in one job."""
    return jobs.all_routes_to_gold(spark, root, output_root(spark, root, "all_routes"))


def reload_silver_route(spark: SparkSession, root: str, route: str = "10KM") -> DataFrame:
    """Write silver for both sheet routes, then reload only ``route``'s scans."""
    data, out = _data(spark, root), output_root(spark, root, "reload")
    for r in DEFAULT_EVENT.routes:
        jobs.silver_layer(data, out, r, verbose=False)
    return scan_route_table(spark, out, "silver", normalize_route_arg(route), "checkins")


def route_split_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per route, silver rows of the all-routes run versus the route's own run.

    Rows are compared as bags: both sides are counted per distinct row in one
    aggregation, so no side is collected or cross-joined.
    """
    data = _data(spark, root)
    every = data.silver("ALL")["checkins"]
    sides = []
    for r in DEFAULT_EVENT.routes:
        a = every.filter((F.col("corrected_route") == r) & F.col("checkpoint_id").isNotNull())
        b = data.silver(r)["checkins"].filter(F.col("checkpoint_id").isNotNull())
        sides.append(a.select(F.lit(r).alias("_route"), *SILVER_COLUMNS, F.lit(1).alias("_a"), F.lit(0).alias("_b")))
        sides.append(b.select(F.lit(r).alias("_route"), *SILVER_COLUMNS, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    both = sides[0]
    for s in sides[1:]:
        both = both.unionByName(s)
    per_row = both.groupBy("_route", *SILVER_COLUMNS).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    return per_row.groupBy(F.col("_route").alias("route")).agg(
        F.sum("a").cast("bigint").alias("rows_all"),
        F.sum("b").cast("bigint").alias("rows_route"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("only_all"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("bigint").alias("only_route"),
    )


# -- reports on raw inputs ------------------------------------------------------------


def junk_scan_times(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine scans whose time cannot be read into their own table."""
    path = f"{output_root(spark, root, 'quarantine')}/junk_scan_times"
    sink_parquet(quality.junk_scan_times(read_table(spark, root, "checkins")), path)
    return spark.read.parquet(path)


def conflicting_scan_ids(spark: SparkSession, root: str) -> DataFrame:
    """Scan ids seen with different contents."""
    return quality.conflicting_scan_ids(read_table(spark, root, "checkins"))


def late_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stage, scans received more than an hour after they were made."""
    return quality.late_scan_report(read_table(spark, root, "checkins"))


def unknown_runner_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans whose runner is not on the roster, per runner value."""
    return quality.unknown_runner_scans(read_table(spark, root, "checkins"), read_table(spark, root, "runners"))


def duplicate_scan_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Runner and stage pairs scanned under two or more ids."""
    return quality.duplicate_scan_pairs(read_table(spark, root, "checkins"))


def bib_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Bibs held by several runners, and runners without a bib."""
    return quality.bib_collisions(_data(spark, root).roster)


def unknown_bib_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose bib matches no runner."""
    d = _data(spark, root)
    return quality.unknown_bib_sheet_rows(d.sheet_times, d.roster)


def unmapped_tag_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose tag names no checkpoint of the sheet's route."""
    d = _data(spark, root)
    return quality.unmapped_tag_sheet_rows(d.sheet_times, d.tag_places, d.stages, d.routes, broadcast=d.small_lookups)


def unreadable_clock_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows whose clock minutes cannot be read."""
    return quality.unreadable_clock_sheet_rows(read_table(spark, root, "sheet_times"))


def landed_with_lineage(
    spark: SparkSession, root: str, ingested_at: dt.datetime | None = None, source_file: str = "checkins.json"
) -> DataFrame:
    """App scans stamped with the run's ingest time and source path."""
    at = ingested_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return quality.landed_with_lineage(read_table(spark, root, "checkins"), at, source_file)


def scans_with_runner_names(spark: SparkSession, root: str) -> DataFrame:
    """Every app scan with its runner's name."""
    return quality.scans_with_runner_names(read_table(spark, root, "checkins"), read_table(spark, root, "runners"))


# -- course analytics -----------------------------------------------------------------


def split_times(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between consecutive timed checkpoints of each runner."""
    return course.split_times(_data(spark, root).reconciled("ALL"))


def out_of_order_times(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive checkpoints where a runner's time goes backwards."""
    return course.out_of_order_times(_data(spark, root).reconciled("ALL"))


def last_seen_position(spark: SparkSession, root: str) -> DataFrame:
    """Each runner's furthest timed checkpoint."""
    return course.last_seen_position(_data(spark, root).reconciled("ALL"))


def missing_checkpoints_per_runner(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints of a runner's route with no timed scan of theirs."""
    d = _data(spark, root)
    return course.missing_checkpoints(d.reconciled("ALL"), d.checkpoints, d.small_lookups)


def checkpoint_passage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Runners, first and last passage per route and checkpoint."""
    return course.checkpoint_passage_counts(_data(spark, root).reconciled("ALL"))


def approx_passage_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile passage time per checkpoint.

    Times are seconds since midnight UTC of the day before the event day.
    """
    d = _data(spark, root)
    origin = (dt.date.fromisoformat(d.event.event_day) - dt.timedelta(days=1)).isoformat() + " 00:00:00"
    return course.passage_time_quantiles(d.reconciled("ALL"), origin)


def approx_distinct_runners_per_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct runners scanned per stage."""
    return course.approx_distinct_runners(read_table(spark, root, "checkins"))


def _source_flags(d: RaceData) -> DataFrame:
    # any app scan counts, so the scans reduced to one per runner and stage are enough
    app_ids = earliest_app_scans(d.checkins).select("runner_id")
    return course.source_flags(d.roster, app_ids, d.sheet_scans("ALL").select("runner_id"))


def source_overlap_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Runners seen by app only, sheets only, both or neither, per route."""
    return course.source_overlap(_source_flags(_data(spark, root)))


def runners_without_scans(spark: SparkSession, root: str) -> DataFrame:
    """Roster runners with no scan from any source."""
    return course.runners_without_scans(_source_flags(_data(spark, root)))


def sheet_vs_app_time_gap(spark: SparkSession, root: str) -> DataFrame:
    """Sheet time minus app time where both saw the same runner and checkpoint."""
    d = _data(spark, root)
    # the earliest app time per pair is all the gap needs, so reduce before joining the roster
    return course.sheet_vs_app_gap(_app_best(d), d.sheet_scans("ALL"))


def wrong_route_by_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Kept app scans moved from the registered route, per route pair and checkpoint."""
    d = _data(spark, root)
    return course.wrong_route_by_checkpoint(d.deduped("ALL"), d.roster, d.event.app_priority)


def checkpoint_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Kept scans per route and checkpoint by source (app or which sheet), with shares."""
    d = _data(spark, root)
    names = {d.event.app_priority: "app", **{s.priority: f"sheet {s.sheet}" for s in d.event.sheets}}
    return course.checkpoint_source_mix(d.deduped("ALL"), names)


def _app_best(d: RaceData) -> DataFrame:
    """Earliest app scan per (known runner, stage), with course data."""
    return enrich_app_scans(earliest_app_scans(d.checkins), d.roster, d.checkpoints, d.event.app_priority, d.small_lookups)


def elapsed_race_time(spark: SparkSession, root: str) -> DataFrame:
    """Start-to-finish time of every runner scanned at a start and a finish stage."""
    d = _data(spark, root)
    racers = d.roster.filter(~F.col("bibNumber").eqNullSafe(str(d.event.test_tag_bib)))
    return course.elapsed_race_time(_app_best(d), d.stages, racers, d.small_lookups)


def runners_on_course(spark: SparkSession, root: str) -> DataFrame:
    """Runners on each stretch of the course at every ten minutes of the event day."""
    d = _data(spark, root)
    return course.runners_on_course(d.reconciled("ALL"), d.event)


def scanner_test_tag_activity(spark: SparkSession, root: str) -> DataFrame:
    """Scans of the staff's scanner test tag per stage and hour."""
    d = _data(spark, root)
    runners = read_table(spark, root, "runners")
    return course.scanner_tag_activity(d.checkins, runners, d.stages, d.event.test_tag_bib, d.small_lookups)


def station_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Sheet-minus-app time gaps per station sheet and checkpoint (count, mean, median)."""
    d = _data(spark, root)
    names = {s.priority: s.sheet for s in d.event.sheets}
    return course.station_clock_drift(_app_best(d), d.sheet_scans("ALL"), names)


def zero_hour_sheet_scans(spark: SparkSession, root: str) -> DataFrame:
    """Sheet scans read with hour 0, and whether they won deduplication."""
    d = _data(spark, root)
    scans = d.sheet_scans("ALL", keep=("workbook", "sheet", "rowNumber", "Time"))
    # where all sheets outrank the app, the scan log cannot change which sheet row wins
    outranked = all(s.priority > d.event.app_priority for s in d.event.sheets)
    return course.zero_hour_sheet_scans(scans, dedup_by_priority(d.sheet_scans("ALL")) if outranked else d.deduped("ALL"))


# -- during and after the race ------------------------------------------------------------


def recover_mistyped_sheet_times(spark: SparkSession, root: str) -> DataFrame:
    """Passages gained or corrected by repairing slips in station sheets; the repaired rows are written beside the originals."""
    d = _data(spark, root)
    path = f"{output_root(spark, root, 'repairs')}/sheet_times"
    sink_parquet(changes.repair_sheet_times(d.sheet_times), path)
    repaired = RaceData({**d.tables, "sheet_times": spark.read.parquet(path)}, d.event)
    return changes.passage_changes(d.reconciled("ALL"), repaired.reconciled("ALL"))


def trace_scans_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Whether the time of every app scan and sheet row was published and, if not, why; prints the rows per source and fate."""
    d = _data(spark, root)
    kept = d.deduped("ALL").select(*trace.KEPT_COLUMNS).persist()  # app scans and sheet rows are both compared with it
    try:
        app = trace.trace_app_scans(d.checkins, kept, d.event.app_priority)
        unmapped = quality.unmapped_tag_sheet_rows(d.sheet_times, d.tag_places, d.stages, d.routes, broadcast=d.small_lookups)
        scans = d.sheet_scans("ALL", keep=trace.SHEET_KEY)
        sheets = trace.trace_sheet_rows(d.sheet_times, d.roster, unmapped, scans, kept, [s.sheet for s in d.event.sheets])
        path = f"{output_root(spark, root, 'reports')}/scan_fates"
        sink_parquet(app.unionByName(sheets), path)
    finally:
        kept.unpersist()
    fates = spark.read.parquet(path)
    fates.groupBy("source", "fate").count().orderBy("source", "fate").show(100, truncate=False)
    return fates


# -- roster summaries -----------------------------------------------------------------


def runners_over_25(spark: SparkSession, root: str) -> DataFrame:
    """Runners older than 25 in the event year."""
    return roster.runners_older_than(read_table(spark, root, "runners"), 25)


def runner_age_groups(spark: SparkSession, root: str) -> DataFrame:
    """Adult flag and age group per runner."""
    return roster.age_groups(read_table(spark, root, "runners"))


def city_age_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runners, mean and oldest age per home town as stored."""
    return roster.city_age_stats(read_table(spark, root, "runners"))


def adults_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Runners over 18 per home town as stored."""
    return roster.adults_per_city(read_table(spark, root, "runners"))


def clean_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned town: runners and mean age, written as Parquet, largest first."""
    path = f"{output_root(spark, root, 'reports')}/clean_city_summary"
    sink_parquet(roster.clean_city_summary(read_table(spark, root, "runners")), path)
    return spark.read.parquet(path).orderBy(F.col("user_count").desc())

