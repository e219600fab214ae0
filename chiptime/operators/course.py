"""Course analytics over silver scans: splits, positions, passages and coverage.

Silver holds at most one row per runner and checkpoint, so per-runner windows
are bounded by the number of checkpoints a runner passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiptime.functions.clock import clock_hour_is_integer, day_start, local_to_utc, ntz_micros, parse_scan_time, seconds_between
from chiptime.operators.joins import hint_broadcast, lookup_tables_fit
from chiptime.settings import DEFAULT_EVENT, EventSettings

# Sketch size for distinct counts: 2^14 registers, about 0.8% standard error;
# small counts stay exact because the sketch keeps individual hashes until it
# fills up.
DISTINCT_SKETCH_LG_K = 14


def _timed_course_rows(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("scannedAt").isNotNull() & F.col("sequenceOrder").isNotNull())


def _course_window():
    return Window.partitionBy("runner_id").orderBy("sequenceOrder", "scannedAt", "checkpoint_id")


def consecutive_checkpoints(silver: DataFrame) -> DataFrame:
    """Pairs (a, b) of consecutive timed checkpoints of each runner in course order."""
    w = _course_window()
    return (
        _timed_course_rows(silver)
        .select(
            "runner_id",
            "bibNumber",
            F.lag("checkpoint_id").over(w).alias("from_checkpoint"),
            F.col("checkpoint_id").alias("to_checkpoint"),
            F.lag("sequenceOrder").over(w).alias("from_seq"),
            F.col("sequenceOrder").alias("to_seq"),
            F.lag("scannedAt").over(w).alias("from_at"),
            F.col("scannedAt").alias("to_at"),
            F.row_number().over(w).alias("n"),
        )
        .filter(F.col("n") > 1)
    )


def split_times(silver: DataFrame) -> DataFrame:
    """Seconds between each runner's consecutive timed checkpoints (toward zero)."""
    return consecutive_checkpoints(silver).select(
        "runner_id", "bibNumber", "from_checkpoint", "to_checkpoint",
        seconds_between("from_at", "to_at").alias("split_seconds"),
    )


def out_of_order_times(silver: DataFrame) -> DataFrame:
    """Consecutive checkpoints where the course position rises but the time falls."""
    return consecutive_checkpoints(silver).filter(
        (F.col("to_seq") > F.col("from_seq")) & (F.col("to_at") < F.col("from_at"))
    ).select("runner_id", "bibNumber", "from_checkpoint", "to_checkpoint", "from_at", "to_at")


def last_seen_position(silver: DataFrame) -> DataFrame:
    """Each runner's furthest timed checkpoint (position, then time, then id)."""
    w = Window.partitionBy("runner_id").orderBy(
        F.col("sequenceOrder").desc_nulls_last(), F.col("scannedAt").desc(), F.col("checkpoint_id").desc()
    )
    return (
        silver.filter(F.col("scannedAt").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("runner_id", "bibNumber", "checkpoint_id", "sequenceOrder", "scannedAt", "corrected_route")
    )


def missing_checkpoints(silver: DataFrame, checkpoints: DataFrame, broadcast: bool = False) -> DataFrame:
    """For runners with timed scans, their route's checkpoints they have no timed scan at.

    Silver rows carry each runner's bib and registered route, so one pass
    suffices: the set of checkpoints a runner was timed at (grouped on the
    runner partitioning silver already has, at most one entry per checkpoint)
    is compared with the route's checkpoint list, a small broadcast table
    derived from the stages.
    """
    timed = silver.filter(F.col("scannedAt").isNotNull() & F.col("route").isNotNull())
    seen = timed.groupBy("runner_id", "bibNumber", "route").agg(F.collect_set("checkpoint_id").alias("seen"))
    per_route = hint_broadcast(
        checkpoints.filter(F.col("checkpoint_route").isNotNull())
        .groupBy(F.col("checkpoint_route").alias("cp_route"))
        .agg(F.collect_list(F.struct(F.col("checkpoint_id").alias("id"), F.col("sequenceOrder").alias("seq"))).alias("cps")),
        broadcast,
    )
    missing = seen.join(per_route, F.col("route") == F.col("cp_route")).select(
        "runner_id", "bibNumber", F.explode(F.filter("cps", lambda c: ~F.array_contains("seen", c["id"]))).alias("cp")
    )
    return missing.select(
        "runner_id", "bibNumber", F.col("cp.id").alias("checkpoint_id"), F.col("cp.seq").alias("sequenceOrder")
    )


def checkpoint_passage_counts(silver: DataFrame) -> DataFrame:
    """Per (corrected route, checkpoint): distinct runners, first and last passage."""
    timed = silver.filter(F.col("checkpoint_id").isNotNull() & F.col("scannedAt").isNotNull())
    per_runner = timed.groupBy("corrected_route", "checkpoint_id", "runner_id").agg(
        F.min("scannedAt").alias("lo"), F.max("scannedAt").alias("hi")
    )
    return per_runner.groupBy("corrected_route", "checkpoint_id").agg(
        F.count(F.lit(1)).alias("runners"), F.min("lo").alias("first_at"), F.max("hi").alias("last_at")
    )


def passage_time_quantiles(silver: DataFrame, origin: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of passage time per checkpoint.

    ``x`` is seconds since ``origin`` (a UTC 'yyyy-MM-dd HH:mm:ss'). The
    percentile sketch merges map-side, so no checkpoint's times are gathered
    in one place; ``accuracy`` 10000 bounds the rank error to 0.01% of n.
    """
    base = F.lit(origin).cast("timestamp_ntz")
    x = (ntz_micros("scannedAt") - F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), base)) / F.lit(1e6)
    timed = silver.filter(F.col("checkpoint_id").isNotNull() & F.col("scannedAt").isNotNull())
    q = F.percentile_approx(x, [0.5, 0.9], accuracy)
    return timed.groupBy("checkpoint_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "checkpoint_id", "n", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds")
    )


def approx_distinct_runners(checkins: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct runners per stage from mergeable HLL sketches.

    The letter before each value is there because sketches skip empty text.
    """
    return (
        checkins.filter(F.col("checkpoint").isNotNull() & F.col("runner").isNotNull())
        .groupBy("checkpoint")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("r"), "runner"), lg_k)).alias("approx_runners"))
    )


def source_flags(roster: DataFrame, app_runner_ids: DataFrame, sheet_runner_ids: DataFrame) -> DataFrame:
    """Roster rows with in_app and in_sheet: whether each source has a scan of the runner."""
    app = app_runner_ids.select(F.col("runner_id").alias("a_id")).distinct().withColumn("in_app", F.lit(True))
    sheet = sheet_runner_ids.select(F.col("runner_id").alias("s_id")).distinct().withColumn("in_sheet", F.lit(True))
    return (
        roster.join(app, F.col("runner_id") == F.col("a_id"), "left")
        .join(sheet, F.col("runner_id") == F.col("s_id"), "left")
        .select(
            "runner_id", "bibNumber", "route",
            F.coalesce("in_app", F.lit(False)).alias("in_app"),
            F.coalesce("in_sheet", F.lit(False)).alias("in_sheet"),
        )
    )


def source_overlap(flags: DataFrame) -> DataFrame:
    """Per registered route: runners seen by the app only, sheets only, both or neither."""
    a, s = F.col("in_app"), F.col("in_sheet")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return flags.groupBy("route").agg(
        F.count(F.lit(1)).alias("runners"),
        n(a & ~s).alias("app_only"),
        n(~a & s).alias("sheet_only"),
        n(a & s).alias("both"),
        n(~a & ~s).alias("neither"),
    )


def runners_without_scans(flags: DataFrame) -> DataFrame:
    """Roster rows with no scan from any source."""
    return flags.filter(~F.col("in_app") & ~F.col("in_sheet")).select("runner_id", "bibNumber", "route")


def sheet_vs_app_gap(app_scans: DataFrame, sheet_scans: DataFrame) -> DataFrame:
    """Earliest app and sheet time per (runner, checkpoint) seen by both, and the gap."""
    app = app_scans.filter(F.col("scannedAt").isNotNull()).groupBy("runner_id", "checkpoint_id").agg(
        F.min("scannedAt").alias("app_at")
    )
    sheet = sheet_scans.filter(F.col("scannedAt").isNotNull()).groupBy("runner_id", "checkpoint_id").agg(
        F.min("scannedAt").alias("sheet_at")
    )
    return app.join(sheet, ["runner_id", "checkpoint_id"], "inner").select(
        "runner_id", "checkpoint_id", "app_at", "sheet_at", seconds_between("app_at", "sheet_at").alias("gap_seconds")
    )


def wrong_route_by_checkpoint(deduped: DataFrame, roster: DataFrame, app_priority: int = 0) -> DataFrame:
    """Kept app scans moved to another route, per (registered, scanned route, checkpoint)."""
    moved = deduped.filter((F.col("source_priority") == app_priority) & F.col("was_corrected"))
    per = moved.groupBy("runner_id", "corrected_route", "checkpoint_id").agg(F.count(F.lit(1)).alias("n"))
    reg = roster.select(F.col("runner_id").alias("r_id"), F.col("route").alias("registered_route"))
    return (
        per.join(reg, F.col("runner_id") == F.col("r_id"), "inner")
        .groupBy("registered_route", F.col("corrected_route").alias("scanned_route"), "checkpoint_id")
        .agg(F.sum("n").cast("bigint").alias("scans"))
    )


def zero_hour_sheet_scans(sheet_scans_with_source: DataFrame, deduped: DataFrame) -> DataFrame:
    """Sheet scans whose hour was unreadable (read as 0), and whether each won dedup."""
    zero = sheet_scans_with_source.filter(~clock_hour_is_integer("Time"))
    kept = deduped.select(
        F.col("runner_id").alias("k_runner"), F.col("checkpoint_id").alias("k_cp"),
        F.col("source_priority").alias("k_prio"), F.col("scannedAt").alias("k_at"),
    )
    cond = (F.col("runner_id") == F.col("k_runner")) & F.col("checkpoint_id").eqNullSafe(F.col("k_cp"))
    won = (F.col("source_priority") == F.col("k_prio")) & F.col("scannedAt").eqNullSafe(F.col("k_at"))
    return zero.join(kept, cond, "left").select(
        "runner_id", "checkpoint_id", "scannedAt", "workbook", "sheet", "rowNumber", "Time",
        F.coalesce(won, F.lit(False)).alias("won"),
    )


def checkpoint_source_mix(deduped: DataFrame, sources: dict[int, str]) -> DataFrame:
    """Kept scans per checkpoint and source, with each source's share of the checkpoint.

    ``sources`` names each priority (for example app, 10k sheet, 25k sheet);
    a checkpoint where most kept times come from a sheet is one whose app
    scanning failed.
    """
    name = None
    for prio, label in sources.items():
        cond = F.col("source_priority") == prio
        name = (F.when if name is None else name.when)(cond, F.lit(label))
    counts = deduped.groupBy("corrected_route", "checkpoint_id", name.alias("source")).agg(
        F.count(F.lit(1)).alias("scans")
    )
    total = F.sum("scans").over(Window.partitionBy("corrected_route", "checkpoint_id"))
    return counts.select(
        "corrected_route", "checkpoint_id", "source", "scans",
        F.round(F.col("scans") / total, 4).alias("share"),
    )


def elapsed_race_time(
    app_best: DataFrame,
    stages: DataFrame,
    roster: DataFrame,
    broadcast: bool = False,
    start_type: str = "start",
    finish_type: str = "finish",
) -> DataFrame:
    """Start-to-finish time per runner from the app scans at start and finish stages.

    ``app_best`` holds the earliest app scan per (runner, stage). A runner's
    start is their earliest timed scan at a stage of type ``start_type``, their
    finish the earliest at a stage of type ``finish_type`` (types compared
    exactly). Runners with both appear; a finish before the start gives a
    negative time, which points at a tagging error.
    """
    marks = hint_broadcast(
        stages.filter(F.col("type").isin(start_type, finish_type)).select(
            F.col("id").alias("stage_id"), F.col("type").alias("stage_type")
        ),
        broadcast,
    )
    timed = app_best.filter(F.col("scannedAt").isNotNull()).join(marks, F.col("checkpoint_id") == F.col("stage_id"))
    per_runner = timed.groupBy("runner_id").agg(
        F.min(F.when(F.col("stage_type") == start_type, F.col("scannedAt"))).alias("start_at"),
        F.min(F.when(F.col("stage_type") == finish_type, F.col("scannedAt"))).alias("finish_at"),
    ).filter(F.col("start_at").isNotNull() & F.col("finish_at").isNotNull())
    return per_runner.join(roster, "runner_id").select(
        "runner_id", "bibNumber", "route", "start_at", "finish_at",
        seconds_between("start_at", "finish_at").alias("elapsed_seconds"),
    )


def station_clock_drift(app_best: DataFrame, sheet_scans: DataFrame, sheet_names: dict[int, str]) -> DataFrame:
    """Per sheet and checkpoint: how far the station's written times sit from the app's.

    For every runner and checkpoint timed by both the app and a sheet, the gap
    is the sheet's earliest time minus the app's earliest time. Each (sheet,
    checkpoint) gets the number of such runners, the mean gap and an
    approximate median gap (rank error at most 0.01% of the count).
    """
    app = app_best.filter(F.col("scannedAt").isNotNull()).select(
        "runner_id", "checkpoint_id", F.col("scannedAt").alias("app_at")
    )
    label = None
    for prio, name in sheet_names.items():
        cond = F.col("source_priority") == prio
        label = (F.when if label is None else label.when)(cond, F.lit(name))
    sheet = (
        sheet_scans.filter(F.col("scannedAt").isNotNull())
        .groupBy("runner_id", "checkpoint_id", label.alias("sheet"))
        .agg(F.min("scannedAt").alias("sheet_at"))
    )
    gaps = sheet.join(app, ["runner_id", "checkpoint_id"]).select(
        "sheet", "checkpoint_id", seconds_between("app_at", "sheet_at").alias("gap")
    )
    return gaps.groupBy("sheet", "checkpoint_id").agg(
        F.count(F.lit(1)).alias("runners"),
        F.avg("gap").alias("mean_gap_seconds"),
        F.percentile_approx("gap", 0.5, 10_000).cast("bigint").alias("median_gap_seconds"),
    )


INSTANT_SECONDS = 600
INSTANTS_PER_DAY = 24 * 3600 // INSTANT_SECONDS


def runners_on_course(silver: DataFrame, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Runners between two consecutive timed checkpoints at every ten minutes of the event day.

    A runner is on a stretch from the time at its first checkpoint until just before
    the time at its second. Stretches are first counted by the instants they begin and
    end at, of which a day has few, and only those counts are spread over the instants.
    """
    midnight = local_to_utc(day_start(event.event_day), event.zone)

    def first_instant_from(at: str):
        return F.ceil((ntz_micros(at) - ntz_micros(midnight)) / F.lit(INSTANT_SECONDS * 1_000_000))

    spans = consecutive_checkpoints(silver).select(
        "from_checkpoint", "to_checkpoint",
        F.greatest(first_instant_from("from_at"), F.lit(0)).cast("int").alias("first"),
        F.least(first_instant_from("to_at") - 1, F.lit(INSTANTS_PER_DAY - 1)).cast("int").alias("last"),
    )
    spans = spans.filter("first <= last").groupBy("from_checkpoint", "to_checkpoint", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    at = spans.withColumn("step", F.explode(F.sequence("first", "last"))).groupBy("step", "from_checkpoint", "to_checkpoint")
    instant = F.timestamp_add("SECOND", F.col("step") * F.lit(INSTANT_SECONDS), midnight)
    return at.agg(F.sum("n").alias("runners")).select(instant.alias("instant"), "from_checkpoint", "to_checkpoint", "runners")


def scanner_tag_activity(checkins: DataFrame, runners: DataFrame, stages: DataFrame, bib: int, broadcast: bool = False) -> DataFrame:
    """Scans of the staff's test tag per stage and hour (UTC); unreadable times form one group per stage.

    Rows equal in every column are one scan. Stages nobody knows keep their id and have no name.
    """
    tag = runners.filter(F.col("bibNumber") == bib).select(F.col("id").alias("runner"))
    scans = checkins.join(hint_broadcast(tag, lookup_tables_fit(tag)), "runner", "left_semi").distinct()
    at = parse_scan_time("scannedAt")
    hour = F.timestamp_add("MICROSECOND", -F.pmod(ntz_micros(at), F.lit(3_600_000_000)), at)
    counts = scans.groupBy("checkpoint", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("scans"))
    names = hint_broadcast(stages.select(F.col("id").alias("stage_id"), F.col("name").alias("stage_name")), broadcast)
    return counts.join(names, F.col("checkpoint") == F.col("stage_id"), "left").select("checkpoint", "stage_name", "hour_start", "scans")
