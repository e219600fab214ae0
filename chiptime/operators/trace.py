"""What became of every app scan and every sheet row on its way to the published timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chiptime.functions.clock import clock_minutes_readable, parse_scan_time

SHEET_KEY = ["workbook", "sheet", "rowNumber"]
# What is compared of the deduplicated scans.
KEPT_COLUMNS = ["runner_id", "bibNumber", "checkpoint_id", "scannedAt", "corrected_route", "source_priority"]


def _kept(deduped: DataFrame, *more: str) -> DataFrame:
    names = {"runner_id": "k_runner", "checkpoint_id": "k_stage", "source_priority": "k_priority", "scannedAt": "k_at"}
    return deduped.select(*(F.col(c).alias(n) for c, n in names.items()), *more)


def _won(priority: Column) -> Column:
    return F.coalesce((F.col("k_priority") == priority) & (F.col("k_at") == F.col("at")), F.lit(False))


def _same_pair() -> Column:
    return (F.col("runner_id") == F.col("k_runner")) & F.col("stage").eqNullSafe(F.col("k_stage"))


def trace_app_scans(checkins: DataFrame, deduped: DataFrame, priority: int) -> DataFrame:
    """source, record, bib, place, written_time and fate of every app scan.

    The fate is the first that applies: unknown runner, no bib, unreadable time, no route,
    outranked (another scan of the runner at the stage was kept) or published. ``deduped``
    holds a row for every known runner and stage scanned, with the runner's bib and the
    scan's route, so scans meet it alone and are shuffled once.
    """
    scans = checkins.select("id", F.col("runner").alias("runner_id"), F.col("checkpoint").alias("stage"), "scannedAt", parse_scan_time("scannedAt").alias("at"))
    rows = scans.filter("runner_id is not null").join(_kept(deduped, "bibNumber", "corrected_route"), _same_pair(), "left")
    fate = (
        F.when(F.col("k_runner").isNull(), "unknown runner").when(F.col("bibNumber").isNull(), "no bib").when(F.col("at").isNull(), "unreadable time")
        .when(F.col("corrected_route").isNull(), "no route").when(_won(F.lit(priority)), "published").otherwise("outranked")
    )

    def traced(some: DataFrame, bib: Column, fate: Column) -> DataFrame:
        return some.select(
            F.lit("app").alias("source"), F.col("id").alias("record"), bib.alias("bib"), F.col("stage").alias("place"),
            F.col("scannedAt").alias("written_time"), fate.alias("fate"),
        )

    # scans without a runner match nothing, and need not meet in one partition to find out
    nobody = traced(scans.filter("runner_id is null"), F.lit(None).cast("string"), F.lit("unknown runner"))
    return traced(rows, F.col("bibNumber"), fate).unionByName(nobody)


def trace_sheet_rows(sheet_times: DataFrame, roster: DataFrame, unmapped: DataFrame, scans: DataFrame, deduped: DataFrame, sheets: list[str]) -> DataFrame:
    """source, record, bib, place, written_time and fate of every sheet row.

    ``unmapped`` lists the rows whose tag names no checkpoint, ``scans`` all scans made from
    the rows, with their ``SHEET_KEY``. A row whose bib several runners share is published
    if it gave any of them a time.
    """
    made = scans.select(*SHEET_KEY, "runner_id", F.col("checkpoint_id").alias("stage"), F.col("scannedAt").alias("at"), "source_priority")
    won = made.join(_kept(deduped), _same_pair(), "left").groupBy(*SHEET_KEY).agg(F.max(_won(F.col("source_priority"))).alias("won"))
    known = roster.filter("bibNumber is not null").select(F.col("bibNumber").alias("known")).distinct()
    lost = unmapped.select(*SHEET_KEY).distinct().withColumn("lost", F.lit(True))
    rows = sheet_times.join(known, F.col("BIB") == F.col("known"), "left").join(lost, SHEET_KEY, "left").join(won, SHEET_KEY, "left")
    fate = (
        F.when(F.col("known").isNull(), "unknown runner").when(~F.col("sheet").isin(sheets) | F.col("lost"), "unknown place")
        .when(~clock_minutes_readable("Time"), "unreadable time").when(F.col("won"), "published").otherwise("outranked")
    )
    record = F.concat_ws("/", *SHEET_KEY)
    return rows.select(F.col("sheet").alias("source"), record.alias("record"), F.col("BIB").alias("bib"), F.col("Tag").alias("place"), F.col("Time").alias("written_time"), fate.alias("fate"))
