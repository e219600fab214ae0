"""Erase runners from every stored layer."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chiptime.functions.text import bib_text
from chiptime.operators.joins import hint_broadcast, lookup_tables_fit
from chiptime.operators.timeline import gold_timeline
from chiptime.plans.jobs import GOLD_FILES, scan_gold_partitioned
from chiptime.settings import DEFAULT_EVENT, EventSettings
from chiptime.sources.layers import PARQUET_CODEC, layer_path, sink_parquet
from chiptime.sources.workspace import remove_folder

# Up to this many erased runners (about 100 MB in each task's memory) are sent to the stored tables; with
# more, the tables are shuffled to meet them.
SENT_RUNNERS = 2_000_000


def written_bib(text: str = "BIB") -> Column:
    """The bib a sheet's cell stands for: without outer spaces and a final ``.0``."""
    return F.regexp_replace(F.btrim(F.col(text), F.lit(" ")), r"\.0\z", "")


def split_rows(rows: DataFrame, key: Column, gone: DataFrame, few: bool) -> tuple[DataFrame, DataFrame]:
    """The rows that stay and those whose ``key`` is in the one column of ``gone``, which is sent to them if it holds ``few``."""
    other = hint_broadcast(gone.select(F.col(gone.columns[0]).alias("_gone")), few)
    return rows.join(other, key == F.col("_gone"), "left_anti"), rows.join(other, key == F.col("_gone"), "left_semi")


def erase_runners(spark: SparkSession, root: str, erased: DataFrame, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Remove runners from the layers that ``all_routes_to_gold`` stored under ``root``.

    ``erased`` lists them as ``runner_id``. From bronze go their roster rows, their scans and the
    sheet rows with a bib that only they have; from silver their rows; from gold their
    times. A document whose bib another runner shares keeps that runner's times. Tables
    without such rows are not touched, so a second run changes nothing.

    Returns (table_name, erased): rows erased per table, for gold documents changed or
    withdrawn. What stays of each table is first written to a folder ``erasing-...`` under
    ``root``, which goes at the end. If the job stops while it replaces tables, the folder is
    still there and ``finish_erasure`` completes the work.
    """
    people = erased.select("runner_id").distinct().persist()
    try:
        return _erase(spark, root.rstrip("/"), people, event)
    finally:
        people.unpersist()


def _erase(spark: SparkSession, root: str, people: DataFrame, event: EventSettings) -> DataFrame:
    bronze = {t: layer_path(root, "bronze", "ALL", t) for t in ("runners", "checkins", *(s.table for s in event.sheets))}
    silver = {t: f"{root}/silver_all/{t}" for t in ("runners", "checkins")}
    few = lookup_tables_fit(people, max_rows=SENT_RUNNERS)
    people = hint_broadcast(people, few)
    roster = spark.read.parquet(bronze["runners"])
    held = roster.select(F.col("id").alias("runner_id"), bib_text("bibNumber").alias("bib")).filter("bib is not null")
    # a runner has one bib, so there are no more of these than erased runners
    theirs = hint_broadcast(held.join(people, "runner_id", "left_semi").select("bib").distinct(), few)
    others = held.join(theirs, "bib", "left_semi").join(people, "runner_id", "left_anti").select("bib")
    theirs_alone = hint_broadcast(theirs.join(others, "bib", "left_anti"), few)

    def without(path: str, key: Column, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_rows(spark.read.parquet(path), key, gone, few)

    parts = [("bronze runners", bronze["runners"], None, without(bronze["runners"], F.col("id"), people))]
    parts.append(("bronze checkins", bronze["checkins"], None, without(bronze["checkins"], F.col("runner"), people)))
    parts += [(f"bronze {s.table}", bronze[s.table], None, without(bronze[s.table], written_bib(), theirs_alone)) for s in event.sheets]
    parts.append(("silver runners", silver["runners"], "route", without(silver["runners"], F.col("runner_id"), people)))
    parts.append(("silver checkins", silver["checkins"], "corrected_route", without(silver["checkins"], F.col("runner_id"), people)))

    docs = scan_gold_partitioned(spark, f"{root}/gold_all")
    affected = docs.join(theirs, "bib", "left_semi")
    left = parts[-1][3][0].join(theirs.withColumnRenamed("bib", "bibNumber"), "bibNumber", "left_semi")
    rebuilt = gold_timeline(left, event, by=("corrected_route",)).withColumnRenamed("corrected_route", "route")
    rebuilt = rebuilt.join(affected.select("route", "bib"), ["route", "bib"], "left_semi").select("route", "bib", "checkpoints")
    kept = docs.join(theirs, "bib", "left_anti").select("route", "bib", "checkpoints").unionByName(rebuilt)
    parts.append(("gold documents", f"{root}/gold_all", "route", (kept, affected)))

    counts = [(name, rows.count()) for name, _, _, (_, rows) in parts]
    changed = [p for p, (_, n) in zip(parts, counts) if n]
    staged = f"{root}/erasing-{uuid4().hex}"
    for i, (_, _, _, (rest, _)) in enumerate(changed):
        sink_parquet(rest, f"{staged}/{i}")
    if changed:
        # written last: a folder with this list holds every table whole
        tables = [(i, path[len(root) + 1 :], by) for i, (_, path, by, _) in enumerate(changed)]
        spark.createDataFrame(tables, "part int, path string, by string").coalesce(1).write.parquet(f"{staged}/tables")
        finish_erasure(spark, root, staged)
        remove_folder(spark, staged)
    return spark.createDataFrame(counts, "table_name string, erased long")


def finish_erasure(spark: SparkSession, root: str, staged: str) -> None:
    """Replace the tables under ``root`` by what ``erase_runners`` left of them in the folder ``staged``.

    For a run that stopped while replacing them; doing it again changes nothing. ``staged`` is
    kept. If it has no ``tables`` yet, the run stopped before it touched any layer: erase again.
    """
    for t in spark.read.parquet(f"{staged}/tables").orderBy("part").collect():  # one row per table
        writer = spark.read.parquet(f"{staged}/{t['part']}").write.mode("overwrite")
        # whole tables, whatever the session says: a folder of which no row stays must go
        writer = writer.option("partitionOverwriteMode", "static")
        writer = writer.partitionBy(t["by"]) if t["by"] else writer
        path = f"{root.rstrip('/')}/{t['path']}"
        if t["path"].startswith("gold"):
            writer.options(**GOLD_FILES).json(path)
        else:
            writer.option("compression", PARQUET_CODEC).parquet(path)
