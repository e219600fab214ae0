"""Layer jobs: bronze landing, silver per route, gold publishing, reruns."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from chiptime.operators.reconcile import SILVER_COLUMNS
from chiptime.operators.timeline import gold_timeline
from chiptime.plans import jobs
from chiptime.plans import queries as q
from chiptime.plans.core import RaceData
from chiptime.sources.layers import layer_path, scan_all_routes, scan_route_table
from tests.compare import assert_same_bag, spark_rows

AT = dt.datetime(2025, 12, 7, 1, 2, 3)


def test_bronze_lands_route_tables_with_lineage(spark, sf_tiny, scratch):
    counts = {r.table_name: r.row_count for r in jobs.bronze_ingest(spark, sf_tiny, scratch, "10km", ingested_at=AT).collect()}
    assert set(counts) == {"routes", "stages", "runners", "checkins", "excel_10k"}
    checkins = spark.read.parquet(f"{sf_tiny}/checkins.parquet")
    assert counts["checkins"] == checkins.count()
    sheet10 = spark.read.parquet(f"{sf_tiny}/sheet_times.parquet").filter("sheet = '10k'").count()
    assert counts["excel_10k"] == sheet10
    landed = scan_route_table(spark, scratch, "bronze", "10KM", "checkins")
    assert landed.columns == checkins.columns + ["ingested_at", "source_file"]
    stamps = landed.select("ingested_at", "source_file").distinct().collect()
    assert [(r.ingested_at, r.source_file) for r in stamps] == [(AT, "checkins.parquet")]
    assert_same_bag(spark_rows(landed.drop("ingested_at", "source_file")), spark_rows(checkins), "landed rows")


def test_bronze_all_lands_both_sheets_and_leaves_other_routes(spark, sf_tiny, scratch):
    jobs.bronze_ingest(spark, sf_tiny, scratch, "10KM", ingested_at=AT)
    before = sorted(os.listdir(layer_path(scratch, "bronze", "10KM", "checkins")))
    names = {r.table_name for r in jobs.bronze_ingest(spark, sf_tiny, scratch, "ALL", ingested_at=AT).collect()}
    assert {"excel_10k", "excel_25k"} <= names
    assert sorted(os.listdir(layer_path(scratch, "bronze", "10KM", "checkins"))) == before


def test_unknown_route_is_an_error(spark, sf_tiny, scratch):
    with pytest.raises(ValueError):
        jobs.bronze_ingest(spark, sf_tiny, scratch, "3KM")


def test_silver_rerun_replaces_only_its_route(spark, sf_tiny, scratch):
    data = RaceData.from_folder(spark, sf_tiny)
    jobs.silver_layer(data, scratch, "10KM", verbose=False)
    jobs.silver_layer(data, scratch, "25KM", verbose=False)
    keep25 = spark_rows(scan_route_table(spark, scratch, "silver", "25KM", "checkins"))
    # a correction run with no scans at all: 10KM must end up holding only roster rows
    empty = data.with_checkins(data.checkins.limit(0))
    tables = dict(empty.tables)
    tables["sheet_times"] = data.sheet_times.limit(0)
    jobs.silver_layer(RaceData(tables), scratch, "10KM", verbose=False)
    stored = scan_all_routes(spark, scratch, "silver", "checkins")
    got10 = stored.filter(F.col("folder_route") == "10km").select(*SILVER_COLUMNS)
    assert got10.filter(F.col("scannedAt").isNotNull()).count() == 0
    got25 = spark_rows(stored.filter(F.col("folder_route") == "25km").select(*SILVER_COLUMNS))
    assert_same_bag(got25, keep25, "untouched route")


def test_gold_publish_reads_back_timelines(spark, sf_tiny, scratch):
    data = RaceData.from_folder(spark, sf_tiny)
    for r in ("10KM", "25KM"):
        jobs.silver_layer(data, scratch, r, verbose=False)
    published = jobs.gold_publish(spark, scratch, "ALL", verbose=False)
    for r in ("10KM", "25KM"):
        got = spark_rows(published.filter(F.col("route") == r).drop("route"))
        assert_same_bag(got, spark_rows(data.gold(r)), f"gold {r}")
    line = open(next(
        os.path.join(layer_path(scratch, "gold", "10KM"), f)
        for f in sorted(os.listdir(layer_path(scratch, "gold", "10KM")))
        if f.endswith(".json") and os.path.getsize(os.path.join(layer_path(scratch, "gold", "10KM"), f)) > 0
    ), encoding="utf-8").readline()
    doc = json.loads(line)
    assert list(doc) == ["bib", "checkpoints"]
    assert list(doc["checkpoints"][0]) == ["checkpointId", "checkpointAt"]


def test_all_routes_job_matches_per_route_publishing(spark, sf_tiny, scratch):
    every = jobs.all_routes_to_gold(spark, sf_tiny, scratch, ingested_at=AT)
    first = spark_rows(every)
    data = RaceData.from_folder(spark, sf_tiny)
    silver = data.reconciled("ALL")
    for r in ("10KM", "25KM", "3KM"):
        got = spark_rows(every.filter(F.col("route") == r).drop("route"))
        want = spark_rows(gold_timeline(silver.filter(F.col("corrected_route") == r)))
        assert_same_bag(got, want, f"all routes {r}")
    again = spark_rows(jobs.all_routes_to_gold(spark, sf_tiny, scratch, ingested_at=AT))
    assert_same_bag(again, first, "rerun")


def test_gold_json_lines_parse_back(spark, sf_tiny):
    rows = q.gold_json_lines(spark, sf_tiny).collect()
    assert rows
    for r in rows[:200]:
        doc = json.loads(r.line)
        assert doc["bib"] == r.bib
        assert " " not in r.line.replace("Excel Import", "")


def test_route_split_consistency_is_clean(spark, sf_tiny):
    for r in q.route_split_consistency(spark, sf_tiny).collect():
        assert r.only_all == 0 and r.only_route == 0
        assert r.rows_all == r.rows_route > 0


def test_reloaded_route_equals_its_own_run(spark, sf_tiny):
    data = RaceData.from_folder(spark, sf_tiny)
    want = data.silver("10KM")["checkins"]
    got = q.reload_silver_route(spark, sf_tiny, "10KM").select(*want.columns)
    assert_same_bag(spark_rows(got), spark_rows(want), "reloaded")


def test_city_summary_lists_largest_towns_first(spark, sf_tiny):
    counts = [r.user_count for r in q.clean_city_summary(spark, sf_tiny).collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)
