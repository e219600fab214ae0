"""Results, expected finishes, published changes and erasure on small tables and on sf0.01."""

from __future__ import annotations

import datetime as dt
import glob
import random
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chiptime.operators import changes
from chiptime.operators.ranking import with_places
from chiptime.plans import erasure, jobs, publishing
from chiptime.settings import DEFAULT_EVENT, SheetSpec
from tests.compare import assert_same_bag, spark_rows


def test_places_with_ties(spark):
    r = random.Random(1)
    rows = [(r.choice(["a", "b", None]), r.randint(0, 9), i) for i in range(300)]
    got = with_places(spark.createDataFrame(rows, "route string, t int, id int").repartition(7), "route", "t").collect()
    assert {x.id: x.place for x in got} == {i: 1 + sum(g == route and u < t for g, u, _ in rows) for route, t, i in rows}
    assert with_places(spark.createDataFrame([], "route string, t int"), "route", "t").count() == 0


def test_result_lists_are_replaced(spark, scratch):
    schema = "route string, place long, runner_id string"
    first = spark.createDataFrame([("10KM", 1, "x"), ("25KM", 1, "y"), ("25KM", 2, "z")], schema)
    assert publishing.publish_race_results(first, f"{scratch}/r").count() == 3
    again = publishing.publish_race_results(first.filter("runner_id = 'z'"), f"{scratch}/r")
    assert [tuple(r) for r in again.collect()] == [("25KM", 2, "z")]


def test_repair_changes_nothing_twice(spark):
    rows = [(" 12.0 ", "cp1", "7:30"), ("1.00", " Cp2", "17:3"), (None, None, None), ("12.0.0", "ß", "7:300")]
    once = changes.repair_sheet_times(spark.createDataFrame(rows, "BIB string, Tag string, Time string"))
    assert [tuple(r) for r in once.collect()] == [("12", "CP1", "7.30"), ("1.00", "CP2", "17:3"), (None, None, None), ("12.0.0", "ß", "7:300")]
    assert once.collect() == changes.repair_sheet_times(once).collect()


def test_stored_tables_stay_in_place_when_few_runners_are_erased(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "runner string, n int")
    gone = spark.createDataFrame([("a",)], "runner_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both were large
    try:
        rest, theirs = erasure.split_rows(rows, F.col("runner"), gone, few=True)
        for part, numbers in ((rest, [2, 4]), (theirs, [1, 3])):
            assert "hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.n for r in part.collect()) == numbers
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_erased_runners_are_in_no_layer(spark, sf_tiny, scratch):
    jobs.all_routes_to_gold(spark, sf_tiny, scratch)
    roster = spark.read.parquet(f"{sf_tiny}/runners.parquet")
    shared = roster.groupBy("bibNumber").agg(F.min("id").alias("runner_id"), F.count("*").alias("n")).filter("n > 1").select("runner_id")
    erased = roster.filter("birthYear = 1990").select(F.col("id").alias("runner_id")).union(shared).distinct()
    ids = {r.runner_id for r in erased.collect()}
    scans = f"{scratch}/bronze/all/checkins"
    before = spark.read.parquet(scans).filter(~F.col("runner").isin(*ids) | F.col("runner").isNull()).count()

    report = {r.table_name: r.erased for r in erasure.erase_runners(spark, scratch, erased).collect()}
    assert report["bronze runners"] == len(ids) and report["gold documents"] > 0
    for path, column in [(scans, "runner"), (f"{scratch}/bronze/all/runners", "id"), (f"{scratch}/silver_all/checkins", "runner_id"), (f"{scratch}/silver_all/runners", "runner_id")]:
        assert spark.read.parquet(path).filter(F.col(column).isin(*ids)).count() == 0
    assert spark.read.parquet(scans).count() == before
    # the layers hold what they would if these runners had never been there
    tables = f"{scratch}/without"
    for name in ("routes", "stages", "tag_places", "runners", "checkins", "sheet_times"):
        table = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
        (table.join(erased, table["id"] == erased["runner_id"], "left_anti") if name == "runners" else table).write.parquet(f"{tables}/{name}.parquet")
    want = jobs.all_routes_to_gold(spark, tables, f"{tables}/layers")
    assert_same_bag(spark_rows(jobs.scan_gold_partitioned(spark, f"{scratch}/gold_all")), spark_rows(want), "gold")
    assert all(r.erased == 0 for r in erasure.erase_runners(spark, scratch, erased).collect())


def test_a_stopped_erasure_can_be_finished(spark, sf_tiny, scratch, monkeypatch):
    stopped, whole = f"{scratch}/stopped", f"{scratch}/whole"
    jobs.all_routes_to_gold(spark, sf_tiny, stopped)
    shutil.copytree(stopped, whole)
    erased = spark.read.parquet(f"{sf_tiny}/runners.parquet").filter("birthYear = 1990").select(F.col("id").alias("runner_id"))

    def stored(root):
        names = [f"bronze/all/{t}" for t in ("runners", "checkins", "excel_10k", "excel_25k")] + ["silver_all/runners", "silver_all/checkins"]
        tables = {t: spark_rows(spark.read.parquet(f"{root}/{t}")) for t in names}
        return tables | {"gold": spark_rows(jobs.scan_gold_partitioned(spark, f"{root}/gold_all"))}

    def same(got, want):
        for table, rows in want.items():
            assert_same_bag(got[table], rows, table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(erasure, "finish_erasure", stop)
        erasure.erase_runners(spark, stopped, erased)
    same(stored(stopped), stored(whole))
    erasure.erase_runners(spark, whole, erased)
    assert not glob.glob(f"{whole}/erasing-*")
    # the roster was replaced before the stop, the scans only in part
    (staged,) = glob.glob(f"{stopped}/erasing-*")
    for part, table, rows in ((0, "runners", 10**9), (1, "checkins", 3)):
        spark.read.parquet(f"{staged}/{part}").limit(rows).write.mode("overwrite").parquet(f"{stopped}/bronze/all/{table}")
    for _ in range(2):
        erasure.finish_erasure(spark, stopped, staged)
        same(stored(stopped), stored(whole))


def test_another_event_takes_only_its_own_routes(spark, sf_tiny, scratch):
    event = replace(DEFAULT_EVENT, sheets=(SheetSpec("12k", "12KM", 1, "excel_12k"),))
    with pytest.raises(ValueError, match="12KM"):
        jobs.bronze_ingest(spark, sf_tiny, scratch, "10KM", event=event)
    assert {r.table_name for r in jobs.bronze_ingest(spark, sf_tiny, scratch, "12km", event=event).collect()} >= {"excel_12k"}
