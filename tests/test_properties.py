"""Properties that hold whatever the data: bounds of approximate answers,
independence from row order and partitioning, and silver's invariants."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from chiptime.plans import duckdb_sql as sql
from chiptime.plans import queries as q
from chiptime.plans.core import RaceData
from tests.compare import assert_same_bag, spark_rows


def test_approx_distinct_runners_within_bounds(spark, sf_small):
    got = {r.checkpoint: r.approx_runners for r in q.approx_distinct_runners_per_checkpoint(spark, sf_small).collect()}
    exact = {
        r.checkpoint: r.n
        for r in spark.read.parquet(f"{sf_small}/checkins.parquet")
        .filter(F.col("checkpoint").isNotNull() & F.col("runner").isNotNull())
        .groupBy("checkpoint")
        .agg(F.countDistinct("runner").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_quantiles_rank_within_one_percent(spark, sf_small):
    got = {r.checkpoint_id: r for r in q.approx_passage_time_quantiles(spark, sf_small).collect()}
    silver = RaceData.from_folder(spark, sf_small).reconciled("ALL")
    base = F.lit("2025-12-05 00:00:00").cast("timestamp_ntz")
    xs = (
        silver.filter(F.col("checkpoint_id").isNotNull() & F.col("scannedAt").isNotNull())
        .select("checkpoint_id", (F.timestamp_diff("MICROSECOND", base, "scannedAt") / 1e6).alias("x"))
        .groupBy("checkpoint_id")
        .agg(F.sort_array(F.collect_list("x")).alias("xs"))
        .collect()
    )
    assert set(got) == {r.checkpoint_id for r in xs}
    for r in xs:
        n = len(r.xs)
        g = got[r.checkpoint_id]
        assert g.n == n
        for p, value in ((0.5, g.p50_seconds), (0.9, g.p90_seconds)):
            lo = sum(1 for x in r.xs if x < value)
            hi = sum(1 for x in r.xs if x <= value)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.checkpoint_id, p, lo, hi, n)


def _shuffled(data: RaceData, parts: int) -> RaceData:
    tables = {k: v.orderBy(F.rand(7)).repartition(parts) for k, v in data.tables.items()}
    return RaceData(tables, data.event)


def test_results_do_not_depend_on_row_order_or_partitions(spark, sf_tiny):
    data = RaceData.from_folder(spark, sf_tiny)
    base_silver = spark_rows(data.reconciled("ALL"))
    base_gold = spark_rows(data.gold("ALL"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (3, 17):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            other = _shuffled(data, parts)
            assert_same_bag(spark_rows(other.reconciled("ALL")), base_silver, f"silver, {parts} partitions")
            assert_same_bag(spark_rows(other.gold("ALL")), base_gold, f"gold, {parts} partitions")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_repeated_input_rows_do_not_change_silver(spark, sf_tiny):
    data = RaceData.from_folder(spark, sf_tiny)
    doubled = data.with_checkins(data.checkins.unionByName(data.checkins))
    assert_same_bag(spark_rows(doubled.deduped("ALL")), spark_rows(data.deduped("ALL")), "dedup")


def test_silver_invariants(spark, sf_small):
    data = RaceData.from_folder(spark, sf_small)
    silver = data.reconciled("ALL")
    pairs = silver.groupBy("runner_id", "checkpoint_id").count().filter("count > 1").count()
    assert pairs == 0
    missing = data.roster.join(silver, "runner_id", "left_anti").count()
    assert missing == 0


def test_positions_are_contiguous_and_ordered(spark, sf_tiny):
    rows = q.sorted_silver_scans(spark, sf_tiny).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        def nf(v):
            return (v is not None, v if v is not None else "")

        return (nf(r.bibNumber), nf(r.sequenceOrder), nf(r.checkpoint_id), nf(r.runner_id), nf(r.scannedAt))

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def test_preview_is_part_of_the_audit(spark, sf_tiny):
    preview = spark_rows(q.preview_corrections(spark, sf_tiny))
    audit = Counter(spark_rows(q.correction_audit(spark, sf_tiny)))
    assert 0 < len(preview) <= 20
    assert not (Counter(preview) - audit)
    assert len(preview) == min(20, sum(audit.values()))


def test_split_times_sum_to_course_span(spark, sf_tiny):
    splits = (
        q.split_times(spark, sf_tiny)
        .groupBy("runner_id")
        .agg(F.sum("split_seconds").alias("s"), F.count("*").alias("k"))
        .collect()
    )
    silver = RaceData.from_folder(spark, sf_tiny).reconciled("ALL").filter(
        F.col("scannedAt").isNotNull() & F.col("sequenceOrder").isNotNull()
    )
    w = silver.groupBy("runner_id").agg(F.min_by("scannedAt", F.struct("sequenceOrder", "scannedAt", "checkpoint_id")).alias("a"),
                                        F.max_by("scannedAt", F.struct("sequenceOrder", "scannedAt", "checkpoint_id")).alias("b"))
    span = {r.runner_id: (r.b - r.a).total_seconds() for r in w.collect()}
    for r in splits:
        # each split is cut to whole seconds, so the sum is off by less than one second per split
        assert math.isclose(r.s, span[r.runner_id], abs_tol=r.k)


def test_station_clock_drift_against_exact_gaps(spark, duck, sf_small):
    got = {(r.sheet, r.checkpoint_id): r for r in q.station_clock_drift(spark, sf_small).collect()}
    want = {(r[0], r[1]): r for r in duck.sql(sql.STATION_CLOCK_DRIFT_COUNTS_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (sheet, cp, n, mean) in want.items():
        assert got[k].runners == n
        assert math.isclose(got[k].mean_gap_seconds, mean, rel_tol=1e-9, abs_tol=1e-6)
    gaps = {}
    rows = duck.sql(sql.with_core("""
, a AS (SELECT runner_id, checkpoint_id, min(scannedAt) AS app_at FROM app_scans WHERE scannedAt IS NOT NULL GROUP BY ALL),
  s AS (SELECT runner_id, checkpoint_id, CASE source_priority WHEN 1 THEN '10k' WHEN 2 THEN '25k' END AS sheet,
               min(scannedAt) AS sheet_at FROM sheet_scans WHERE scannedAt IS NOT NULL GROUP BY ALL)
SELECT sheet, s.checkpoint_id, CAST(trunc((epoch_us(sheet_at) - epoch_us(app_at)) / 1000000.0) AS BIGINT)
FROM s JOIN a ON a.runner_id = s.runner_id AND a.checkpoint_id = s.checkpoint_id
""")).fetchall()
    for sheet, cp, gap in rows:
        gaps.setdefault((sheet, cp), []).append(gap)
    for k, values in gaps.items():
        med = got[k].median_gap_seconds
        below = sum(1 for v in values if v < med)
        at_most = sum(1 for v in values if v <= med)
        assert below <= 0.5 * len(values) + 1 and at_most >= 0.5 * len(values) - 1, k
