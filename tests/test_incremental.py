"""Merging late scans into stored silver, and the streaming jobs, on small data.

Export files are written by the test from the sf0.001 scan table.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from chiptime.plans import jobs
from chiptime.plans.core import RaceData
from chiptime.settings import DEFAULT_EVENT
from tests.compare import assert_same_bag, spark_rows

CUTOFF_US = int(dt.datetime(2025, 12, 6, 2, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("event", [DEFAULT_EVENT, replace(DEFAULT_EVENT, app_priority=3)])
def test_merge_late_batch_equals_full_run_and_is_idempotent(spark, sf_tiny, scratch, event):
    data = RaceData.from_folder(spark, sf_tiny, event)
    early = F.unix_micros("receivedAt") < F.lit(CUTOFF_US)
    before = data.with_checkins(data.checkins.filter(early))
    path = f"{scratch}/silver"
    jobs.write_mergeable_silver(before, path)
    batch = data.checkins.filter(~early)
    assert batch.count() > 0
    want = spark_rows(data.reconciled("ALL"))
    jobs.merge_scans_into_silver(data, path, batch, 1)
    assert_same_bag(spark_rows(jobs.read_merged_silver(spark, path)), want, "after one merge")
    jobs.merge_scans_into_silver(data, path, batch, 1)
    assert_same_bag(spark_rows(jobs.read_merged_silver(spark, path)), want, "after merging again")


def _export_files(spark, sf_tiny, folder, files=4):
    """Scan table as JSON array files in receivedAt order (written from the driver: sf0.001 is tiny)."""
    rows = (
        spark.read.parquet(f"{sf_tiny}/checkins.parquet")
        .select("id", "runner", "checkpoint", "scannedAt",
                F.date_format(F.col("receivedAt"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("r"))
        .orderBy("r", "id")
        .collect()
    )
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + files - 1) // files
    names = []
    for i in range(files):
        part = [
            {"id": r.id, "runner": r.runner, "checkpoint": r.checkpoint, "scannedAt": r.scannedAt,
             "receivedAt": r.r + "Z"}
            for r in rows[i * size:(i + 1) * size]
        ]
        name = f"scans-{i:03d}.json"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(part, fh, indent=2)
        names.append(name)
    return names


def _in_two_waves(spark, sf_tiny, base, start):
    names = _export_files(spark, sf_tiny, f"{base}/staged")
    os.makedirs(f"{base}/incoming")
    for wave in (names[:2], names[2:]):
        for n in wave:
            shutil.copy(f"{base}/staged/{n}", f"{base}/incoming/{n}")
        start(f"{base}/incoming").awaitTermination()
