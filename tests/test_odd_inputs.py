"""Inputs at the edge of what the readers and parsers promise; values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from chiptime.functions.clock import anchor_clock, clock_parts, parse_scan_time
from chiptime.operators.course import approx_distinct_runners
from chiptime.operators.quality import landed_with_lineage
from chiptime.sources.workbooks import number_text


@pytest.mark.parametrize(
    "clock, want",
    [("870000.00", "2125-03-07 00:00:00"), ("900000.00", "2128-08-08 00:00:00"), ("25.10", "2025-12-07 01:10:00"),
     ("-9223372036854775808.00", None), ("9223372036854775807.00", None)],
)
def test_clock_hours_roll_forward_as_far_as_a_timestamp_goes(spark, clock, want):
    row = spark.createDataFrame([(clock,)], "t string").select(anchor_clock("2025-12-06", *clock_parts("t")).cast("string"))
    assert row.first()[0] == want


@pytest.mark.parametrize(
    "raw, want",
    [("1000000000000000", "1000000000000000"), ("1E16", "10000000000000000"), ("0.00001", "0.00001"), ("12345.0", "12345"),
     ("7.0499999999999998", "7.05"), ("100", "100"), ("abc", "abc")],
)
def test_numbers_of_any_size_read_as_plain_decimals(raw, want):
    assert number_text(raw) == want


def test_scan_time_with_a_line_break_does_not_parse(spark):
    rows = spark.createDataFrame([("2025-12-06T01:02:03.004Z\n",), ("2025-12-06T01:02:03.004Z",)], "t string")
    assert [r[0] for r in rows.select(parse_scan_time("t").isNull()).collect()] == [True, False]


def test_an_empty_runner_value_counts(spark):
    rows = spark.createDataFrame([("c", ""), ("c", ""), ("d", "x")], "checkpoint string, runner string")
    assert {tuple(r) for r in approx_distinct_runners(rows).collect()} == {("c", 1), ("d", 1)}


def test_ingest_time_is_the_same_instant_in_every_zone(spark, monkeypatch):
    at = dt.datetime(2025, 12, 6, 1, 0, tzinfo=dt.timezone.utc)
    want = int(at.timestamp())
    for zone in ("Asia/Bangkok", "UTC"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        for given in (at, at.replace(tzinfo=None)):
            row = landed_with_lineage(spark.range(1), given, "x").select(F.unix_seconds("ingested_at")).first()
            assert row[0] == want, zone
    monkeypatch.undo()
    time.tzset()
