"""Column functions on literal cases: clocks, scan times, place keys, formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chiptime.functions import (
    anchor_clock,
    bib_text,
    clock_hour_is_integer,
    clock_parts,
    format_local_iso,
    local_to_utc,
    parse_scan_time,
    place_key,
    seconds_between,
)

DAY = "2025-12-06"
ZONE = "Asia/Bangkok"

# (Time text, local wall-clock result or None when the row is dropped)
CLOCK_CASES = [
    ("7.30", "2025-12-06 07:30:00"),
    ("7.3", "2025-12-06 07:30:00"),
    ("7.30.15", "2025-12-06 07:30:00"),
    ("7.05", "2025-12-06 07:05:00"),
    ("7.5", "2025-12-06 07:50:00"),
    ("7", "2025-12-06 07:00:00"),
    ("7.", "2025-12-06 07:00:00"),
    (".30", "2025-12-06 00:30:00"),
    ("7.456", "2025-12-06 07:45:00"),
    ("7.75", "2025-12-06 08:15:00"),
    ("25.10", "2025-12-07 01:10:00"),
    (None, "2025-12-06 00:00:00"),
    ("abc", "2025-12-06 00:00:00"),
    ("7:30", "2025-12-06 00:00:00"),
    ("7.x", None),
]


@pytest.mark.parametrize("text,expected", CLOCK_CASES)
def test_dotted_clock(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    h, m = clock_parts("t")
    row = df.select(m.isNotNull().alias("ok"), anchor_clock(DAY, h, m).cast("string").alias("local")).first()
    if expected is None:
        assert row.ok is False
    else:
        assert row.ok is True
        assert row.local == expected


def test_clock_to_utc_and_strict_hours(spark):
    df = spark.createDataFrame([("7.30",), ("abc",), (".30",), ("7",), (None,)], "t string")
    h, m = clock_parts("t")
    rows = df.select(
        "t",
        local_to_utc(anchor_clock(DAY, h, m), ZONE).cast("string").alias("utc"),
        clock_hour_is_integer("t").alias("strict_ok"),
    ).collect()
    got = {r.t: (r.utc, r.strict_ok) for r in rows}
    assert got["7.30"] == ("2025-12-06 00:30:00", True)
    assert got["abc"] == ("2025-12-05 17:00:00", False)
    assert got[".30"][1] is False
    assert got["7"][1] is True
    assert got[None][1] is False


SCAN_TIME_CASES = [
    ("2025-12-06T00:10:00.000Z", dt.datetime(2025, 12, 6, 0, 10)),
    ("2025-12-06T00:10:00.123Z", dt.datetime(2025, 12, 6, 0, 10, 0, 123000)),
    ("2025-12-06T00:10:00Z", None),
    ("2025-12-06T00:10:00.123456Z", None),
    ("2025-12-06T07:10:00.000+07:00", None),
    ("2025-12-06 00:10:00.000Z", None),
    ("1764979800000", None),
    ("", None),
    ("N/A", None),
    ("Invalid Date", None),
    ("2025-02-30T00:10:00.000Z", None),
    ("2025-12-06T24:10:00.000Z", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", SCAN_TIME_CASES)
def test_parse_scan_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_scan_time("s").alias("t")).first().t == expected


PLACE_CASES = [
    ("CP1: Forest", "Forest"),
    ("CP1 :  X ", "X"),
    ("A: B: C", "C"),
    ("CP1:", ""),
    ("Water station", "Water station"),
    ("CP2: ทุ่งดอกหญ้า", "ทุ่งดอกหญ้า"),
    ("CP3:\tTab\t", "\tTab\t"),
    ("CP3:\u00a0NBSP ", "\u00a0NBSP"),
    (None, None),
]


@pytest.mark.parametrize("name,expected", PLACE_CASES)
def test_place_key(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(place_key("n").alias("p")).first().p == expected


def test_format_local_iso_cuts_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 6, 0, 30, 59, 999999),), (None,)], "t timestamp_ntz")
    got = [r.s for r in df.select(format_local_iso("t", ZONE).alias("s")).collect()]
    assert got == ["2025-12-06T07:30:59+07:00", None]


def test_format_local_iso_other_zones(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 1, 12, 0),)], "t timestamp_ntz")
    row = df.select(
        format_local_iso("t", "UTC").alias("utc"),
        format_local_iso("t", "America/New_York").alias("ny"),
        format_local_iso("t", "Asia/Kolkata").alias("in"),
    ).first()
    assert row.utc == "2025-07-01T12:00:00Z"
    assert row.ny == "2025-07-01T08:00:00-04:00"
    assert row["in"] == "2025-07-01T17:30:00+05:30"


def test_bib_text_and_seconds(spark):
    df = spark.createDataFrame(
        [(12345, dt.datetime(2025, 1, 1, 0, 0, 10), dt.datetime(2025, 1, 1, 0, 0, 0, 500000))],
        "b bigint, a timestamp_ntz, c timestamp_ntz",
    )
    row = df.select(bib_text("b").alias("b"), seconds_between("a", "c").alias("s")).first()
    assert row.b == "12345"
    assert row.s == -9


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_independent_of_session_zone_and_ansi(spark, zone, ansi):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        df = spark.createDataFrame([("2025-12-06T00:10:00.000Z", "7.30"), ("junk", "7.x")], "s string, t string")
        h, m = clock_parts("t")
        rows = df.select(
            format_local_iso(parse_scan_time("s"), ZONE).alias("shown"),
            local_to_utc(anchor_clock(DAY, h, m), ZONE).cast("string").alias("utc"),
        ).collect()
        assert rows[0].shown == "2025-12-06T07:10:00+07:00"
        assert rows[0].utc == "2025-12-06 00:30:00"
        assert rows[1].shown is None and rows[1].utc is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


def test_huge_hours_do_not_overflow(spark):
    df = spark.createDataFrame([("99999999999999.30",)], "t string")
    h, m = clock_parts("t")
    assert df.select(anchor_clock(DAY, h, m).alias("x")).first().x is None
    assert df.select(F.lit(1)).count() == 1
