"""A small worked event from raw rows to silver, audit and gold.

All ids, names, bibs and times here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from chiptime.plans.core import RaceData
from tests.compare import assert_same_bag, spark_rows

T = dt.datetime


@pytest.fixture()
def event(spark):
    routes = spark.createDataFrame([("rt10", "10KM"), ("rt25", "25KM")], "id string, name string")
    stages = spark.createDataFrame(
        [
            ("s0", "rt25", "checkpoint", "CP1: Forest", 1),
            ("s1", "rt25", "checkpoint", "CP2: Village", 2),
            ("s6", "rt10", "checkpoint", "CP1: Forest", 1),
            ("s8", "rt25", "start", "Start", 0),
        ],
        "id string, route string, type string, name string, sequenceOrder bigint",
    )
    tag_places = spark.createDataFrame(
        [("10KM", "CP1", "Forest"), ("25KM", "CP1", "Forest"), ("25KM", "CP2", "Village")],
        "route string, tag string, place string",
    )
    runners = spark.createDataFrame(
        [
            ("u1", 101, "rt10", "Runner One", 1990, "Town"),
            ("u2", 202, "rt25", "Runner Two", 1980, "Town"),
            ("u3", 303, "rt10", "Runner Three", 2000, "Town"),
            ("u4", 404, "rt10", "Runner Four", 1970, "Town"),
        ],
        "id string, bibNumber bigint, route string, name string, birthYear int, city string",
    )
    recv = T(2025, 12, 6, 3, 0)
    checkins = spark.createDataFrame(
        [
            ("c1", "u1", "s6", "2025-12-06T00:10:00.000Z", recv),
            ("c2", "u2", "s1", "2025-12-06T01:05:00.000Z", recv),
            ("c3", "u2", "s1", "2025-12-06T01:00:00.000Z", recv),
            ("c4", "u2", "s0", "junk", recv),
            ("c5", "u2", "s8", "2025-12-05T23:00:00.000Z", recv),
            ("c6", "u3", "s1", "2025-12-06T02:00:00.000Z", recv),
            ("c7", "ghost", "s0", "2025-12-06T00:00:00.000Z", recv),
        ],
        "id string, runner string, checkpoint string, scannedAt string, receivedAt timestamp",
    )
    sheet = spark.createDataFrame(
        [
            ("wb.xlsx", "10k", 2, "101", "7.3", "CP1"),
            ("wb.xlsx", "10k", 3, "999", "7.00", "CP1"),
            ("wb.xlsx", "10k", 4, "404", "7.x", "CP1"),
            ("wb.xlsx", "10k", 5, "404", "8.00", "CP2"),
        ],
        "workbook string, sheet string, rowNumber bigint, BIB string, Time string, Tag string",
    )
    return RaceData(
        {
            "routes": routes,
            "stages": stages,
            "tag_places": tag_places,
            "runners": runners,
            "checkins": checkins,
            "sheet_times": sheet,
        }
    )


SILVER = [
    ("u1", "101", "s6", 1, "Forest", "2025-12-06 00:30:00", "10KM", "10KM"),
    ("u2", "202", "s8", None, None, "2025-12-05 23:00:00", "25KM", "25KM"),
    ("u2", "202", "s0", 1, "Forest", None, "25KM", "25KM"),
    ("u2", "202", "s1", 2, "Village", "2025-12-06 01:00:00", "25KM", "25KM"),
    ("u3", "303", "s1", 2, "Village", "2025-12-06 02:00:00", "25KM", "10KM"),
    ("u4", "404", None, None, None, None, "10KM", "10KM"),
]


def test_silver_scans(event):
    assert_same_bag(spark_rows(event.reconciled("ALL")), SILVER, "silver")


def test_silver_place_match_fans_out(event):
    extra = ("u1", "101", "s0", 1, "Forest", "2025-12-06 00:30:00", "25KM", "10KM")
    assert_same_bag(spark_rows(event.reconciled("ALL", match="place")), SILVER + [extra], "place match")


def test_correction_audit(event):
    want = [
        ("101", "s6", "Excel Import", "10KM"),
        ("303", "s1", "CORRECTED:registered=10KM,scanned=25KM,checkpoint=CP2: Village", "25KM"),
    ]
    assert_same_bag(spark_rows(event.corrections("ALL")), want, "audit")


def test_gold_per_route(event):
    gold10 = spark_rows(event.gold("10KM"))
    gold25 = spark_rows(event.gold("25KM"))
    assert gold10 == [("101", (("s6", "2025-12-06T07:30:00+07:00"),))]
    assert_same_bag(
        gold25,
        [
            ("202", (("s8", "2025-12-06T06:00:00+07:00"), ("s1", "2025-12-06T08:00:00+07:00"))),
            ("303", (("s1", "2025-12-06T09:00:00+07:00"),)),
        ],
        "gold 25KM",
    )


def test_route_filter_follows_roster_completion(event):
    # u3 scanned only on 25KM, so the 10KM run has no row of u3 at all
    rows = spark_rows(event.silver("10KM")["checkins"])
    assert {r[0] for r in rows} == {"u1", "u4"}


def test_null_and_shared_bibs(spark, event):
    runners = spark.createDataFrame(
        [
            ("u1", 101, "rt10", "A", 1990, "T"),
            ("u2", None, "rt25", "B", 1980, "T"),
            ("u3", 303, "rt10", "C", 2000, "T"),
            ("u4", 303, "rt10", "D", 1970, "T"),
        ],
        "id string, bibNumber bigint, route string, name string, birthYear int, city string",
    )
    checkins = spark.createDataFrame(
        [
            ("c1", "u2", "s1", "2025-12-06T01:00:00.000Z", T(2025, 12, 6, 3)),
            ("c2", "u3", "s6", "2025-12-06T00:20:00.000Z", T(2025, 12, 6, 3)),
            ("c3", "u4", "s6", "2025-12-06T00:40:00.000Z", T(2025, 12, 6, 3)),
        ],
        "id string, runner string, checkpoint string, scannedAt string, receivedAt timestamp",
    )
    tables = dict(event.tables)
    tables.update(runners=runners, checkins=checkins, sheet_times=event.sheet_times.limit(0))
    d = RaceData(tables)
    silver = spark_rows(d.reconciled("ALL"))
    # the runner without a bib loses its scan and keeps one empty roster row
    assert ("u2", None, None, None, None, None, "25KM", "25KM") in silver
    gold = spark_rows(d.gold("ALL"))
    # runners sharing a bib are merged into one document
    assert ("303", (("s6", "2025-12-06T07:20:00+07:00"), ("s6", "2025-12-06T07:40:00+07:00"))) in gold
