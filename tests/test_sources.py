"""Readers on small files written by the tests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from chiptime.sources.workbooks import number_text, scan_workbooks
from tests.xlsx_fixture import write_xlsx

SCANS = [
    {"id": "a1", "runner": "u1", "checkpoint": "s1", "scannedAt": "2025-12-06T00:10:00.000Z",
     "receivedAt": "2025-12-06T00:10:05.123456Z", "device": "x"},
    {"id": "a1", "runner": "u1", "checkpoint": "s1", "scannedAt": "2025-12-06T00:10:00.000Z",
     "receivedAt": "2025-12-06T00:10:05.123456Z", "device": "x"},
    {"id": "a2", "runner": None, "checkpoint": "s2", "scannedAt": None, "receivedAt": "2025-12-06T09:00:00.000000Z"},
]


def _write_json(folder: str, name: str, records) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump(records, fh, indent=2, ensure_ascii=False)


def test_number_text():
    assert number_text("12345.0") == "12345"
    assert number_text("7.30") == "7.3"
    assert number_text("7.0499999999999998") == "7.05"
    assert number_text("7") == "7"


def test_workbook_cells_of_every_kind(spark, scratch):
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    sheet10 = header + (
        '<row r="2"><c r="A2"><v>12345.0</v></c><c r="B2"><v>7.3</v></c><c r="C2" t="s"><v>3</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t> 101</t></is></c><c r="B3" t="s"><v>4</v></c>'
        '<c r="C3" t="s"><v>5</v></c></row>'
        '<row r="5"><c r="C5" t="s"><v>3</v></c></row>'
        '<row r="6"></row>'
        '<row r="7"><c><v>77</v></c><c t="str"><v>7.x</v></c></row>'
    )
    sheet25 = header + '<row r="2"><c r="A2"><v>202</v></c><c r="B2" t="s"><v>4</v></c></row>'
    other = header + '<row r="2"><c r="A2"><v>1</v></c></row>'
    shared = ["BIB", "Time", "Tag", "CP1", "7:30", "<r><t>c</t></r><r><t>p6</t></r>"]
    os.makedirs(f"{scratch}/wb")
    write_xlsx(f"{scratch}/wb/station-a.xlsx", {"10k": sheet10, "notes": other, "25k": sheet25}, shared)
    rows = sorted(tuple(r) for r in scan_workbooks(spark, f"{scratch}/wb").collect())
    assert rows == [
        ("station-a.xlsx", "10k", 2, "12345", "7.3", "CP1"),
        ("station-a.xlsx", "10k", 3, " 101", "7:30", "cp6"),
        ("station-a.xlsx", "10k", 5, None, None, "CP1"),
        ("station-a.xlsx", "10k", 7, "77", "7.x", None),
        ("station-a.xlsx", "25k", 2, "202", "7:30", None),
    ]
