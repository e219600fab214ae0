"""Read station workbooks (.xlsx) as one table of sheet rows.

Files are listed and loaded by Spark's ``binaryFile`` source, so each
workbook is one row and workbooks are spread over tasks; each task decodes
its workbooks with the standard library (an .xlsx file is a zip of XML
parts) and streams the rows out in Arrow batches. A workbook cannot be
split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chiptime.deploy import ship_package

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHEET_COLUMNS = ("BIB", "Time", "Tag")
BATCH_ROWS = 10_000


def sheet_rows_schema(columns: Sequence[str] = SHEET_COLUMNS) -> StructType:
    """Schema of the sheet rows read from workbooks."""
    return StructType(
        [
            StructField("workbook", StringType()),
            StructField("sheet", StringType()),
            StructField("rowNumber", LongType()),
            *[StructField(c, StringType()) for c in columns],
        ]
    )


def number_text(raw: str) -> str:
    """A numeric cell as the shortest decimal text that reads back the same.

    '12345.0' -> '12345', '7.30' -> '7.3', '7.0499999999999998' -> '7.05',
    '1E-5' -> '0.00001'.
    """
    try:
        f = float(raw)
    except ValueError:
        return raw
    if not math.isfinite(f):
        return raw
    text = format(Decimal(repr(f)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _column_letters(ref: str) -> str:
    return "".join(ch for ch in ref if ch.isalpha())


def _letters_to_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _index_to_letters(i: int) -> str:
    s = ""
    while i > 0:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text_of(el) -> str:
    """All text runs inside a string item (plain or rich text)."""
    return "".join(t.text or "" for t in el.iter(f"{MAIN_NS}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    out = []
    with zf.open(name) as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag == f"{MAIN_NS}si":
                out.append(_text_of(el))
                el.clear()
    return out


def _sheet_parts(zf: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> zip member holding its cells."""
    rels = {}
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        for rel in ET.parse(fh).getroot().iter(f"{PKG_REL_NS}Relationship"):
            target = rel.get("Target", "")
            member = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            rels[rel.get("Id")] = member
    sheets = {}
    with zf.open("xl/workbook.xml") as fh:
        for sh in ET.parse(fh).getroot().iter(f"{MAIN_NS}sheet"):
            rid = sh.get(f"{DOC_REL_NS}id")
            if rid in rels:
                sheets[sh.get("name")] = rels[rid]
    return sheets


def _cell_value(c, strings: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_el = c.find(f"{MAIN_NS}is")
        return _text_of(is_el) if is_el is not None else None
    v = c.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind in ("str", "e", "d"):
        return v.text
    return number_text(v.text)


def iter_sheet_rows(zf: zipfile.ZipFile, member: str, strings: list[str]) -> Iterator[tuple[int, dict[str, str]]]:
    """(row number, {column letters: text}) for each row of a worksheet part."""
    with zf.open(member) as fh:
        next_row = 1
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag != f"{MAIN_NS}row":
                continue
            r = int(el.get("r")) if el.get("r") else next_row
            next_row = r + 1
            cells: dict[str, str] = {}
            col = 0
            for c in el.iter(f"{MAIN_NS}c"):
                ref = c.get("r")
                col = _letters_to_index(_column_letters(ref)) if ref else col + 1
                val = _cell_value(c, strings)
                if val is not None and val != "":
                    cells[_index_to_letters(col)] = val
            el.clear()
            yield r, cells


def decode_workbook(
    content: bytes, workbook: str, sheets: Sequence[str] | None, columns: Sequence[str]
) -> Iterator[tuple]:
    """Rows (workbook, sheet, rowNumber, *columns) of the chosen sheets.

    Row 1 is the header naming the columns; data rows with no non-empty cell
    are skipped, and a column missing from a sheet's header reads as null.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        parts = _sheet_parts(zf)
        for name, member in parts.items():
            if sheets is not None and name not in sheets:
                continue
            header: dict[str, str] = {}
            for r, cells in iter_sheet_rows(zf, member, strings):
                if r == 1:
                    header = {letters: text.strip() for letters, text in cells.items()}
                    continue
                if not cells:
                    continue
                by_name = {header.get(letters): text for letters, text in cells.items()}
                yield (workbook, name, r, *[by_name.get(c) for c in columns])


def _decoder(sheets: Sequence[str] | None, columns: Sequence[str]):
    names = ["workbook", "sheet", "rowNumber", *columns]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                workbook = posixpath.basename(path)
                buf = []
                for row in decode_workbook(bytes(content), workbook, sheets, columns):
                    buf.append(row)
                    if len(buf) >= BATCH_ROWS:
                        yield pd.DataFrame(buf, columns=names)
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=names)

    return decode


def scan_workbooks(
    spark: SparkSession,
    path: str,
    sheets: Sequence[str] | None = ("10k", "25k"),
    columns: Sequence[str] = SHEET_COLUMNS,
) -> DataFrame:
    """All rows of the named sheets of every .xlsx file under ``path``.

    The decoder runs in Python workers, so the package is shipped to the
    executors first (a no-op when it is already there).
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    schema = sheet_rows_schema(columns)
    return files.select("path", "content").mapInPandas(_decoder(sheets, columns), schema=schema)
