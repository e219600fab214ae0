"""Text keys used to match stages, spreadsheet tags and bibs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def place_key(name: Column | str) -> Column:
    """The place a stage name refers to.

    Text after the last ':' (the whole name when there is none), with leading
    and trailing U+0020 spaces removed; tabs, no-break spaces and Thai text
    are kept. 'CP1 :  X ' gives 'X', 'A: B: C' gives 'C', null stays null.
    """
    return F.btrim(F.substring_index(_col(name), ":", -1), F.lit(" "))


def bib_text(bib: Column | str) -> Column:
    """Bib as plain decimal text ('12345'); spreadsheets are matched on it."""
    return _col(bib).cast("string")


def correction_note(registered: Column, scanned: Column, checkpoint_name: Column) -> Column:
    """Why a scan was moved to another route; null when any part is null."""
    return F.concat(
        F.lit("CORRECTED:registered="),
        registered,
        F.lit(",scanned="),
        scanned,
        F.lit(",checkpoint="),
        checkpoint_name,
    )


def clean_town(city: Column | str) -> Column:
    """Home town without outer spaces, lower-cased (Thai text is unchanged)."""
    return F.lower(F.btrim(_col(city), F.lit(" ")))
