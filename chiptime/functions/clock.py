"""Timestamp parsing and formatting that never depend on the session time zone.

Instants are carried as ``timestamp_ntz`` values holding UTC wall-clock time,
so results are the same whatever ``spark.sql.session.timeZone`` is and whether
ANSI mode is on or off (all casts are ``try_`` casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The app's scan time format: yyyy-MM-ddTHH:mm:ss.SSS with a literal Z.
SCAN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

# The hours a ``timestamp_ntz`` can lie from any event day (its microseconds fill a long).
MAX_CLOCK_HOURS = 2_561_000_000

EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_scan_time(text: Column | str) -> Column:
    """App scan text to a UTC ``timestamp_ntz``; null unless the exact format.

    Only ``yyyy-MM-ddTHH:mm:ss.SSSZ`` with three fraction digits and a
    literal ``Z`` that names a valid date and time parses. Other fraction
    lengths, offsets, a space for ``T``, epoch numbers and junk give null.
    """
    t = _col(text)
    body = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 12))
    return F.when(t.rlike(SCAN_TIME_PATTERN), body.try_cast("timestamp_ntz"))


def clock_parts(text: Column | str) -> tuple[Column, Column]:
    """Split a dotted station clock ``H.MM`` into (hours, minutes).

    Hours are the text before the first '.', read as an integer, else 0
    (null, 'abc' and '7:30' read as hour 0). Minutes are the second part, or
    '00' when there is none, right-padded with '0' or cut to two characters;
    they are null when that is not an integer ('7.x'), which marks the row as
    unreadable. '7.5' is 07:50 and '7.30.15' is 07:30.
    """
    parts = F.split(_col(text), r"\.")
    hours = F.coalesce(F.get(parts, 0).try_cast("bigint"), F.lit(0).cast("bigint"))
    minutes_text = F.coalesce(F.get(parts, 1), F.lit("00"))
    minutes = F.rpad(minutes_text, 2, "0").try_cast("bigint")
    return hours, minutes


def clock_hour_is_integer(text: Column | str) -> Column:
    """True when the text before the first '.' reads as an integer (strict mode)."""
    parts = F.split(_col(text), r"\.")
    return F.coalesce(F.get(parts, 0).try_cast("bigint").isNotNull(), F.lit(False))


def clock_minutes_readable(text: Column | str) -> Column:
    """True unless the minutes part of a dotted clock cannot be read."""
    return clock_parts(text)[1].isNotNull()


def day_start(day: str) -> Column:
    """Midnight of ``day`` (yyyy-MM-dd) as a ``timestamp_ntz`` literal."""
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def anchor_clock(day: str, hours: Column, minutes: Column) -> Column:
    """Wall-clock time ``day`` 00:00 plus hours and minutes, rolling forward.

    '25.10' becomes 01:10 of the next day and '7.75' becomes 08:15. Hours
    that no ``timestamp_ntz`` can hold give null.
    """
    held = F.when(hours.between(-MAX_CLOCK_HOURS, MAX_CLOCK_HOURS), hours)
    return F.timestamp_add("MINUTE", held * F.lit(60) + minutes, day_start(day))


def local_to_utc(local: Column, zone: str) -> Column:
    """Wall-clock ``timestamp_ntz`` in ``zone`` to the UTC wall clock."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def utc_to_local(utc: Column, zone: str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_local_iso(utc: Column | str, zone: str) -> Column:
    """Show a UTC ``timestamp_ntz`` in ``zone`` as ``yyyy-MM-ddTHH:mm:ss+HH:MM``.

    Fractions of a second are cut off, not rounded; a zero offset is written
    'Z'. The text is built from the wall clock itself, so the session zone
    plays no part.
    """
    u = _col(utc)
    local = utc_to_local(u, zone)
    wall = local.cast("string")
    stamp = F.concat(F.substring(wall, 1, 10), F.lit("T"), F.substring(wall, 12, 8))
    offset_s = F.timestamp_diff("SECOND", u, local)
    mag = F.abs(offset_s)
    offset = F.when(offset_s == 0, F.lit("Z")).otherwise(
        F.concat(
            F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+")),
            F.lpad((mag / 3600).cast("bigint").cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(((mag % 3600) / 60).cast("bigint").cast("string"), 2, "0"),
        )
    )
    return F.when(u.isNotNull(), F.concat(stamp, offset))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` (zone-free)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), _col(ts))


def instant_to_utc_ntz(ts: Column | str) -> Column:
    """A ``timestamp`` instant as its UTC wall clock in ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(EPOCH).cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (``timestamp_ntz``), toward zero."""
    diff = ntz_micros(end) - ntz_micros(start)
    return (F.signum(diff) * F.floor(F.abs(diff) / F.lit(1_000_000))).cast("bigint")
