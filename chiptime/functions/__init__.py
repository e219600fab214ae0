"""Column -> Column helpers built only from Spark's built-in functions."""

from chiptime.functions.clock import (
    anchor_clock,
    clock_hour_is_integer,
    clock_minutes_readable,
    clock_parts,
    format_local_iso,
    instant_to_utc_ntz,
    local_to_utc,
    ntz_micros,
    parse_scan_time,
    seconds_between,
    utc_to_local,
)
from chiptime.functions.people import age_group, age_in, bucketize
from chiptime.functions.scans import checkpoint_element, resolve_route, route_mismatch
from chiptime.functions.text import bib_text, clean_town, correction_note, place_key

__all__ = [
    "age_group",
    "age_in",
    "anchor_clock",
    "bib_text",
    "bucketize",
    "checkpoint_element",
    "clean_town",
    "clock_hour_is_integer",
    "clock_minutes_readable",
    "clock_parts",
    "correction_note",
    "format_local_iso",
    "instant_to_utc_ntz",
    "local_to_utc",
    "ntz_micros",
    "parse_scan_time",
    "place_key",
    "resolve_route",
    "route_mismatch",
    "seconds_between",
    "utc_to_local",
]
