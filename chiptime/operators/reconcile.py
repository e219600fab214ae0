"""Merge scan sources, keep one row per runner and checkpoint, complete the roster."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiptime.functions.scans import resolve_route
from chiptime.operators.ranking import number_rows

SILVER_COLUMNS = [
    "runner_id",
    "bibNumber",
    "checkpoint_id",
    "sequenceOrder",
    "place_key",
    "scannedAt",
    "corrected_route",
    "route",
]

AUDIT_COLUMNS = ["bibNumber", "checkpoint_id", "correction_note", "corrected_route"]


def union_sources(*parts: DataFrame) -> DataFrame:
    """Bag union by column name; absent sources are simply not passed."""
    present = [p for p in parts if p is not None]
    if not present:
        raise ValueError("union_sources needs at least one source")
    return reduce(lambda a, b: a.unionByName(b), present)


def dedup_by_priority(
    df: DataFrame,
    keys: Sequence[str] = ("runner_id", "checkpoint_id"),
    priority: str = "source_priority",
    order: str = "scannedAt",
) -> DataFrame:
    """Keep one whole row per key: highest ``priority``, then earliest ``order``.

    Null ``order`` values lose to any value. Rows still tied must be equal, so
    the result does not depend on row order or partitioning. Spark plans the
    ``row_number() = 1`` filter with a partial group limit before the shuffle,
    so each task sends at most one row per key and a very busy key is reduced
    map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(priority).desc(), F.col(order).asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def correction_audit(deduped: DataFrame) -> DataFrame:
    """Kept scans taken from a sheet or moved to another route."""
    return deduped.filter(F.col("was_corrected")).select(*AUDIT_COLUMNS)


def complete_roster(deduped: DataFrame, runners: DataFrame, keep_priority: bool = False) -> DataFrame:
    """Silver scans: kept rows with the runner's route, plus one empty row per idle runner.

    A kept row counts only if it carries the roster's (runner_id, bibNumber);
    scan rows take runner_id and bibNumber from the roster, so with unique
    runner ids this means a non-null bib, and the join runs on runner_id
    alone. Runners with no kept row get one row with nulls for the scan.
    ``corrected_route`` falls back to the registered route. With
    ``keep_priority`` the column ``source_priority`` says which source a row was
    taken from, null in those null-padded rows; a later merge needs it.
    """
    kept = deduped.filter(F.col("bibNumber").isNotNull()).select(
        "runner_id", "checkpoint_id", "sequenceOrder", "place_key", "scannedAt",
        F.col("corrected_route").alias("scan_route"),
        *(["source_priority"] if keep_priority else []),
    )
    return runners.select("runner_id", "bibNumber", "route").join(kept, "runner_id", "left").select(
        "runner_id",
        "bibNumber",
        "checkpoint_id",
        "sequenceOrder",
        "place_key",
        "scannedAt",
        resolve_route(F.col("scan_route"), F.col("route")).alias("corrected_route"),
        "route",
        *(["source_priority"] if keep_priority else []),
    )


def sort_scans(silver: DataFrame) -> DataFrame:
    """Publication order: bib as text, course position, checkpoint, runner, time; nulls first."""
    return silver.orderBy(
        F.col("bibNumber").asc_nulls_first(),
        F.col("sequenceOrder").asc_nulls_first(),
        F.col("checkpoint_id").asc_nulls_first(),
        F.col("runner_id").asc_nulls_first(),
        F.col("scannedAt").asc_nulls_first(),
    )


def number_in_order(silver: DataFrame) -> DataFrame:
    """Silver rows with ``position`` 1..n in publication order."""
    return number_rows(sort_scans(silver))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows, for an operator's screen."""
    return df.limit(n)
