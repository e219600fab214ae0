"""Gold timelines: one document per bib with its checkpoints in course order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.functions.clock import format_local_iso
from chiptime.functions.scans import checkpoint_element
from chiptime.settings import DEFAULT_EVENT, EventSettings

def gold_timeline(silver: DataFrame, event: EventSettings = DEFAULT_EVENT, by: tuple[str, ...] = ()) -> DataFrame:
    """(bib, checkpoints) from silver scan rows; untimed rows and bibs are left out.

    Runners sharing a bib are merged into one document. Elements are sorted
    inside each array by course position (null first), time and checkpoint id
    (null first), so the order never depends on how rows were shuffled; each
    array is bounded by the checkpoints of the runners holding that bib.
    ``by`` adds grouping columns in front of ``bib`` (for example the route),
    so every route's documents come out of one aggregation.
    """
    timed = silver.filter(F.col("scannedAt").isNotNull())
    element = F.struct(
        F.col("sequenceOrder").isNotNull().alias("k1"),
        F.col("sequenceOrder").alias("k2"),
        F.col("scannedAt").alias("k3"),
        F.col("checkpoint_id").isNotNull().alias("k4"),
        F.col("checkpoint_id").alias("checkpointId"),
        format_local_iso("scannedAt", event.zone).alias("checkpointAt"),
    )
    grouped = timed.groupBy(*by, F.col("bibNumber").alias("bib")).agg(
        F.array_sort(F.collect_list(element)).alias("els")
    )
    return grouped.select(
        *by,
        "bib",
        F.transform("els", lambda e: checkpoint_element(e["checkpointId"], e["checkpointAt"])).alias("checkpoints"),
    )


def flatten_timeline(gold: DataFrame) -> DataFrame:
    """One row per timeline element with its 1-based position."""
    return gold.select("bib", F.posexplode("checkpoints").alias("p", "el")).select(
        "bib",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("el.checkpointId").alias("checkpointId"),
        F.col("el.checkpointAt").alias("checkpointAt"),
    )


def timeline_json_lines(gold: DataFrame) -> DataFrame:
    """The compact JSON text of each document: bib, then checkpoints.

    ``to_json`` leaves out null fields and writes no spaces, which is also
    what the JSON Lines writer produces.
    """
    return gold.withColumn("line", F.to_json(F.struct("bib", "checkpoints")))
