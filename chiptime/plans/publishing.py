"""Result lists and timeline changes, written for those who read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiptime.operators.changes import timeline_changes
from chiptime.sources.batches import read_newest, write_batch

_DOCUMENT = ["route", "bib"]


def publish_race_results(results: DataFrame, path: str) -> DataFrame:
    """Write one result list per route under ``path``, in place of the earlier ones, and read them back."""
    in_order = results.repartitionByRange("route", "place").sortWithinPartitions("route", "place", "runner_id")
    in_order.write.mode("overwrite").partitionBy("route").parquet(path)
    return results.sparkSession.read.schema(results.schema).parquet(path).select(*results.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The timelines (route, bib, checkpoints) as they stand after all changes sent out so far."""
    return read_newest(spark, path, _DOCUMENT).filter("checkpoints is not null").select(*_DOCUMENT, "checkpoints")


def publish_timeline_changes(spark: SparkSession, path: str, current: DataFrame, batch: int, verbose: bool = True) -> DataFrame:
    """Send out what differs between the timelines published at ``path`` and ``current``, as batch ``batch`` (1, 2, ...).

    The batch holds new, changed and withdrawn documents (``timeline_changes``); applying it
    to the earlier ones gives ``current``. The first timelines are batch 0, written
    whole. Prints how many documents are new, changed and withdrawn.
    """
    earlier = read_newest(spark, path, _DOCUMENT, before=batch).filter("checkpoints is not null")
    write_batch(timeline_changes(earlier, current), path, batch)
    changes = spark.read.parquet(f"{path.rstrip('/')}/batch={batch}")
    if verbose:
        counts = dict(changes.groupBy("change").agg(F.count(F.lit(1))).collect())
        print("timelines: " + ", ".join(f"{counts.get(c, 0)} {c}" for c in ("new", "changed", "withdrawn")))
    return changes
