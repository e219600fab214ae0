"""Positions and places in sorted tables, without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(ordered: DataFrame, name: str = "position") -> DataFrame:
    """A sorted table (``orderBy``) with each row's number, from 1, in front.

    The rows are checkpointed so their partitions are fixed, each partition's row
    count gives its starting offset (one small row per partition), and a row's number
    is that offset plus its index inside the partition.
    """
    stored = ordered.checkpoint(eager=True)
    tagged = stored.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select((F.col("_offset") + within + 1).alias(name), *ordered.columns)


def with_places(rows: DataFrame, group: str, value: str, name: str = "place") -> DataFrame:
    """``rows`` with 1 + the number of rows of their ``group`` that have a smaller ``value``, so ties share a place.

    Only rows that tie meet in one task; ``group`` takes few values, one small row each.
    """
    numbered = number_rows(rows.orderBy(group, value), "_position")
    first = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_position").alias("_first"))
    tied = F.min("_position").over(Window.partitionBy(group, value))
    placed = numbered.withColumn("_tied", tied).join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")))
    return placed.select(*rows.columns, (F.col("_tied") - F.col("_first") + 1).alias(name))
