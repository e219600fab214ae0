"""Read the event's tables from a folder of Parquet files (one file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RACE_TABLES = ("routes", "stages", "tag_places", "runners", "checkins", "sheet_times")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=RACE_TABLES) -> dict[str, DataFrame]:
    """Several tables by name."""
    return {n: read_table(spark, root, n) for n in names}
