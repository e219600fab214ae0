"""Shared storage for written layers, taken from the session's settings.

Jobs that write tables need a folder every executor can reach. It is the
cluster's checkpoint folder (``spark.checkpoint.dir``), read from the session;
callers may pass any other root explicitly.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def dataset_tag(path: str) -> str:
    """A short, stable folder name for an input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", path.rstrip("/").split("/")[-1]) or "data"
    return f"{base}-{hashlib.sha1(path.encode()).hexdigest()[:8]}"


def output_root(spark: SparkSession, input_root: str, job: str) -> str:
    """Stable output folder of ``job`` over the tables in ``input_root``.

    Reruns of the same job over the same inputs write to the same place, so
    they replace their earlier output.
    """
    return f"{shared_root(spark)}/chiptime/{dataset_tag(input_root)}/{job}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder the caller made itself, with all it holds, wherever Spark can write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
