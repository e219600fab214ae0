"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chiptime.sources.workspace import shared_root

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """A path nobody has used yet, under the session's shared folder."""
    return f"{shared_root(spark)}/chiptime-llm/{label}-{uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows then starts from files that outlive any executor, and the work
    before it runs once however often the result is read.
    """
    path = new_folder(df.sparkSession, label)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``saved`` writes within the block when it ends.

    Whatever is read from them must be written elsewhere before that.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
