"""Contiguous shards of nearly equal size, cut from a global running sum of text bytes.

Documents are put in order of ``doc_id`` (then checksum and size, so that repeated
ids have an order too; null ids come first). Each partition of that order sums its
own bytes; the partitions' totals, one number each, give every document the bytes
before it, and the line is cut at equal targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiptime.llm.ordering import in_order
from chiptime.llm.storage import saved

_KEY = ("doc_id", "text_crc32", "size")
_PLACE = "place_in_all_shards"


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size"))


def _bytes_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        size = batch.column("size").to_numpy()
        upto = total + np.cumsum(size)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(upto - size)], [*batch.schema.names, "before"])
        total = int(upto[-1]) if len(size) else total


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard of every document, from 0, and its place there.

    Columns: doc_id, text_crc32 and size (UTF-8 bytes of the text plus 1; a null
    text has none), shard, slot (from 0, without gaps). A document goes where its
    middle byte falls, so a shard is off the equal share by at most half a document
    at each end. An empty table gives an empty result; a document larger than a
    whole share leaves some shards empty.
    """
    ordered = _measured(docs).repartitionByRange(*_KEY).sortWithinPartitions(*_KEY)
    numbered = ordered.withColumn("at", F.monotonically_increasing_id())
    summed = numbered.mapInArrow(_bytes_before, "doc_id long, text_crc32 long, size long, at long, before long")
    placed = saved(
        summed.withColumns({"part": F.shiftright("at", 33), "row": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))}).drop("at"),
        "document-sizes",
    )
    # one row per partition: what lies before it
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    parts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("part_bytes"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("part_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    middle = F.expr(f"(2 * (part_bytes + before) + size) * {int(shards)} div (2 * total)")
    cut = placed.join(F.broadcast(parts), "part").select(
        *_KEY, F.least(middle, F.lit(shards - 1)).cast("int").alias("shard"), (F.col("part_rows") + F.col("row")).alias("position")
    )
    first = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(*_KEY, "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> str:
    """Write the documents, all columns, as folders ``shard=<n>`` sorted by ``doc_id``.

    Rows are placed as ``assign_shards`` places them, one by one, so copies are spread
    too. If the documents have a column ``shard``, the folders' name gets an underscore
    more. Returns that name.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size"), F.struct("*").alias("doc"))
    placed = in_order(measured, [F.asc(k) for k in _KEY], "size")
    total = placed.agg(F.sum("size")).first()[0] or 1
    shard = F.least(F.expr(f"(2 * before + size) * {int(shards)} div (2 * {total}L)"), F.lit(shards - 1)).cast("int")
    located = placed.select("doc.*", shard.alias(name), F.col("place").alias(_PLACE))
    located.repartitionByRange(_PLACE).sortWithinPartitions(_PLACE).drop(_PLACE).write.partitionBy(name).parquet(path)
    return name
