"""Token ids on disk, each in the fewest bits the vocabulary needs.

A token file set is a folder of Parquet files whose rows are blocks. A block holds
whole documents in order of ``doc_id``: their ids packed at a fixed width, lowest
bit first, and where each document begins, so numpy unpacks a block in one step and
a reader can fetch any document or position without touching the others.

    shard, start   the block's part of the sorted order, and the ids before it there
    n_ids, width   ids in the block, bits per id
    doc_ids, doc_starts   documents and where their ids begin in the block
    first_doc, last_doc   smallest and largest doc_id, for skipping blocks
    payload        the packed ids
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chiptime.llm.tokens import text_encoder

BLOCK_IDS = 1 << 18
_BLOCKS = (
    "shard int, start long, n_ids long, width int, doc_ids array<long>, doc_starts array<long>, "
    "first_doc long, last_doc long, payload binary"
)


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as consecutive ``width``-bit numbers, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(payload: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from position ``first`` on, read from their own bytes alone."""
    if width in (8, 16, 32):
        return np.frombuffer(payload, f"<u{width // 8}", count, first * width // 8).astype("<u4")
    begin = first * width
    part = np.frombuffer(payload, np.uint8)[begin // 8 : (begin + count * width + 7) // 8]
    bits = np.unpackbits(part, bitorder="little")[begin % 8 :][: count * width].reshape(count, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, end it with ``end_id`` and write the ids to ``path``.

    Null texts count as empty and leave the end id alone. Repeated ids stay separate
    documents, in the order they are read, and may lie in several files. The shuffle moves texts, which compress better than ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = max(1, int(max(encoder.vocab_size - 1, end_id)).bit_length())
        end = np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        ids, docs_, starts, held = [], [], [], 0

        def block():
            known = [d for d in docs_ if d is not None]
            row = {
                "shard": shard, "start": start, "n_ids": held, "width": width, "doc_ids": docs_, "doc_starts": starts,
                "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                "payload": pack_bits(np.frombuffer(b"".join(ids), "<u4"), width),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                docs_.append(doc)
                starts.append(held)
                ids += (found, end)
                held += len(found) // 4 + 1
                if held >= BLOCK_IDS:
                    yield block()
                    start += held
                    ids, docs_, starts, held = [], [], [], 0
        if docs_:
            yield block()

    order = ["doc_id", "row"]
    ranged = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(encode, _BLOCKS).write.parquet(path)


_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
        ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("payload", pa.binary()),
    ]
)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Shard, start there, doc_id and ids of each document in a batch of blocks."""
    for b in batch.to_pylist():
        ids = unpack_bits(b["payload"], b["width"], 0, b["n_ids"])
        ends = [*b["doc_starts"][1:], b["n_ids"]]
        for doc, a, e in zip(b["doc_ids"], b["doc_starts"], ends):
            yield b["shard"], b["start"] + a, doc, ids[a:e]


def _with_global_start(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Turn starts within a shard into starts in the whole order; one number per shard moves."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return docs.join(F.broadcast(before), "shard").withColumn("start", F.col("before") + F.col("start")).drop("shard", "before")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents as (doc_id, start, ids); with ``doc_id`` only that one, skipping all other blocks."""
    blocks = spark.read.parquet(path)
    wanted = blocks if doc_id is None else blocks.filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s, a, d, i) for s, a, d, i in _documents(batch) if doc_id is None or d == doc_id]
            columns = [[r[0] for r in rows], [r[2] for r in rows], [r[1] for r in rows], [r[3].astype(np.int32) for r in rows]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                ["shard", "doc_id", "start", "ids"],
            )

    return _with_global_start(blocks, wanted.mapInArrow(unpack, "shard int, doc_id long, start long, ids array<int>"))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from the files.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of
    the ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s, d, a, len(i), zlib.crc32(i)) for s, a, d, i in _documents(batch)]
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(digest, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return _with_global_start(blocks, found).select("doc_id", "start", "n_tokens", "ids_crc32")
