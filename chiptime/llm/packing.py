"""Pack documents into training sequences by first-fit decreasing.

Documents longer than a sequence are cut; every piece joins a group drawn at random
(by a hash of its row's number), and each group is packed on its own, so a task holds a
few thousand pieces of bounded length whatever the corpus is like, also if most of it
is one text over and over.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.storage import saved
from chiptime.llm.tokens import text_encoder

# Pieces packed together, at most on average. Larger groups hardly fill sequences better.
GROUP_PIECES = 4000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; longest first, each into the first bin with room.

    The bins' free room stands in the leaves of a tournament tree whose inner nodes
    hold the larger of their two children, so the first bin that fits is found from
    the root in as many steps as the tree is deep.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


_PIECES = "doc_id long, doc_tokens long, start long, length long, draw long, ids binary"
_SEQUENCES = (
    "sequence_id long, n_tokens long, "
    "pieces array<struct<doc_id:long,doc_tokens:long,start:long,length:long,offset:long>>, ids binary"
)


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        narrow = "<u2" if max(encoder.vocab_size - 1, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            rows: list[tuple] = []
            for row, doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), encoder.encode(batch.column(2).to_pylist())):
                ids = np.frombuffer(found + end, "<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity].astype(narrow).tobytes()
                    draw = zlib.crc32(b"%d,%d" % (row, start))
                    rows.append((doc, len(ids), start, min(capacity, len(ids) - start), draw, part))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "doc_tokens", "start", "length", "draw", "ids"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    # stored, so that a piece stays in its group if a task is repeated
    return saved(numbered.mapInArrow(cut, _PIECES), "pieces")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that together hold every token once.

    Each document is encoded and ended with ``end_id``; null texts count as empty and
    leave the end id alone. Repeated rows are packed as often as they occur. An empty
    table gives no sequence.

    Columns: sequence_id, n_tokens, pieces (doc_id, doc_tokens, start: the document's
    tokens before the piece, length, offset in the sequence) and ids (little-endian
    unsigned 32-bit integers).
    """
    size = docs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    # a token has a byte at least, which bounds the pieces
    groups = max(1, -(-(size["n"] + size["bytes"] // capacity) // GROUP_PIECES))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = table["length"].to_numpy()
        bins, offsets = first_fit_decreasing(lengths, capacity)
        order = np.lexsort((offsets, bins))
        group = table["grp"][0].as_py()
        ids, rows = table["ids"].to_pylist(), table.select(["doc_id", "doc_tokens", "start", "length"]).to_pylist()
        out: list[dict] = []
        for run in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1):
            parts = [np.frombuffer(ids[i], f"<u{len(ids[i]) // int(lengths[i])}") for i in run.tolist()]
            out.append(
                {
                    "sequence_id": group << 32 | int(bins[run[0]]),
                    "n_tokens": int(lengths[run].sum()),
                    "pieces": [rows[i] | {"offset": int(offsets[i])} for i in run.tolist()],
                    "ids": np.concatenate(parts).astype("<u4").tobytes(),
                }
            )
        return pa.Table.from_pylist(out, schema=_SEQUENCE_SCHEMA)

    pieces = _pieces(docs, tokenizer, end_id, capacity).withColumn("grp", F.expr(f"pmod(draw, {groups}L)"))
    return pieces.groupBy("grp").applyInArrow(pack, _SEQUENCES)


_PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "doc_tokens", "start", "length", "offset")])
_SEQUENCE_SCHEMA = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int64()), ("pieces", pa.list_(_PIECE)), ("ids", pa.binary())])


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece, with the checksum of its ids as they stand in the sequence."""
    def digest(p):
        own = F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))
        return F.struct(p["doc_id"], p["start"], p["length"], F.crc32(own).alias("ids_crc32"), p["doc_tokens"], F.col("sequence_id"), p["offset"])

    return sequences.select(F.inline(F.transform("pieces", digest)))
