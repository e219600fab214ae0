"""Mix sources of documents to target weights, in blocks of equal length.

The words of each source form one line, document after document, cut into blocks of
fixed length. The mix is a row of slots, grouped into output shards, and every slot takes
one block. How many slots of a shard each source gets is drawn at random: multinomial
draws, on the condition that over a stretch of shards every source gets its exact share.
The n-th slot of a source takes the block at the n-th place of a pseudorandom permutation
of its blocks, so all blocks are taken once before one is taken again, and tasks find the
block of any slot without knowing the others. Slots and blocks then meet in a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.ordering import in_order
from chiptime.llm.storage import saved
from chiptime.llm.words import mix

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14
# Shards whose sources' counts are drawn together and add up to the exact shares.
STRETCH = 64
# How many times its own size a source may contribute.
MOST_REPEATS = 3


def weights_in_turn(docs: DataFrame, pattern: Sequence[float]) -> dict[str | None, float]:
    """A weight for every source of ``docs``: the ``pattern``, over and over, by name; a missing name comes last."""
    names = [r["source"] for r in docs.select("source").distinct().collect()]
    ordered = sorted((n for n in names if n is not None)) + [None] * (None in names)
    return {name: pattern[i % len(pattern)] for i, name in enumerate(ordered)}


def target_sizes(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words each source should contribute, as many as there are in total.

    They are shared by weight; a source that would exceed ``repeats`` times its own size
    stops there, and the others share what is left, until none exceeds it.
    """
    targets = {s: 0.0 for s in sizes}
    sharing, left = {s for s in sizes if weights.get(s, 0) > 0}, float(sum(sizes.values()))
    while sharing:
        unit = left / sum(weights[s] for s in sharing)
        full = {s for s in sharing if weights[s] * unit > repeats * sizes[s]}
        for s in full or sharing:
            targets[s] = float(repeats * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        sharing -= full
    return targets


def permuted(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 puts each index; ``key`` says which permutation.

    Four Feistel rounds permute a range of powers of two; places behind ``size`` are
    permuted again until they fall before it.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] + np.uint64(turn)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def draw_slots(stretch: int, stretches: int, shards: int, slots: np.ndarray, blocks: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Source and block of every slot, for each of a stretch's ``shards`` in turn.

    ``slots`` and ``blocks`` hold each source's slots in the whole mix and its blocks.
    """
    rng = np.random.default_rng([seed, stretch])
    # Python's whole numbers: the products may exceed 64 bits
    used = np.array([int(n) * stretch // stretches for n in slots], dtype=np.int64)
    left = np.array([int(n) * (stretch + 1) // stretches for n in slots], dtype=np.int64) - used
    for shard in range(shards):
        count = rng.multivariate_hypergeometric(left, int(left.sum()) // (shards - shard), method="marginals")
        source, block = np.repeat(np.arange(len(slots)), count), []
        for s in np.flatnonzero(count):
            nth = np.arange(used[s], used[s] + count[s])
            key = mix((nth // blocks[s]).astype(np.uint64) + np.uint64(s << 32) + np.uint64(seed << 48))
            block.append(permuted(nth % blocks[s], int(blocks[s]), key))
        used, left = used + count, left - count
        order = rng.permutation(len(source))
        yield source[order], np.concatenate([*block, np.zeros(0, np.int64)])[order]


@dataclass
class Mixture:
    """``documents``: row, doc_id, text_crc32, source, size, source_size, target; one row per document.

    ``pieces``: shard, slot, at (word of the slot's block the piece begins at), row, doc_id,
    text_crc32, start (word of the document it begins at), length; one row for every part
    of a document that the mix takes, as often as it takes it.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float], block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS, repeats: int = MOST_REPEATS, seed: int = 1,
) -> Mixture:
    """Mix documents (doc_id, text, source) so that each source contributes by its weight.

    The mix has as many words (runs without white space) as the documents together. A
    source without a weight contributes nothing, and none more than ``repeats`` times its
    words. Null and empty texts have no words and are in no piece; rows that repeat are
    documents of their own. The same documents give the same mix, whatever their order.
    ``weights`` has one entry for each source, so tables of that size go to every task.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    measured = saved(measured, "document-sizes")  # the range shuffle reads its input twice
    order = [F.asc_nulls_last("source"), *map(F.asc, ("doc_id", "text_crc32", "size"))]
    placed = in_order(measured, order, "size").withColumnRenamed("place", "row")

    known = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("before").alias("first")).collect()
    sizes = {r["source"]: r["size"] for r in known}
    targets = target_sizes(sizes, weights, repeats)
    rows, slots, blocks = [], [], []
    for i, r in enumerate(sorted(known, key=lambda r: r["first"])):
        name, size = r["source"], r["size"]
        blocks.append(-(-size // block_words))
        slots.append(min(round(targets[name] * blocks[-1] / size), repeats * blocks[-1]) if size else 0)
        rows.append((name, i, r["first"], size, targets[name]))
    table = F.broadcast(spark.createDataFrame(rows, "name string, nth int, first long, source_size long, target double"))
    placed = placed.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    start, end = F.col("before") - F.col("first"), F.col("before") - F.col("first") + F.col("size")
    spread = placed.filter("size > 0").select(
        "nth", "row", "doc_id", "text_crc32", start.alias("begin"), end.alias("end"),
        F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    lo = F.greatest(F.col("begin"), F.col("block") * block_words)
    hi = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    parts = spread.select(
        "nth", "block", (lo - F.col("block") * block_words).alias("at"), "row", "doc_id", "text_crc32",
        (lo - F.col("begin")).alias("start"), (hi - lo).alias("length"),
    )
    # Spark takes the slots for as few as the rows they are drawn from, and would broadcast them
    pieces = _slots(spark, np.array(slots, np.int64), np.array(blocks, np.int64), shard_blocks, seed).hint("merge").join(parts, ["nth", "block"])
    columns = ["shard", "slot", "at", "row", "doc_id", "text_crc32", "start", "length"]
    return Mixture(placed.select("row", "doc_id", "text_crc32", "source", "size", "source_size", "target"), pieces.select(*columns))


def _slots(spark, slots: np.ndarray, blocks: np.ndarray, shard_blocks: int, seed: int) -> DataFrame:
    """(shard, slot, nth, block): what every slot of the mix takes, drawn where it is needed."""
    shards = max(1, -(-int(slots.sum()) // shard_blocks))
    stretches = -(-shards // STRETCH)
    each = -(-shards // stretches)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch in batch.column(0).to_pylist():
                for i, (source, block) in enumerate(draw_slots(stretch, stretches, each, slots, blocks, seed)):
                    shard = np.full(len(source), stretch * each + i, np.int64)
                    columns = (shard, np.arange(len(source)), source.astype(np.int32), block)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "slot", "nth", "block"])

    return spark.range(stretches).mapInArrow(draw, "shard long, slot long, nth int, block long")


def block_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """(shard, slot, text): the words of every block of a mix, joined by single spaces."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").alias("id"), F.crc32(text.cast("binary")).alias("crc"), text.alias("text")).dropDuplicates(["id", "crc"])
    found = pieces.join(keyed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_crc32") == F.col("crc")))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    part = F.struct("at", F.array_join(words, " ").alias("text"))
    joined = found.groupBy("shard", "slot").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return joined.select("shard", "slot", F.array_join(F.col("parts.text"), " ").alias("text"))
