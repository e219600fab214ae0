"""Draw the documents that look most like a target collection, by importance resampling.

A text's features are its words and runs of neighbouring words, each put in one of a
fixed number of buckets by its checksum. A bucket is worth the logarithm of how much more
often the target's features fall there than the corpus's; a document weighs as much as
its features are worth on average. Random noise of Gumbel's distribution is added, so the
documents with the highest scores are a draw without replacement, likelier the more
they weigh.

Texts are read as bytes: a table puts A-Z in lower case and blanks whatever separates
words. The checksum of a run goes on from that of the run one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice, repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.ordering import in_order
from chiptime.llm.storage import saved

BUCKETS = 10_000
LONGEST = 2
# Text bytes split into words in one go.
_STEP_BYTES = 1 << 20


def _plain(b: int) -> int:
    if 65 <= b <= 90:
        return b + 32
    return b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32


_TABLE = bytes(map(_plain, range(256)))


def feature_buckets(text: bytes, buckets: int = BUCKETS, longest: int = LONGEST) -> Iterator[tuple[int, list[int]]]:
    """Words and features' buckets of a text, for one stretch of it after the other.

    Each item is the number of new words and the buckets of all runs that end in one.
    """
    text = text.translate(_TABLE)
    at, held = 0, []
    while at < len(text):
        end = text.find(b" ", at + _STEP_BYTES)
        end = len(text) if end < 0 else end
        words = held + text[at:end].split()
        found: list[int] = []
        seeds: Iterator[int] = repeat(0)
        for size in range(1, longest + 1):
            sums = list(map(crc32, words[size - 1 :], seeds))
            # runs within the words held over were counted with the stretch before
            found += map(mod, islice(sums, max(0, len(held) - size + 1), None), repeat(buckets))
            seeds = map(crc32, repeat(b" "), sums)
        yield len(words) - len(held), found
        at, held = end, words[len(words) - longest + 1 :] if longest > 1 else []


def count_buckets(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> list[int]:
    """How many features of all texts fall in each bucket. Only sums per bucket are shuffled and collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for _, found in feature_buckets(text or b"", buckets, longest):
                    counts.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    found = dict(parts.groupBy("bucket").agg(F.sum("n")).collect())
    return [found.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: Sequence[int], target: Sequence[int]) -> list[int]:
    """A thousand times the logarithm of the target's share in each bucket over the corpus's, one added to every count."""
    of_corpus, of_target = (float(sum(counts) + len(counts)) for counts in (corpus, target))
    return [math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus, target)]


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
    buckets: int = BUCKETS, longest: int = LONGEST, keep: Sequence[str] = (),
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, likelier the more they resemble ``target``.

    Both tables need a column ``text``, ``docs`` also ``doc_id``. Columns: ``keep`` (more
    columns of ``docs``), doc_id, n_features, weight, score, rank (from 1, by score and then
    doc_id; null for documents that are not drawn) and n_words. Every row comes back and is
    judged on its own, also if it repeats another. Null and empty texts have no features,
    weigh 0 and are never drawn. The noise depends on ``seed`` and doc_id alone, so a rerun
    draws the same; rows without an id share one value of it. An empty target leaves all
    buckets close to even.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest)))
    inputs = docs.select(*keep, "doc_id", F.col("text").cast("binary").alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value.__getitem__
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                words = features = total = 0
                for new, found in feature_buckets(text or b"", buckets, longest):
                    words, features, total = words + new, features + len(found), total + sum(map(gain, found))
                rows.append((words, features, total // features if features else 0))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "n_words", "n_features", "weight"])

    schema = inputs.drop("text").schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32))))
    scored = saved(inputs.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise), "scores")

    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.filter(long_enough).count() // 100
    placed = in_order(scored, [(~long_enough).asc(), F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select(*keep, "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words")


def draw_documents(docs: DataFrame, target: DataFrame, **how) -> DataFrame:
    """The documents ``resample`` draws, with all their columns."""
    row = "row_" + "_".join(docs.columns)  # a name no column has
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    drawn = resample(rows, target, keep=(row,), **how).filter("rank is not null")
    return rows.join(drawn.select(row), row, "left_semi").drop(row)
