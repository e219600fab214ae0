"""What each text filter removes, in every order the filters could be applied.

For each part of the corpus and each range of rows, every filter keeps the sorted list of
rows it fails. What a filter removes after certain others are its rows that none of
their lists holds. Lists are merged by galloping: from each place the search for the next
wanted row doubles its steps, so long runs that only one list has are passed over at once.
Ranges are merged where they lie, and only their counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from bisect import bisect_left
from heapq import heapify, heappop, heappush
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiptime.llm.storage import saved

FILTERS = "ABCDE"
# Rows whose lists are merged together.
RANGE_BITS = 16
_NO_ID = (1 << 63) - 1


def failed_filters(docs: DataFrame) -> DataFrame:
    """(row, doc_id, part, A to E) for documents (doc_id, text, lang): whether each fails a filter.

    A: under 200 words; B: under half of the words are distinct; C: over 3% capitals from A
    to Z; D: one of the signs ``#$%&*|``; E: the text is that of a document with a smaller id.
    ``part`` is the language, empty if null. Null texts count as empty. Documents without an
    id come after all others; of several with the same text and none smaller, none fails E.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    tests = {
        "A": F.size("words") < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    order = F.coalesce("doc_id", F.lit(_NO_ID))
    columns = ["doc_id", "part", *(t.alias(n) for n, t in tests.items()), order.alias("order"), F.unhex(F.sha2("text", 256)).alias("digest")]
    rows = saved(read.select(*columns).withColumn("row", F.monotonically_increasing_id()), "failed-filters")
    # the first of each text; ids say which row that is, so no group of copies has to meet
    firsts = rows.groupBy("digest").agg(F.min("order").alias("order")).withColumn("first", F.lit(True))
    return rows.join(firsts, ["digest", "order"], "left").select("row", "doc_id", "part", *tests, F.col("first").isNull().alias("E"))


def gallop(ids: Sequence[int], wanted: int, at: int) -> int:
    """The first place from ``at`` on whose id is ``wanted`` or more."""
    step = 1
    while at + step < len(ids) and ids[at + step] < wanted:
        at += step
        step *= 2
    return bisect_left(ids, wanted, at, min(at + step, len(ids)))


def union(lists: Sequence[Sequence[int]]) -> list[int]:
    """All ids of several sorted lists, in order and once each."""
    heads = [(ids[0], i, 0) for i, ids in enumerate(lists) if len(ids)]
    heapify(heads)
    out: list[int] = []
    while heads:
        _, i, at = heappop(heads)
        ids = lists[i]
        end = gallop(ids, heads[0][0], at) if heads else len(ids)
        out += ids[at:end]
        # an id that another list has too is left to that one
        end += bool(heads) and end < len(ids) and ids[end] == heads[0][0]
        if end < len(ids):
            heappush(heads, (ids[end], i, end))
    return out


def count_outside(ids: Sequence[int], removed: Sequence[int]) -> int:
    """How many of the sorted ``ids`` are not among the sorted ``removed``."""
    found = at = other = 0
    while at < len(ids):
        other = gallop(removed, ids[at], other)
        if other == len(removed):
            return found + len(ids) - at
        end = gallop(ids, removed[other], at)
        found += end - at
        at = end + (end < len(ids) and ids[end] == removed[other])
    return found


def posting_lists(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The rows each filter fails, sorted, for every part and range of rows.

    Columns: part, n_docs and, for each filter, its rows and those labelled good and toxic
    (``labels``: doc_id, quality, toxic; a repeated id counts as good or toxic if any row says so).
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failed.join(marks, "doc_id", "left")
    lists = [
        F.sort_array(F.collect_list(F.when(F.col(f) & also, F.col("row")))).alias(f"{f}{kind}")
        for f in filters
        for kind, also in (("", F.lit(True)), ("_good", F.col("good")), ("_toxic", F.col("toxic")))
    ]
    return marked.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(F.count(F.lit(1)).alias("n_docs"), *lists).drop("range")


_COUNTS = ("n_docs", "earlier", "failing", "removed", "good_lost", "toxic_lost")


def audit_filters(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every step of every order, for each part.

    ``failed``: row (unique), doc_id, part and one boolean column per letter of ``filters``.
    Columns: part, filter_order, step (from 1), kept (documents left after the step),
    removed (by it), redundant (failing its filter but removed earlier), unique_fails
    (failing no other filter), good_lost and toxic_lost (of the removed, by ``labels``)
    and shapley (what its filter removes, summed over all orders). An empty table gives no rows.
    """
    places = range(len(filters))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                rows = []
                for before in range((1 << len(filters)) - 1):
                    gone = union([r[filters[i]] for i in places if before >> i & 1])
                    for i in places:
                        if not before >> i & 1:
                            own = [count_outside(r[filters[i] + kind], gone) for kind in ("", "_good", "_toxic")]
                            rows.append((r["part"], before, i, r["n_docs"], len(gone), len(r[filters[i]]), *own))
                kinds = [pa.string(), *[pa.int64()] * (2 + len(_COUNTS))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "before", "filter", *_COUNTS])

    schema = "part string, before long, filter long, " + ", ".join(f"{c} long" for c in _COUNTS)
    counts = posting_lists(failed, labels, filters).mapInArrow(compare, schema)
    totals = counts.groupBy("part", "before", "filter").agg(*(F.sum(c).alias(c) for c in _COUNTS))

    steps = []
    for order in permutations(places):
        for step, i in enumerate(order):
            steps.append(("".join(filters[j] for j in order), step + 1, sum(1 << j for j in order[:step]), i))
    orders = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, before long, filter long")
    every = Window.partitionBy("part", "filter")
    return totals.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", (F.col("n_docs") - F.col("earlier") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == len(filters), F.col("removed"))).over(every).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(every).alias("shapley"),
    )
