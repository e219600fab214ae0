"""Find benchmark passages in documents by winnowed fingerprints.

A text's runs of ``SEED`` words are hashed, and of every ``WINDOW - SEED + 1`` runs in
a row the smallest hash is kept. Two texts that share ``WINDOW`` words in a row share
such a row of runs, hence its smallest hash, so joining the kept fingerprints misses
no shared window. Each hit is then extended to the full windows around it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiptime.llm.storage import saved
from chiptime.llm.words import ALNUM_LOWER, Words, find_words, grams, mix

WINDOW = 10
SEED = 5
# Text bytes of benchmark items that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
_STEP_ROWS = 512


def _winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints kept of a column of texts: their hashes and the word each begins at."""
    hashes, first = grams(words, SEED)
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(hashes)) - first[text] + words.first[text]
    span = WINDOW - SEED + 1
    keep = np.zeros(len(hashes), dtype=bool)
    rows = len(hashes) - span + 1
    if rows > 0:
        least = hashes[:rows].copy()
        for j in range(1, span):
            np.minimum(least, hashes[j : j + rows], out=least)
        inside = text[:rows] == text[span - 1 :]
        for j in range(span):
            keep[j : j + rows] |= inside & (hashes[j : j + rows] == least)
    return hashes[keep], at[keep]


class ItemIndex:
    """Windows and fingerprints of a block of benchmark items."""

    def __init__(self, item_ids: list, texts: list[str | None]):
        words = find_words(pa.array(texts, pa.large_string()), ALNUM_LOWER)
        self.seeds = np.unique(_winnow(words)[0])
        keys, items = [], []
        self.short: dict[int, np.ndarray] = {}
        for size in range(1, WINDOW + 1):
            hashes, first = grams(words, size)
            if size < WINDOW:  # an item shorter than a window is one window as it is
                whole = np.flatnonzero(words.counts == size)
                if not len(whole):
                    continue
                hashes, owner = hashes[first[whole]], whole
                self.short[size] = np.unique(hashes)
            else:
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
            keys.append(hashes ^ np.uint64(size))
            items.append(owner)
        keys, items = np.concatenate(keys), np.concatenate(items)
        order = np.lexsort((items, keys))
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.first = np.append(self.first, len(keys))
        self.items, self.item_ids = items[order], item_ids

    def spans(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences of item windows in the texts: first word, words, and place in ``keys``."""
        words = find_words(texts, ALNUM_LOWER)
        if not len(self.keys):
            none = np.zeros(0, np.int64)
            return words, none, none, none
        hashes, at = _winnow(words)
        at = at[_among(hashes, self.seeds)]
        # every window that holds the fingerprint and lies within its text
        text = np.searchsorted(words.first, at, side="right") - 1
        begins = (at[:, None] - np.arange(WINDOW - SEED + 1)).ravel()
        text = np.repeat(text, WINDOW - SEED + 1)
        begins = np.unique(begins[(begins >= words.first[text]) & (begins + WINDOW <= words.first[text + 1])])
        found = [(begins, _window_hashes(words.hash, begins, WINDOW), WINDOW)]
        for size, wanted in self.short.items():
            hashes, first = grams(words, size)
            hit = np.flatnonzero(_among(hashes, wanted))
            text = np.searchsorted(first, hit, side="right") - 1
            found.append((hit - first[text] + words.first[text], hashes[hit], size))
        starts, sizes, places = [], [], []
        for begin, hashes, size in found:
            place = np.searchsorted(self.keys, hashes ^ np.uint64(size))
            known = self.keys[np.minimum(place, len(self.keys) - 1)] == hashes ^ np.uint64(size)
            starts.append(begin[known])
            sizes.append(np.full(int(known.sum()), size))
            places.append(place[known])
        return words, np.concatenate(starts), np.concatenate(sizes), np.concatenate(places)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _window_hashes(hashes: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """``grams`` for chosen positions only."""
    total = np.zeros(len(begins), dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[begins + j]
    return mix(total)


def _marked(words: Words, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which words lie inside an occurrence."""
    edges = np.zeros(len(words.hash) + 1, dtype=np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + size, -1)
    return np.cumsum(edges[:-1]) > 0


_HITS = "n_words long, hits array<struct<first:long,last:long>>, items array<string>"
_SPAN = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _search(docs: DataFrame, index) -> DataFrame:
    """Hit word ranges and items of every text for one block of items; the columns before ``text`` are passed on."""
    ids = docs.columns[:-1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: ItemIndex = pickle.loads(index.value)
        names = np.array([str(i) for i in block.item_ids], dtype=object)
        for whole in batches:
            for a in range(0, whole.num_rows, _STEP_ROWS):
                batch = whole.slice(a, _STEP_ROWS)
                words, start, size, place = block.spans(batch.column(len(ids)))
                ranges: list[list] = [[] for _ in range(batch.num_rows)]
                items: list[list] = [[] for _ in range(batch.num_rows)]
                if len(start):
                    hit = np.flatnonzero(np.diff(np.concatenate([[0], _marked(words, start, size).view(np.int8), [0]])))
                    text = np.searchsorted(words.first, start, side="right") - 1
                    for t in np.unique(text).tolist():
                        here = np.unique(place[text == t])
                        owners = np.unique(np.concatenate([block.items[block.first[p] : block.first[p + 1]] for p in here]))
                        items[t] = sorted(set(names[owners]))
                    for lo, hi in zip(hit[::2].tolist(), hit[1::2].tolist()):
                        t = int(np.searchsorted(words.first, lo, side="right")) - 1
                        while lo < hi:  # a range of hit words may run on into the next text
                            upto = min(hi, int(words.first[t + 1]))
                            if upto > lo:
                                ranges[t].append({"first": lo - int(words.first[t]), "last": upto - 1 - int(words.first[t])})
                            lo, t = max(lo, upto), t + 1
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(words.counts, pa.int64()), pa.array(ranges, _SPAN), pa.array(items, pa.list_(pa.string()))],
                    [*ids, "n_words", "hits", "items"],
                )

    return docs.mapInArrow(search, ", ".join([*(f"{i} long" for i in ids), _HITS]))


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The items with id and text, in blocks of at most about ``block_bytes`` of text."""
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= block_bytes:
        return [items]
    running = F.sum(F.octet_length("text")).over(Window.partitionBy("draw").orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    draws = 2 * size // block_bytes + 1
    items = saved(items.withColumn("draw", F.expr(f"pmod(xxhash64(item_id, text), {draws}L)")).withColumn("part", (running / block_bytes).cast("int")), "benchmark")
    return [items.filter((F.col("draw") == b["draw"]) & (F.col("part") == b["part"])) for b in items.select("draw", "part").distinct().collect()]


def _index(block: DataFrame):
    """A block's index, sent to every task."""
    rows = block.select("item_id", "text").collect()
    return block.sparkSession.sparkContext.broadcast(pickle.dumps(ItemIndex([r[0] for r in rows], [r[1] for r in rows])))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, all columns, in which ``find_contamination`` would find no hit."""
    for block in _item_blocks(benchmark, block_bytes):
        index = _index(block)

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items: ItemIndex = pickle.loads(index.value)
            for whole in batches:
                for a in range(0, whole.num_rows, _STEP_ROWS):
                    batch = whole.slice(a, _STEP_ROWS)
                    words, start, _, _ = items.spans(batch.column("text"))
                    clean = np.ones(batch.num_rows, dtype=bool)
                    clean[np.searchsorted(words.first, start, side="right") - 1] = False
                    yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which words of each document repeat a benchmark passage, and of which items.

    Words are runs of ASCII letters and digits and characters outside ASCII, in lower
    case. A passage is any ten consecutive words of an item, or the whole item if it is
    shorter. Items come to the tasks in blocks of at most ``block_bytes`` of text (one
    block, for usual benchmarks); a larger benchmark takes more passes, not more memory.

    Columns: doc_id, n_words, hits (ranges of hit words, first to last, in order) and
    items (ids as text, sorted). Null texts have no words; items without words, or
    with a null id, are never found. Every document comes back as a row of its own.
    """
    blocks = _item_blocks(benchmark, block_bytes)
    if len(blocks) > 1:
        # each pass finds a part of a row's hits, and ids may be missing or repeated
        docs = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-documents")
    else:
        docs = docs.select("doc_id", "text")
    found = [_search(docs, _index(block)) for block in blocks]
    if len(found) == 1:
        return found[0].select("doc_id", "n_words", "hits", "items")
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    whole = merged.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return whole.drop("row")


def hit_words(hits: str = "hits"):
    """Number of distinct words in ranges that may overlap but are in order of their first word."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("upto"))

    def step(acc, h):
        fresh = F.greatest(h["last"] - F.greatest(acc["upto"], h["first"] - 1), F.lit(0))
        return F.struct((acc["n"] + fresh).alias("n"), F.greatest(acc["upto"], h["last"]).alias("upto"))

    return F.aggregate(hits, start, step, lambda acc: acc["n"])
