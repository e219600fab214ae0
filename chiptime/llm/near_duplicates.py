"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles. Of 128 minima per set only the lowest
four bits are kept, packed into eight longs; groups of four whole minima make 32 band
keys. Documents that share a band key are compared by counting equal four-bit fields,
corrected for the fields that agree by chance, and pairs that may reach the threshold
are checked on their full sets.

The estimate lets pairs below the threshold through, since it may be off. A second
sketch holds, for each of 1024 places, whether an odd number of the set's shingles fall
there. Two sets differ in at least as many shingles as their sketches differ in places,
so it rules pairs out for certain and never loses one.

Two documents at similarity 0.75 share no band with a chance of 5 in a million.

Large groups cost no pair of their own for each two members. Equal sets are one document
from the start. In a band's group, every member is first compared with one pivot, which
joins most true groups. Where a band still holds several components, its members meet only
through rare shingles: two sets that reach the threshold always share one among their
rarest, while texts that merely have a common passage do not meet there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.components import connected_components
from chiptime.llm.storage import new_folder, saved, temporary_tables
from chiptime.llm.words import SPACED_LOWER, find_words, grams, mix, run_hash
from chiptime.operators.joins import join_splitting_hot_keys

SHINGLE = 5
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
BITS = 4
LONGS = MINIMA * BITS // 64
# The estimate's standard deviation at 0.75 is 0.04; a pair is let go at five of them below.
SLACK = 0.2
PLACES = 1024
# Entries of the table that tells rare shingles from frequent ones.
COUNTERS = 1 << 18
_STEP_ROWS = 512
_RANDOM = np.random.default_rng(2024)
_FACTORS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and the number before each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = find_words(texts, SPACED_LOWER)
    hashes, first = grams(words, SHINGLE)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        whole = [run_hash(words.hash[words.first[t] : words.first[t + 1]]) for t in short]
        hashes, text = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[fresh], text[fresh]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def _minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The 128 minima of each set that is not empty, one row per set."""
    out = np.empty((len(first) - 1, MINIMA), dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    i = 0
    while i < len(out):  # a step's hashes stay in the CPU cache
        j = max(i + 1, int(np.searchsorted(first, first[i] + (1 << 16), side="right")) - 1)
        part, begins = short[first[i] : first[j]], first[i:j] - first[i]
        for k in range(MINIMA):
            out[i:j, k] = np.minimum.reduceat(part * _FACTORS[k] + _TERMS[k], begins)
        i = j
    return out


def pack_low_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest four bits of each minimum, sixteen to a long."""
    low = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), LONGS, 64 // BITS)
    return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64).view(np.int64)


def odd_places(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, one bit per place: whether an odd number of its shingles fall there."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
    counts = np.bincount(owner * PLACES + place, minlength=(len(first) - 1) * PLACES)
    return np.packbits((counts & 1).astype(np.uint8).reshape(-1, PLACES), axis=1).view(np.int64)


_SIGNED = "row long, doc_id long, n_shingles long, set_key long, set_key2 long, bands array<long>, bits array<long>, odd array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64) << np.uint64(40)
    for whole in batches:
        for a in range(0, whole.num_rows, _STEP_ROWS):
            batch = whole.slice(a, _STEP_ROWS)
            hashes, first = shingle_sets(batch.column(2))
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            keys = np.zeros((2, len(counts)), np.int64)
            bands: list = [None] * len(counts)
            bits: list = [None] * len(counts)
            odd: list = [None] * len(counts)
            if len(full):
                begins = first[:-1][full]
                keys[0, full] = np.add.reduceat(hashes, begins).view(np.int64)
                keys[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), begins).view(np.int64)
                bounds = np.append(begins, len(hashes))
                minima = _minima(hashes, bounds)
                packed = pack_low_bits(minima)
                rows = minima.astype(np.uint64).reshape(len(full), BANDS, ROWS)
                joined = np.zeros((len(full), BANDS), np.uint64) + band
                for r in range(ROWS):
                    joined = mix(joined + rows[:, :, r])
                for t, b, s, o in zip(full.tolist(), joined.view(np.int64), packed, odd_places(hashes, bounds)):
                    bands[t], bits[t], odd[t] = b, s, o
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(keys[0]), pa.array(keys[1]), *(pa.array(x, longs) for x in (bands, bits, odd))],
                ["row", "doc_id", "n_shingles", "set_key", "set_key2", "bands", "bits", "odd"],
            )


def estimated_similarity(x: str, y: str):
    """Similarity from two columns of packed bits: equal fields, less those equal by chance."""
    lowest = F.lit(0x1111111111111111)
    differ = F.lit(0)
    for i in range(LONGS):
        d = F.col(x)[i].bitwiseXOR(F.col(y)[i])
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        differ = differ + F.bit_count(d.bitwiseAND(lowest))
    chance = 1 / (1 << BITS)
    return (1 - differ / MINIMA - chance) / (1 - chance)


def differing_places(x: str, y: str):
    """In how many places two columns of odd places differ; their sets differ in as many shingles or more."""
    return sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(PLACES // 64)), F.lit(0))


def _similar(percent: int):
    """Pairs that may reach the threshold, by size, by packed bits and by odd places."""
    sizes = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    near = estimated_similarity("bits_a", "bits_b") >= percent / 100 - SLACK
    # at the threshold, (100 - percent) / (100 + percent) of both sizes are not shared
    possible = differing_places("odd_a", "odd_b") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return sizes & near & possible


def _confirmed(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _STEP_ROWS):
                batch = whole.slice(at, _STEP_ROWS)
                (x, fx), (y, fy) = shingle_sets(batch.column(2)), shingle_sets(batch.column(3))
                keep = []
                for i in range(batch.num_rows):
                    s, t = x[fx[i] : fx[i + 1]], y[fy[i] : fy[i + 1]]
                    shared = len(np.intersect1d(s, t, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(s) + len(t) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    # the ids grow with the corpus, so they are shuffled like the texts and never broadcast
    texts = saved(rows.select("row", "text").join(wanted.hint("merge"), "row", "left_semi"), "candidate-texts")
    one = texts.select(F.col("row").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("row").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    return saved(both.mapInArrow(check, "a long, b long"), "confirmed-links")


def _rarest(texts: DataFrame, percent: int) -> DataFrame:
    """The shingles by which a document of (id, component, text) must meet any other that reaches the threshold.

    All sets are sorted by one order, rare shingles first. The first shingle that two
    similar sets share lies so early that enough are left behind it; ``place`` counts from 0,
    and ``early`` says whether it would also do for a partner of the same size or larger.
    How frequent a shingle is, is read from a table of fixed size. Those that share an entry
    count together, which changes the order but loses no pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _STEP_ROWS):
                hashes, _ = shingle_sets(batch.column(0).slice(at, _STEP_ROWS))
                totals += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["counter", "n"])

    found = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[found["counter"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _STEP_ROWS):
                batch = whole.slice(at, _STEP_ROWS)
                hashes, first = shingle_sets(batch.column(2))
                owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
                order = np.lexsort((hashes, shared.value[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)], owner))
                n, place = np.diff(first)[owner], np.arange(len(owner)) - first[owner]
                keep = (n - place) * 100 >= percent * n
                early = (n - place) * (100 + percent) >= 2 * percent * n
                ids = batch.select(["id", "component"]).take(pa.array(owner[keep]))
                values = (hashes[order][keep].view(np.int64), n[keep], place[keep], early[keep])
                yield pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, values)], ["id", "component", "shingle", "n", "place", "early"])

    schema = "id long, component long, shingle long, n long, place long, early boolean"
    return texts.select("id", "component", "text").mapInArrow(rank, schema)


def _sharing_rare_shingles(members: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of ``members`` (id, component) in different components that may reach the threshold; none is lost."""
    texts = rows.select(F.col("row").alias("id"), "text").join(members.hint("merge"), "id")
    rare = saved(_rarest(saved(texts, "open-texts"), percent), "rare-shingles")
    # shingles within one component link nothing new, and members of a shingle's largest component need not meet each other
    parts = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.max("early").alias("early"))
    ties = parts.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"), F.max("early").alias("early"))
    tied = saved(rare.join(ties.filter("parts > 1 and early").select("shingle", "largest"), "shingle"), "tied-shingles")

    def member(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("component", "n", "place")))

    outside = F.col("component") != F.col("largest")
    early = tied.filter("early")
    met = member(early.filter(outside), "a").join(member(tied, "b"), "shingle")
    met = met.union(member(early.filter(~outside), "a").join(member(tied.filter(outside), "b"), "shingle"))
    enough = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    met = met.filter((F.col("component_a") != F.col("component_b")) & (F.col("n_a") <= F.col("n_b")) & enough)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _grouped(rows: DataFrame, percent: int) -> DataFrame:
    """The component of every row of (row, doc_id, text), with the row that stands for it.

    ``row`` is unique, so rows are judged by their own text whatever their doc_id. Columns:
    row, doc_id, n_shingles, first (doc_id and row of the component's smallest doc_id).
    """
    signed = saved(rows.select("row", "doc_id", "text").mapInArrow(_signatures, _SIGNED), "signatures")
    sets = ["set_key", "set_key2", "n_shingles"]
    full = signed.filter("n_shingles > 0")
    # one document for each distinct set
    classes = saved(full.groupBy(*sets).agg(F.min("row").alias("id")), "equal-sets")
    single = full.join(classes.select(F.col("id").alias("row")), "row", "left_semi")
    single = saved(single.select(F.col("row").alias("id"), F.col("n_shingles").alias("n"), "bands", "bits", "odd"), "distinct-sets")

    # members of the bands' groups that have more than one
    keyed = single.select("id", F.explode("bands").alias("band"))
    groups = keyed.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("other")).filter("pivot < other")
    members = saved(keyed.join(groups.select("band", "pivot"), "band"), "band-members")
    bits = single.select("id", "n", "bits", "odd")

    def side(name: str) -> DataFrame:
        return bits.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "bits", "odd")))

    pairs = members.filter("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    near = saved(pairs.join(side("a"), "a").join(side("b"), "b").filter(_similar(percent)).select("a", "b"), "pivot-pairs")
    links = _confirmed(near, rows, percent)
    components = connected_components(links)

    # groups that the pivots left in several components may hold further links between those
    placed = members.join(components, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    placed = saved(placed, "placed-members")
    parted = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    open_ = saved(placed.join(parted.select("band"), "band").select("id", "component").distinct(), "open-members")
    more = _sharing_rare_shingles(open_, rows, percent)
    tested = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = saved(more.join(tested, ["a", "b"], "left_anti"), "rare-pairs")
    more = saved(more.join(side("a"), "a").join(side("b"), "b").filter(_similar(percent)).select("a", "b"), "further-pairs")
    if not more.isEmpty():
        components = connected_components(links.union(_confirmed(more, rows, percent)))

    labelled = classes.join(components, "id", "left").select(*sets, F.coalesce("component", "id").alias("component"))
    linked = full.select("row", "doc_id", *sets).join(labelled, sets).select("row", "doc_id", "n_shingles", "component")
    alone = signed.filter("n_shingles = 0").select("row", "doc_id", "n_shingles", F.col("row").alias("component"))
    found = saved(linked.union(alone), "components")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = found.groupBy(F.col("component").alias("of")).agg(F.min(order).alias("first"))
    return join_splitting_hot_keys(found, first, "component", "of").select("row", "doc_id", "n_shingles", "first")


def find_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The component of every document under links of at least ``percent`` similarity.

    Columns: doc_id, n_shingles, component_id (smallest doc_id reachable), kept (whether
    the document is that one). Documents without words are linked with nothing. Rows that
    repeat a doc_id are each judged by their own text. A row without doc_id counts behind all
    others of its component; if none has an id, component_id is null and all are kept.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-documents")
    found = _grouped(rows, percent).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row of each group of near duplicates, all columns: the one with the smallest ``doc_id``, if any has one."""
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    path = new_folder(docs.sparkSession, "kept-rows")
    with temporary_tables(docs.sparkSession):
        found = _grouped(rows.select("row", "doc.doc_id", "doc.text"), percent)
        found.filter("row = first.row").select("row").write.parquet(path)
    return rows.join(docs.sparkSession.read.parquet(path), "row", "left_semi").select("doc.*")
