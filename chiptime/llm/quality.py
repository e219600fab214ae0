"""Text quality: fixed rules, and outliers against documents of the same language and source.

Every text gets a vector of statistics, transformed so that ordinary documents spread
evenly. For each language and source the minimum covariance determinant method finds
centre and spread of the three quarters of documents that lie closest together, so the
bad ones do not shape what counts as normal. Documents far from the centre, measured
by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.storage import saved
from chiptime.llm.words import SPACED, find_words, grams, mix
from chiptime.operators.joins import hint_broadcast, lookup_tables_fit

MIN_WORDS = 50
# Share of a group's documents the estimate rests on.
CORE = 0.75
# Refinements of the estimate; each can only shrink the determinant.
STEPS = 5
# Groups with fewer documents are judged by the estimate of their whole language, or else of all documents.
MIN_GROUP = 200
FEATURES = ("mean_word", "symbols", "capitals")
# Spread below which a statistic is not told apart, in its transformed unit.
LEAST_SPREAD = 0.02
# For three statistics of a normal distribution: median of the squared distance, and the
# squared distance that one document in a hundred thousand exceeds.
MEDIAN_DISTANCE = 2.366
CUTOFF = 25.9
_STEP_ROWS = 512
_PUNCTUATION = np.array([33 <= b <= 47 or 58 <= b <= 64 or 91 <= b <= 96 or 123 <= b <= 126 for b in range(256)])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(upto[bounds])


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and transformed statistics of each text."""
    words = find_words(texts, SPACED)
    n = words.counts
    # characters: all bytes but those that continue one
    chars = _per_text(SPACED.member[words.data] & ((words.data & 0xC0) != 0x80), words.offsets)
    hashes, first = grams(words, 3)
    text = np.repeat(np.arange(len(n)), np.diff(first))
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, same, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[same] > 1)
    again = again - first[text[again]] + words.first[text[again]]
    repeated = np.zeros(len(words.hash), dtype=bool)
    for j in range(3):
        repeated[again + j] = True
    lines = np.zeros(len(n), np.int64)
    for i, t in enumerate(texts.to_pylist()):
        filled = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        lines[i] = len(filled) - len(set(filled))
    counts = (n, chars, _per_text(_SYMBOLS[words.data], words.offsets), lines, _per_text(repeated, words.first))
    size = np.maximum(chars, 1)
    shares = (
        np.log(size / np.maximum(n, 1)),
        np.sqrt(_per_text(_PUNCTUATION[words.data], words.offsets) / size),
        np.sqrt(_per_text(_CAPITALS[words.data], words.offsets) / size),
    )
    return dict(zip((*_COUNTS, *FEATURES), (*counts, *shares)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for a in range(0, whole.num_rows, _STEP_ROWS):
            batch = whole.slice(a, _STEP_ROWS)
            found = text_statistics(batch.column(3))
            columns = [pa.array(v, pa.int64() if k in _COUNTS else pa.float64()) for k, v in found.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["doc_id", "lang", "source", *found])


def _pooled(rows: DataFrame) -> DataFrame:
    """``grp``: language and source, or the language alone, or nothing where documents are few.

    ``shapes`` lists the groups whose estimate a document takes part in: its own, and
    its language's or the one of all documents if smaller groups are judged by them.
    """
    keyed = rows.withColumns({"l": F.coalesce("lang", F.lit("")), "s": F.coalesce("source", F.lit(""))})
    fit = (~F.col("base_failed")).cast("long")
    pairs = keyed.groupBy("l", "s").agg(F.sum(fit).alias("n_pair"))
    langs = pairs.groupBy("l").agg(F.sum("n_pair").alias("n_lang"), F.min("n_pair").alias("least_pair"))
    least = langs.agg(F.min("n_lang").alias("least_lang"))
    sizes = pairs.join(langs, "l").crossJoin(F.broadcast(least))
    pair, lang, every = F.to_json(F.array("l", "s")), F.to_json(F.array("l")), F.lit("[]")
    own, by_lang = F.col("n_pair") >= MIN_GROUP, F.col("n_lang") >= MIN_GROUP
    level = F.when(own, pair).when(by_lang, lang).otherwise(every)
    shapes = F.array(F.when(own, pair), F.when(by_lang & (F.col("least_pair") < MIN_GROUP), lang), F.when(F.col("least_lang") < MIN_GROUP, every))
    levels = sizes.select("l", "s", level.alias("grp"), F.array_compact(shapes).alias("shapes"))
    levels = saved(levels, "group-levels")
    return keyed.join(hint_broadcast(levels, lookup_tables_fit(levels)), ["l", "s"]).drop("l", "s")


def _distance():
    """Squared distance from ``centre`` under the flat inverse covariance ``inverse``."""
    k = len(FEATURES)
    gap = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    return sum((gap[i] * gap[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k)), F.lit(0.0))


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance from each group's sums."""
    k = len(FEATURES)
    for batch in batches:
        centres, inverses = [], []
        for row in batch.to_pylist():
            mean = np.array(row["sums"]) / row["n"]
            spread = np.array(row["products"]).reshape(k, k) / row["n"] - np.outer(mean, mean)
            centres.append(mean)
            inverses.append(np.linalg.inv(spread + np.eye(k) * LEAST_SPREAD**2).ravel())
        doubles = pa.list_(pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("grp"), pa.array(centres, doubles), pa.array(inverses, doubles)], ["grp", "centre", "inverse"])


def _estimate(rows: DataFrame) -> DataFrame:
    """(grp, centre, inverse, scale) by the minimum covariance determinant method.

    From the median as centre and equal spread, each step keeps the share of a group's
    documents closest to the present centre and takes their mean and covariance.
    """
    k = len(FEATURES)
    medians = rows.groupBy("grp").agg(F.array(*[F.percentile_approx(f, 0.5) for f in FEATURES]).alias("centre"))
    flat = F.array(*[F.lit(float(i == j)) for i in range(k) for j in range(k)])
    model = saved(medians.withColumn("inverse", flat), "centres")
    small = lookup_tables_fit(model)  # then no large group has to meet in one task
    for _ in range(STEPS):
        placed = rows.join(hint_broadcast(model, small), "grp").select("grp", *FEATURES, _distance().alias("d"))
        reach = placed.groupBy("grp").agg(F.percentile_approx("d", CORE).alias("reach"))
        core = placed.join(hint_broadcast(reach, small), "grp").filter("d <= reach")
        sums = core.groupBy("grp").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(f) for f in FEATURES]).alias("sums"),
            F.array(*[F.sum(F.col(f) * F.col(g)) for f in FEATURES for g in FEATURES]).alias("products"),
        )
        model = saved(sums.mapInArrow(_invert, "grp string, centre array<double>, inverse array<double>"), "centres")
    # the core alone is narrower than the whole: stretch it to the median expected
    middle = rows.join(hint_broadcast(model, small), "grp").groupBy("grp").agg(F.percentile_approx(_distance(), 0.5).alias("middle"))
    return model.join(middle.select("grp", F.greatest(F.col("middle") / MEDIAN_DISTANCE, F.lit(1e-9)).alias("scale")), "grp")


def rate_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Counts, rules and outlier distance of every document (doc_id, text, lang, source).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them in repeated runs of three),
    distance (squared Mahalanobis distance; null where base_failed), kept. Documents that
    fail the rules take no part in the estimates. Null texts count as empty; null
    languages and sources are groups of their own.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join([f"{c} long" for c in _COUNTS] + [f"{f} double" for f in FEATURES])
    rows = docs.select("doc_id", "lang", "source", "text").mapInArrow(_measure, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = _pooled(saved(rows.withColumn("base_failed", failed), "text-statistics"))
    rows = saved(rows, "grouped-statistics")
    model = _estimate(rows.filter("not base_failed").select(F.explode("shapes").alias("grp"), *FEATURES))
    model = saved(model, "estimates")
    judged = rows.join(hint_broadcast(model, lookup_tables_fit(model)), "grp", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance() / F.col("scale")))
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return judged.select("doc_id", *_COUNTS, "base_failed", "distance", F.coalesce(kept, F.lit(False)).alias("kept"))
