"""Licence notices in documents, by an exact set-similarity join with templates.

A template is a set of words. A block of text matches if it holds at least ``THRESHOLD``
of them. Words are ordered by how many documents hold them, rarest first. A block that
matches must then hold one of a template's first few words (its prefix), so only the
surroundings of those words are looked at. Blocks too short to match go before the sets
are compared, and so do those where the prefix word's position in both ordered sets leaves
too few words to share.

Short phrases are templates that must match whole and in order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.storage import saved

THRESHOLD = 0.8
# Words of a text looked at together, so that no row grows with the text's length.
STRETCH = 4096

# Short statements of a licence, and the licence's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences that licence notices are made of, and the licence's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
    "with the License": "apache-2",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public "
    "License 2.0": "epl-2",
    "This software is provided 'as-is', without any express or implied warranty": "zlib",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str):
    """Array of a text column's words in order: ASCII letters and digits and all other characters above ASCII."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _plain_words(text: str) -> list[str]:
    return [w for w in re.split(_BETWEEN, text.lower()) if w]


def _templates(
    docs: DataFrame, phrases: Mapping[str, str], notices: Mapping[str, str], threshold: float
) -> tuple[list[dict], list[str]]:
    """Each template with its words rarest first, and the words of all of them in that order, counted over all documents."""
    known = [(_plain_words(t), label, 1.0, True) for t, label in phrases.items()]
    known += [(_plain_words(t), label, threshold, False) for t, label in notices.items()]
    known = [k for k in known if k[0]]
    vocabulary = sorted({w for words, *_ in known for w in words})
    found = docs.select(F.explode(F.array_intersect(words_of("text"), F.array(*map(F.lit, vocabulary)))).alias("word"))
    held = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (held.get(w, 0), w))
    out = []
    for number, (words, label, share, in_order) in enumerate(known):
        ranked = sorted(set(words), key=order.index)
        need = math.ceil(round(share * len(ranked), 6))
        out.append({"template": number, "label": label, "words": words, "ranked": ranked, "need": need, "in_order": in_order})
    return out, order


def _stretches(words: str, reach: int):
    """The text in stretches of ``STRETCH`` words, each with the ``reach - 1`` words before and behind it.

    ``at`` is the stretch's first own word, ``first`` the first word it carries.
    """
    def stretch(at):
        first = F.greatest(at - F.lit(reach - 1), F.lit(0))
        return F.struct(at.alias("at"), first.alias("first"), F.slice(words, first + 1, at - first + STRETCH + reach - 1).alias("words"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(STRETCH)), stretch)


def _hits(prefix: Sequence[str], reach: int):
    """Where prefix words stand in a stretch, with the words around each; places count from the text's first word."""
    words, wanted = F.col("stretch.words"), F.array(*map(F.lit, prefix))
    own = F.col("stretch.at") - F.col("stretch.first")
    places = F.transform(words, lambda w, i: F.when((i >= own) & (i < own + STRETCH) & F.array_contains(wanted, w), i))

    def around(i):
        first = F.greatest(i - F.lit(reach - 1), F.lit(0))
        return F.struct(
            F.element_at(words, i + 1).alias("word"), (F.col("stretch.first") + i).alias("place"),
            (F.col("stretch.first") + first).alias("first"), F.slice(words, first + 1, i - first + reach).alias("block"),
        )

    return F.when(F.arrays_overlap(words, wanted), F.transform(F.filter(places, lambda i: i.isNotNull()), around))


def _most_shared(order: Sequence[str]):
    """How many words block and template can share at most, by where the prefix word stands in both ordered sets."""
    known = F.array_intersect(F.array(*map(F.lit, order)), F.col("block"))
    here, there = F.array_position(known, F.col("word")), F.array_position(F.col("ranked"), F.col("word"))
    return F.least(here, there) + F.least(F.size(known) - here, F.size("ranked") - there)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, threshold: float = THRESHOLD
) -> DataFrame:
    """Licences named in every document.

    Columns: doc_id, n_words, n_base (places where a phrase stands), first_word and
    last_word (smallest and largest such place, words counted from 0; null without any),
    base_labels and labels (sorted; the second with those of matching notices), score
    (largest share of a template's words found in one block, among those that match).
    Null texts have no words. Repeated rows each get their own result.
    """
    templates, order = _templates(docs, phrases, notices, threshold)
    prefix = sorted({w for t in templates for w in t["ranked"][: len(t["ranked"]) - t["need"] + 1]})
    reach = max((len(t["words"]) for t in templates), default=1)
    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of("text").alias("words"))
    parts = read.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.explode(_stretches("words", reach)).alias("stretch"))
    scanned = saved(parts.select("row", "doc_id", "n_words", F.col("stretch.at").alias("at"), _hits(prefix, reach).alias("hits")), "license-hits")
    schema = "word string, offset int, template int, label string, words array<string>, ranked array<string>, need int, in_order boolean"
    index = docs.sparkSession.createDataFrame(
        [
            (w, t["words"].index(w), t["template"], t["label"], t["words"], t["ranked"], t["need"], t["in_order"])
            for t in templates
            for w in t["ranked"][: len(t["ranked"]) - t["need"] + 1]
        ],
        schema,
    )
    hits = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    pairs = hits.join(F.broadcast(index), "word")  # the index is as long as the templates given
    able = pairs.filter(F.size("block") >= F.col("need")).filter(_most_shared(order) >= F.col("need"))
    shared = able.withColumn("shared", F.size(F.array_intersect("ranked", "block"))).filter("shared >= need")
    start = F.col("place") - F.col("offset")
    stands = (start >= F.col("first")) & (F.slice("block", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("words")) == F.col("words"))
    matched = shared.withColumn("start", F.when(F.col("in_order") & stands, start.cast("long"))).filter("start is not null or not in_order")
    found = matched.groupBy("row").agg(
        F.count("start").alias("n_base"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("in_order"), F.col("label")))).alias("base"),
        F.array_sort(F.collect_set("label")).alias("all"),
        F.max(F.col("shared") / F.size("ranked")).alias("score"),
    )
    return scanned.filter("at = 0").select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce(F.array_join("base", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("all", ","), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
