"""Language identification by compression.

Every language has a dictionary: text known to be in it, given to zstandard as raw
content. A text is compressed with each dictionary in turn; the language whose
dictionary leaves the fewest bytes is the answer. Long texts are compressed in
pieces, so the dictionary counts throughout and not only at the beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEVEL = 5
# A text's bytes are compressed this many at a time.
PIECE_BYTES = 2048
# Labelled documents looked at for each language, at most, and dictionary bytes taken from them.
SAMPLE_DOCS = 256
DICTIONARY_BYTES = 8 << 10
# Characters read of a sampled text for each byte of the dictionary; letters are most of any text.
_READ_CHARS = 4
# The second best language must need this much more, as a share of the best one's bytes.
MARGIN = 0.004


_LETTERS = re.compile(r"[^\W\d_]+")


def letters_only(text: str) -> bytes:
    """The text's words in lower case; digits, symbols and layout say nothing of a language."""
    return " ".join(_LETTERS.findall(text.lower())).encode()


def learn_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for each language in ``labelled`` (doc_id, text, lang).

    At most ``sample_docs`` documents per language, those with the lowest hash of
    id and text, give equal shares of at most ``size`` bytes. Repeated rows count once,
    and ids may be missing. Rows without language or letters are left out.
    """
    known = labelled.filter("lang is not null and text rlike '\\\\p{L}'").withColumn("draw", F.xxhash64("doc_id", "text"))
    # as many draws lie under a limit as its share of their range says: twice those wanted, so they hardly ever run short
    found = known.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02).alias("n")).collect()
    limits = [(r["lang"], min((1 << 65) * sample_docs // max(r["n"], 1), (1 << 64) - 1) - (1 << 63)) for r in found]
    limit = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang string, limit long"))
    begin = F.substring("text", 1, _READ_CHARS * size)
    few = known.join(limit, "lang").filter("draw <= limit").groupBy("lang", "draw").agg(F.min(begin).alias("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    rows = few.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= sample_docs).orderBy("lang", "draw").collect()
    texts: dict[str, list[bytes]] = {}
    for r in rows:
        texts.setdefault(r["lang"], []).append(letters_only(r["text"]))
    return {lang: _even_share(found, size) for lang, found in sorted(texts.items())}


def _even_share(texts: list[bytes], size: int) -> bytes:
    """As much of every text as lets them all fit."""
    share, left, parts = 0, size, []
    for done, text in enumerate(sorted(texts, key=len)):
        share = left // (len(texts) - done)
        parts.append(text[:share])
        left -= len(parts[-1])
    return b"\n".join(parts)


class Classifier:
    """Compressed size of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)
        self.compressors = []
        for raw in dictionaries.values():
            content = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False))

    def sizes(self, text: str) -> np.ndarray:
        data = letters_only(text)
        pieces = [data[a : a + PIECE_BYTES] for a in range(0, len(data), PIECE_BYTES)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors])

    def judge(self, text: str | None) -> tuple[str, float]:
        """The text's language, and how much less it needs than the second best."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        sizes = self.sizes(text)
        best = int(np.argmin(sizes))
        others = np.delete(sizes, best)
        return self.languages[best], 1.0 - sizes[best] / others.min() if len(others) else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """The language of every document.

    Columns: doc_id, lang_pred, score (how much less the best language needs than the
    second best, from 0 for a tie to 1), accepted (the score reaches ``margin``). Texts
    that are null or have no letter, and all texts when no language was learned, are
    ``und`` with score 0 and not accepted. Of equally good languages the first in
    alphabetical order is taken. With a single language there is nothing to tell apart:
    it gets score 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)
        for batch in batches:
            found = [model.judge(text) for text in batch.column(1).to_pylist()]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    found = docs.select("doc_id", "text").mapInArrow(classify, "doc_id long, lang_pred string, score double")
    return found.withColumn("accepted", (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= margin))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """The documents, all columns, whose language ``identify_languages`` would accept."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(shared.value)
        for batch in batches:
            found = [model.judge(text) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([name != UNDETERMINED and score >= margin for name, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
