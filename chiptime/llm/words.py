"""Words of whole texts as flat numpy arrays: where they stand, and a 64-bit hash of each.

The functions work on an Arrow column of texts at once, straight on its UTF-8
bytes, so a task needs no Python object per word. All bytes above 0x7F belong to
characters outside ASCII; every word rule here counts those as word characters,
so bytes can be classed one at a time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one step; keeps the 64-bit scratch arrays inside the CPU cache.
_STEP = 1 << 16
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one to one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, is_word, fold_case: bool):
        folded = [b + 32 if fold_case and 65 <= b <= 90 else b for b in range(256)]
        self.member = np.array([b > 127 or bool(is_word(b)) for b in folded])
        codes = mix(np.array(folded, dtype=np.uint64) + np.uint64(1))
        self.codes = np.where(self.member, codes, np.uint64(0))
        self.fold = bytes(folded)


# Runs of anything but white space (space, tab to carriage return).
SPACED = WordRule(lambda b: b != 32 and not 9 <= b <= 13, fold_case=False)
SPACED_LOWER = WordRule(lambda b: b != 32 and not 9 <= b <= 13, fold_case=True)
# Runs of ASCII digits and letters and of any character outside ASCII, in lower case.
ALNUM_LOWER = WordRule(lambda b: 48 <= b <= 57 or 97 <= b <= 122, fold_case=True)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_POW = _powers(_PRIME, 2 * _STEP)
_INV = _powers(np.uint64(pow(int(_PRIME), -1, 1 << 64)), 2 * _STEP)


@dataclass
class Words:
    """Words of a column of texts. Text i holds words first[i] to first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts, one after the other
    offsets: np.ndarray  # where each text begins in data, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte behind each word
    first: np.ndarray  # number of words before each text, and the total
    hash: np.ndarray  # uint64 per word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, rule: WordRule, hashes: bool = True) -> Words:
    """Every word of every text, in order."""
    data, offsets = text_bytes(texts)
    member = rule.member[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = member.copy(), member.copy()
    opens[1:] &= ~member[:-1] | edge[1:-1]
    closes[:-1] &= ~member[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    found = _hash_words(data, start, end, rule) if hashes else np.zeros(0, np.uint64)
    return Words(data, offsets, start, end, first, found)


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, rule: WordRule) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = int(np.searchsorted(end, a + _STEP, side="right"))
        if j <= i:  # one word longer than a step
            digest = hashlib.blake2b(data[a : end[i]].tobytes().translate(rule.fold), digest_size=8).digest()
            out[i] = np.frombuffer(digest, dtype=np.uint64)[0]
            i += 1
            continue
        codes = rule.codes[data[a : end[j - 1]]]
        codes *= _POW[: len(codes)]
        at = start[i:j] - a
        out[i:j] = np.add.reduceat(codes, at) * _INV[at]
        i = j
    return mix(out)


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and the number of runs before each text."""
    h = words.hash
    n = max(0, len(h) - size + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        rolled *= _GRAM
        rolled += h[j : j + n]
    per_text = np.maximum(words.counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(per_text)])
    # a run that begins in the last size - 1 words of a text would reach into the next one
    keep = np.ones(n, dtype=bool)
    for back in range(1, size):
        last = words.first[1:] - back
        last = last[(last >= words.first[:-1]) & (last < n)]
        keep[last] = False
    return mix(rolled[keep]), first


def run_hash(hashes: np.ndarray) -> np.uint64:
    """The hash ``grams`` gives the run made of exactly these words."""
    with np.errstate(over="ignore"):
        total = np.zeros(1, dtype=np.uint64)
        for h in hashes:
            total = total * _GRAM + h
        return mix(total)[0]
