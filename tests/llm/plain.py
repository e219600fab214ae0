"""The operations' definitions in plain Python, one text at a time, to test against."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array

from tokenizers import Tokenizer

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def alnum_words(text):
    return ALNUM.findall((text or "").translate(LOWER))


def token_ids(texts, name, end_id):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return [array("I", [*t.encode(x or "", add_special_tokens=False).ids, end_id]) for x in texts]


def shingles(text):
    w = SPACED.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(rows, percent=75):
    """{doc_id: smallest doc_id reachable}, comparing all pairs."""
    sets = {d: shingles(t) for d, t in rows}
    up = {d: d for d in sets}

    def top(d):
        while up[d] != d:
            d = up[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and top(a) != top(b):
                n = len(x & y)
                if 100 * n >= percent * (len(x) + len(y) - n):
                    lo, hi = sorted((top(a), top(b)))
                    up[hi] = lo
    return {d: (len(sets[d]), top(d)) for d in ids}


def overlap(text, items):
    """(words, hit words, sorted item ids) of a document."""
    w = alnum_words(text)
    hit, found = set(), set()
    for item, passage in items:
        p = alnum_words(passage)
        size = min(10, len(p))
        windows = {tuple(p[i : i + size]) for i in range(len(p) - size + 1)} if p else set()
        for i in range(len(w) - size + 1) if windows else ():
            if tuple(w[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def quality_counts(text):
    text = text or ""
    w = SPACED.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            dup += line in seen
            seen.add(line)
    windows: dict = {}
    for i in range(len(w) - 2):
        windows.setdefault(tuple(w[i : i + 3]), []).append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


def phrase_places(text, phrases):
    """(words, sorted start words, sorted labels)."""
    w = alnum_words(text)
    places, labels = [], set()
    for phrase, label in phrases.items():
        p = phrase.split()
        at = [i for i in range(len(w) - len(p) + 1) if w[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(w), sorted(places), sorted(labels)


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits])):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def fixed_spans(text):
    """Spans by the plain patterns, checked after matching."""
    text = text or ""
    out = []
    digits = lambda s: re.sub("[^0-9]", "", s)
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 13 <= len(digits(m.group())) <= 19 and _luhn(digits(m.group())):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m.group())) <= 15:
            out.append(("phone", *m.span()))
    return out


def joined(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(ids.tobytes())
