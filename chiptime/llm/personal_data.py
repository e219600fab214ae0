"""Personal data in texts, by labelers that vote and a classifier trained on their verdict.

Candidate spans come from patterns. Three labelers vote on each: the pattern's own check,
a gazetteer (known names, domains, number ranges) and the words around it. Nobody labels
anything by hand: expectation-maximisation over all documents' votes finds how reliable
each labeler is and how likely each candidate is personal data. A logistic regression
trained on those likelihoods then judges spans, also by shape, which no labeler sees.

Votes and shapes take few values, so the corpus is summed up by counting them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds found by fixed rules, always kept; then those the classifier decides on.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "name", "national_id", "local_phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Given names that are common in several countries.
GIVEN_NAMES = ("Anna", "Maria", "Peter", "Thomas", "Michael", "David", "Daniel", "Laura", "Sarah", "Julia", "Paul", "Martin", "Robert", "John", "James", "Mary")
# A capital letter and small ones, of any alphabet that has both; accents may follow their letter.
_CAPITALS, _SMALL = ("".join(filter(cased, map(chr, range(0x10000)))) for cased in (str.isupper, str.islower))
_ACCENTS = r"\u0300-\u036F"
_SURNAME = f"[{_CAPITALS}][{_ACCENTS}]*[{_SMALL}][{_SMALL}{_ACCENTS}]*+(?!\\w)"
_MORE = {
    "secret": re.compile(r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b ?[=:] ?\"?)([^\s\",;]{6,})"),
    "name": re.compile(r"\b((?:(?:Mr|Mrs|Ms|Dr)\.?|" + "|".join(GIVEN_NAMES) + f") {_SURNAME})"),
    "national_id": re.compile(r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"),
    "local_phone": re.compile(r"(?<![0-9+)] )(?<![0-9+-])(\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4})(?![0-9-])"),
}
# Words before a span that speak for or against each kind.
_FOR = {
    "email": r"e-?mail|contact|write", "ip": r"\bip\b|address|host|server|login", "card": r"card|visa|pay|credit",
    "phone": r"phone|tel|call|mobile|fax", "secret": r"password|secret|token|key", "name": r"\b(?:by|name|dear|contact|mr|mrs|dr)\b",
    "national_id": r"ssn|social|identity", "local_phone": r"phone|tel|call|mobile|fax",
}
_FOR = {kind: re.compile(p, re.I) for kind, p in _FOR.items()}
_AGAINST = re.compile(r"version|isbn|order|invoice|example|figure|table|chapter|part no", re.I)
_CONTEXT = 24


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest addresses, in time linear in the text."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed kinds as (kind, start, end), by kind and place."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _gazetteer(kind: str, span: str) -> int:
    if kind == "email":
        return 1 if span.rsplit(".", 1)[-1].lower() in ("com", "org", "net", "edu", "de", "fr", "es", "uk", "io") else -1
    if kind == "ip":
        return -1 if span.split(".")[0] in ("0", "127", "255") else 1
    if kind == "card":
        return 1 if span[0] in "3456" else -1
    if kind == "name":
        return 1 if span.split(" ")[0] in GIVEN_NAMES else 0
    if kind == "secret":
        return -1 if span.lower() in ("password", "changeme", "secret", "example") else 0
    return 0


def _checked(kind: str, span: str) -> int:
    """The pattern's vote: the fixed kinds have passed a check, the others need a plausible form."""
    if kind == "secret":
        return 1 if re.search("[0-9]", span) and re.search("[A-Za-z]", span) else -1
    if kind in ("national_id", "local_phone"):
        return -1 if len(set(span) - set("()- ")) < 4 else 1
    return 1 if kind in BASE_KINDS else 0


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """All candidate spans as (kind, start, end, signs); signs: the votes and the shape."""
    spans = base_spans(text)
    by_start = sorted((a, b) for _, a, b in spans)
    starts = [a for a, _ in by_start]
    reach = [0, *accumulate((b for _, b in by_start), max)]  # how far the first spans go, by their number
    for kind, pattern in _MORE.items():
        for m in pattern.finditer(text):
            a, b = m.span(1)
            # a secret may hold what looks like a number or address, and reach beyond it
            known = reach[bisect_right(starts, a)] >= b if kind == "secret" else reach[bisect_left(starts, b)] > a
            if not known:
                spans.append((kind, a, b))
    out = []
    for kind, a, b in spans:
        span, before = text[a:b], text[max(0, a - _CONTEXT) : a]
        context = 1 if _FOR[kind].search(before) else -1 if _AGAINST.search(before) else 0
        shape = f"{min(len(span) // 8, 3)}{int(span[:1].isupper())}{int(not before[-1:].isalnum())}"
        out.append((kind, a, b, f"{kind}/{_checked(kind, span):+d}{_gazetteer(kind, span):+d}{context:+d}/{shape}"))
    return out


def _votes(signs: str) -> list[int]:
    v = signs.split("/")[1]
    return [int(v[i : i + 2]) for i in (0, 2, 4)]


def reliabilities(signs: list[str], counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the counted votes on spans of one kind.

    Returns each labeler's chance of every vote (-1, 0, 1) for spans that are not and
    that are personal data, and the likelihood of each row of ``signs``. A vote for a
    span never speaks against it, nor the other way round: a labeler that seems worse
    than chance, as when all spans of a kind get the same votes, tells nothing.
    """
    votes = np.array([_votes(s) for s in signs]) + 1
    likely = np.clip(0.5 + 0.2 * (votes - 1).sum(axis=1), 0.05, 0.95)
    chance = np.zeros((votes.shape[1], 2, 3))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - likely), counts * likely])
        for j in range(votes.shape[1]):
            for v in range(3):
                chance[j, :, v] = weight[:, votes[:, j] == v].sum(axis=1) + 1
        chance /= chance.sum(axis=2, keepdims=True)
        worse = (chance[:, 1, 2] < chance[:, 0, 2]) | (chance[:, 1, 0] > chance[:, 0, 0])
        chance[worse] = chance[worse].mean(axis=1, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior) + sum(np.log(chance[j][:, votes[:, j]]).T for j in range(votes.shape[1]))
        likely = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return chance, likely


def _features(signs: str) -> np.ndarray:
    kind, _, shape = signs.split("/")
    row = [1.0, *_votes(signs), *(float(kind == k) for k in KINDS), *(float(shape[0] == str(i)) for i in range(4)), float(shape[1]), float(shape[2])]
    return np.array(row)


@dataclass
class SpanModel:
    """Weights of the span classifier, and what the labelers were found to be worth for each kind."""

    weights: np.ndarray
    chance: dict[str, np.ndarray]

    def accepts(self, signs: str) -> bool:
        return float(_features(signs) @ self.weights) > 0


def learn_spans(docs: DataFrame) -> SpanModel:
    """Train on the candidates of all documents; what reaches the driver is one count per kind, votes and shape."""

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c[3] for text in batch.column(0).to_pylist() if text for c in candidates(text)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["signs"])

    rows = docs.select("text").mapInArrow(signs, "signs string").groupBy("signs").agg(F.count(F.lit(1)).alias("n")).orderBy("signs").collect()
    if not rows:
        return SpanModel(np.zeros(len(_features(f"{KINDS[0]}/+0+0+0/000"))), {})
    names, counts = [r["signs"] for r in rows], np.array([r["n"] for r in rows], float)
    kinds, likely, chance = np.array([n.split("/")[0] for n in names]), np.zeros(len(names)), {}
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds == kind)
        chance[str(kind)], likely[own] = reliabilities([names[i] for i in own], counts[own])
    # every kind counts alike, however rare it is
    of_kind = {kind: counts[kinds == kind].sum() for kind in chance}
    x, share = np.stack([_features(s) for s in names]), counts / np.array([of_kind[k] for k in kinds]) / len(of_kind)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (likely - p)) - 1e-3 * weights
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return SpanModel(weights, chance)


def spans_of(text: str | None, model: SpanModel) -> list[tuple[str, int, int]]:
    """Personal data in a text, by kind and place: all fixed kinds, and what the classifier accepts."""
    found = [(k, a, b) for k, a, b, signs in candidates(text or "") if k in BASE_KINDS or model.accepts(signs)]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """(doc_id, spans) for every document; places count characters, the end is behind the span.

    Without a ``model`` one is learned from the same documents. Null and empty texts have
    no spans. Repeated rows each get their own result.
    """
    model = model or learn_spans(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans_of(t, model)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPAN)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, _SPANS)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if b <= at:
            continue
        parts += [text[at : max(a, at)], f"<{kind}>"]
        at = b
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The documents, all columns, with personal data in ``text`` masked. Null texts stay null."""
    model = model or learn_spans(docs)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and mask(t, spans_of(t, model)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(masked, docs.schema)
