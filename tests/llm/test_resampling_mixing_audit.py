"""Importance resampling, source mixing and the filter audit against plain Python versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from chiptime.llm import filter_audit, mixing, resampling
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, rank string, size string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["river", "Stone", "winter,", "garden", "l'été", "x1\n"]) + r.choice("abcdefgh ") for _ in range(n))


LONG = prose(9, 40_000)
TEXTS = [None, "", " \n", "one", "A B C", "# & words", LONG, LONG, *(prose(i % 17, 5 + 13 * i) for i in range(40))]
ROWS = [(i * 3 % 53, t, ["en", "de", None][i % 3], ["b", "a", None, "Ω", "b"][i % 5], "r", "s") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows that repeat whole, share an id or have none."""
    rows = [(None, "same text here", None, None)] * 30 + [(4, "same text here", "en", "a")] * 30 + [(4, prose(3, 90), "en", "a"), (2, prose(4, 90), "en", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def features(text):
    w = [x.encode() for x in plain.alnum_words(text)]
    return len(w), [zlib.crc32(f) % 10_000 for f in w + [b" ".join(p) for p in zip(w, w[1:])]]


def plain_draw(rows, target):
    found = {d: features(t) for d, t in rows}
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], target))
    n_s, n_t = (sum(c.values()) + 10_000 for c in (s, t))
    out = {}
    for d, (n, own) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{d}".encode()).hexdigest()[:8], 16)
        out[d] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((d for d in out if found[d][0] >= 20), key=lambda d: (-out[d][2], d))
    for i, d in enumerate(able[: 25 * len(able) // 100]):
        out[d][3] = i + 1
    return {d: tuple(v) for d, v in out.items()}


@pytest.mark.parametrize("step", [1 << 20, 40])
def test_resampling(spark, docs, monkeypatch, step):
    monkeypatch.setattr(resampling, "_STEP_BYTES", step)
    wanted = [prose(3, 50), None, "River stone"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(wanted)], "item_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:5] for r in resampling.resample(docs, target).collect()}
    want = plain_draw([r[:2] for r in ROWS], wanted)
    assert got == want
    drawn = resampling.draw_documents(docs, target)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {d for d, v in want.items() if v[3]}


def test_runs_longer_than_two_words_are_counted_once_over_all_stretches(monkeypatch):
    text = b"a b c d e f g " * 9
    whole = [sorted(b) for _, b in resampling.feature_buckets(text, 999, 4)]
    monkeypatch.setattr(resampling, "_STEP_BYTES", 5)
    cut = list(resampling.feature_buckets(text, 999, 4))
    assert len(cut) > 5 and sorted(b for _, found in cut for b in found) == whole[0] and sum(n for n, _ in cut) == 63


def test_resampling_of_odd_rows(spark, odd):
    target = odd.limit(0)
    rows = resampling.resample(odd, target, min_words=1).collect()
    assert len(rows) == 62 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 16))
    assert resampling.draw_documents(odd, target, min_words=1).count() == 15
    assert resampling.resample(target, odd).count() == 0


def test_targets_stop_at_three_times_the_source():
    sizes, weights = {"a": 10, "b": 100, "c": 1000, "d": 0, "e": 50}, {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.target_sizes(sizes, weights) == {"a": 30, "b": 300, "c": 830, "d": 0, "e": 0}
    assert mixing.target_sizes({}, {}) == {}


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation(size):
    one, two = (mixing.permuted(np.arange(size), size, np.full(size, k, np.uint64)) for k in (1, 2))
    assert sorted(one.tolist()) == list(range(size)) and (size < 64 or (one != two).any())


def test_mixing(spark, docs):
    weights = mixing.weights_in_turn(docs, (5, 2, 1))
    assert weights == {"a": 5, "b": 2, "Ω": 1, None: 5}
    mixture = mixing.mix_sources(docs, weights, block_words=16, shard_blocks=50)
    text = {r[0]: r[1] or "" for r in ROWS}
    found, pieces = mixture.documents.collect(), mixture.pieces.collect()
    assert {r["doc_id"]: r["size"] for r in found} == {d: len(t.split()) for d, t in text.items()}
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
    for p in pieces:
        taken[p["doc_id"]] += p["length"]
    targets = mixing.target_sizes(sizes, weights)
    for source in sizes:
        own = [r for r in found if r["source"] == source]
        assert {(r["source_size"], r["target"]) for r in own} == {(sizes[source], targets[source])}
        assert abs(sum(taken[r["doc_id"]] for r in own) - targets[source]) <= 32
    assert all(taken[r["doc_id"]] <= 3 * r["size"] for r in found)

    # every slot is a block of its source's words, and all shards but the last stretch's are full
    slots = defaultdict(list)
    for p in pieces:
        slots[p["shard"], p["slot"]].append((p["at"], " ".join(text[p["doc_id"]].split()[p["start"] : p["start"] + p["length"]])))
    want = {k: " ".join(t for _, t in sorted(v)) for k, v in slots.items()}
    assert {(r["shard"], r["slot"]): r["text"] for r in mixing.block_texts(mixture.pieces, docs).collect()} == want
    full = Counter(shard for shard, _ in slots)
    assert max(full.values()) <= 50 and max(full.values()) - min(full.values()) <= 4
    again = mixing.mix_sources(docs.repartition(5), weights, block_words=16, shard_blocks=50).pieces.drop("row")
    assert Counter(again.collect()) == Counter(mixture.pieces.drop("row").collect())


def test_mixing_of_odd_rows(odd):
    weights = mixing.weights_in_turn(odd, (5, 2, 1))
    mixture = mixing.mix_sources(odd, weights, block_words=4)
    assert mixture.documents.count() == 62 and mixture.pieces.agg({"length": "sum"}).first()[0] == pytest.approx(62 * 3 - 6 + 180, rel=0.6)
    taken = {r["row"]: r[1] for r in mixture.pieces.groupBy("row").agg({"length": "sum"}).collect()}
    assert all(taken.get(r["row"], 0) <= 3 * r["size"] for r in mixture.documents.collect())
    empty = mixing.mix_sources(odd.limit(0), {})
    assert empty.documents.count() == 0 and empty.pieces.count() == 0


def plain_audit(rows, labels):
    """Apply the filters one after the other, for every order."""
    fails, first, parts = {}, {}, defaultdict(list)
    for d, t, lang in sorted(rows):
        t, w = t or "", plain.SPACED.findall(t or "")
        tests = [len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t), any(c in "#$%&*|" for c in t), t in first]
        first.setdefault(t, d)
        fails[d] = {f for f, failed in zip("ABCDE", tests) if failed}
        parts[lang or ""].append(d)
    out = {}
    for part, ids in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in fails[d]}
                left -= gone
                removed_by[f] += len(gone)
                failing = sum(f in fails[d] for d in ids)
                good, toxic = (sum(labels.get(d, (0, 0))[k] for d in gone) for k in (0, 1))
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(fails[d] == {f} for d in ids), good, toxic]
        for (p, order, step), v in out.items():
            if p == part:
                v.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_audit(spark, docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 3)
    marks = {r[0]: (r[0] % 2, r[0] % 3 == 0) for r in ROWS[:30]}
    labels = spark.createDataFrame([(d, int(q), int(t)) for d, (q, t) in marks.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failed_filters(docs), labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit([r[:3] for r in ROWS], marks) and len(got) == 3 * 600
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs.limit(0)), labels).count() == 0


def test_audit_counts_every_row(spark, odd):
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    failed = filter_audit.failed_filters(odd)
    # the copies without an id come after the document that has one
    assert Counter((r["doc_id"], r["E"]) for r in failed.collect()) == {(None, True): 30, (4, False): 31, (2, False): 1}
    row = filter_audit.audit_filters(failed, labels).filter("part = 'en' and filter_order = 'ABCDE' and step = 1").first()
    assert (row["removed"], row["kept"], row["good_lost"], row["toxic_lost"]) == (32, 0, 31, 0)


def test_merging_of_sorted_lists():
    r = random.Random(1)
    for _ in range(300):
        lists = [sorted(r.sample(range(r.choice([5, 60, 400])), r.randint(0, 5))) for _ in range(r.randint(0, 4))] + [list(range(r.randint(0, 90)))]
        both = filter_audit.union(lists)
        assert both == sorted(set().union(*lists))
        assert filter_audit.count_outside(both, lists[0]) == len(set(both) - set(lists[0]))
        assert filter_audit.count_outside(lists[-1], lists[0]) == len(set(lists[-1]) - set(lists[0]))
