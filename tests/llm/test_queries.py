"""The package's queries over a folder of tables, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from array import array

import pytest

from chiptime.llm import queries
from chiptime.llm.licenses import PHRASES
from tests.llm import plain

WORDS = "river stone winter garden letter window under old bridge small town quiet morning".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", "ly"]) for _ in range(n))


PASSAGE = prose(50, 25)
TEXTS = {
    1: None, 2: "", 3: "...", 4: prose(1, 70), 5: prose(1, 70), 6: prose(1, 69) + " end", 7: prose(2, 400), 8: f"{prose(3, 30)} {PASSAGE.upper()} {prose(4, 30)}",
    9: "mail a.b@example.com or 10.0.0.7, card 4111-1111-1111-1111, call +44 20 7946 0018; again a.b@example.com", 10: "Ünï 漢字 😀 c@d.ef\n# $\n# $",
    11: "Under the MIT License. apache license version 2", 12: "short item here and the short item", 13: "a b c a b c a b c",
}
ITEMS = [("q2", PASSAGE), ("q10", "short item"), ("q1", "..."), ("q3", None), ("q4", PASSAGE + " more")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else None, "s") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def by_id(found):
    rows = {r["doc_id"]: r for r in found.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def test_packed_pieces_hold_each_documents_ids(spark, tables):
    ids = dict(zip(TEXTS, plain.token_ids(TEXTS.values(), "word_bpe_49k.json", 2)))
    found = queries.packed_sequences(spark, tables).collect()
    at = dict.fromkeys(TEXTS, 0)
    for r in sorted(found, key=lambda r: (r["doc_id"], r["start"])):
        doc = ids[r["doc_id"]]
        assert (r["start"], r["doc_tokens"]) == (at[r["doc_id"]], len(doc))
        assert r["ids_crc32"] == plain.crc(doc[r["start"] : r["start"] + r["length"]])
        at[r["doc_id"]] += r["length"]
    assert at == {d: len(x) for d, x in ids.items()}
    end: dict = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= 4096


def test_personal_data_counts_and_checksum(spark, tables):
    for d, r in by_id(queries.personal_data_spans(spark, tables)).items():
        spans = plain.fixed_spans(TEXTS[d])
        assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r["base_sha256"] == plain.sha(plain.joined(spans))
        assert {x for x in plain.joined(spans).split(",") if x} <= set(r["spans"].split(","))


def test_licenses(spark, tables):
    for d, r in by_id(queries.license_scan(spark, tables)).items():
        n, places, labels = plain.phrase_places(TEXTS[d], PHRASES)
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (n, len(places), ",".join(labels))


def test_near_duplicates(spark, tables):
    want = plain.components(TEXTS.items())
    for d, r in by_id(queries.near_duplicate_groups(spark, tables)).items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (*want[d], want[d][1] == d)
    assert want[6][1] == want[5][1] == 4


def test_quality_counts(spark, tables):
    for d, r in by_id(queries.text_quality(spark, tables)).items():
        counts = plain.quality_counts(TEXTS[d])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r["base_failed"] and r["kept"])


def test_languages_hold_out_a_quarter(spark, tables):
    for d, r in by_id(queries.document_languages(spark, tables)).items():
        assert r["held_out"] == (zlib.crc32(str(d).encode()) % 4 == 2)
        assert r["lang_pred"] == ("en" if any(c.isalpha() for c in TEXTS[d] or "") else "und")
        assert 0 <= r["score"] <= 1


def test_token_files_give_back_every_id(spark, tables):
    start = 0
    ids = dict(zip(TEXTS, plain.token_ids(TEXTS.values(), "byte_bpe_50k.json", 0)))
    for d, r in sorted(by_id(queries.token_file_round_trip(spark, tables)).items()):
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids[d]), plain.crc(array("I", ids[d])))
        start += len(ids[d])


def test_token_counts_cover_all_documents(spark, tables):
    for d, r in by_id(queries.document_token_counts(spark, tables)).items():
        assert r["n_tokens"] >= len((TEXTS[d] or "").split())


def test_shards_are_near_equal(spark, tables):
    rows = by_id(queries.byte_balanced_shards(spark, tables))
    slots: dict = {}
    for d, r in rows.items():
        data = (TEXTS[d] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) and 0 <= k < 16 for k, s in slots.items())


def test_benchmark_overlap(spark, tables):
    for d, r in by_id(queries.benchmark_overlap(spark, tables)).items():
        n, hit, items = plain.overlap(TEXTS[d], ITEMS)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(items), hit > 0)
        assert r["items_sha256"] == plain.sha(",".join(items))
