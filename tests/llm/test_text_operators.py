"""The text operators against plain Python versions, on small rows with odd cases.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chiptime.llm import licenses, near_duplicates, packing, personal_data, token_counts, token_files
from chiptime.llm.components import connected_components
from chiptime.llm.decontamination import find_contamination, hit_words
from chiptime.llm.language import identify_languages, learn_dictionaries
from chiptime.llm.licenses import PHRASES, scan_licenses
from chiptime.llm.quality import rate_quality
from chiptime.llm.sharding import assign_shards, write_shards
from chiptime.llm.tokens import TextEncoder, tokenizer_path
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard string"
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old wall near the river".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(PROSE) + str(r.randint(0, 40)) for _ in range(n))


LONG = prose(99, 30_000)
TEXTS = [
    None, "", " \n\t ", "one", "It's 'single' use's", "Ünïcode ΣΑΣ İstanbul 漢字 😀 é", prose(1, 60), prose(1, 60), prose(1, 58) + " changed words",
    "under the MIT License, and again: under the mit license", "Apache License, Version 2.0\nsame line\nsame line", "CC BY-NC 4.0",
    "write to a.b@mail.example.com or 10.20.30.40, card 4111 1111 1111 1111, call +1 (555) 010-9999 now", "999.1.1.1 1.2.3.4.5.6.7.8 a@b a@b.c@d.e +1 2",
    "password=abc123def456 and password: changeme", LONG, LONG + " tail", "a b a b a b a b a b # * |",
]
ROWS = [(i, t, "en", "src", "x", "y") for i, t in enumerate(TEXTS)] + [(100, prose(5, 40), None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer(name):
    encoder = TextEncoder(tokenizer_path(name))
    r = random.Random(3)
    odd = ["".join(r.choice("ab éÀß×÷Z9(~'s\n\t\x01\x85 ́İΣ<|endoftext|>") for _ in range(r.randint(0, 15))) for _ in range(4000)]
    latin = ["".join(r.choice("ab éÀßZ9(~.,\n ") for _ in range(r.randint(0, 15))) for _ in range(4000)]
    texts = odd + latin + [t for t in TEXTS[:-3] if t]
    want = plain.token_ids(texts, name, 0)
    assert [x for x in encoder.encode(texts)] == [w[:-1].tobytes() for w in want]


def test_first_fit_decreasing_equals_scan():
    r = np.random.default_rng(1)
    lengths = r.integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= lengths[i]


def test_packing_holds_every_token_once(docs, none):
    path = tokenizer_path("word_bpe_49k.json")
    want = dict(zip([r[0] for r in ROWS], plain.token_ids([r[1] for r in ROWS], "word_bpe_49k.json", 2)))
    rows = packing.piece_digests(packing.pack_documents(docs, path, 2, capacity=512)).collect()
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(want[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())
        assert r["doc_tokens"] == len(want[r["doc_id"]])
    assert sum(r["length"] for r in rows) == sum(map(len, want.values()))
    ends: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 512
    assert packing.pack_documents(none, path, 2).count() == 0


def test_copies_spread_over_the_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    copies = spark.createDataFrame([(None, "the same text")] * 200, "doc_id long, text string")
    rows = packing.piece_digests(packing.pack_documents(copies, tokenizer_path("word_bpe_49k.json"), 2)).collect()
    groups = [r["sequence_id"] >> 32 for r in rows]
    assert len(groups) == 200 and max(map(groups.count, groups)) <= 50


def test_personal_data(docs, none):
    for r in personal_data.find_personal_data(docs).collect():
        spans = [tuple(s) for s in r["spans"]]
        text = dict((x[0], x[1]) for x in ROWS)[r["doc_id"]]
        assert [s for s in spans if s[0] in personal_data.BASE_KINDS] == plain.fixed_spans(text)
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[12]["text"] == "write to <email> or <ip>, card <card>, call <phone> now"
    assert masked[0]["text"] is None and masked[12]["shard"] == "y"
    assert personal_data.find_personal_data(none).count() == 0


def test_secrets_and_names_are_masked_whole():
    every = personal_data.SpanModel(np.eye(len(personal_data._features("name/+0+0+0/000")))[0], {})
    token = "eyJhbGci" + "aB3.x_9-" * 100  # made up, as long as a signed web token
    for text, want in [
        (f"token={token} end", "token=<secret> end"),
        (f"token={token}/4111111111111111/{token} end", "token=<secret> end"),
        ("by Maria García, Peter Müller and Dr. Élodie.", "by <name>, <name> and <name>."),
        ("by Maria Garci\u0301a, Anna Łukasz and Paul Smith2", "by <name>, <name> and Paul Smith2"),
        ("password: a.b@mail.example.com", "password: <email>"),
    ]:
        assert personal_data.mask(text, personal_data.spans_of(text, every)) == want


def test_reliable_labelers_are_found():
    signs = ["email/+1+1+1/000", "email/-1-1+1/000", "email/+1+1-1/000", "email/-1-1-1/000"]
    chance, likely = personal_data.reliabilities(signs, np.array([50.0, 45.0, 45.0, 50.0]))
    assert likely[0] > 0.9 and likely[2] > 0.9 and likely[1] < 0.1  # the third labeler votes at random
    assert chance[0, 1, 2] > 0.9 > chance[2, 1, 2]


def test_secrets_are_found_among_other_kinds(spark):
    """Trained on mixed kinds, of which secrets are rare and always get the same votes."""
    r = random.Random(4)
    rows = [(i, f"write to user{i}@mail.example.com or call +1 555 010 {1000 + i}, host 10.0.{i % 250}.7, version 1.2.3.{i % 250}") for i in range(400)]
    keys = {1000 + i: "".join(r.choice("0123456789abcdef") for _ in range(40)) for i in range(12)}
    rows += [(i, f'{prose(i, 30)} token = "{key}" and more') for i, key in keys.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert all('token = "<secret>" and more' in masked[i] for i in keys)


def test_many_spans_take_time_in_proportion():
    text = "call 555-010-1234 or a@b.example.com, " * 20_000
    assert len(personal_data.candidates(text)) == 40_000


@pytest.mark.parametrize("stretch", [3, 4096])
def test_licenses(docs, none, monkeypatch, stretch):
    monkeypatch.setattr(licenses, "STRETCH", stretch)
    text = {r[0]: r[1] for r in ROWS}
    for r in scan_licenses(docs).collect():
        n, places, labels = plain.phrase_places(text[r["doc_id"]], PHRASES)
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (n, len(places), ",".join(labels))
        assert (r["first_word"], r["last_word"]) == ((places[0], places[-1]) if places else (None, None))
        assert 0 <= r["score"] <= 1
    assert scan_licenses(none).count() == 0


def test_notice_needs_most_of_its_words(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    words = notice.split()
    rows = [(1, "x " * 50 + " ".join(words[:-2]) + " y" * 50), (2, " ".join(words[:8])), (3, notice)]
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "mit", 2: "", 3: "mit"}


def test_notices_equal_a_plain_search(spark, monkeypatch):
    """Notices with missing, added and repeated words, wherever they stand in a text."""
    monkeypatch.setattr(licenses, "STRETCH", 16)
    r = random.Random(4)
    notices = licenses.NOTICES
    sets = [(set(plain.alnum_words(n)), label) for n, label in notices.items()]
    reach = max(len(plain.alnum_words(n)) for n in [*notices, *PHRASES])
    rows = []
    for i in range(150):
        words = plain.alnum_words(r.choice(list(notices)))
        words = [w for w in words if r.random() > 0.15 * (i % 3)] + ["redistribution"] * r.randint(0, 3)
        rows.append((i, " ".join(["pad"] * r.randint(0, 40) + words + ["the", "of"] * r.randint(0, 20))))
    rows.append((150, "redistribution " * 9000))
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {}, notices).collect():
        words = rows[row["doc_id"]][1].split()
        # any window as long as the longest template that holds enough of a notice's words
        sure = {label for s, label in sets for a in range(min(len(words), 200)) if len(s & set(words[a : a + reach])) >= 0.8 * len(s)}
        able = {label for s, label in sets if len(s & set(words)) >= 0.8 * len(s)}
        got = set(row["labels"].split(",")) - {""}
        assert sure <= got <= able, row


def test_near_duplicates(spark, docs, none):
    base = prose(7, 300).split()
    copies = []
    for i in range(60):  # a chain of edits, so that not every member is close to every other
        base[(i * 5) % 300] = f"edit{i}"
        copies.append((1000 + i, " ".join(base)))
    rows = [(r[0], r[1]) for r in ROWS] + copies + [(2000 + i, prose(1, 60)) for i in range(30)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = plain.components(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_bit_estimate_is_close(spark):
    r = np.random.default_rng(2)
    a = r.integers(0, 1 << 32, (1, 128), dtype=np.uint64).astype(np.uint32)
    b = np.where(np.arange(128) < 96, a, a ^ np.uint32(1))
    x, y = (near_duplicates.pack_low_bits(m)[0].tolist() for m in (a, b))
    row = spark.createDataFrame([(x, y)], "x array<long>, y array<long>").select(near_duplicates.estimated_similarity("x", "y")).first()
    assert row[0] == pytest.approx((0.75 - 1 / 16) / (15 / 16))


def test_odd_places_never_overstate_the_difference(spark):
    r = np.random.default_rng(3)
    pool = r.integers(0, 1 << 63, 6000, dtype=np.uint64)
    sets = [np.sort(r.choice(pool, n, replace=False)) for n in (1, 2, 40, 41, 900, 3000, 5999, 6000)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    odd = near_duplicates.odd_places(np.concatenate(sets), first).tolist()
    rows = [(i, j, odd[i], odd[j]) for i in range(len(sets)) for j in range(len(sets))]
    pairs = spark.createDataFrame(rows, "i int, j int, x array<long>, y array<long>")
    for i, j, differ in pairs.select("i", "j", near_duplicates.differing_places("x", "y")).collect():
        apart = len(np.setxor1d(sets[i], sets[j]))
        assert differ <= apart and (differ > 0 or apart % 2 == 0)


def test_rare_shingles_bring_all_similar_texts_together(spark):
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(90)]
    texts = []
    for i in range(300):  # a shared passage and more or less text of their own; every third is a changed copy of the one before
        words = passage[: draw.randint(40, 90)] + [f"w{i}x{j}" for j in range(draw.randint(0, 60))]
        if i % 3 == 2:
            words = texts[-1].split()
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = f"c{i}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    members = rows.select(F.col("row").alias("id"), (F.col("row") % 7).alias("component"))
    found = {tuple(r) for r in near_duplicates._sharing_rare_shingles(members, rows, 75).collect()}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    linked = {(a, b) for b in range(300) for a in range(b) if a % 7 != b % 7 and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(linked) > 100 and linked <= found


def test_texts_with_a_common_passage_do_not_meet(spark):
    passage = " ".join(f"p{i}" for i in range(80))
    texts = [(i, passage + " " + " ".join(f"w{i}x{j}" for j in range(20))) for i in range(300)]
    rows = spark.createDataFrame(texts, "row long, text string")
    members = rows.select(F.col("row").alias("id"), F.col("row").alias("component"))
    assert near_duplicates._sharing_rare_shingles(members, rows, 75).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    assert {r["id"]: r["component"] for r in connected_components(links).collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_quality(spark, docs, none):
    text = {r[0]: r[1] for r in ROWS}
    for r in rate_quality(docs).collect():
        assert tuple(r[1:6]) == plain.quality_counts(text[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    rows = [(i, prose(i, 80), "en", "s") for i in range(300)] + [(900 + i, "!! ".join(prose(i, 80).upper().split()), "en", "s") for i in range(20)]
    kept = {r["doc_id"] for r in rate_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert len(kept & set(range(300))) >= 297 and not kept & set(range(900, 920))
    assert rate_quality(none).count() == 0


def test_small_groups_are_judged_by_larger_ones(spark):
    odd = [(900 + i, "!! ".join(prose(i, 80).upper().split()), lang, "small") for i, lang in enumerate(["en", "en", "en", "xx", "xx"])]
    good = [(i, prose(i, 80), "en", "large") for i in range(300)] + [(500, prose(500, 80), "en", "small"), (501, prose(501, 80), "xx", "small")]
    found = rate_quality(spark.createDataFrame(good + odd, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in found.filter("kept").collect()}
    assert {500, 501} <= kept and not kept & set(range(900, 905))


def test_languages(spark, none):
    words = {"aa": "kalo meri tuna pesi hovu rami", "bb": "strch glomp vrast dring plesk zwint"}

    def text(lang, seed):
        r = random.Random(seed)
        return " ".join(r.choice(words[lang].split()) + r.choice(words[lang].split()) for _ in range(30))

    known = [(i, text(lang, i), lang) for i in range(40) for lang in words]
    model = learn_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    unseen = [(i, text(lang, i), lang) for i in range(100, 130) for lang in words] + [(1, None, "aa"), (2, "12 + 3", "aa")]
    got = identify_languages(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model).collect()
    assert [r["lang_pred"] for r in got] == [u[2] for u in unseen[:-2]] + ["und", "und"]
    assert all(0 <= r["score"] <= 1 for r in got) and not got[-1]["accepted"]
    assert learn_dictionaries(none) == {} and identify_languages(none, {}).count() == 0


@pytest.mark.parametrize("width", [1, 5, 8, 15, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_files.unpack_bits(packed, width, 0, 1001) == ids).all()
    assert (token_files.unpack_bits(packed, width, 333, 70) == ids[333:403]).all()


def test_token_files_round_trip(spark, docs, none, scratch):
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), 0)
    rows, start = sorted(ROWS), 0
    got = {r["doc_id"]: r for r in token_files.token_file_digests(spark, path).collect()}
    for row, ids in zip(rows, plain.token_ids([r[1] for r in rows], "byte_bpe_50k.json", 0)):
        assert tuple(got[row[0]]) == (row[0], start, len(ids), plain.crc(ids))
        if row[0] == 6:
            one = token_files.read_token_files(spark, path, doc_id=6).collect()
            assert [(r["start"], r["ids"]) for r in one] == [(start, list(ids))]
        start += len(ids)
    token_files.write_token_files(none, path + "0", tokenizer_path("byte_bpe_50k.json"), 0)
    assert token_files.token_file_digests(spark, path + "0").count() == 0


def test_token_counts_equal_full_search(docs, none):
    path = tokenizer_path("piece_bpe_32k.model")
    scores = token_counts.piece_scores(path)
    trie = token_counts.WordTrie(scores)

    def best(word):  # every split, from the left
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(table[end - 1][0] + n * trie.byte, table[end - 1][1] + n)]
            options += [(table[b][0] + scores[word[b:end]], table[b][1] + 1) for b in range(end) if word[b:end] in scores]
            table.append(max(options, key=lambda o: o[0]))
        return table[-1]

    for word in ["▁the", "▁theatre", "▁theatres", "▁漢字😀", "▁" + "internationalisation" * 4, "▁the"]:
        trie.add(word)
        node = 0
        for char in word:
            node = trie.children[node, char]
        assert trie.score[node] == pytest.approx(best(word)[0])
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path).collect()}
    assert (got[0]["n_words"], got[0]["n_tokens"], got[3]["n_words"]) == (0, 0, 1)
    assert got[6]["n_tokens"] == sum(trie.add("▁" + w) for w in TEXTS[6].split())
    assert token_counts.count_tokens(none, path).count() == 0


def test_shards(spark, docs, none, scratch):
    many = spark.createDataFrame([(i, prose(i, 1 + i % 50)) for i in range(500)], "doc_id long, text string")
    rows = sorted(assign_shards(many, 8).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    size = {s: [r for r in rows if r["shard"] == s] for s in range(8)}
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for part in size.values():
        assert [r["slot"] for r in part] == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - total / 8) <= largest
    assert assign_shards(none).count() == 0
    write_shards(many, scratch + "/shards", 8)
    written = spark.read.parquet(scratch + "/shards").select("doc_id", "shard").collect()
    assert sorted((r[0], r[1]) for r in written) == [(r["doc_id"], r["shard"]) for r in rows]


def test_copies_are_written_to_the_shards_they_are_placed_in(spark, scratch):
    copies = spark.createDataFrame([(None, "the same text", "mine")] * 800, "doc_id long, text string, shard string")
    assert write_shards(copies, scratch + "/copies", 8) == "shard_"
    written = spark.read.parquet(scratch + "/copies")
    assert {r["shard_"]: r["count"] for r in written.groupBy("shard_").count().collect()} == {s: 100 for s in range(8)}
    assert written.filter("shard = 'mine'").count() == 800


def test_rows_that_share_an_id_are_grouped_by_their_own_text(spark):
    one, two = prose(1, 60), prose(2, 60)
    rows = [(5, one), (7, one), (7, two), (None, prose(3, 60)), (None, prose(3, 60)), (None, two)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (0, 0, True), (0, 7, False), (5, 5, True), (7, 5, False), (7, 7, True)]


def test_languages_are_learned_from_rows_that_repeat_or_have_no_id(spark):
    rows = [(None, f"kalo meri tuna {w}", "aa") for w in ("one", "two")] + [(3, "strch glomp " * 9000, "bb")] * 500
    found = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert b"one" in found["aa"] and b"two" in found["aa"] and len(found["bb"]) == 8192


def test_token_files_keep_rows_that_share_an_id(spark, scratch):
    rows = [(None, "a b"), (None, "a b"), (3, "c"), (3, None)] * 20
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/ids", tokenizer_path("byte_bpe_50k.json"), 0)
    found = sorted(token_files.token_file_digests(spark, scratch + "/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None] * 40 + [3] * 40
    assert [r["start"] for r in found][1:] == list(np.cumsum([r["n_tokens"] for r in found]))[:-1]


def test_long_words_are_counted_without_the_trie():
    trie = token_counts.WordTrie(token_counts.piece_scores(tokenizer_path("piece_bpe_32k.model")))
    for word in ("internationalisation" * 20, "漢字é" * 50, "ab" * 60):
        nodes = len(trie.score)
        found = trie.count([[word]])
        assert len(trie.score) == nodes and found == [trie.add("▁" + word)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_contamination(spark, docs, none, block_bytes):
    passage = TEXTS[6]
    items = [(1, passage), (2, passage), (3, "one"), (4, None), (None, passage), (5, "..."), (6, " ".join(passage.split()[20:29])), (7, LONG[500:700]), (8, "never seen here")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    text = {r[0]: r[1] for r in ROWS}
    known = [i for i in items if i[0] is not None]
    for r in find_contamination(docs, bench, block_bytes).withColumn("n_hit", hit_words()).collect():
        assert (r["n_words"], r["n_hit"], r["items"]) == plain.overlap(text[r["doc_id"]], known)
    assert find_contamination(docs, bench.limit(0)).filter("size(items) > 0").count() == 0
    assert find_contamination(none, bench).count() == 0


def test_contamination_keeps_rows_apart_in_several_passes(spark):
    one, two = prose(1, 40), prose(2, 40)
    bench = spark.createDataFrame([(1, one), (2, two)], "item_id long, text string")
    rows = [(None, one), (None, two), (7, one), (7, two), (7, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (1 << 24, 200):
        found = find_contamination(docs, bench, block_bytes).collect()
        assert sorted(((r["doc_id"] or 0, r["items"]) for r in found)) == [(0, ["1"]), (0, ["2"]), (7, ["1"]), (7, ["2"]), (7, ["2"])]
