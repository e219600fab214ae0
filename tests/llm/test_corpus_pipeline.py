"""The pipeline's filters on rows that repeat, share an id or have none. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["river", "stone", "winter", "garden", "letter", "window"]) + r.choice("abcdefgh") for _ in range(80))


A, B, C, D = map(prose, range(4))


def passed(spark, stage, rows, root=""):
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA).repartition(3)
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in out.collect())


def test_rows_without_a_language_go_alone(spark):
    good = [(1, A), (1, A), (2, B), (None, C), (None, C)]
    bad = [(2, "12 + 3"), (3, None), (None, "45"), (None, None)]
    assert passed(spark, corpus_pipeline.keep_known_languages, good + bad) == Counter(good)


def test_languages_are_learned_from_rows_without_ids(spark):
    rows = [(None, A), (None, B)]
    assert passed(spark, corpus_pipeline.keep_known_languages, rows) == Counter(rows)


def test_one_row_stays_of_each_group_of_copies(spark):
    near = A + " end"
    rows = [(None, A), (7, A), (5, near), (5, near), (5, B), (8, B), (None, C), (None, C), (None, C + " end"), (9, D)]
    got = passed(spark, corpus_pipeline.keep_one_of_each_group, rows)
    unnamed = [k for k in got if k[0] is None]
    assert len(unnamed) == 1 and unnamed[0][1].startswith(C)
    assert got == Counter([(5, near), (5, B), (9, D), *unnamed])


@pytest.fixture()
def benchmark(spark, scratch):
    spark.createDataFrame([(1, " ".join(A.split()[10:40]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_rows_with_benchmark_passages_go_alone(spark, benchmark):
    good = [(1, B), (1, B), (2, C), (None, D)]
    bad = [(2, A), (3, A), (3, A), (None, A)]
    assert passed(spark, corpus_pipeline.drop_benchmark_leaks, good + bad, benchmark) == Counter(good)
