"""Join helpers: hot keys are split off without changing the result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chiptime.operators.joins import hot_keys, join_splitting_hot_keys, lookup_tables_fit
from tests.compare import assert_same_bag, spark_rows


@pytest.fixture()
def skewed(spark):
    # made-up scans: key "hot" holds half the rows, plus nulls and keys missing from the dimension
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 40}", i) for i in range(450)] + [(None, i) for i in range(50)]
    big = spark.createDataFrame(rows, "k string, v int")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"name{i}") for i in range(30)], "dk string, name string")
    return big, dim


def test_hot_keys_are_bounded_and_found(skewed):
    big, _ = skewed
    # 950 non-null rows: at 1% every key with more than 9.5 rows is hot (each k* key has 11 or 12)
    assert set(hot_keys(big, "k", share=0.01)) == {"hot"} | {f"k{i}" for i in range(40)}
    assert hot_keys(big, "k", share=0.4) == ["hot"]
    assert hot_keys(big, "k", share=0.9) == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(skewed, how):
    big, dim = skewed
    plain = big.join(dim, F.col("k") == F.col("dk"), how)
    split = join_splitting_hot_keys(big, dim, "k", "dk", how, share=0.1)
    assert_same_bag(spark_rows(split), spark_rows(plain), how)


def test_lookup_tables_fit(spark):
    small = spark.range(10)
    assert lookup_tables_fit(small, small, max_rows=10)
    assert not lookup_tables_fit(small, spark.range(11), max_rows=10)
