"""Roster summaries: ages and home towns of runners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chiptime.functions.people import EVENT_YEAR, age_group, age_in
from chiptime.functions.text import clean_town


def with_age(runners: DataFrame, year: int = EVENT_YEAR) -> DataFrame:
    """Runners with ``age`` in the event year added."""
    return runners.withColumn("age", age_in("birthYear", year))


def filter_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows with ``low < column < high`` (either bound may be omitted)."""
    cond: Column = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) < F.lit(high))
    return df.filter(cond)


def runners_older_than(runners: DataFrame, years: int = 25, year: int = EVENT_YEAR) -> DataFrame:
    """Runners older than ``years`` in the event year (null ages excluded)."""
    return filter_range(with_age(runners, year), "age", low=years).select("id", "name", "city", "age")


def age_groups(runners: DataFrame, adult_age: int = 18, year: int = EVENT_YEAR) -> DataFrame:
    """Adult flag and age-group label per runner."""
    aged = with_age(runners, year)
    return aged.select("id", "age", (F.col("age") >= adult_age).alias("is_adult"), age_group(F.col("age")).alias("age_group"))


def group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, mean and maximum of ``value`` per ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"), F.avg(value).alias(f"avg_{value}"), F.max(value).alias(f"max_{value}")
    )


def city_age_stats(runners: DataFrame, year: int = EVENT_YEAR) -> DataFrame:
    """Runners, mean age and oldest age per home town as stored."""
    return group_stats(with_age(runners, year), "city", "age")


def filtered_count(df: DataFrame, condition: Column, key: str) -> DataFrame:
    """Rows meeting ``condition``, counted per ``key``."""
    return df.filter(condition).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def adults_per_city(runners: DataFrame, adult_age: int = 18, year: int = EVENT_YEAR) -> DataFrame:
    """Runners over ``adult_age`` per home town as stored."""
    return filtered_count(with_age(runners, year), F.col("age") > adult_age, "city")


def clean_city_summary(runners: DataFrame, year: int = EVENT_YEAR, max_age: int = 120) -> DataFrame:
    """Runners and mean age per cleaned town, plausible ages only, largest towns first."""
    aged = filter_range(with_age(runners, year), "age", low=0, high=max_age)
    return (
        aged.withColumn("city", clean_town("city"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("user_count"), F.round(F.avg("age"), 1).alias("avg_age"))
        .orderBy(F.col("user_count").desc())
    )
