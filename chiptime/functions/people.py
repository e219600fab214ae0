"""Runner attributes derived from the roster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_YEAR = 2025


def age_in(birth_year: Column | str, year: int = EVENT_YEAR) -> Column:
    """Age reached in ``year``; null when the birth year is null."""
    b = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    return (F.lit(year) - b).cast("int")


def bucketize(value: Column, bounds: list, labels: list) -> Column:
    """Label of the first bound the value is below; the last label otherwise.

    ``labels`` has one more entry than ``bounds``. A null value is below no
    bound, so it gets the last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))


def age_group(age: Column) -> Column:
    """'young' under 30, 'middle' under 50, else 'senior' (null falls through)."""
    return bucketize(age, [30, 50], ["young", "middle", "senior"])
