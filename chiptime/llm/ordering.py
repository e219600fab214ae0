"""Places and running sums in a global order, without gathering the rows in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chiptime.llm.storage import saved

_AT, _UPTO, _PART = "_at", "_upto", "_part"


def in_order(rows: DataFrame, order: Sequence[Column], amount: str | None = None) -> DataFrame:
    """``rows`` with ``place``, the number of rows before each in ``order``, from 0.

    With ``amount``, the name of a long column, ``before`` is its sum over those rows.
    Rows that are equal in ``order`` are dealt over several tasks too; which of them
    comes first is open. Each task numbers its own range, and one row for each of them
    says what lies before it.
    """
    keys = [*order, F.col(_AT)]
    ranged = rows.withColumn(_AT, F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn(_AT, F.monotonically_increasing_id()).withColumn(_UPTO, F.col(amount) if amount else F.lit(0).cast("long"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            upto = total + np.cumsum(batch.column(_UPTO).to_numpy())
            yield batch.set_column(batch.num_columns - 1, _UPTO, pa.array(upto, pa.int64()))
            total = int(upto[-1]) if len(upto) else total

    stored = saved(ranged.mapInArrow(summed, ranged.schema) if amount else ranged, "in-order")
    stored = stored.withColumn(_PART, F.shiftright(_AT, 33))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.max(_UPTO).alias("sum"))
    parts = parts.select(_PART, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("n", "sum")))
    place = F.col("_n") + F.col(_AT).bitwiseAND(F.lit((1 << 33) - 1))
    more = [(F.col("_sum") + F.col(_UPTO) - F.col(amount)).alias("before")] if amount else []
    return stored.join(F.broadcast(parts), _PART).select(*rows.columns, place.alias("place"), *more)
