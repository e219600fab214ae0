"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# A lookup side with at most this many rows is broadcast to every task; larger
# sides fall back to a shuffle join chosen by Spark (sort-merge, with adaptive
# skew handling).
BROADCAST_ROW_LIMIT = 200_000


def lookup_tables_fit(*tables: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when every table holds at most ``max_rows`` rows (one counting job).

    Dimensions derived from such tables by filters and lookups are no larger,
    so they can be broadcast without checking each of them again.
    """
    parts = [t.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")) for t in tables]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.agg(F.max("n")).first()[0] <= max_rows


def hint_broadcast(df: DataFrame, allowed: bool) -> DataFrame:
    """Broadcast ``df`` when its size bound has been checked; otherwise let Spark choose.

    Without a hint Spark still broadcasts sides its statistics or adaptive
    execution show to be small, and shuffles the rest.
    """
    return F.broadcast(df) if allowed else df


# A key holding more than this share of a table's rows is joined separately;
# there can be at most 1 / HOT_KEY_SHARE such keys.
HOT_KEY_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, min_rows: int = 1) -> list:
    """Values of ``key`` held by more than ``share`` of the non-null rows (and ``min_rows``).

    One job over the key column alone, combined map-side: it brings the
    ``1 / share`` most frequent values to the driver, and no more can qualify.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    seen = Observation()
    top = counts.observe(seen, F.sum("_n").alias("total")).orderBy(F.desc("_n")).limit(math.ceil(1 / share)).collect()
    limit = max(share * (seen.get["total"] or 0), min_rows) if top else 0
    return [r[key] for r in top if r["_n"] > limit]


def join_splitting_hot_keys(
    big: DataFrame,
    dim: DataFrame,
    big_key: str,
    dim_key: str,
    how: str = "inner",
    share: float = HOT_KEY_SHARE,
    min_rows: int = 1,
) -> DataFrame:
    """Equi-join a large table to a dimension, sending rows of hot keys apart.

    Rows whose key holds more than ``share`` of the table would all meet in
    one shuffle partition; instead they are joined to a broadcast of just
    those keys' dimension rows, and the other rows take the ordinary shuffle
    join. ``how`` is 'inner' or 'left' (rows of ``big`` are kept whole).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(big, big_key, share, min_rows)
    if how == "left":  # rows without a key match nothing, and need not meet in one partition to find out
        unmatched = big.filter(F.col(big_key).isNull()).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema])
        keyed = big.filter(F.col(big_key).isNotNull())
        return _join_split(keyed, dim, big_key, dim_key, how, hot).unionByName(unmatched)
    return _join_split(big, dim, big_key, dim_key, how, hot)


def _join_split(big: DataFrame, dim: DataFrame, big_key: str, dim_key: str, how: str, hot: list) -> DataFrame:
    if not hot:
        return join_on_keys(big, dim, big_key, dim_key, how)
    is_hot = F.col(big_key).isin(hot)
    hot_rows = big.filter(F.coalesce(is_hot, F.lit(False)))
    cold_rows = big.filter(~F.coalesce(is_hot, F.lit(False)))
    hot_dim = F.broadcast(dim.filter(F.col(dim_key).isin(hot)))
    hot_part = join_on_keys(hot_rows, hot_dim, big_key, dim_key, how)
    return hot_part.unionByName(join_on_keys(cold_rows, dim, big_key, dim_key, how))


def join_on_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on differently named keys, keeping both key columns."""
    return left.join(right, left[left_key] == right[right_key], how)
