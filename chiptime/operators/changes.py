"""What differs between two versions of the published timelines or of the silver scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def timeline_changes(published: DataFrame, current: DataFrame) -> DataFrame:
    """Documents (route, bib, checkpoints) that are new, changed or withdrawn; equal ones are left out.

    ``checkpoints`` are the current ones, null for a withdrawn document. A null route or
    bib matches a null.
    """
    old = published.select(F.col("route").alias("old_route"), F.col("bib").alias("old_bib"), F.col("checkpoints").alias("old"), F.lit(True).alias("was"))
    new = current.select("route", "bib", "checkpoints", F.lit(True).alias("is"))
    same = F.col("route").eqNullSafe(F.col("old_route")) & F.col("bib").eqNullSafe(F.col("old_bib"))
    change = F.when(F.col("was").isNull(), "new").when(F.col("is").isNull(), "withdrawn").when(~F.col("checkpoints").eqNullSafe(F.col("old")), "changed")
    key = [F.when(F.col("is").isNull(), F.col(f"old_{k}")).otherwise(F.col(k)).alias(k) for k in ("route", "bib")]
    return new.join(old, same, "full_outer").select(*key, change.alias("change"), "checkpoints").filter("change is not null")


def passage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Runner and checkpoint pairs of silver scans that are gained, lost or timed differently."""
    def pairs(silver: DataFrame, name: str) -> DataFrame:
        return silver.filter("checkpoint_id is not null").select(
            "runner_id", "checkpoint_id", F.col("bibNumber").alias(f"bib_{name}"), F.col("scannedAt").alias(f"{name}_at"), F.lit(True).alias(f"in_{name}")
        )

    both = pairs(before, "old").join(pairs(after, "new"), ["runner_id", "checkpoint_id"], "full_outer")
    changed = both.filter(~(F.col("in_old").eqNullSafe(F.col("in_new")) & F.col("old_at").eqNullSafe(F.col("new_at"))))
    return changed.select("runner_id", F.coalesce("bib_old", "bib_new").alias("bibNumber"), "checkpoint_id", "old_at", "new_at")


def repair_sheet_times(sheet_times: DataFrame) -> DataFrame:
    """Sheet rows with slips of writing put right: outer spaces, ``.0`` behind a bib, small letters in tags, a colon in times.

    Repairing repaired rows changes nothing; other text and nulls stay as they are.
    """
    bib, tag, time = (F.btrim(F.col(c), F.lit(" ")) for c in ("BIB", "Tag", "Time"))
    return sheet_times.withColumns({
        "BIB": F.regexp_replace(bib, r"^([0-9]+)\.0\z", "$1"),
        "Tag": F.translate(tag, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "Time": F.regexp_replace(time, r"^([0-9]{1,2}):([0-9]{2})\z", "$1.$2"),
    })
