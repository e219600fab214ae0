"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is the smallest id reachable.

    Each round takes the smallest label among an id's neighbours and then the label of
    that label, so labels travel twice as far every round. Rounds are written to the
    shared folder; nothing but the count of changed labels reaches the driver.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component"))
    labels = saved(labels, "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"], "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        target = lower.select(F.col("id").alias("component"), F.col("component").alias("further"))
        jumped = lower.join(target, "component", "left").select("id", "old", F.least("component", "further").alias("component"))
        labels = saved(jumped, "labels")
        if labels.filter("component < old").isEmpty():
            return labels.select("id", "component")
