"""Checkpoint and runner dimensions, and the route filters applied to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chiptime.functions.text import bib_text, place_key
from chiptime.operators.joins import hint_broadcast
from chiptime.settings import DEFAULT_EVENT, EventSettings, normalize_route_arg


def checkpoint_stages(stages: DataFrame, kind: str = "checkpoint") -> DataFrame:
    """Stages whose type equals ``kind`` exactly ('Checkpoint' is not a checkpoint)."""
    return stages.filter(F.col("type") == F.lit(kind))


def route_names(routes: DataFrame, broadcast: bool = False) -> DataFrame:
    """Route id -> name lookup (broadcast when its size is known to be small)."""
    return hint_broadcast(routes.select(F.col("id").alias("route_id"), F.col("name").alias("route_name")), broadcast)


def checkpoint_dim(stages: DataFrame, routes: DataFrame, broadcast: bool = False) -> DataFrame:
    """Every checkpoint stage with its route name and place key.

    The route name is null when the stage's route is null or unknown. Stages
    naming the same place all stay: the place key is how spreadsheet tags find
    their checkpoint.
    """
    names = route_names(routes, broadcast)
    return (
        checkpoint_stages(stages)
        .join(names, F.col("route") == F.col("route_id"), "left")
        .select(
            F.col("id").alias("checkpoint_id"),
            F.col("route_name").alias("checkpoint_route"),
            F.col("sequenceOrder").cast("bigint").alias("sequenceOrder"),
            F.col("name").alias("checkpoint_name"),
            place_key("name").alias("place_key"),
        )
    )


def runner_dim(runners: DataFrame, routes: DataFrame, broadcast: bool = False) -> DataFrame:
    """Roster with the bib as text and the registered route's name."""
    names = route_names(routes, broadcast)
    return runners.join(names, F.col("route") == F.col("route_id"), "left").select(
        F.col("id").alias("runner_id"),
        bib_text("bibNumber").alias("bibNumber"),
        F.col("route_name").alias("route"),
    )


def filter_route(df: DataFrame, column: str, route: str, event: EventSettings = DEFAULT_EVENT) -> DataFrame:
    """Rows whose ``column`` equals a route of the event; every row for 'ALL'."""
    r = normalize_route_arg(route, event)
    if r == "ALL":
        return df
    return df.filter(F.col(column) == F.lit(r))


def orphan_route_refs(stages: DataFrame, runners: DataFrame, routes: DataFrame, broadcast: bool = False) -> DataFrame:
    """Stages and runners whose route is null or names no known route."""
    known = route_names(routes, broadcast).select("route_id")

    def orphans(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select("id", "route")
            .join(known, F.col("route") == F.col("route_id"), "left_anti")
            .select(F.lit(source).alias("source"), "id", "route")
        )

    return orphans(stages, "stages").unionByName(orphans(runners, "runners"))
