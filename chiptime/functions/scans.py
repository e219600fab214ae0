"""Scan-level rules: route correction and the gold timeline element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_route(scanned_route: Column, registered_route: Column) -> Column:
    """The route of the checkpoint scanned wins; the registered route is the fallback."""
    return F.coalesce(scanned_route, registered_route)


def route_mismatch(scanned_route: Column, registered_route: Column) -> Column:
    """True only when both routes are known and differ; never null."""
    return F.coalesce(scanned_route != registered_route, F.lit(False))


def checkpoint_element(checkpoint_id: Column, checkpoint_at: Column) -> Column:
    """One gold timeline element: ``{checkpointId, checkpointAt}``."""
    return F.struct(checkpoint_id.alias("checkpointId"), checkpoint_at.alias("checkpointAt"))
