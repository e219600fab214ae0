"""The reconciliation pipeline over one event's tables.

``RaceData`` bundles the six input tables and builds the shared steps once:
checkpoint and runner dimensions, normalized scans from each source, the
priority deduplication and the roster-completed silver scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiptime.operators.dimensions import checkpoint_dim, filter_route, runner_dim
from chiptime.operators.joins import hint_broadcast, lookup_tables_fit
from chiptime.operators.normalize import (
    earliest_app_scans,
    earliest_sheet_scans,
    enrich_app_scans,
    enrich_sheet_scans,
    normalize_app_scans,
    normalize_sheet_scans,
    sheet_scan_candidates,
)
from chiptime.operators.reconcile import complete_roster, correction_audit, dedup_by_priority, union_sources
from chiptime.operators.timeline import gold_timeline
from chiptime.settings import DEFAULT_EVENT, EventSettings, SheetSpec, normalize_route_arg
from chiptime.sources.tables import RACE_TABLES, read_tables


class RaceData:
    """Input tables of one event and the steps derived from them.

    Tables are ``routes``, ``stages``, ``tag_places``, ``runners``,
    ``checkins`` and ``sheet_times``. Everything returned is a lazy DataFrame.
    The only eager step is one small counting job that checks the lookup
    tables (routes, stages, tag places) are small enough to broadcast; the
    dimensions derived from them are then broadcast to every task, while the
    roster and the scans, which grow with the event, are always shuffled.
    """

    def __init__(self, tables: dict[str, DataFrame], event: EventSettings = DEFAULT_EVENT):
        missing = [t for t in RACE_TABLES if t not in tables]
        if missing:
            raise ValueError(f"missing tables: {', '.join(missing)}")
        self.tables = dict(tables)
        self.event = event

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, event: EventSettings = DEFAULT_EVENT) -> "RaceData":
        return cls(read_tables(spark, root), event)

    def with_cached_dimensions(self) -> "RaceData":
        """The same event with the roster and checkpoints persisted for repeated use.

        Call ``release`` when done.
        """
        other = RaceData(self.tables, self.event)
        other.__dict__["small_lookups"] = self.small_lookups
        other.__dict__["roster"] = self.roster.persist()
        other.__dict__["checkpoints"] = self.checkpoints.persist()
        return other

    def with_cached_scans(self) -> "RaceData":
        """The same event with each runner's earliest app scans persisted, which the runs of all routes share.

        Call ``release`` when done.
        """
        other = RaceData(self.tables, self.event)
        other.__dict__["small_lookups"] = self.small_lookups
        other.__dict__["earliest_app"] = self.earliest_app.persist()
        return other

    def release(self) -> None:
        """Drop persisted dimensions and scans (no-op for ones that were never persisted)."""
        for name in ("roster", "checkpoints", "earliest_app"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def with_checkins(self, checkins: DataFrame) -> "RaceData":
        """The same event with another set of app scans."""
        tables = dict(self.tables)
        tables["checkins"] = checkins
        return RaceData(tables, self.event)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    @cached_property
    def small_lookups(self) -> bool:
        """Whether routes, stages and tag places are all small enough to broadcast."""
        return lookup_tables_fit(self.routes, self.stages, self.tag_places)

    @cached_property
    def checkpoints(self) -> DataFrame:
        return checkpoint_dim(self.stages, self.routes, self.small_lookups)

    @cached_property
    def roster(self) -> DataFrame:
        return runner_dim(self.runners, self.routes, self.small_lookups)

    def sheet_specs(self, route: str = "ALL") -> tuple[SheetSpec, ...]:
        return self.event.sheets_for(route)

    # -- scan rows from each source -------------------------------------------------

    def app_scans(self) -> DataFrame:
        """Every app scan of a known runner (repeats kept)."""
        return normalize_app_scans(self.checkins, self.roster, self.checkpoints, self.small_lookups, self.event.app_priority)

    def sheet_scans(
        self,
        route: str = "ALL",
        strict: bool = False,
        match: str = "route",
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Every readable row of the route's sheets as scan rows."""
        return normalize_sheet_scans(
            self.sheet_times, self.tag_places, self.roster, self.checkpoints,
            self.event, self.sheet_specs(route), strict, match, keep, self.small_lookups,
        )

    def sheet_rows(self, strict: bool = False) -> DataFrame:
        """Every readable sheet row with a known place, runner or not: workbook, sheet, rowNumber, BIB, Tag, checkpoint_id, scannedAt.

        ``checkpoint_id`` is the place's checkpoint on the sheet's route, or null.
        """
        keep = ("workbook", "sheet", "rowNumber", "Tag")
        rows = sheet_scan_candidates(self.sheet_times, self.tag_places, self.event, strict=strict, keep=keep, broadcast=self.small_lookups)
        places = self.checkpoints.groupBy(F.col("checkpoint_route").alias("sheet_route"), F.col("place_key").alias("place")).agg(F.min("checkpoint_id").alias("checkpoint_id"))
        found = rows.join(hint_broadcast(places, self.small_lookups), ["sheet_route", "place"], "left")
        return found.select("workbook", "sheet", "rowNumber", "BIB", "Tag", "checkpoint_id", "scannedAt")

    def all_scans(self, route: str = "ALL") -> DataFrame:
        """Bag union of app scans and the route's sheet scans."""
        return union_sources(self.app_scans(), self.sheet_scans(route))

    # -- deduplication and silver ---------------------------------------------------

    @cached_property
    def earliest_app(self) -> DataFrame:
        """The earliest app scan of every known runner at each checkpoint, as scan rows."""
        return enrich_app_scans(earliest_app_scans(self.checkins), self.roster, self.checkpoints, self.event.app_priority, self.small_lookups)

    def deduped(self, route: str = "ALL", match: str = "route", strict: bool = False) -> DataFrame:
        """One scan row per (runner, checkpoint) by source priority.

        Each source is first reduced to its earliest scan per key, the only
        row of that source that can win; that keeps the shuffles small and
        lets hot keys combine map-side. The app side leaves its roster join
        hash-partitioned by runner; the (small, reduced) sheet side is
        repartitioned the same way, so the union keeps that partitioning and
        neither the priority window nor the roster completion that follows
        needs another shuffle of the scan rows.
        """
        b = self.small_lookups
        cands = sheet_scan_candidates(
            self.sheet_times, self.tag_places, self.event, self.sheet_specs(route), strict, broadcast=b
        )
        sheet = enrich_sheet_scans(earliest_sheet_scans(cands), self.roster, self.checkpoints, match, broadcast=b)
        return dedup_by_priority(union_sources(self.earliest_app, sheet.repartition("runner_id")))

    def corrections(self, route: str = "ALL", match: str = "route") -> DataFrame:
        """Correction audit of a run of ``route`` (its sheets only)."""
        return correction_audit(self.deduped(route, match))

    def reconciled(self, route: str = "ALL", match: str = "route") -> DataFrame:
        """Silver scans of every route, using the sheets of ``route``."""
        return complete_roster(self.deduped(route, match), self.roster)

    def silver(self, route: str = "ALL", match: str = "route") -> dict[str, DataFrame]:
        """Silver tables of a run of ``route``: runners, checkpoints, checkins.

        Scans are filtered on the corrected route after roster completion, so
        a runner seen only on another route has no row here.
        """
        r = normalize_route_arg(route, self.event)
        return {
            "runners": filter_route(self.roster, "route", r, self.event),
            "checkpoints": filter_route(self.checkpoints, "checkpoint_route", r, self.event),
            "checkins": filter_route(self.reconciled(r), "corrected_route", r, self.event),
        }

    def gold(self, route: str = "ALL") -> DataFrame:
        """Gold timelines from the silver scans of ``route``."""
        return gold_timeline(self.silver(route)["checkins"], self.event)


def routes_of(route: str, event: EventSettings = DEFAULT_EVENT) -> tuple[str, ...]:
    """Routes published by a run: the route itself, or every sheet route for ALL."""
    r = normalize_route_arg(route, event)
    return event.routes if r == "ALL" else (r,)
