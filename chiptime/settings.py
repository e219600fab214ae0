"""Event-level parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SheetSpec:
    """One station sheet: its sheet name, the route it times and its priority.

    A higher priority wins when two sources time the same runner at the same
    checkpoint; app scans have priority 0.
    """

    sheet: str
    route: str
    priority: int
    table: str


@dataclass(frozen=True)
class EventSettings:
    """Where and when the event runs, and how its sheets map to routes.

    ``event_day`` anchors the hand-written station clocks (``H.MM`` text), which
    are wall-clock times in ``zone``. Sheets are listed in the order their
    routes are published.
    """

    event_day: str = "2025-12-06"
    zone: str = "Asia/Bangkok"
    sheets: tuple[SheetSpec, ...] = field(
        default_factory=lambda: (
            SheetSpec("10k", "10KM", 1, "excel_10k"),
            SheetSpec("25k", "25KM", 2, "excel_25k"),
        )
    )
    app_priority: int = 0
    # bib of the roster entry staff use to test scanners; it runs no race
    test_tag_bib: int = 9999999

    @property
    def routes(self) -> tuple[str, ...]:
        """Route names that have a station sheet, in publication order."""
        return tuple(s.route for s in self.sheets)

    def sheets_for(self, route: str) -> tuple[SheetSpec, ...]:
        """Sheets read by a run of ``route`` ('ALL' reads every sheet)."""
        r = normalize_route_arg(route, self)
        if r == "ALL":
            return self.sheets
        return tuple(s for s in self.sheets if s.route == r)


DEFAULT_EVENT = EventSettings()


def normalize_route_arg(route: str, event: EventSettings = DEFAULT_EVENT) -> str:
    """Upper-case a route argument and check it is 'ALL' or a sheet route."""
    if route is None:
        raise ValueError("route must be one of ALL, " + ", ".join(event.routes))
    r = str(route).strip().upper()
    if r != "ALL" and r not in event.routes:
        raise ValueError(
            f"unknown route {route!r}; expected ALL or one of {', '.join(event.routes)}"
        )
    return r


def route_folder(route: str) -> str:
    """Folder name of a route under a layer root: the route lower-cased."""
    return route.lower()
