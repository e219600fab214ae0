"""Reconcile race-timing data from a scanning app and station spreadsheets.

The package lands raw inputs as Parquet with lineage (bronze), merges app
scans with hand-written station times into one row per runner and checkpoint
(silver) and publishes an ordered timeline per bib as JSON Lines (gold).

Everything is a DataFrame transformation that Spark plans and distributes:

* ``chiptime.functions``  -- Column -> Column helpers (clocks, place keys, notes)
* ``chiptime.operators``  -- DataFrame -> DataFrame steps (dimensions,
  normalization, deduplication, timelines, reports)
* ``chiptime.sources``    -- readers and writers (JSON, workbooks, CSV, layers)
* ``chiptime.plans``      -- composite jobs and named queries over a table folder
* ``chiptime.streaming``  -- Structured Streaming versions of the live jobs
"""

from chiptime.settings import EventSettings, DEFAULT_EVENT

__all__ = ["EventSettings", "DEFAULT_EVENT"]
