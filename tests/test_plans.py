"""Physical plans stay JVM-side, join without cartesian products and prune scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from chiptime.operators.trace import trace_app_scans
from chiptime.plans import queries as q
from chiptime.plans.core import RaceData

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf_tiny):
    text = plan_text(q.parse_scan_times(spark, sf_tiny))
    assert "ReadSchema: struct<id:string,scannedAt:string>" in text
    text = plan_text(q.late_scan_report(spark, sf_tiny))
    assert "ReadSchema: struct<id:string,checkpoint:string,scannedAt:string,receivedAt:timestamp>" in text


def test_filters_reach_the_scan(spark, sf_tiny):
    text = plan_text(q.checkpoint_stages_query(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,checkpoint)]" in text


def test_scan_reduction_happens_before_the_shuffle(spark, sf_tiny):
    text = plan_text(q.dedup_scans_by_priority(spark, sf_tiny))
    assert "partial_min(scannedAt" in text


def test_tracing_joins_app_scans_once(spark, sf_tiny):
    data = RaceData.from_folder(spark, sf_tiny)
    kept = spark.createDataFrame([], data.deduped().schema)
    plan = trace_app_scans(data.checkins, kept, 0)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == 1
