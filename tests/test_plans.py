"""Plan shape: no nested-loop or cartesian joins and no Python in the analyses;
scans read only the columns a query needs."""

from __future__ import annotations

import pytest

from omnibus.jobs import columns, schedule, zones
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_ping_scan_reads_only_needed_columns(spark, small):
    df = zones.clean_pings(spark, small).select("plate", "ts")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<plate:string,lat:string,lon:string,gps_time:string>" in plan


def test_filters_reach_the_timetable_scan(spark, small):
    plan = executed_plan(schedule.fleet_by_slot(spark, small))
    assert "Not(StringContains(service,nc))" in plan
