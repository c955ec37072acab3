"""The reports' tables by value, their checks, and feeds that repeat or change."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from omnibus.jobs import empty_trips, performance, schedule, zones
from omnibus.operators.spatial import build_zones
from omnibus.plans import zones as Z
from omnibus.plans.empty_trips import MissingDistanceError
from omnibus.plans.schedule import CoverageError
from omnibus.plans.sql import load
from omnibus.sources.delimited import read_delimited, write_delimited
from omnibus.sources.tables import read_table
from tests.oracle import run_sql

LABELS = {1: "Laboral", 2: "Sábado", 3: "Domingo"}


def tables(spark, folder, *names):
    return [spark.read.parquet(os.path.join(folder, n)).collect() for n in names]


def sql_rows(name, folder, *columns):
    frame = run_sql(load(name), folder)
    return [tuple(x.date() if isinstance(x, dt.datetime) else x for x in r) for r in frame[list(columns)].itertuples(index=False)]


def name(sod):
    return f"t{sod // 3600:02d}{sod % 3600 // 60:02d}"


def changed_folder(small, scratch, table, df):
    """A folder with the small tables, one of them replaced."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for file in os.listdir(small):
        if file != f"{table}.parquet":
            os.symlink(os.path.join(small, file), os.path.join(folder, file))
    df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_capacity_crosstab(spark, small):
    whole = defaultdict(float)
    for r in schedule.allocated_capacity(spark, small).collect():
        whole[r.service, "IR"[r.direction - 1], r.day_type, name(r.slot_sod)] += r.capacity
    got = {(r.service, r.direction, r.day_type, c): r[c] for r in schedule.pivot_capacity(spark, small).collect() for c in r.asDict() if c[0] == "t" and r[c] is not None}
    assert got.keys() == whole.keys() and all(abs(got[k] - v) <= 0.5 + 1e-6 and got[k] == round(got[k]) for k, v in whole.items())


def test_a_second_feed_that_repeats_part_of_a_visit(spark, small, scratch_dir):
    """Made-up feed: every ping once more, but for the last minutes of each hour."""
    pings = read_table(spark, small, "gps_pings")
    part = pings.where("substr(gps_time, 11, 2) < '45'").withColumn("source_file", F.regexp_replace("source_file", r"_f\d+", "_f999"))
    folder = changed_folder(small, scratch_dir, "gps_pings", pings.unionByName(part))
    out = os.path.join(scratch_dir, "out")
    rows = [tuple(r) for r in zones.zone_dwell_report(spark, folder, out).collect()]
    assert len(rows) == len(set(rows)) > zones.zone_dwell_report(spark, small).count()
    visits, occupancy, by_unit, dwell = tables(spark, out, "visits", "occupancy", "occupancy_by_unit", "dwell_by_unit")
    numbers = defaultdict(dict)
    for v in visits:
        numbers[v.plate, v.vehicle_no][v.visit_no] = tuple(v[c] for c in Z.VISIT_COLUMNS)
    assert [k[1] for k in sorted(numbers)] == list(range(1, len(numbers) + 1))
    assert all(sorted(n) == list(range(1, len(n) + 1)) and len(set(n.values())) == len(n) for n in numbers.values())
    present, by_operator = Counter(), Counter()
    start = min(v.entry_ts for v in visits).replace(hour=0, minute=0, second=0)
    last = max(v.entry_ts for v in visits).replace(hour=23, minute=45, second=0)
    while start <= last:
        for v in visits:
            if v.service is not None and v.entry_ts <= start <= v.exit_ts:
                present[v.zone, v.entry_unit, v.service, start] += 1
                by_operator[v.zone, v.entry_unit, start] += 1
        start += dt.timedelta(minutes=15)
    assert {(r.zone, r.unit, r.service, r.instant): r.buses for r in occupancy} == present
    assert {(r.zone, r.unit, r.instant): r.buses for r in by_unit} == by_operator
    assert Counter(map(tuple, dwell)) == Counter({(v.zone, v.exit_unit, v.entry_ts, v.dwell_s) for v in visits})


def test_export_keeps_empty_strings_nulls_and_line_breaks(spark, scratch_dir):
    rows = [("", None, 1.5), (None, "", None), ("two\nlines", 'a "b";c', -2.0), (" x ", "\r\n", 0.0)]
    write_delimited(spark.createDataFrame(rows, "a string, b string, n double"), scratch_dir)
    got = {tuple(r) for r in read_delimited(spark, scratch_dir).collect()}
    assert got == {(a, b, None if n is None else str(n).replace(".", ",")) for a, b, n in rows}


def test_checks_fail_before_anything_is_written(spark, small, scratch_dir):
    kinds = {r.kind for r in schedule.coverage_violations(spark, small).collect()}
    assert kinds
    with pytest.raises(CoverageError):
        schedule.coverage_violations(spark, small, validate=True)
    assert empty_trips.missing_planned_distance(spark, small).count() > 0
    with pytest.raises(MissingDistanceError):
        empty_trips.missing_planned_distance(spark, small, check=True)
    out = os.path.join(scratch_dir, "report")
    with pytest.raises(MissingDistanceError):
        empty_trips.empty_trips_report(spark, small, check=True, out=out)
    assert not os.path.exists(out)


def test_disruption_inputs_from_tracking_codes(spark, small, scratch_dir):
    performance.disruption_inputs(spark, small, tracked=True, out=scratch_dir)
    got, = tables(spark, scratch_dir, "observed")
    assert sorted(map(str, got)) == sorted(map(str, performance.tracked_period_stats(spark, small).collect())) and got
