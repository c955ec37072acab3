"""Fleet, capacity and departures: worked cases and properties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from omnibus.jobs import schedule as J
from omnibus.plans import schedule as S

D = dt.date(2024, 3, 1)


def trips(spark, rows):
    return spark.createDataFrame(
        [("U1", D, "210", 1, 1, s, e) for s, e in rows],
        "unit string, plan_date date, service string, direction int, day_type int, start_sod int, end_sod int")


def slots(spark, rows, overnight="drop"):
    return sorted(r.slot_sod for r in S.trip_slots(trips(spark, rows), overnight).collect())


def test_slot_rules(spark):
    h = 3600
    assert slots(spark, [(8 * h + 300, 8 * h + 1200)]) == [8 * h, 8 * h + 600, 8 * h + 1200]
    assert slots(spark, [(8 * h, 8 * h)]) == [8 * h]
    assert slots(spark, [(23 * h + 3000, 1200)]) == []
    assert slots(spark, [(23 * h + 3000, 1200)], "wrap") == [0, 600, 1200, 23 * h + 3000]
    with pytest.raises(ValueError):
        slots(spark, [(0, 0)], "bogus")


def test_planned_trip_duration_and_end(spark):
    dep = spark.createDataFrame(
        [("U1", D, "210", 1, 1, 8 * 3600 + 59, "B1"), ("U1", D, "210", 1, 1, 9 * 3600, "B1"),
         ("U1", D, "210nc", 1, 1, 8 * 3600, "B1"), ("U1", D, "210", 1, 1, 10 * 3600, "B1")],
        "unit string, plan_date date, service string, direction int, day_type int, start_sod int, "
        "bus_type string")
    plan = spark.createDataFrame(
        [("U1", D, "210", 1, 1, 8 * 3600, 20.0, 4.0, 4.1, 12.3), ("U1", D, "210", 1, 1, 9 * 3600, 0.0, 5.0, 5.0, 1.0)],
        "unit string, plan_date date, service string, direction int, day_type int, half_hour_sod int, "
        "speed_kmh double, base_km double, total_km double, profile double")
    got = sorted((r.start_sod, r.duration_min, r.end_sod) for r in S.planned_trips(dep, plan).collect())
    # 4.1 km at 20 km/h is 12.3 minutes, 738 s; zero speed gives zero; 10:00 has no plan row.
    assert got == [(8 * 3600 + 59, pytest.approx(12.3), 8 * 3600 + 59 + 738), (9 * 3600, 0.0, 9 * 3600)]


def test_capacity_shares_sum_to_profile(spark, small):
    fleet = J._fleet(spark, small)
    plan = J._plan(spark, small)
    shares = S.capacity_shares(fleet, plan).withColumn("hh", F.col("slot_sod") - F.col("slot_sod") % 1800)
    sums = shares.groupBy("unit", "plan_date", "service", "direction", "day_type", "hh").agg(
        F.sum("capacity").alias("cap"))
    prof = plan.where(F.col("profile").isNotNull()).select(
        "unit", "plan_date", "service", "direction", "day_type", F.col("half_hour_sod").alias("hh"), "profile")
    j = sums.join(prof, ["unit", "plan_date", "service", "direction", "day_type", "hh"])
    assert j.count() == sums.count() > 0
    assert j.where(F.abs(F.col("cap") - F.col("profile")) > 1e-6 * F.abs(F.col("profile")) + 1e-9).count() == 0


def test_departure_totals_agree(spark, small):
    n = J._departures(spark, small).count()
    assert J.departures_by_slot(spark, small).agg(F.sum("departures")).first()[0] == n
    assert J.departures_by_half_hour(spark, small).agg(F.sum("departures")).first()[0] == n


def test_pivots_have_every_slot(spark, small):
    pf = J.pivot_fleet(spark, small)
    assert len([c for c in pf.columns if c.startswith("t")]) == 144
    total = pf.agg(F.sum(sum(F.coalesce(F.col(c), F.lit(0)) for c in S.SLOT_NAMES))).first()[0]
    assert total == J.fleet_by_slot(spark, small).agg(F.sum("fleet")).first()[0]
    assert pf.where(F.col("service").contains("nc")).count() == 0
    assert set(r.direction for r in pf.select("direction").distinct().collect()) <= {"I", "R"}


def test_half_hour_fleet_is_sum_of_slots(spark, small):
    a = J.fleet_by_half_hour(spark, small).agg(F.sum("fleet")).first()[0]
    assert a == J.fleet_by_slot(spark, small).agg(F.sum("fleet")).first()[0]


def test_coverage_check_fails_listing_keys(spark):
    dep = spark.createDataFrame([("U1", D, "999", 1, 1, 3600, "B1")],
                                "unit string, plan_date date, service string, direction int, day_type int, "
                                "start_sod int, bus_type string")
    plan = spark.createDataFrame([("U1", D, "210", 1, 1, 0, 20.0, 1.0, 1.0, None)],
                                 "unit string, plan_date date, service string, direction int, day_type int, "
                                 "half_hour_sod int, speed_kmh double, base_km double, total_km double, "
                                 "profile double")
    v = S.coverage_violations(dep, plan)
    assert sorted(r.kind for r in v.collect()) == ["plan_params", "profile"]
    with pytest.raises(S.CoverageError, match="999"):
        S.check_coverage(v)


def test_unknown_service_fails(spark):
    dep = spark.createDataFrame([("X1",)], "service string")
    codes = spark.createDataFrame([("210", "Ida", "U1", "210", "T1")],
                                  "service string, direction string, unit string, public_code string, "
                                  "tracking_code string")
    with pytest.raises(S.UnknownServiceError, match="X1"):
        S.lookup_service(dep, codes)
