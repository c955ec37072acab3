"""Seats and period statistics: worked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from omnibus.operators.intervals import assign_periods, period_table
from omnibus.plans import performance as P


def periods(spark):
    # Saturday overlaps at 09:30-10:00; Sunday has a gap at 14:00-14:30.
    return period_table(spark.createDataFrame([
        (1, "00:00:00", "12:00:00", "01"), (1, "12:00:00", "24:00:00", "02"),
        (2, "00:00:00", "10:00:00", "01"), (2, "09:30:00", "24:00:00", "03"),
        (3, "00:00:00", "14:00:00", "01"), (3, "14:30:00", "24:00:00", "04"),
    ], "day_type int, start_time string, end_time string, period string")
        .withColumn("period_name", F.lit("n")).withColumn("tracking_period", F.lit("t")))


def test_periods_overlap_fan_out_and_gaps_drop(spark):
    df = spark.createDataFrame([(2, 9 * 3600 + 1800), (3, 14 * 3600), (1, 86399)], "day_type int, t int")
    got = sorted((r.day_type, r.t, r.period) for r in assign_periods(df, periods(spark), "t").collect())
    assert got == [(1, 86399, "02"), (2, 34200, "01"), (2, 34200, "03")]
    left = assign_periods(df, periods(spark), "t", how="left").where("period is null").count()
    assert left == 1


def test_observed_speed_is_mean_of_half_hour_speeds(spark):
    d = dt.date(2024, 3, 4)
    obs = spark.createDataFrame([
        ("210", 1, d, 1, 8 * 3600, 10000.0, 3600), ("210", 1, d, 1, 8 * 3600, 10000.0, 3600),
        ("210", 1, d, 1, 9 * 3600, 30000.0, 3600), ("210", 1, d, 1, 10 * 3600, 0.0, 0),
    ], "service string, direction int, trip_date date, day_type int, half_hour_sod int, distance_m double, "
       "duration_s long")
    hh = P.observed_half_hour_stats(obs)
    speeds = sorted((r.half_hour_sod, r.speed) for r in hh.collect())
    assert speeds == [(28800, 10.0), (32400, 30.0), (36000, None)]
    row = P.observed_period_stats(hh, periods(spark)).first()
    assert (row.trips, row.km, row.hours, row.mean_speed) == (4, 50.0, 3.0, 20.0)
    assert row.obs_key == f"210-I-01-{row.date_serial}"
