"""How planned departures ran: which trip belongs to which departure, how late, and the operators' scores.

A service's departures of one day are one sorted array, built once per plan
version and day type and met by the array of the day's trips, so that a join by
date, service and direction pairs whole days. An array holds at most what one
service runs in one direction on one day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.operators.pairing import paired_places
from omnibus.operators.sizing import broadcast_if_small

TOLERANCE = 1800
LINE = ["service", "direction"]


def trip_punctuality(departures: DataFrame, observed: DataFrame, days: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """One row per date and planned departure, with its trip and delay, or nulls if none ran.

    ``days`` (``classify_days``) gives each date its day type and plan version.
    Departures and trips of a date, service and direction are paired one to one
    and in order (``operators.pairing``), at most ``tolerance`` seconds apart.
    """
    in_order = lambda *c: F.array_sort(F.collect_list(F.struct(*c)))
    planned = departures.groupBy("plan_date", "day_type", *LINE).agg(in_order("start_sod", "source_row").alias("planned"))
    ran = observed.where(F.col("start_sod").isNotNull()).groupBy("trip_date", *LINE).agg(in_order("start_sod", "trip_id").alias("ran"))
    both = planned.join(broadcast_if_small(days), ["plan_date", "day_type"]).join(ran, ["trip_date", *LINE], "left")
    places = paired_places(tolerance)(F.col("planned.start_sod"), F.coalesce("ran.start_sod", F.array().cast("array<int>")))
    rows = both.withColumn("place", places).select("trip_date", *LINE, "ran", F.explode(F.arrays_zip("planned", "place")).alias("x"))
    trip = F.when(F.col("x.place") >= 0, F.get("ran", F.col("x.place")))
    return rows.select("trip_date", F.col("x.planned.source_row").alias("source_row"), *LINE, F.col("x.planned.start_sod").alias("start_sod"),
                       trip["trip_id"].alias("trip_id"), (trip["start_sod"] - F.col("x.planned.start_sod")).alias("delay_s"))


def operator_scorecard(punctuality: DataFrame, observed: DataFrame, struck: DataFrame, seat_km: DataFrame, codes: DataFrame) -> DataFrame:
    """Per operator and half month: departures planned and run, mean absolute delay, trips, struck trips, seat-kilometres.

    ``struck`` lists trip ids, repeated or not. A service belongs to the smallest of
    its operators in ``codes``; services that are not there form a group of their own.
    """
    key = ["unit", "month", "half"]
    month, half = F.trunc("trip_date", "month").alias("month"), F.when(F.dayofmonth("trip_date") <= 15, 1).otherwise(2).alias("half")
    units = broadcast_if_small(codes.groupBy("service").agg(F.min("unit").alias("unit")))
    planned = punctuality.groupBy("service", month, half).agg(  # few rows from here on
        F.count(F.lit(1)).alias("planned"), F.count("trip_id").alias("run"), F.sum(F.abs("delay_s")).alias("delay"))
    out = struck.select("trip_id").distinct().withColumn("struck", F.lit(1))
    trips = observed.join(out, "trip_id", "left").groupBy("service", month, half).agg(
        F.count(F.lit(1)).alias("trips"), F.count("struck").alias("struck"))
    parts = [x.join(units, "service", "left").drop("service") for x in (planned, trips)] + [seat_km.select(*key, "seat_km")]
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    sums = table.groupBy(*key).agg(*[total(c) for c in ("planned", "run", "trips", "struck", "seat_km")], F.sum("delay").alias("delay"))
    return sums.select(*key, "planned", "run", F.try_divide("delay", "run").alias("mean_abs_delay_s"), "trips", "struck", "seat_km")
