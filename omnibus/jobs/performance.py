"""Jobs producing planned and observed period statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.labels import encode_day_type
from omnibus.operators.intervals import assign_periods, period_table
from omnibus.plans import performance as P
from omnibus.plans.seats import classify_days
from omnibus.sources.ingest import ingest_observed_trips, ingest_plan_params, ingest_tracked_trips
from omnibus.sources.store import new_output_dir, write_table
from omnibus.sources.tables import read_table


def _plan(spark, folder):
    return ingest_plan_params(read_table(spark, folder, "plan_params"))


def _observed(spark, folder):
    return ingest_observed_trips(read_table(spark, folder, "observed_trips"))


def _periods(spark, folder):
    return period_table(read_table(spark, folder, "period_ranges"))


def planned_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Planned departures and mean speed per plan, service, direction, day type and period."""
    return P.planned_period_stats(_plan(spark, folder), _periods(spark, folder))


def period_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Planned period rows with their text key."""
    return P.with_plan_key(planned_period_stats(spark, folder)).select(
        "plan_date", "service", "direction", "day_type", "period", "plan_key")


def observed_half_hour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Observed trips, km, hours and speed per half hour."""
    return P.observed_half_hour_stats(_observed(spark, folder))


def observed_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Observed half-hour statistics rolled up to named periods."""
    return P.observed_period_stats(P.observed_half_hour_stats(_observed(spark, folder)),
                                   _periods(spark, folder))


def assign_period_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed trip with the period of its half hour and day type."""
    t = _observed(spark, folder).select("trip_id", "day_type", "half_hour_sod")
    return assign_periods(t, _periods(spark, folder), "half_hour_sod", how="left").select(
        "trip_id", "day_type", "half_hour_sod", F.col("period").alias("slot_period"))


def disruption_inputs(spark: SparkSession, folder: str, tracked: bool = False, out: str | None = None) -> DataFrame:
    """Writes the planned and observed period tables; returns the planned one.

    With ``tracked`` the observed side comes from the trip log kept by tracking
    code. The tables lie under ``out``, by default a fresh folder.
    """
    out = out or new_output_dir(spark, "disruption")
    periods = _periods(spark, folder)
    planned = P.with_plan_key(P.planned_period_stats(_plan(spark, folder), periods))
    write_table(planned, os.path.join(out, "planned"))
    observed = tracked_period_stats(spark, folder) if tracked else observed_period_stats(spark, folder)
    write_table(observed, os.path.join(out, "observed"))
    return spark.read.parquet(os.path.join(out, "planned")).select(
        "plan_key", "plan_date", "service", "direction", "day_type", "period", "departures",
        "mean_speed")


def tracked_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Observed period statistics from the trip log that is kept by tracking code."""
    trips = P.services_of_codes(ingest_tracked_trips(read_table(spark, folder, "tracked_trips")),
                                read_table(spark, folder, "service_codes"))
    return P.observed_period_stats(P.observed_half_hour_stats(trips), _periods(spark, folder))


def planned_vs_observed_service(spark: SparkSession, folder: str) -> DataFrame:
    """Services that ran less often or slower than planned, per date, direction and period."""
    plan, observed = _plan(spark, folder), _observed(spark, folder)
    special = read_table(spark, folder, "special_days").select(
        F.col("special_date").alias("date"), encode_day_type("day_type").alias("day_type"))
    return P.planned_vs_observed(plan, observed, classify_days(observed, plan, special), _periods(spark, folder))
