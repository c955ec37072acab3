"""Jobs over trips reported without fare transactions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.codes import period_number, unit_code
from omnibus.operators.intervals import period_table
from omnibus.plans import empty_trips as E
from omnibus.sources.ingest import ingest_empty_trips as _ingest_empty
from omnibus.sources.ingest import ingest_observed_trips
from omnibus.sources.store import new_output_dir, write_table
from omnibus.sources.tables import read_table

KEYS = E.TRIP_KEYS


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_empty(read_table(spark, folder, "empty_trips"))


def _periods(spark: SparkSession, folder: str) -> DataFrame:
    return period_table(read_table(spark, folder, "period_ranges"))


def _translated(spark: SparkSession, folder: str) -> DataFrame:
    return E.translate_codes(_trips(spark, folder), read_table(spark, folder, "service_codes"),
                             _periods(spark, folder))


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    t = E.enrich(_trips(spark, folder), read_table(spark, folder, "service_codes"),
                 _periods(spark, folder), read_table(spark, folder, "trip_exclusions"),
                 read_table(spark, folder, "sspd_indicators"),
                 read_table(spark, folder, "plate_registry"))
    return E.eligible_empty_trips(t)


def _observed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_observed_trips(read_table(spark, folder, "observed_trips"))


def ingest_empty_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips without fare transactions."""
    return _trips(spark, folder)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw empty-trip row once."""
    return read_table(spark, folder, "empty_trips").distinct()


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased keys, short operator code and numeric period of each empty trip."""
    raw = read_table(spark, folder, "empty_trips", "service", "direction", "unit", "period")
    return raw.select(F.upper("service").alias("service"), F.upper("direction").alias("direction"),
                      unit_code("unit").alias("unit_code"),
                      period_number("period").alias("period_no"))


def translate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Plan code, tracking code, validity and tracking period of each empty trip."""
    return _translated(spark, folder).select(
        *KEYS, "plan_code", "tracking_code", "validity", "tracking_period")


def attach_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Service-level and period-level exclusion reasons of each empty trip."""
    t = E.attach_exclusions(_trips(spark, folder), read_table(spark, folder, "trip_exclusions"))
    return t.select(*KEYS, "service_reason", "period_reason")


def attach_plan_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Planned distance and indicator remark of each empty trip."""
    t = E.attach_plan_distance(_translated(spark, folder),
                               read_table(spark, folder, "sspd_indicators"))
    return t.select(*KEYS, "plan_code", "tracking_period", "remark", "planned_km")


def first_per_plate(spark: SparkSession, folder: str) -> DataFrame:
    """The first registry row of each plate."""
    return E.first_per_plate(read_table(spark, folder, "plate_registry"))


def attach_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Seats of each empty trip's bus."""
    t = E.attach_seats(_trips(spark, folder), read_table(spark, folder, "plate_registry"))
    return t.select("trip_date", "service", "direction", "plate", "start_sod", "seats")


def eligible_empty_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Empty trips with no exclusion and valid service codes."""
    return _eligible(spark, folder)


def seat_km_by_half_month(spark: SparkSession, folder: str) -> DataFrame:
    """Seat-kilometres of eligible empty trips per operator and half month."""
    return E.seat_km_by_half_month(_eligible(spark, folder))


def missing_planned_distance(spark: SparkSession, folder: str, check: bool = False) -> DataFrame:
    """Eligible empty trips with no planned distance; with ``check`` any such trip fails the job."""
    eligible = _eligible(spark, folder)
    if check:
        E.check_planned_distance(eligible)
    return E.missing_planned_distance(eligible)


def match_trips_within(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible empty trips paired with observed trips starting within nine minutes."""
    return E.matched_pairs(E.match_trips(_eligible(spark, folder), _observed(spark, folder)))


def match_trips_near_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-minute match by plain start difference, near midnight included."""
    m = E.match_trips(_eligible(spark, folder), _observed(spark, folder), near_midnight="match")
    return E.matched_pairs(m)


def trips_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matched empty trips as the removal list."""
    return E.trips_to_remove(E.match_trips(_eligible(spark, folder), _observed(spark, folder)))


def empty_trips_report(spark: SparkSession, folder: str, check: bool = False,
                       near_midnight: str = "drop", out: str | None = None) -> DataFrame:
    """Eligible trips, seat-km per operator and half month, and trips to remove.

    Writes the three tables under ``out``, by default a fresh folder (after the optional planned-distance check, so a
    failing check writes nothing) and returns the matched eligible trips.
    """
    out = out or new_output_dir(spark, "empty_trips")
    eligible_path = os.path.join(out, "eligible")
    eligible = _eligible(spark, folder)
    if check:
        E.check_planned_distance(eligible)
    write_table(eligible, eligible_path)
    eligible = spark.read.parquet(eligible_path)
    write_table(E.seat_km_by_half_month(eligible), os.path.join(out, "seat_km"))
    matches = E.match_trips(eligible, _observed(spark, folder), near_midnight=near_midnight)
    write_table(E.trips_to_remove(matches), os.path.join(out, "trips_to_remove"))
    return E.report_matches(matches)
