"""Jobs over GPS pings and waiting zones."""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.operators.spatial import build_zones as _build_zones
from omnibus.operators.spatial import pings_in_zone as _pings_in_zone
from omnibus.operators.spatial import pings_near_zone as _pings_near_zone
from omnibus.plans import zones as Z
from omnibus.plans.waiting_places import MIN_STANDING, standing_times, waiting_places
from omnibus.plans.zone_sequences import daily_sequences, frequent_orders
from omnibus.sources.ingest import ingest_daily_registry, ingest_pings
from omnibus.sources.ingest import ping_rejects
from omnibus.sources.store import new_output_dir, write_table
from omnibus.sources.tables import read_table


def _pings(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_pings(read_table(spark, folder, "gps_pings"), with_epoch=True)


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return _build_zones(read_table(spark, folder, "zone_vertices"))


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_daily_registry(read_table(spark, folder, "plate_registry"))


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return Z.zone_dwell_report(_pings(spark, folder), _zones(spark, folder),
                               _registry(spark, folder),
                               read_table(spark, folder, "service_codes"))


PING_COLUMNS = ["plate", "ts", "lat", "lon", "route", "source_file"]


def ingest_pings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pings written partitioned by date, rejects written with their reason."""
    out = new_output_dir(spark, "pings")
    raw = read_table(spark, folder, "gps_pings")
    typed = ingest_pings(raw)
    # Each writing task sorts its rows by date: rebalanced, it has a bounded part of them, however large the feed files are.
    by_date = typed.withColumn("date", F.to_date("ts")).hint("rebalance", "date")
    write_table(by_date, os.path.join(out, "pings"), ["date"])
    write_table(ping_rejects(raw), os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "pings")).drop("date")


def clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Pings whose position and time parse, typed."""
    return _pings(spark, folder).select("plate", "lat", "lon", "ts", "route", "source_file")


def build_zones(spark: SparkSession, folder: str) -> DataFrame:
    """One polygon ring and bounding box per zone."""
    return _zones(spark, folder)


def pings_near_zone(spark: SparkSession, folder: str) -> DataFrame:
    """(ping, zone) pairs within the zone's box widened by 0.005 degrees."""
    p = _pings(spark, folder).select(*PING_COLUMNS)
    return _pings_near_zone(p, _zones(spark, folder)).select("zone", *PING_COLUMNS)


def pings_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Near-zone pings flagged strictly inside or not."""
    p = _pings(spark, folder).select(*PING_COLUMNS)
    return _pings_in_zone(p, _zones(spark, folder)).select("zone", *PING_COLUMNS, "inside")


def zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of at least ten minutes per zone, plate and feed file."""
    return Z.zone_visits(_pings(spark, folder), _zones(spark, folder)).drop("entry_s", "exit_s")


def zone_visits_max_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Visits where a gap of more than 900 s between inside pings also ends a visit."""
    v = Z.zone_visits(_pings(spark, folder), _zones(spark, folder), max_gap=900)
    return v.select("zone", "plate", "source_file", "entry_ts", "exit_ts", "dwell_s")


def number_vehicles_and_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles numbered in plate order and visits numbered per plate."""
    v = Z.number_vehicles_and_visits(Z.zone_visits(_pings(spark, folder), _zones(spark, folder)))
    return v.select("zone", "plate", "entry_ts", "exit_ts", "vehicle_no", "visit_no")


def attach_daily_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with the bus's operator on the entry and exit dates."""
    v = Z.zone_visits(_pings(spark, folder), _zones(spark, folder))
    return Z.attach_daily_unit(v, _registry(spark, folder)).select(
        "zone", "plate", "entry_ts", "exit_ts", "dwell_s", "entry_unit", "exit_unit")


REPORT_COLUMNS = ["zone", "plate", "entry_ts", "exit_ts", "dwell_s", "entry_route",
                  "exit_route", "entry_unit", "exit_unit", "service"]


def zone_dwell_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Visits with operators and exit service.

    Writes the tables ``visits`` (with the numbers of vehicles and visits),
    ``occupancy``, ``occupancy_by_unit`` and ``dwell_by_unit`` under ``out``, by
    default a fresh folder.
    """
    out = out or new_output_dir(spark, "zone_dwell")
    report_path = os.path.join(out, "visits")
    report = _report(spark, folder)
    numbers = Z.number_vehicles_and_visits(report.select(*Z.VISIT_COLUMNS, "entry_s", "exit_s"))
    numbers = numbers.select("vehicle_no", "visit_no", *[F.col(c).alias(f"_{c}") for c in Z.VISIT_COLUMNS])
    same_visit = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in Z.VISIT_COLUMNS])
    numbered = report.join(numbers, same_visit, "left").select(*report.columns, "vehicle_no", "visit_no")
    write_table(numbered, report_path)
    stored = spark.read.parquet(report_path)
    occupancy = Z.zone_occupancy(stored)
    write_table(occupancy, os.path.join(out, "occupancy"))
    occ = spark.read.parquet(os.path.join(out, "occupancy"))
    write_table(Z.zone_occupancy_by_unit(occ), os.path.join(out, "occupancy_by_unit"))
    write_table(Z.zone_dwell_by_unit(stored), os.path.join(out, "dwell_by_unit"))
    return stored.select(*REPORT_COLUMNS)


def _stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """The visit report written once under the shared folder and read back, so
    the occupancy bounds and counts do not compute the visits twice."""
    path = os.path.join(new_output_dir(spark, "zone_visits"), "visits")
    write_table(_report(spark, folder), path)
    return spark.read.parquet(path)


def zone_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Buses dwelling per zone, entry operator, service and 15-minute instant."""
    return Z.zone_occupancy(_stored_report(spark, folder))


def zone_occupancy_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Zone occupancy summed over services."""
    return Z.zone_occupancy_by_unit(Z.zone_occupancy(_stored_report(spark, folder))).select(
        "zone", "unit", "instant", "day", "buses")


def zone_dwell_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dwell records per zone and exit operator."""
    return Z.zone_dwell_by_unit(_report(spark, folder))


def ping_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Faulty GPS rows per feed file and field, next to the number of all rows of the file."""
    plain = lambda c: F.coalesce(F.col(c).rlike(r"^[+-]?\d+(\.\d+)?\z"), F.lit(False))
    time = F.col("gps_time").rlike(r"^\d{14}\z") & F.try_to_timestamp("gps_time", F.lit("yyyyMMddHHmmss")).isNotNull()
    good = {"lat": plain("lat"), "lon": plain("lon"), "gps_time": F.coalesce(time, F.lit(False))}
    counts = read_table(spark, folder, "gps_pings").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("feed_rows"), *[F.count_if(~ok).alias(f) for f, ok in good.items()])
    faults = F.array(*[F.struct(F.lit(f).alias("reason"), F.col(f).alias("rejected")) for f in good])
    return counts.select("source_file", "feed_rows", F.inline(faults)).where("rejected > 0").select(
        "source_file", "reason", "rejected", "feed_rows")


def zone_visit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Zone visits split where two inside pings lie more than 15 minutes apart."""
    return Z.zone_visit_gaps(_pings(spark, folder), _zones(spark, folder))


def unmapped_waiting_places(spark: SparkSession, folder: str, min_standing: int = MIN_STANDING) -> DataFrame:
    """Where buses stand outside all known waiting zones, in cells with at least ``min_standing`` seconds."""
    path = os.path.join(new_output_dir(spark, "waiting_places"), "standing")
    write_table(standing_times(_pings(spark, folder), _zones(spark, folder)), path)
    return waiting_places(spark.read.parquet(path), min_standing)


def zone_sequences(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Orders of two to four waiting zones that buses follow on at least ``min_share`` of all bus days."""
    path = os.path.join(new_output_dir(spark, "zone_sequences"), "days")
    write_table(daily_sequences(Z.zone_visits(_pings(spark, folder), _zones(spark, folder))), path)
    return frequent_orders(spark.read.parquet(path), min_share)
