"""Jobs over the timetable files: ingest, layouts and catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.plans import schedule as S
from omnibus.plans import timetable as TT
from omnibus.sources.ingest import ingest_timetable as _ingest, timetable_rejects
from omnibus.sources.store import new_output_dir, write_table
from omnibus.sources.tables import read_table


def _raw(spark, folder):
    return read_table(spark, folder, "timetable_departures")


def ingest_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Typed departures; dropped rows are written with their reason."""
    out = new_output_dir(spark, "timetable")
    write_table(timetable_rejects(_raw(spark, folder)), os.path.join(out, "rejects"))
    return _ingest(_raw(spark, folder))


def unified_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Flat and wide layouts united by column name, incomplete rows dropped."""
    return TT.unified_timetable(_ingest(_raw(spark, folder)))


def service_catalog(spark: SparkSession, folder: str, valid_from: str = "2024-03-01",
                    valid_to: str = "2024-04-30") -> DataFrame:
    """Operator, service, day type and direction blocks with departures, with validity."""
    return TT.service_catalog(_ingest(_raw(spark, folder)), valid_from, valid_to)


def lookup_service(spark: SparkSession, folder: str) -> DataFrame:
    """Operator and public code of each departure; unknown services fail the job."""
    d = _ingest(_raw(spark, folder)).select("source_row", "service")
    return S.lookup_service(d, read_table(spark, folder, "service_codes")).select(
        "source_row", "service", "unit", "public_code")


def convert_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Wide layout as rows, written partitioned by operator."""
    out = os.path.join(new_output_dir(spark, "wide_timetable"), "blocks")
    t = TT.convert_timetable(_ingest(_raw(spark, folder)), read_table(spark, folder, "service_codes"))
    write_table(t, out, ["unit"])
    return spark.read.schema(t.schema).parquet(out).select(
        "unit", "service", "public_code", "n", "block", "start_time", "bus_type")


def wide_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Departures side by side: one row per operator, service and position."""
    return TT.wide_timetable(TT.convert_timetable(
        _ingest(_raw(spark, folder)), read_table(spark, folder, "service_codes")))


def filter_services(spark: SparkSession, folder: str) -> DataFrame:
    """Departure rows of commercial services only."""
    from omnibus.functions.codes import is_commercial
    return _raw(spark, folder).select("source_row", "service").where(is_commercial("service"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded direction and day type shown in every report style."""
    from omnibus.functions.labels import decode_labels as _decode
    return _decode(_ingest(_raw(spark, folder))).select(
        "source_row", "dir_report", "dir_short", "dir_long", "day_label")


def unpivot_wide_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Typed departures from timetable files that list them side by side in twelve pairs."""
    from omnibus.functions.clock import clock_to_sod
    from omnibus.functions.codes import date_from_file, unit_from_file
    pairs = F.array(*[F.struct(F.lit(p).alias("pair"), F.col(f"time_{p}").alias("time"), F.col(f"bus_{p}").alias("bus_type"))
                      for p in range(1, 13)])
    clock = r"^(\d{4}-\d{2}-\d{2} )?\d{2}:\d{2}:\d{2}\z"
    rows = (read_table(spark, folder, "wide_timetables").where(~F.col("sheet").isin("Capacidad", "Capacidades"))
            .select("source_row", "source_file", F.col("sheet").alias("service"), F.inline(pairs))
            .where(F.col("bus_type").isNotNull() & F.col("time").rlike(clock)))
    return rows.select(
        "source_row", "pair", unit_from_file("source_file").alias("unit"), date_from_file("source_file", "ddMMyyyy").alias("plan_date"),
        "service", F.when(F.col("pair") % 2 == 1, 1).otherwise(2).alias("direction"),
        F.ceil(F.col("pair") / 4).cast("int").alias("day_type"), clock_to_sod(F.substring("time", -8, 8)).alias("start_sod"),
        "bus_type").where("start_sod is not null")
