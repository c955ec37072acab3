"""Jobs showing the column functions on whole input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions import clock as C
from omnibus.functions.codes import hyphenated_plate, plain_plate
from omnibus.functions.labels import encode_labels as _encode
from omnibus.sources.ingest import ingest_daily_registry as _registry
from omnibus.sources.ingest import ingest_observed_trips as _observed
from omnibus.sources.ingest import ingest_plan_params as _plan
from omnibus.sources.tables import read_table


def _trips(spark, folder, *cols):
    return read_table(spark, folder, "observed_trips", "trip_id", *cols)


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Plan direction and day-type labels as integers."""
    raw = read_table(spark, folder, "plan_params", "source_file", "service", "direction",
                     "day_type", "half_hour")
    return _encode(raw)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Trip dates parsed day first with '-' or '/'; the rest null."""
    return _trips(spark, folder, "trip_date").select(
        "trip_id", F.col("trip_date").alias("trip_date_text"),
        C.parse_day_month_year("trip_date").alias("trip_date"))


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Durations 'h:mm:ss' in seconds."""
    return _trips(spark, folder, "duration").select(
        "trip_id", C.duration_to_seconds("duration").alias("duration_s"))


def normalize_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Start times in seconds and back as 'HH:mm' and 'HH:mm:ss'."""
    t = _trips(spark, folder, "start_time").select(
        "trip_id", C.clock_to_sod("start_time").alias("start_sod"))
    return t.select("trip_id", "start_sod", C.sod_to_hm("start_sod").alias("start_hm"),
                    C.sod_to_hms("start_sod").alias("start_hms"))


def bucket_times(spark: SparkSession, folder: str) -> DataFrame:
    """Start times floored to 1, 10 and 30 minutes."""
    t = _trips(spark, folder, "start_time").select(
        "trip_id", C.clock_to_sod("start_time").alias("s"))
    return t.select("trip_id", C.floor_to("s", 60).alias("minute_sod"),
                    C.floor_to("s", 600).alias("slot_sod"), C.floor_to("s", 1800).alias("half_hour_sod"))


def combine_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end timestamps of each trip on its date."""
    t = _trips(spark, folder, "trip_date", "start_time", "end_time").select(
        "trip_id", C.parse_day_month_year("trip_date").alias("d"),
        C.clock_to_sod("start_time").alias("s"), C.clock_to_sod("end_time").alias("e"))
    return t.select("trip_id", C.date_at("d", "s").alias("start_ts"), C.date_at("d", "e").alias("end_ts"))


def serial_dates_and_times(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet date serials and start times as day fractions."""
    t = _trips(spark, folder, "trip_date", "start_time")
    return t.select("trip_id", C.date_serial(C.parse_day_month_year("trip_date")).alias("date_serial"),
                    C.day_fraction(C.clock_to_sod("start_time")).alias("start_frac"))


def normalize_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates without hyphens and with one before the last two characters."""
    return _trips(spark, folder, "plate").select(
        "trip_id", plain_plate("plate").alias("plain"), hyphenated_plate("plate").alias("hyphenated"))


def ingest_plan_params(spark: SparkSession, folder: str) -> DataFrame:
    """Typed operating plan per half hour."""
    return _plan(read_table(spark, folder, "plan_params"))


def ingest_daily_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fleet registry dated from each file name."""
    return _registry(read_table(spark, folder, "plate_registry"))


def ingest_observed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip log; rows with unparsable dates are written to quarantine
    under the shared folder and left out."""
    import os
    from omnibus.sources.ingest import observed_trip_rejects
    from omnibus.sources.store import new_output_dir, write_table
    raw = read_table(spark, folder, "observed_trips")
    write_table(observed_trip_rejects(raw), os.path.join(new_output_dir(spark, "trip_log"), "rejects"))
    return _observed(raw)
