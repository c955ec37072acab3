"""Reading the raw input tables.

Each table is a Parquet dataset named after the table inside one folder.
Only the columns an analysis needs are selected, so the scan's ``ReadSchema``
holds just those columns and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "gps_pings", "zone_vertices", "plate_registry", "timetable_departures",
    "plan_params", "observed_trips", "empty_trips", "service_codes",
    "period_ranges", "sspd_indicators", "trip_exclusions", "bus_models",
    "special_days", "tracked_trips", "wide_timetables",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Scan one input table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, folder).plan_params``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
