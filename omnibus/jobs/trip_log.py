"""Jobs over the trip log: headways without struck trips, and GPS cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnibus.jobs.empty_trips import match_trips_within
from omnibus.plans import trip_log as L
from omnibus.sources.ingest import ingest_observed_trips, ingest_pings
from omnibus.sources.tables import read_table


def headways_after_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Headways once the trips without fare transactions are struck from the log."""
    return L.headways(ingest_observed_trips(read_table(spark, folder, "observed_trips")), match_trips_within(spark, folder))


def trip_gps_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How well the GPS reports of its bus cover each logged trip."""
    return L.gps_coverage(ingest_observed_trips(read_table(spark, folder, "observed_trips")),
                          ingest_pings(read_table(spark, folder, "gps_pings"), with_epoch=True))
