"""Buses of the trip log in the daily registry: operator as of a date, totals by operator, and misspelt plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.codes import plain_plate


def unit_as_of(observed: DataFrame, registry: DataFrame) -> DataFrame:
    """``observed`` with ``unit`` and ``reg_date`` of the bus's latest registry row on or before the trip's date.

    Of several rows on that date the first by file and row counts. Both columns are
    null if there is none. Only the distinct days of a bus are put in order, and
    trips then meet their day, so a bus with many trips is spread over many tasks.
    """
    trips = observed.withColumn("_plate", plain_plate("plate"))
    known = registry.groupBy(F.col("plate").alias("_plate"), F.col("reg_date").alias("trip_date")).agg(
        F.min_by(F.struct("unit", "reg_date"), F.struct("source_file", "source_row")).alias("_row"))
    asked = trips.select("_plate", "trip_date").distinct().withColumn("_asked", F.lit(True))
    line = known.withColumn("_asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy("_plate").orderBy("trip_date", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_row", F.last("_row", ignorenulls=True).over(before)).where("_asked").drop("_asked")
    return trips.join(found, ["_plate", "trip_date"], "left").select(*observed.columns, "_row.unit", "_row.reg_date")


LEVELS = {
    "service_day": ["unit", "service", "trip_date"], "service": ["unit", "service"], "unit_day": ["unit", "trip_date"],
    "unit": ["unit"], "day": ["trip_date"], "total": [],
}


def service_totals(trips: DataFrame) -> DataFrame:
    """Trips, kilometres and different buses at each level of ``LEVELS``.

    ``trips`` has the ``unit`` of ``unit_as_of``; trips without one are a group of
    their own. Trips are first added up by bus, service and day.
    """
    key = ["unit", "service", "trip_date"]
    base = trips.groupBy(*key, plain_plate("plate").alias("plate")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.coalesce("distance_m", F.lit(0.0)) / 1000).alias("km"))
    level = F.create_map(*[F.lit(x) for name, own in LEVELS.items() for x in (sum(4 >> i for i, c in enumerate(key) if c not in own), name)])
    sums = base.groupingSets([[F.col(c) for c in own] for own in LEVELS.values()], *key).agg(
        F.grouping_id().alias("_set"), F.sum("trips").alias("trips"), F.sum("km").alias("km"), F.count_distinct("plate").alias("buses"))
    return sums.where("trips > 0").select(F.element_at(level, F.col("_set").cast("int")).alias("level"), *key, "trips", "km", "buses")


def one_deleted(text: str) -> F.Column:
    """An array of the text itself and all texts with one character less."""
    c = F.col(text)
    cut = lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))
    return F.array_distinct(F.concat(F.array(c), F.when(F.length(c) > 0, F.transform(F.sequence(F.lit(1), F.length(c)), cut)).otherwise(F.array().cast("array<string>"))))


def plate_corrections(observed: DataFrame, registry: DataFrame) -> DataFrame:
    """Logged plates that no registry row has, each with every registered plate one edit away, or null.

    An edit inserts, deletes or replaces one character. Two plates that are one
    edit apart share a text after deleting at most one character from each, so
    they meet in an equi-join on those texts; the edit distance then decides.
    """
    known = registry.select(F.col("plate").alias("registry_plate")).where("registry_plate is not null").distinct()
    logged = observed.groupBy(plain_plate("plate").alias("logged_plate")).agg(F.count(F.lit(1)).alias("trips")).where("logged_plate is not null")
    unknown = logged.join(known, F.col("logged_plate") == F.col("registry_plate"), "left_anti")
    near = (unknown.withColumn("part", F.explode(one_deleted("logged_plate")))
            .join(known.withColumn("part", F.explode(one_deleted("registry_plate"))), "part")
            .where(F.levenshtein("logged_plate", "registry_plate") == 1).select("logged_plate", "registry_plate").distinct())
    return unknown.join(near, "logged_plate", "left").select("logged_plate", "registry_plate", "trips")
