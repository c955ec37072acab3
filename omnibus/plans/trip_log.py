"""Quality of the trip log: regular headways and GPS reports that support each trip.

Headways are read in the order of starts per service, direction and date. GPS
pings meet the trips of their bus by plate and hour, so a bus with a large
share of all pings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.clock import epoch_to_ntz
from omnibus.functions.codes import plain_plate

HOUR = 3600


def headways(observed: DataFrame, struck: DataFrame) -> DataFrame:
    """Trips, struck trips, mean and longest headway per service, direction, date and period.

    ``struck`` lists the ``trip_id`` of trips that don't count, repeated or not.
    A headway is the time since the start before it on the same date, also
    across periods; the first trip of a date has none.
    """
    out = struck.select("trip_id").distinct().withColumn("_struck", F.lit(True))
    trips = observed.where(F.col("direction").isNotNull()).join(out, "trip_id", "left").withColumn(
        "_struck", F.coalesce("_struck", F.lit(False)))
    before = F.lag("start_sod").over(
        Window.partitionBy("service", "direction", "trip_date", "_struck").orderBy("start_sod", "trip_id"))
    return trips.withColumn("_headway", F.when(~F.col("_struck"), F.col("start_sod") - before)).groupBy(
        "service", "direction", "trip_date", "period").agg(
        F.count_if(~F.col("_struck")).alias("trips"), F.count_if("_struck").alias("struck"),
        F.avg("_headway").alias("mean_headway_s"), F.max("_headway").cast("long").alias("max_headway_s"))


def gps_coverage(observed: DataFrame, pings: DataFrame) -> DataFrame:
    """Distinct ping times of the bus within each trip, the first, the last and the longest gap.

    The gap is looked for between the trip's start, its pings and its end. A
    trip that ends before it starts ends on the next day. Pings need ``plate``
    and ``ts_s``.
    """
    day = F.unix_date("trip_date").cast("long") * 86400
    trips = observed.select(
        "trip_id", plain_plate("plate").alias("plate"), (day + F.col("start_sod")).alias("start"),
        (day + F.col("end_sod") + F.when(F.col("end_sod") < F.col("start_sod"), 86400).otherwise(0)).alias("end"))
    hours = trips.withColumn("hour", F.explode_outer(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))))
    p = pings.select(plain_plate("plate").alias("_plate"), F.col("ts_s").alias("at"), F.floor(F.col("ts_s") / HOUR).alias("_hour"))
    found = hours.join(p, (F.col("plate") == F.col("_plate")) & (F.col("hour") == F.col("_hour"))
                       & F.col("at").between(F.col("start"), F.col("end")), "left")
    before = F.lag("at").over(Window.partitionBy("trip_id").orderBy("at"))  # hours without a ping come first, as nulls
    return found.withColumn("_before", before).groupBy("trip_id").agg(
        F.first("start").alias("start"), F.first("end").alias("end"),
        F.count_if(F.col("at").isNotNull() & ~F.col("at").eqNullSafe(F.col("_before"))).alias("ping_times"),
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.max(F.col("at") - F.coalesce("_before", "start")).alias("gap"),
    ).select("trip_id", epoch_to_ntz("start").alias("start_ts"), epoch_to_ntz("end").alias("end_ts"), "ping_times",
             epoch_to_ntz("first").alias("first_ping"), epoch_to_ntz("last").alias("last_ping"),
             F.greatest("gap", F.col("end") - F.coalesce("last", "start")).alias("longest_gap_s"))
