"""Places outside all known zones where buses stand.

Standing time is the time between two neighbouring pings of a bus in one cell
of a fine grid. Each bus's pings are put in order hour by hour, and only the
first and last ping of an hour meet the hours beside it, so a bus with many
pings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.operators.components import connected_components
from omnibus.operators.spatial import with_containing_zone
from omnibus.sources.store import new_output_dir, write_table

HOUR = 3600
MAX_GAP, MIN_STANDING = 900, 600
#: Longitudes have fewer cells than this, so that one number orders cells by latitude, then longitude.
COLUMNS = 1_000_000


def thousandths(degrees: str) -> Column:
    """Degrees times 1000, rounded down, without the error of binary fractions."""
    return F.floor(F.col(degrees).cast("decimal(18,13)") * 1000).cast("long")


def standing_times(pings: DataFrame, zones: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Seconds that each bus stood in each cell outside all zones: ``cell``, ``plate``, ``standing_s`` above 0."""
    placed = with_containing_zone(pings.select("plate", "ts_s", "lat", "lon"), zones).select(
        "plate", F.floor(F.col("ts_s") / HOUR).alias("hour"), "ts_s", "lat", "lon", F.col("zone").isNotNull().alias("inside"),
        (thousandths("lat") * COLUMNS + thousandths("lon")).alias("cell"))
    # Pings move once, by bus and hour: equal ones meet there, and the order is made there too.
    seen = placed.repartition("plate", "hour").groupBy("plate", "hour", "ts_s", "lat", "lon").agg(
        F.max("inside").alias("inside"), F.first("cell").alias("cell"))
    cell = F.when(~F.col("inside"), F.col("cell"))  # null within a zone
    rows = seen.select("plate", "hour", F.struct("ts_s", "lat", "lon", cell.alias("cell")).alias("ping"))
    before, seconds = F.lag("ping").over(Window.partitionBy("plate", "hour").orderBy("ping")), F.col("b.ts_s") - F.col("a.ts_s")
    stood = (F.col("a.cell") == F.col("b.cell")) & seconds.between(1, max_gap)
    hours = rows.select("plate", "hour", before.alias("a"), F.col("ping").alias("b")).groupBy("plate", "hour", F.col("b.cell").alias("cell")).agg(
        F.sum(F.when(stood, seconds)).alias("standing_s"), F.min("b").alias("first"), F.max("b").alias("last"))
    path = new_output_dir(pings.sparkSession, "standing_hours")  # stored, since the hours are read three times
    write_table(hours, path)
    hours = pings.sparkSession.read.schema(hours.schema).parquet(path)
    ends = hours.groupBy("plate", "hour").agg(F.min("first").alias("b"), F.max("last").alias("a"))
    across = ends.select("plate", "hour", "b").join(ends.select("plate", (F.col("hour") + 1).alias("hour"), "a"), ["plate", "hour"])
    return (across.where(stood).select(F.col("a.cell").alias("cell"), "plate", seconds.alias("standing_s"))
            .unionByName(hours.where("standing_s > 0").select("cell", "plate", "standing_s"))
            .groupBy("cell", "plate").agg(F.sum("standing_s").alias("standing_s")))


def waiting_places(standing: DataFrame, min_standing: int = MIN_STANDING) -> DataFrame:
    """Groups of neighbouring cells with at least ``min_standing`` seconds each, from stored ``standing_times``.

    A place has the position of its southernmost, then westernmost cell, its number
    of cells, standing time and different buses.
    """
    cells = standing.groupBy("cell").agg(F.sum("standing_s").alias("s")).where(F.col("s") >= min_standing).select("cell")
    around = F.array(*[F.lit(y * COLUMNS + x) for y in (-1, 0, 1) for x in (-1, 0, 1) if x or y])
    pairs = cells.select(F.col("cell").alias("a"), F.explode(around).alias("step")).select("a", (F.col("a") + F.col("step")).alias("b"))
    links = pairs.join(cells.select(F.col("cell").alias("b")), "b")
    places = connected_components(cells.withColumnRenamed("cell", "node"), links).withColumnRenamed("node", "cell")
    lat = F.floor((F.col("component") + COLUMNS // 2) / COLUMNS)
    degrees = lambda c: (c.cast("decimal(9,0)") / 1000).cast("decimal(9,3)")
    return standing.join(places, "cell").groupBy("component").agg(
        F.count_distinct("cell").alias("cells"), F.sum("standing_s").alias("standing_s"), F.count_distinct("plate").alias("buses")).select(
        degrees(lat).alias("cell_lat"), degrees(F.col("component") - lat * COLUMNS).alias("cell_lon"), "cells", "standing_s", "buses")
