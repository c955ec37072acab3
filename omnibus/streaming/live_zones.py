"""Which buses are in which zone now, kept current while GPS feeds arrive.

A stay begins with the first ping inside a zone after the bus's last ping
outside it. Feeds may bring pings days late, so the state keeps, for each bus,
every instant from the last one outside its present zones on; older instants
can't change any stay again, whatever arrives. Each micro-batch merges its
instants into the state of the batch before and writes the result beside it, so
a repeated batch gives the same state and a restart loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.clock import epoch_to_ntz
from omnibus.operators.spatial import build_zones, with_containing_zone
from omnibus.sources.ingest import ingest_pings
from omnibus.sources.store import named_output_dir, table_exists, write_table
from omnibus.sources.tables import read_table, table_path
from omnibus.streaming.zone_visits import feed_stream, zones_key

STATE = "plate string, ts_s long, zones array<long>, batch long"


def instants(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """``plate``, ``ts_s`` and the zones that hold all of the bus's positions at that second."""
    places = with_containing_zone(pings.select("plate", "ts_s", "lat", "lon"), zones).groupBy("plate", "ts_s", "lat", "lon").agg(
        F.array_sort(F.collect_set("zone")).alias("zones"))
    return same_instants(places)


def same_instants(rows: DataFrame) -> DataFrame:
    """One row per bus and second, with the zones that are in all of its rows."""
    every = F.collect_set("zones")
    return rows.groupBy("plate", "ts_s").agg(F.aggregate(every, F.element_at(every, 1), F.array_intersect).alias("zones"))


def stays(moments: DataFrame) -> DataFrame:
    """``plate``, ``zone``, ``left_s`` (last second outside, or null), ``since_s`` and ``last_s`` of each present stay."""
    now = moments.groupBy("plate").agg(F.max(F.struct("ts_s", "zones")).alias("now"))
    present = now.select("plate", F.col("now.ts_s").alias("last_s"), F.explode("now.zones").alias("zone"))
    seen = moments.join(present, "plate")
    left = seen.where(~F.array_contains("zones", F.col("zone"))).groupBy("plate", "zone").agg(F.max("ts_s").alias("left_s"))
    return (seen.join(left, ["plate", "zone"], "left").where("left_s is null or ts_s > left_s")
            .groupBy("plate", "zone").agg(F.first("left_s").alias("left_s"), F.min("ts_s").alias("since_s"), F.first("last_s").alias("last_s")))


def still_needed(moments: DataFrame) -> DataFrame:
    """The instants that a later ping could still make part of a stay, and each bus's last one."""
    never = F.lit(-(1 << 62))
    oldest = stays(moments).groupBy("plate").agg(F.min(F.coalesce("left_s", never)).alias("oldest"))
    last = moments.groupBy("plate").agg(F.max("ts_s").alias("last")).join(oldest, "plate", "left")
    return moments.join(last.select("plate", F.coalesce("oldest", "last").alias("from")), "plate").where("ts_s >= from").drop("from")


def run_live_zones(spark: SparkSession, source: str, zones: DataFrame, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the feed files under ``source`` that are new since the last run; return who is in which zone.

    State and checkpoint lie under ``out`` and belong to one set of zones.
    """
    def path(batch_id: int) -> str:
        return os.path.join(out, f"state-{batch_id % 2}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = instants(ingest_pings(batch, with_epoch=True), zones)
        if batch_id and table_exists(spark, path(batch_id - 1)):
            new = same_instants(new.unionByName(spark.read.schema(STATE).parquet(path(batch_id - 1)).drop("batch")))
        merged = os.path.join(out, f"merged-{batch_id % 2}")
        write_table(new, merged)
        kept = still_needed(spark.read.schema(new.schema).parquet(merged))
        write_table(kept.select("plate", "ts_s", "zones", F.lit(batch_id).cast("long").alias("batch")), path(batch_id))

    query = (feed_stream(spark, source, files_per_batch=files_per_batch).writeStream.foreachBatch(merge)
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return present_buses(spark, out)


def present_buses(spark: SparkSession, out: str) -> DataFrame:
    """``zone``, ``plate``, ``since_ts`` and ``last_ts`` from the newest state under ``out``."""
    states = [spark.read.schema(STATE).parquet(p) for p in (os.path.join(out, f"state-{i}") for i in (0, 1)) if table_exists(spark, p)]
    newest = max(states, key=lambda s: s.agg(F.max("batch")).first()[0] or -1, default=spark.createDataFrame([], STATE))
    return stays(newest.drop("batch")).select("zone", "plate", epoch_to_ntz("since_s").alias("since_ts"), epoch_to_ntz("last_s").alias("last_ts"))


def live_zone_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The buses in each zone once all ping feeds of ``folder`` have been taken in; later runs take only new files."""
    vertices = read_table(spark, folder, "zone_vertices")
    out = named_output_dir(spark, "live_zones", folder, zones_key(vertices))
    return run_live_zones(spark, table_path(folder, "gps_pings"), build_zones(vertices), out)
