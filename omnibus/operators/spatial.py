"""Polygons of waiting zones and the spatial join of GPS pings to them.

Spark has no spatial predicate, so the join is built from plain parts:

1. ``build_zones`` collects each zone's vertex rows into a ring and a box.
2. ``pings_near_zone`` finds (ping, zone) pairs whose point lies in the zone's
   box widened by a halo. Each widened box is exploded to the cells of a
   fixed lat/lon grid it touches; each ping computes its own cell, so the join
   is an equi-join on the cell (zones broadcast after a size check) with the
   exact box test as residual. Cost is linear in pings, not pings × zones.
3. ``point_in_ring`` decides strict insideness with crossing parity and an
   on-edge test, evaluated by Spark's higher-order array functions on the
   JVM: a point on an edge or vertex counts as outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.operators.sizing import broadcast_if_small

HALO = 0.005
CELL = 0.01


def build_zones(vertices: DataFrame) -> DataFrame:
    """One row per zone: ``ring`` of (lat, lon) in ``vertex_seq`` order (not closed)
    and the bounding box ``min_lat, max_lat, min_lon, max_lon``."""
    return vertices.groupBy("zone").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("vertex_seq", "lat", "lon"))),
            lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon")),
        ).alias("ring"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    )


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as structs (x1, y1, x2, y2) in the lon/lat plane, closing the ring."""
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i]["lon"].alias("x1"), ring[i]["lat"].alias("y1"),
            ring[F.pmod(i + 1, n)]["lon"].alias("x2"), ring[F.pmod(i + 1, n)]["lat"].alias("y2"),
        ),
    )


def point_in_ring(lon: Column, lat: Column, edges: Column) -> Column:
    """True when (lon, lat) lies strictly inside the ring; on an edge is outside."""

    def crosses(e):
        straddles = (e["y1"] > lat) != (e["y2"] > lat)
        return F.when(
            straddles,
            lon < (e["x2"] - e["x1"]) * (lat - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"],
        ).otherwise(F.lit(False))

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (lat - e["y1"]) - (e["y2"] - e["y1"]) * (lon - e["x1"])
        return (
            (cross == 0)
            & lon.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & lat.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        )

    odd = F.pmod(F.size(F.filter(edges, crosses)), F.lit(2)) == 1
    return odd & ~F.exists(edges, on_edge)


def _cell(c: Column, cell: float) -> Column:
    return F.floor(c / F.lit(cell)).cast("long")


def zone_cells(zones: DataFrame, halo: float = HALO, cell: float = CELL) -> DataFrame:
    """Zones with their widened box, edges, and one row per grid cell the box touches."""
    lo_lat, hi_lat = F.col("min_lat") - halo, F.col("max_lat") + halo
    lo_lon, hi_lon = F.col("min_lon") - halo, F.col("max_lon") + halo
    return (
        zones.select(
            "zone", lo_lat.alias("lo_lat"), hi_lat.alias("hi_lat"),
            lo_lon.alias("lo_lon"), hi_lon.alias("hi_lon"), ring_edges(F.col("ring")).alias("edges"),
        )
        .withColumn("cell_lat", F.explode(F.sequence(_cell(F.col("lo_lat"), cell), _cell(F.col("hi_lat"), cell))))
        .withColumn("cell_lon", F.explode(F.sequence(_cell(F.col("lo_lon"), cell), _cell(F.col("hi_lon"), cell))))
    )


def pings_near_zone(pings: DataFrame, zones: DataFrame, halo: float = HALO,
                    cell: float = CELL, with_edges: bool = False) -> DataFrame:
    """Pairs of ping and zone whose point lies in the zone's box widened by ``halo``.

    Bounds are inclusive. Every ping row gives one row per qualifying zone, so
    repeated pings give repeated rows.
    """
    cells = broadcast_if_small(zone_cells(zones, halo, cell))
    p = pings.withColumn("cell_lat", _cell(F.col("lat"), cell)).withColumn(
        "cell_lon", _cell(F.col("lon"), cell))
    j = p.join(cells, ["cell_lat", "cell_lon"]).where(
        F.col("lat").between(F.col("lo_lat"), F.col("hi_lat"))
        & F.col("lon").between(F.col("lo_lon"), F.col("hi_lon"))
    )
    keep = ["zone", *pings.columns] + (["edges"] if with_edges else [])
    return j.select(*keep)


def pings_in_zone(pings: DataFrame, zones: DataFrame, halo: float = HALO,
                  cell: float = CELL) -> DataFrame:
    """``pings_near_zone`` rows flagged ``inside`` (strictly within the ring)."""
    near = pings_near_zone(pings, zones, halo, cell, with_edges=True)
    return near.withColumn(
        "inside", point_in_ring(F.col("lon"), F.col("lat"), F.col("edges"))
    ).drop("edges")


def with_containing_zone(pings: DataFrame, zones: DataFrame, cell: float = CELL) -> DataFrame:
    """Every ping with the ``zone`` it lies strictly within: null if none, one row each if several."""
    cells = broadcast_if_small(zone_cells(zones, 0.0, cell))
    p = pings.withColumns({"_cell_lat": _cell(F.col("lat"), cell), "_cell_lon": _cell(F.col("lon"), cell)})
    inside = ((F.col("_cell_lat") == F.col("cell_lat")) & (F.col("_cell_lon") == F.col("cell_lon"))
              & F.col("lat").between(F.col("lo_lat"), F.col("hi_lat")) & F.col("lon").between(F.col("lo_lon"), F.col("hi_lon"))
              & point_in_ring(F.col("lon"), F.col("lat"), F.col("edges")))
    return p.join(cells, inside, "left").select(*pings.columns, "zone")
