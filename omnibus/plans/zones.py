"""Bus visits to waiting zones from GPS pings: dwell, operator, service, occupancy.

Inputs: typed pings (``ingest_pings(..., with_epoch=True)``), zones
(``build_zones``), the daily registry (``ingest_daily_registry``) and the
service dictionary. Visits are found per zone, plate and feed file: a visit
is a run of pings strictly inside the polygon, ended only by a ping inside
the widened box but outside the polygon (pings beyond the box are ignored).

Scale notes: the spatial step is a map-side broadcast join on grid cells;
the run detection shuffles only pings near zones, by group and hour
(``omnibus.operators.runs``), so a hot bus is spread over many tasks. All
later steps work on visits, orders of magnitude fewer than pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.clock import epoch_to_ntz
from omnibus.operators.ranking import dense_rank_all
from omnibus.operators.runs import flagged_runs, run_parts
from omnibus.operators.sizing import broadcast_if_small
from omnibus.operators.spatial import HALO, pings_in_zone

MIN_DWELL = 600
INSTANT_STEP = 900
VISIT_KEYS = ["zone", "plate", "source_file"]
VISIT_COLUMNS = ["zone", "plate", "entry_ts", "exit_ts", "dwell_s", "entry_route", "exit_route"]


def zone_visits(pings: DataFrame, zones: DataFrame, min_dwell: int = MIN_DWELL,
                max_gap: int | None = None, halo: float = HALO,
                split_by: str | None = "source_file") -> DataFrame:
    """Visits of at least ``min_dwell`` seconds per zone, plate and (by default) feed file.

    Exact repeated pings count once; pings are ordered by time, ties by lat,
    lon and route. With ``max_gap`` two consecutive inside pings further apart
    also end a visit. ``split_by=None`` lets visits span feed files.
    Carries ``entry_s``/``exit_s`` (wall-clock epoch seconds) for later steps.
    """
    keys = ["zone", "plate"] + ([split_by] if split_by else [])
    # Exact repeated pings sort next to each other with the same flag, so they
    # never start, end or split a run: counting them once needs no shuffle.
    flagged = pings_in_zone(
        pings.select("plate", "lat", "lon", "route", "ts_s", *([split_by] if split_by else [])),
        zones, halo,
    )
    return visits_of_flagged(flagged, keys, min_dwell, max_gap)


def visits_of_flagged(flagged: DataFrame, keys: list[str], min_dwell: int = MIN_DWELL, max_gap: int | None = None) -> DataFrame:
    """The visits of ``zone_visits`` per group ``keys``, from pings flagged by ``pings_in_zone``."""
    runs = flagged_runs(flagged, keys, max_gap=max_gap)
    out = runs.select(
        *keys,
        F.col("first.ts_s").alias("entry_s"), F.col("last.ts_s").alias("exit_s"),
        F.col("first.route").alias("entry_route"), F.col("last.route").alias("exit_route"),
    ).withColumn("dwell_s", F.col("exit_s") - F.col("entry_s"))
    return out.where(F.col("dwell_s") >= min_dwell).select(
        *keys, epoch_to_ntz("entry_s").alias("entry_ts"), epoch_to_ntz("exit_s").alias("exit_ts"),
        "dwell_s", "entry_route", "exit_route", "entry_s", "exit_s",
    )


def zone_visit_gaps(pings: DataFrame, zones: DataFrame, max_gap: int = 900, min_dwell: int = MIN_DWELL) -> DataFrame:
    """Visits of at least ``min_dwell`` seconds, one row per part between gaps of more than ``max_gap`` seconds.

    A long gap between inside pings means that the bus may have left without
    any ping near the zone. Parts of any length are kept.
    """
    flagged = pings_in_zone(pings.select("plate", "lat", "lon", "route", "ts_s", "source_file"), zones, HALO)
    parts = run_parts(flagged, VISIT_KEYS, max_gap).where(F.col("run_end") - F.col("run_start") >= min_dwell)
    return parts.select(
        *VISIT_KEYS, epoch_to_ntz("run_start").alias("entry_ts"), "part", epoch_to_ntz("run_end").alias("exit_ts"),
        (F.col("run_end") - F.col("run_start")).alias("dwell_s"),
        epoch_to_ntz("part_start").alias("part_entry_ts"), epoch_to_ntz("part_end").alias("part_exit_ts"),
        (F.col("part_end") - F.col("part_start")).alias("part_dwell_s"), F.col("gap").alias("gap_s"))


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visits without their feed file, repeated visits removed."""
    return visits.select(*VISIT_COLUMNS, "entry_s", "exit_s").distinct()


def number_vehicles_and_visits(visits: DataFrame) -> DataFrame:
    """Number plates from 1 in ascending byte order, and visits from 1 per plate.

    Ranking runs over the distinct plates only, range-partitioned so no task
    holds them all, then joins back; visits are numbered per plate by entry time,
    then zone, exit time and routes.
    """
    v = distinct_visits(visits)
    plates = dense_rank_all(v, "plate", "vehicle_no")
    w = Window.partitionBy("plate").orderBy("entry_ts", "zone", "exit_ts", "entry_route", "exit_route")
    return v.join(plates, "plate").withColumn("visit_no", F.row_number().over(w))


def attach_daily_unit(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Operator of the bus on the entry date and on the exit date.

    Exact-date equi-joins on (plate, date); a visit without a registry row on
    either date is dropped, and repeated registry rows fan out.
    """
    reg = registry.select("plate", "reg_date", "unit")
    e = reg.select(F.col("plate").alias("_p1"), F.col("reg_date").alias("_d1"),
                   F.col("unit").alias("entry_unit"))
    x = reg.select(F.col("plate").alias("_p2"), F.col("reg_date").alias("_d2"),
                   F.col("unit").alias("exit_unit"))
    return (
        visits.join(e, (F.col("plate") == F.col("_p1")) & (F.to_date("entry_ts") == F.col("_d1")))
        .join(x, (F.col("plate") == F.col("_p2")) & (F.to_date("exit_ts") == F.col("_d2")))
        .drop("_p1", "_d1", "_p2", "_d2")
    )


def attach_exit_service(visits: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Service of each visit's exit route in the service dictionary, else null.

    A route shared by several services resolves to the one of the visit's
    exit operator, then to the smallest code, so each visit keeps one row.
    """
    codes = service_codes.select("route", "unit", "service").distinct()
    by_unit = broadcast_if_small(codes.groupBy("route", "unit").agg(
        F.min("service").alias("_svc_unit")).withColumnRenamed("route", "_r1")
        .withColumnRenamed("unit", "_u1"))
    by_route = broadcast_if_small(codes.groupBy("route").agg(
        F.min("service").alias("_svc_any")).withColumnRenamed("route", "_r2"))
    return (
        visits.join(by_unit, (F.col("exit_route") == F.col("_r1")) & (F.col("exit_unit") == F.col("_u1")), "left")
        .join(by_route, F.col("exit_route") == F.col("_r2"), "left")
        .withColumn("service", F.coalesce("_svc_unit", "_svc_any"))
        .drop("_r1", "_u1", "_svc_unit", "_r2", "_svc_any")
    )


def zone_dwell_report(pings: DataFrame, zones: DataFrame, registry: DataFrame,
                      service_codes: DataFrame, min_dwell: int = MIN_DWELL,
                      max_gap: int | None = None) -> DataFrame:
    """Visits with entry and exit operator and exit service.

    One row per visit, or one per operator if the registry has several for the
    bus on a date; repeated registry rows count once.
    """
    v = distinct_visits(zone_visits(pings, zones, min_dwell, max_gap))
    return attach_exit_service(attach_daily_unit(v, registry.select("plate", "reg_date", "unit").distinct()), service_codes)


def occupancy_bounds(report: DataFrame) -> tuple[int, int] | None:
    """First and last instant (epoch seconds): midnight of the earliest entry date
    and the last step before midnight of the latest entry date."""
    r = report.agg(F.min(F.to_date("entry_ts")).alias("lo"), F.max(F.to_date("entry_ts")).alias("hi")) \
        .select(F.unix_date("lo").alias("lo"), F.unix_date("hi").alias("hi")).first()
    if r is None or r.lo is None:
        return None
    return r.lo * 86400, r.hi * 86400 + 86400


def zone_occupancy(report: DataFrame, step: int = INSTANT_STEP) -> DataFrame:
    """Buses dwelling per zone, entry operator, service and instant.

    Instants are every ``step`` seconds from midnight of the earliest entry
    date to the last step of the latest entry date; a visit counts at instant
    ``i`` when ``entry <= i <= exit``. Each visit is expanded only to the
    instants it covers, then counted with partial aggregation; rows with a null
    service or no buses are left out.
    """
    bounds = occupancy_bounds(report)
    if bounds is None:
        lo, hi = 0, -1
    else:
        lo, hi = bounds[0], bounds[1] - step
    first = F.greatest(F.ceil(F.col("entry_s") / step) * step, F.lit(lo)).cast("long")
    last = F.least(F.floor(F.col("exit_s") / step) * step, F.lit(hi)).cast("long")
    pts = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))
    return (
        report.where(F.col("service").isNotNull())
        .select("zone", F.col("entry_unit").alias("unit"), "service", F.explode(pts).alias("_i"))
        .groupBy("zone", "unit", "service", "_i")
        .agg(F.count(F.lit(1)).alias("buses"))
        .select("zone", "unit", "service", epoch_to_ntz("_i").alias("instant"), "buses",
                F.date_from_unix_date(F.floor(F.col("_i") / 86400).cast("int")).alias("day"))
    )


def zone_occupancy_by_unit(occupancy: DataFrame) -> DataFrame:
    """Occupancy summed over services per zone, operator and instant."""
    return occupancy.groupBy("zone", "unit", "instant", "day").agg(
        F.sum("buses").cast("long").alias("buses"))


def zone_dwell_by_unit(report: DataFrame) -> DataFrame:
    """Distinct (zone, exit operator, entry time, dwell) records."""
    return report.select("zone", "exit_unit", "entry_ts", "dwell_s").distinct()
