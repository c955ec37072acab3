"""Timetable layouts: the unified flat table, the service catalog, and the wide
layout that lists departures side by side in day and night blocks.

The wide layout is produced as a table, not as a spreadsheet: one row per
operator, service, block and position ``n`` (``convert_timetable``), or the
same pivoted to one row per operator, service and ``n`` (``wide_timetable``).
Departures are numbered per (operator, service, block) in ranges of source rows,
so that a service with many plan files is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.functions.clock import sod_to_hms
from omnibus.functions.labels import decode_direction
from omnibus.operators.ranking import number_rows
from omnibus.operators.sizing import broadcast_if_small
from omnibus.plans.schedule import check_services, service_units

UNIFIED_COLUMNS = ["source_row", "service", "direction", "day_type", "start_sod", "bus_type"]
# Day band 05:30:00-23:59:59 and night band 00:00:00-05:59:59, both inclusive.
DAY_BAND = (5 * 3600 + 30 * 60, 86399)
NIGHT_BAND = (0, 6 * 3600 - 1)
BLOCKS = [f"d{d}_{b}_{s}" for d in (1, 2, 3) for b in ("day", "night") for s in ("I", "R")]


def unified_timetable(flat: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    """Union by column name of flat and wide departures, rows with a null in
    any field dropped; repeated departures stay.

    ``wide`` is ``unpivot_wide_timetable`` output; its rows have no source
    row number, which is therefore not required to be present.
    """
    u = flat.select(*UNIFIED_COLUMNS)
    if wide is not None:
        u = u.unionByName(wide.select(*[c for c in UNIFIED_COLUMNS if c in wide.columns]),
                          allowMissingColumns=True)
    return u.dropna(subset=[c for c in UNIFIED_COLUMNS if c != "source_row"])


def service_catalog(departures: DataFrame, valid_from, valid_to) -> DataFrame:
    """One row per operator, service, day type and direction with a departure,
    stamped with the validity dates."""
    return departures.select("unit", "service", "day_type", "direction").distinct().select(
        "*", F.lit(valid_from).cast("date").alias("valid_from"),
        F.lit(valid_to).cast("date").alias("valid_to"))


def convert_timetable(departures: DataFrame, service_codes: DataFrame,
                      day_band: tuple[int, int] = DAY_BAND,
                      night_band: tuple[int, int] = NIGHT_BAND,
                      strict: bool = True) -> DataFrame:
    """Departures numbered within twelve blocks (day type x band x direction).

    Bands are inclusive, so with the defaults 05:30-05:59 appear in both.
    Within a block departures keep source-row order and are numbered from 1.
    ``unit`` is the operator number without its 'U'; ``public_code`` comes
    from the service dictionary (an unknown service fails when ``strict``).
    """
    if strict:
        check_services(departures, service_codes)
    codes = broadcast_if_small(service_units(service_codes).select("service", "public_code"))
    s = F.col("start_sod")
    bands = F.array_compact(F.array(
        F.when(s.between(*day_band), F.lit("day")), F.when(s.between(*night_band), F.lit("night"))))
    d = (
        departures.where(F.col("direction").isin(1, 2) & F.col("day_type").isin(1, 2, 3))
        .join(codes, "service", "left")
        .select(F.regexp_replace("unit", "^U", "").alias("unit"), "service", "public_code",
                "source_row", "day_type", "direction", "start_sod", "bus_type",
                F.explode(bands).alias("_band"))
        .withColumn("block", F.concat(F.lit("d"), F.col("day_type").cast("string"), F.lit("_"),
                                      F.col("_band"), F.lit("_"),
                                      decode_direction("direction", "short")))
    )
    return number_rows(d, ["unit", "service", "block"], "source_row", "n").select(
        "unit", "service", "public_code", F.col("n").cast("int").alias("n"),
        "block", sod_to_hms("start_sod").alias("start_time"), "bus_type")


def wide_timetable(converted: DataFrame) -> DataFrame:
    """``convert_timetable`` pivoted: one row per operator, service and ``n``,
    with ``<block>_time`` and ``<block>_bus`` columns (null past a block's end)."""
    return converted.groupBy("unit", "service", "public_code", "n").pivot("block", BLOCKS).agg(
        F.first("start_time").alias("time"), F.first("bus_type").alias("bus"))


def unpivot_wide_timetable(wide: DataFrame) -> DataFrame:
    """Wide timetable rows back to one row per listed departure.

    ``wide`` has ``unit``, ``service`` and, per block, ``<block>_time``
    ('HH:MM:SS') and ``<block>_bus`` columns, as ``wide_timetable`` writes
    them. Each (time, bus type) pair with a time becomes a row with the
    block's day type, band and direction; ``n`` keeps the listing position.
    This is how the wide layout joins the flat one in ``unified_timetable``.
    """
    from omnibus.functions.clock import clock_to_sod
    pairs = F.array(*[
        F.struct(F.lit(b).alias("block"), F.col(f"{b}_time").alias("start_time"),
                 F.col(f"{b}_bus").alias("bus_type"))
        for b in BLOCKS if f"{b}_time" in wide.columns
    ])
    keep = [c for c in ("unit", "service", "n") if c in wide.columns]
    rows = wide.select(*keep, F.explode(pairs).alias("_p")).where(F.col("_p.start_time").isNotNull())
    block = F.col("_p.block")
    return rows.select(
        *keep, block.alias("block"),
        F.substring(block, 2, 1).cast("int").alias("day_type"),
        F.when(F.split(block, "_")[2] == "I", F.lit(1)).otherwise(F.lit(2)).alias("direction"),
        F.split(block, "_")[1].alias("band"),
        clock_to_sod(F.col("_p.start_time")).alias("start_sod"),
        F.col("_p.bus_type").alias("bus_type"),
    )
