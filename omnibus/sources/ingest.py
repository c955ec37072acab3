"""Typed ingest of the raw input tables.

Each ``ingest_*`` function turns a raw table (text columns as written in the
source files) into a typed table with encoded labels; each ``*_rejects``
function returns the rows the ingest drops, with a reason, so that they can be
quarantined and reported instead of silently lost. All work is column
expressions: one narrow, codegen'd stage per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.clock import (
    clock_to_sod, duration_to_seconds, parse_day_month_year,
)
from omnibus.functions.codes import (
    clean_plate, date_from_file, plain_plate, unit_from_file,
)
from omnibus.functions.labels import (
    encode_day_type, encode_plan_direction, encode_trip_direction,
)

# Decimal degrees: optional sign, digits, optional dot and digits; nothing else.
DECIMAL = r"^[+-]?\d+(\.\d+)?$"
# Daily registry files: Consolidado_RED_ddMMyyyy.xlsx
REGISTRY_FILE = r"(?:^|/)Consolidado_RED_\d{8}\.xlsx$"


def _day_type_any(c) -> Column:
    """Day-type label, or its code written as 1, 2 or 3."""
    t = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        encode_day_type(t), F.when(F.trim(t).isin("1", "2", "3"), F.trim(t).cast("int"))
    )


# --------------------------------------------------------------------- timetable
def _timetable_typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_row", "source_file", "service", "bus_type",
        unit_from_file("source_file").alias("unit"),
        date_from_file("source_file", "ddMMyyyy").alias("plan_date"),
        encode_plan_direction("direction").alias("direction"),
        _day_type_any("day_type").alias("day_type"),
        clock_to_sod("start_time").alias("start_sod"),
        F.col("direction").alias("direction_text"),
        F.col("start_time").alias("start_text"),
    )


def ingest_timetable(raw: DataFrame) -> DataFrame:
    """Typed departures: direction exactly 'Ida' (1) or 'Ret' (2) and a parsable start.

    ``unit`` and ``plan_date`` come from the file name ``U<n>_ddMMyyyy.xlsx``.
    Repeated departures stay: each one counts.
    """
    t = _timetable_typed(raw)
    return t.where(F.col("direction").isNotNull() & F.col("start_sod").isNotNull()).select(
        "source_row", "unit", "plan_date", "service", "direction", "day_type",
        "start_sod", "bus_type",
    )


def timetable_rejects(raw: DataFrame) -> DataFrame:
    """Departures that ``ingest_timetable`` drops, with the reason."""
    t = _timetable_typed(raw)
    reason = (
        F.when(F.col("direction").isNull(), F.lit("unknown direction"))
        .when(F.col("start_sod").isNull(), F.lit("unparsable start"))
    )
    return t.select(
        "source_row", "source_file", "service",
        F.col("direction_text").alias("direction"),
        F.col("start_text").alias("start_time"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# ------------------------------------------------------------------ plan params
PLAN_COLUMNS = [
    "unit", "plan_date", "service", "direction", "day_type", "half_hour_sod",
    "speed_kmh", "base_km", "total_km", "n_departures", "profile",
]


def ingest_plan_params(raw: DataFrame) -> DataFrame:
    """Typed operating plan per half hour.

    ``unit`` and ``plan_date`` come from ``parametros_U<n>_dd_MM_yyyy.xlsx``.
    Rows with a null in any field but ``profile``, or an unknown label, are dropped.
    """
    t = raw.select(
        unit_from_file("source_file").alias("unit"),
        date_from_file("source_file", "dd_MM_yyyy").alias("plan_date"),
        "service",
        encode_plan_direction("direction").alias("direction"),
        _day_type_any("day_type").alias("day_type"),
        clock_to_sod("half_hour").alias("half_hour_sod"),
        F.col("speed_kmh").cast("double"), F.col("base_km").cast("double"),
        F.col("total_km").cast("double"), F.col("n_departures").cast("long"),
        F.col("profile").cast("double"),
    )
    return t.dropna(subset=[c for c in PLAN_COLUMNS if c != "profile"])


# ------------------------------------------------------------------------ pings
def _gps_parts(g: Column) -> list[Column]:
    """Year, month, day, hour, minute and second of 'yyyyMMddHHmmss' text."""
    return [F.substring(g, i, n).try_cast("int")
            for i, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]


def _gps_ts(g: Column) -> Column:
    y, mo, d, h, mi, s = _gps_parts(g)
    # Seconds of 60 would roll over into the next minute, so they are refused.
    return F.when(s < 60, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def _ping_checks() -> tuple[Column, Column, Column]:
    """Validity of gps_time, lat and lon, each on the raw text."""
    g = F.trim(F.col("gps_time"))
    ok_ts = g.rlike(r"^\d{14}$") & _gps_ts(g).isNotNull()
    # A null field fails its check rather than leaving it undecided.
    return tuple(F.coalesce(ok, F.lit(False)) for ok in (
        ok_ts, F.trim(F.col("lat")).rlike(DECIMAL), F.trim(F.col("lon")).rlike(DECIMAL)))


def ingest_pings(raw: DataFrame, with_epoch: bool = False) -> DataFrame:
    """Typed GPS pings; rows whose position or time does not parse are dropped.

    ``ping_id`` is a 64-bit hash of the raw row content, equal for identical
    rows. With ``with_epoch`` a ``ts_s`` column holds the wall-clock epoch
    seconds used by the dwell arithmetic. Rows are checked on the raw text
    first and converted after, so each conversion runs once per kept row.
    """
    ok_ts, ok_lat, ok_lon = _ping_checks()
    g = F.trim(F.col("gps_time"))
    cols = [
        clean_plate("plate").alias("plate"), F.trim(F.col("lat")).cast("double").alias("lat"),
        F.trim(F.col("lon")).cast("double").alias("lon"), _gps_ts(g).alias("ts"), "route",
        "source_file",
        F.xxhash64("plate", "lat", "lon", "gps_time", "route", "source_file").alias("ping_id"),
    ]
    if with_epoch:
        y, mo, d, h, mi, s = _gps_parts(g)
        day = F.unix_date(F.make_date(y, mo, d)).cast("long")
        cols.append((day * 86400 + h * 3600 + mi * 60 + s).alias("ts_s"))
    return raw.where(ok_ts & ok_lat & ok_lon).select(*cols)


def ping_rejects(raw: DataFrame) -> DataFrame:
    """Raw pings that ``ingest_pings`` drops, with the first failing field as reason."""
    ok_ts, ok_lat, ok_lon = _ping_checks()
    reason = (
        F.when(~ok_ts, F.lit("unparsable gps_time"))
        .when(~ok_lat, F.lit("unparsable lat"))
        .when(~ok_lon, F.lit("unparsable lon"))
    )
    return raw.select(
        "plate", "lat", "lon", "gps_time", "route", "source_file", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------- registry
def ingest_daily_registry(raw: DataFrame, file_pattern: str = REGISTRY_FILE) -> DataFrame:
    """Plate-day registry from files named like ``Consolidado_RED_ddMMyyyy.xlsx``.

    The date comes from the file name; plates are trimmed, upper-cased and
    stripped of hyphens.
    """
    return raw.where(F.col("source_file").rlike(file_pattern)).select(
        plain_plate("plate").alias("plate"), "unit", F.col("seats").cast("int"),
        date_from_file("source_file", "ddMMyyyy").alias("reg_date"),
        "source_file", "source_row",
    )


# --------------------------------------------------------------- observed trips
def _observed_typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "trip_id", "service",
        encode_trip_direction("direction").alias("direction"),
        parse_day_month_year("trip_date").alias("trip_date"),
        clean_plate("plate").alias("plate"),
        clock_to_sod("start_time").alias("start_sod"),
        clock_to_sod("end_time").alias("end_sod"),
        "period",
        _day_type_any("day_type").alias("day_type"),
        clock_to_sod("half_hour").alias("half_hour_sod"),
        F.col("distance_m").cast("double"),
        duration_to_seconds("duration").alias("duration_s"),
        F.col("trip_date").alias("trip_date_text"),
    )


OBSERVED_COLUMNS = [
    "trip_id", "service", "direction", "trip_date", "plate", "start_sod", "end_sod",
    "period", "day_type", "half_hour_sod", "distance_m", "duration_s",
]


def ingest_observed_trips(raw: DataFrame) -> DataFrame:
    """Typed trip log; rows whose date does not parse go to ``observed_trip_rejects``."""
    return _observed_typed(raw).where(F.col("trip_date").isNotNull()).select(*OBSERVED_COLUMNS)


def ingest_tracked_trips(raw: DataFrame) -> DataFrame:
    """Typed trip log of operators that record tracking codes, read like ``ingest_observed_trips``."""
    return raw.select(
        "trip_id", "tracking_code",
        encode_trip_direction("direction").alias("direction"),
        parse_day_month_year("trip_date").alias("trip_date"),
        _day_type_any("day_type").alias("day_type"),
        clock_to_sod("half_hour").alias("half_hour_sod"),
        F.col("distance_m").cast("double"),
        duration_to_seconds("duration").alias("duration_s"),
    ).where(F.col("trip_date").isNotNull())


def observed_trip_rejects(raw: DataFrame) -> DataFrame:
    """Trip-log rows with an unparsable date, for quarantine."""
    return _observed_typed(raw).where(F.col("trip_date").isNull()).select(
        "trip_id", "trip_date_text", F.lit("unparsable trip_date").alias("reason")
    )


# ------------------------------------------------------------------ empty trips
EMPTY_TRIP_COLUMNS = [
    "trip_date", "unit", "service", "period", "plate", "direction", "start_sod",
    "end_sod", "transactions", "speed", "mean_speed", "mean_transactions",
]


def ingest_empty_trips(raw: DataFrame) -> DataFrame:
    """Typed trips reported without fare transactions.

    Service and direction are upper-cased; the transaction count is carried
    but not tested, and repeated rows stay.
    """
    return raw.select(
        parse_day_month_year("trip_date").alias("trip_date"), "unit",
        F.upper(F.trim("service")).alias("service"), "period", "plate",
        F.upper(F.trim("direction")).alias("direction"),
        clock_to_sod("start_time").alias("start_sod"),
        clock_to_sod("end_time").alias("end_sod"),
        F.col("transactions").cast("long"), F.col("speed").cast("double"),
        F.col("mean_speed").cast("double"), F.col("mean_transactions").cast("double"),
    )
