"""Trips without fare transactions: eligibility, seat-kilometres and removal list.

Input trips are ``ingest_empty_trips`` rows (service and direction
upper-cased). They are enriched by left joins, in order, to the service
dictionary, the period crosswalk, service and period exclusions, the
planned-distance indicators and the first registry row of each plate;
repeated keys fan out. Eligible trips have no exclusion reason, no indicator
remark and a validity of 'OK'. Eligible trips that match an observed trip of
the same bus, service, direction and date starting within nine minutes form
the removal list.

Scale notes: every dimension is joined by equality and broadcast after a
size check (the indicator table too, while it is small; otherwise a shuffle
join). The band join to observed trips adds a 540-second bucket to the
equality keys (the observed side is exploded to its three neighbouring
buckets), so no group grows with a busy bus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.functions.clock import date_at, day_fraction, sod_to_hms
from omnibus.functions.codes import period_number, plain_plate, unit_code
from omnibus.functions.labels import encode_trip_direction
from omnibus.operators.sizing import broadcast_if_small

TOLERANCE = 540
DAY = 86400
TRIP_KEYS = ["trip_date", "service", "direction", "period", "plate", "start_sod"]
ELIGIBLE_COLUMNS = [
    "trip_date", "unit", "service", "direction", "period", "plate", "start_sod", "end_sod",
    "plan_code", "tracking_period", "seats", "planned_km",
]


class MissingDistanceError(RuntimeError):
    """Raised when eligible trips lack a planned distance and the check is on."""


def _key(c) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def translate_codes(trips: DataFrame, service_codes: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach plan code, tracking code and validity by (service, direction), and
    the tracking period by period. ``periods`` is a ``period_table``."""
    codes = broadcast_if_small(service_codes.select(
        _key("service").alias("_c_service"), _key("direction").alias("_c_direction"),
        "plan_code", "tracking_code", "validity",
    ))
    pairs = broadcast_if_small(
        periods.select(F.col("period").alias("_p_period"), "tracking_period").distinct())
    return (
        trips.join(codes, (F.col("service") == F.col("_c_service"))
                   & (F.col("direction") == F.col("_c_direction")), "left")
        .join(pairs, F.col("period") == F.col("_p_period"), "left")
        .drop("_c_service", "_c_direction", "_p_period")
    )


def attach_exclusions(trips: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Attach ``service_reason`` by (direction, service, period) from exclusions of
    scope 'service', and ``period_reason`` by period from those of scope 'period'.

    A matching row with a null reason leaves the reason null (it excludes nothing).
    """
    by_service = broadcast_if_small(exclusions.where(F.col("scope") == "service").select(
        _key("direction").alias("_x_direction"), _key("service").alias("_x_service"),
        _key("period").alias("_x_period"), F.col("reason").alias("service_reason"),
    ))
    by_period = broadcast_if_small(exclusions.where(F.col("scope") == "period").select(
        _key("period").alias("_y_period"), F.col("reason").alias("period_reason"),
    ))
    period = _key("period")
    return (
        trips.join(by_service, (F.col("direction") == F.col("_x_direction"))
                   & (F.col("service") == F.col("_x_service"))
                   & (period == F.col("_x_period")), "left")
        .join(by_period, period == F.col("_y_period"), "left")
        .drop("_x_direction", "_x_service", "_x_period", "_y_period")
    )


def attach_plan_distance(trips: DataFrame, indicators: DataFrame) -> DataFrame:
    """Attach ``remark`` and ``planned_km`` by tracking period, direction, plan code
    and date (directions upper-cased on both sides; null keys never match)."""
    ind = broadcast_if_small(indicators.select(
        F.col("tracking_period").alias("_i_period"), _key("direction").alias("_i_direction"),
        F.col("plan_code").alias("_i_plan_code"), F.col("ind_date").alias("_i_date"),
        "remark", "planned_km",
    ))
    return trips.join(
        ind,
        (F.col("tracking_period") == F.col("_i_period"))
        & (F.upper(F.col("direction")) == F.col("_i_direction"))
        & (F.col("plan_code") == F.col("_i_plan_code"))
        & (F.col("trip_date") == F.col("_i_date")),
        "left",
    ).drop("_i_period", "_i_direction", "_i_plan_code", "_i_date")


def first_per_plate(registry: DataFrame) -> DataFrame:
    """The first registry row of each plate (trimmed, upper-cased), by
    (source_file, source_row) compared as text and number.

    An aggregate (``min_by``) rather than a window, so it is partially
    aggregated before the shuffle and a plate with many rows stays cheap.
    """
    return (
        registry.withColumn("plate", F.upper(F.trim("plate")))
        .groupBy("plate")
        .agg(F.min_by(F.struct("unit", "seats", "reg_date", "source_file", "source_row"),
                      F.struct("source_file", "source_row")).alias("_first"))
        .select("plate", "_first.unit", "_first.seats", "_first.reg_date",
                "_first.source_file", "_first.source_row")
    )


def attach_seats(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Seats of each trip's bus from the plate's first registry row; none: null."""
    first = broadcast_if_small(first_per_plate(registry).select(
        plain_plate("plate").alias("_s_plate"), "seats"))
    return trips.join(first, plain_plate("plate") == F.col("_s_plate"), "left").drop("_s_plate")


def enrich(trips: DataFrame, service_codes: DataFrame, periods: DataFrame,
           exclusions: DataFrame, indicators: DataFrame, registry: DataFrame) -> DataFrame:
    """All enrichment joins, in order."""
    t = translate_codes(trips, service_codes, periods)
    t = attach_exclusions(t, exclusions)
    t = attach_plan_distance(t, indicators)
    return attach_seats(t, registry)


def eligible_empty_trips(enriched: DataFrame) -> DataFrame:
    """Trips with no exclusion reason, no indicator remark and validity 'OK'.

    The transaction count is not tested: input trips are already those
    reported without transactions.
    """
    return enriched.where(
        F.col("service_reason").isNull() & F.col("period_reason").isNull()
        & F.col("remark").isNull() & (F.upper(F.col("validity")) == "OK")
    ).select(*ELIGIBLE_COLUMNS)


def seat_km_by_half_month(eligible: DataFrame) -> DataFrame:
    """Seats × planned km per operator, month and half (days 1-15, 16 to end).

    A product with a null counts as 0, so a group of nulls gives 0.
    """
    return (
        eligible.groupBy(
            "unit", F.trunc("trip_date", "month").alias("month"),
            F.when(F.dayofmonth("trip_date") <= 15, F.lit(1)).otherwise(F.lit(2)).alias("half"),
        )
        .agg(F.sum(F.coalesce(F.col("seats") * F.col("planned_km"), F.lit(0.0))).alias("seat_km"))
    )


def missing_planned_distance(eligible: DataFrame) -> DataFrame:
    """Eligible trips with no planned distance."""
    return eligible.where(F.col("planned_km").isNull()).select(
        "trip_date", "service", "direction", "period", "plate", "start_sod", "plan_code",
        "tracking_period")


def check_planned_distance(eligible: DataFrame) -> None:
    """Raise ``MissingDistanceError`` with the number of eligible trips that lack a planned distance."""
    n = missing_planned_distance(eligible).count()
    if n:
        raise MissingDistanceError(f"{n} eligible trips without planned distance; missing_planned_distance returns them")


def match_trips(eligible: DataFrame, observed: DataFrame, tolerance: int = TOLERANCE,
                near_midnight: str = "drop") -> DataFrame:
    """Pairs of eligible trip and observed trip within ``tolerance`` seconds.

    Same date, upper-cased service, direction (outbound/inbound) and plate
    (trimmed, upper-cased, without hyphens); ``|start - observed start| <=
    tolerance``. With ``near_midnight="drop"`` an observed start within
    ``tolerance`` of midnight never matches; with ``"match"`` the plain
    difference decides. Every match is kept. ``observed`` is
    ``ingest_observed_trips`` output.
    """
    if near_midnight not in ("drop", "match"):
        raise ValueError("near_midnight must be 'drop' or 'match'")
    e = eligible.withColumn("_dir", encode_trip_direction("direction")) \
        .withColumn("_plate", plain_plate("plate")) \
        .withColumn("_bucket", F.explode(F.array(*[F.floor(F.col("start_sod") / tolerance).cast("long") + i for i in (-1, 0, 1)])))
    o = observed.select(
        F.col("trip_date").alias("_o_date"), F.upper(F.trim("service")).alias("_o_service"),
        F.col("direction").alias("_o_dir"), plain_plate("plate").alias("_o_plate"),
        "trip_id", F.col("start_sod").alias("observed_start_sod"),
    ).where(F.col("observed_start_sod").isNotNull())
    if near_midnight == "drop":
        o = o.where((F.col("observed_start_sod") >= tolerance)
                    & (F.col("observed_start_sod") < DAY - tolerance))
    o = o.withColumn("_o_bucket", F.floor(F.col("observed_start_sod") / tolerance).cast("long"))
    j = e.join(
        o,
        (F.col("trip_date") == F.col("_o_date")) & (F.col("service") == F.col("_o_service"))
        & (F.col("_dir") == F.col("_o_dir")) & (F.col("_plate") == F.col("_o_plate"))
        & (F.col("_bucket") == F.col("_o_bucket"))
        & (F.abs(F.col("start_sod") - F.col("observed_start_sod")) <= tolerance),
    )
    return j.drop("_o_date", "_o_service", "_o_dir", "_o_plate", "_o_bucket", "_bucket")


def matched_pairs(matches: DataFrame) -> DataFrame:
    """``match_trips`` rows in the pair layout: date, service, direction code, plate,
    start, observed trip and observed start."""
    return matches.select("trip_date", "service", F.col("_dir").alias("direction"),
                          F.col("_plate").alias("plate"), "start_sod", "trip_id",
                          "observed_start_sod")


def trips_to_remove(matches: DataFrame) -> DataFrame:
    """Distinct (eligible trip row, observed start) matches as the removal list.

    Short operator code, period number from the tracking period's first three
    characters, start timestamps and the start as a day fraction.
    """
    d = matches.select(*ELIGIBLE_COLUMNS, "_dir", "_plate", "observed_start_sod").distinct()
    return d.select(
        "trip_date", unit_code("unit").alias("unit"), "service",
        F.col("_dir").alias("direction"), F.col("_plate").alias("plate"),
        period_number("tracking_period", 3).alias("period_no"),
        date_at("trip_date", "start_sod").alias("start_ts"),
        date_at("trip_date", "observed_start_sod").alias("observed_ts"),
        day_fraction("start_sod").alias("start_frac"),
    )


def report_matches(matches: DataFrame) -> DataFrame:
    """Matched eligible trips in the report layout, distinct."""
    return matches.select(
        "trip_date", "unit", "service", "direction", "period", "plate",
        sod_to_hms("start_sod").alias("start_time"),
        sod_to_hms("observed_start_sod").alias("observed_start"), "seats", "planned_km",
    ).distinct()
