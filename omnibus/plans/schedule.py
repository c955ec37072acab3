"""Fleet, departures and capacity implied by the timetable and the operating plan.

Inputs are the typed tables of ``omnibus.sources.ingest``: departures
(``ingest_timetable``) and plan rows (``ingest_plan_params``). A plan version
is an operator and a plan date, both taken from the file names.

Scale notes: departures grow with the data, the plan is a dimension (one row
per version, service, direction, day type and half hour). The plan is
broadcast after a size check; the trip-to-slot expansion is an
``explode(sequence)`` followed by a partially aggregated count, so the only
shuffle carries at most one row per key and slot per task. Everything
downstream of the fleet is bounded by the size of the network, not of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.clock import floor_to, sod_to_hm
from omnibus.functions.codes import is_commercial
from omnibus.functions.labels import decode_day_type, decode_direction
from omnibus.operators.intervals import (
    assign_periods, join_half_hour,
)
from omnibus.operators.sizing import broadcast_if_small

K = ["service", "direction", "day_type"]
SLOT = 600
HALF_HOUR = 1800
DAY = 86400
# The 144 ten-minute slots of a day, named tHHMM.
SLOT_NAMES = [f"t{s // 3600:02d}{s % 3600 // 60:02d}" for s in range(0, DAY, SLOT)]


class CoverageError(RuntimeError):
    """Raised when departures have no plan parameters or no profile."""


# ------------------------------------------------------------------ trips
def planned_trips(departures: DataFrame, plan: DataFrame) -> DataFrame:
    """Each commercial departure with its plan row, duration and end time.

    The plan row is that of the same version (operator and date), service,
    direction and day type whose half hour contains the start floored to the
    minute; a departure without one is dropped. ``duration_min`` is
    ``total_km / speed_kmh * 60`` (0 at zero speed); ``end_sod`` adds the
    whole seconds of the duration and wraps at midnight.
    """
    dep = (
        departures.where(is_commercial("service"))
        .dropna(subset=["unit", "plan_date", "service", "direction", "day_type",
                        "start_sod", "bus_type"])
        .select("unit", "plan_date", *K, "start_sod", "bus_type",
                floor_to("start_sod", 60).alias("_minute"))
    )
    p = broadcast_if_small(plan.select(
        "unit", "plan_date", *K, "half_hour_sod", "speed_kmh", "base_km", "total_km"))
    j = join_half_hour(dep, p, ["unit", "plan_date", *K], "_minute")
    duration = F.when(F.col("speed_kmh") == 0, F.lit(0.0)).otherwise(
        F.col("total_km") / F.col("speed_kmh") * 60.0)
    secs = F.floor(F.round(F.col("duration_min") * 60.0, 6))
    return (
        j.withColumn("duration_min", duration)
        .withColumn("end_sod", F.pmod(F.col("start_sod") + secs, F.lit(DAY)).cast("int"))
        .select("unit", "plan_date", *K, "start_sod", "bus_type", "speed_kmh", "base_km",
                "total_km", "duration_min", "end_sod")
    )


# ------------------------------------------------------------------ fleet
def trip_slots(trips: DataFrame, overnight: str = "drop") -> DataFrame:
    """One row per trip and 10-minute slot it is under way in.

    A trip counts in slot ``s`` when ``floor10(start) <= s <= floor10(end)``.
    A trip whose end is before its start crossed midnight: with
    ``overnight="drop"`` it counts nowhere, with ``"wrap"`` it counts from its
    start to 23:50 and from 00:00 to its end, under its own day type.
    """
    first = floor_to("start_sod", SLOT)
    last = floor_to("end_sod", SLOT)
    crossed = F.col("end_sod") < F.col("start_sod")
    if overnight == "drop":
        pts = F.when(~crossed & (first <= last), F.sequence(first, last, F.lit(SLOT)))
    elif overnight == "wrap":
        pts = F.when(
            crossed,
            F.concat(F.sequence(first, F.lit(DAY - SLOT), F.lit(SLOT)),
                     F.sequence(F.lit(0), last, F.lit(SLOT))),
        ).otherwise(F.sequence(first, last, F.lit(SLOT)))
    else:
        raise ValueError("overnight must be 'drop' or 'wrap'")
    return trips.select("unit", "plan_date", *K, F.explode(pts).alias("slot_sod"))


def fleet_by_slot(trips: DataFrame, overnight: str = "drop") -> DataFrame:
    """Trips under way per plan version, service, direction, day type and slot."""
    return (
        trip_slots(trips, overnight)
        .groupBy("unit", "plan_date", *K, "slot_sod")
        .agg(F.count(F.lit(1)).alias("fleet"))
    )


def fleet_by_half_hour(fleet: DataFrame) -> DataFrame:
    """Sum of the 10-minute fleet counts in each half hour (slot-trips, not buses)."""
    return (
        fleet.withColumn("half_hour_sod", floor_to("slot_sod", HALF_HOUR))
        .groupBy("unit", "plan_date", *K, "half_hour_sod")
        .agg(F.sum("fleet").cast("long").alias("fleet"))
    )


# ------------------------------------------------------------- departures
def departures_by_bucket(departures: DataFrame, step: int, out: str) -> DataFrame:
    """Departure rows per plan date, service, direction, day type and time bucket.

    Counts come from the raw timetable: non-commercial services and
    departures without plan parameters are included, and repeats count.
    """
    return (
        departures.withColumn(out, floor_to("start_sod", step))
        .groupBy("plan_date", *K, out)
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def departures_by_slot(departures: DataFrame) -> DataFrame:
    """Departures per plan date, service, direction, day type and 10-minute slot."""
    return departures_by_bucket(departures, SLOT, "slot_sod")


def departures_by_half_hour(departures: DataFrame) -> DataFrame:
    """Departures per plan date, service, direction, day type and half hour."""
    return departures_by_bucket(departures, HALF_HOUR, "half_hour_sod")


# --------------------------------------------------------------- capacity
def capacity_shares(fleet: DataFrame, plan: DataFrame) -> DataFrame:
    """Each slot's share of its half hour's planned capacity profile, per original code.

    ``capacity = fleet / half-hour fleet * profile``. The denominator is taken
    under the original service code, so codes differing only in case keep
    separate shares; the profile is looked up with upper-cased codes in the
    same plan version. A half hour without a non-null profile gives no rows.
    """
    w = Window.partitionBy("unit", "plan_date", *K, "_half_hour")
    f = (
        fleet.withColumn("_half_hour", floor_to("slot_sod", HALF_HOUR))
        .withColumn("_hh_fleet", F.sum("fleet").over(w))
        .withColumn("_service_key", F.upper("service"))
    )
    prof = broadcast_if_small(
        plan.where(F.col("profile").isNotNull()).select(
            "unit", "plan_date", F.upper("service").alias("_service_key"),
            "direction", "day_type", "half_hour_sod", "profile",
        )
    )
    j = join_half_hour(f, prof, ["unit", "plan_date", "_service_key", "direction", "day_type"],
                       "slot_sod")
    return j.select(
        "unit", "plan_date", *K, "slot_sod", "fleet",
        (F.col("fleet") / F.col("_hh_fleet") * F.col("profile")).alias("capacity"),
    )


def allocated_capacity(fleet: DataFrame, plan: DataFrame) -> DataFrame:
    """Capacity per plan date, upper-cased service, direction, day type and slot.

    Shares of codes that upper-case alike are added together.
    """
    return (
        capacity_shares(fleet, plan)
        .groupBy("plan_date", F.upper("service").alias("service"), "direction", "day_type",
                 "slot_sod")
        .agg(F.sum("capacity").alias("capacity"))
    )


# ------------------------------------------------------------------ pivots
def _pivot(df: DataFrame, value: str, agg) -> DataFrame:
    keyed = df.where(is_commercial("service")).select(
        "service", decode_direction("direction", "short").alias("direction"), "day_type",
        F.format_string("t%02d%02d", (F.col("slot_sod") / 3600).cast("int"),
                        (F.col("slot_sod") % 3600 / 60).cast("int")).alias("_slot_name"),
        value,
    )
    return keyed.groupBy("service", "direction", "day_type").pivot("_slot_name", SLOT_NAMES).agg(agg)


def pivot_fleet(fleet: DataFrame) -> DataFrame:
    """Fleet crosstab: commercial services, summed over plan versions, one column per slot."""
    return _pivot(fleet, "fleet", F.sum("fleet").cast("long"))


def pivot_capacity(shares: DataFrame) -> DataFrame:
    """Capacity crosstab from ``capacity_shares``: non-commercial codes dropped,
    summed over plan versions under the upper-cased code, rounded half to even."""
    c = shares.where(is_commercial("service")).withColumn("service", F.upper("service"))
    return _pivot(c, "capacity", F.bround(F.sum("capacity"), 0))


def pivot_departures(counts: DataFrame) -> DataFrame:
    """Departures crosstab: mean over the plan versions with a row for the slot."""
    return _pivot(counts, "departures", F.avg("departures"))


# ---------------------------------------------------------------- coverage
def coverage_violations(departures: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan dates and ``(service, direction, day_type)`` keys of commercial
    departures with no plan row at all (kind ``plan_params``) or no row with a
    profile, codes compared upper-cased (kind ``profile``)."""
    keys = (
        departures.where(is_commercial("service"))
        .dropna(subset=["plan_date", *K])
        .select("plan_date", *K).distinct()
    )
    have_plan = plan.select("plan_date", *K).distinct()
    have_profile = (
        plan.where(F.col("profile").isNotNull())
        .select("plan_date", F.upper("service").alias("_svc"), "direction", "day_type")
        .distinct()
    )
    no_plan = keys.join(have_plan, ["plan_date", *K], "left_anti").withColumn(
        "kind", F.lit("plan_params"))
    k2 = keys.withColumn("_svc", F.upper("service"))
    no_profile = (
        k2.join(have_profile, ["plan_date", "_svc", "direction", "day_type"], "left_anti")
        .drop("_svc").withColumn("kind", F.lit("profile"))
    )
    return no_plan.unionByName(no_profile)


def check_coverage(violations: DataFrame, kinds=("plan_params",)) -> None:
    """Raise ``CoverageError`` listing every violation of the given kinds."""
    bad = violations.where(F.col("kind").isin(*kinds)).collect()
    if bad:
        listed = ", ".join(
            f"{r.plan_date}/{r.service}/{r.direction}/{r.day_type} ({r.kind})" for r in bad)
        raise CoverageError(f"departures without plan coverage: {listed}")


# -------------------------------------------------------------- services
class UnknownServiceError(RuntimeError):
    """Raised when a departure's service is absent from the service dictionary."""


def service_units(service_codes: DataFrame) -> DataFrame:
    """One row per service: unit and public code of its first row by direction,
    then tracking code."""
    return service_codes.groupBy("service").agg(
        F.min_by(F.struct("unit", "public_code"),
                 F.struct("direction", "tracking_code")).alias("_first")
    ).select("service", "_first.unit", "_first.public_code")


def unknown_services(df: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Distinct services of ``df`` that the service dictionary lacks."""
    return df.select("service").distinct().join(
        service_codes.select("service").distinct(), "service", "left_anti")


def check_services(df: DataFrame, service_codes: DataFrame) -> None:
    """Raise ``UnknownServiceError`` listing every unknown service."""
    bad = [r.service for r in unknown_services(df, service_codes).collect()]
    if bad:
        raise UnknownServiceError(f"services missing from the service dictionary: {sorted(bad, key=str)}")


def lookup_service(departures: DataFrame, service_codes: DataFrame,
                   strict: bool = True) -> DataFrame:
    """Each departure with the unit and public code of its service.

    With ``strict`` an unknown service fails the job, listing the codes.
    """
    if strict:
        check_services(departures, service_codes)
    dim = broadcast_if_small(service_units(service_codes))
    return departures.drop("unit").join(dim, "service", "left")


# ----------------------------------------------------------------- reports
def labelled_report(df: DataFrame, service_codes: DataFrame, periods: DataFrame | None,
                    slot_col: str) -> DataFrame:
    """Operators' report rows: labels, 'HH:MM' slot, unit and (optionally) period.

    With ``periods`` every period of the day type containing the slot is
    attached (overlaps give a row each, gaps drop the row). Repeated rows
    after labelling collapse to one.
    """
    units = broadcast_if_small(service_units(service_codes).select("service", "unit"))
    lab = df.join(units, "service", "left")
    if periods is not None:
        lab = assign_periods(lab, periods, slot_col)
    measures = [c for c in df.columns if c in ("fleet", "departures")]
    extra = ["period"] if periods is not None else []
    return lab.select(
        "plan_date", "service",
        decode_direction("direction", "report", pass_through=True).alias("direction"),
        decode_day_type("day_type").alias("day_type"),
        sod_to_hm(slot_col).alias("slot"), "unit", *extra, *measures,
    ).distinct()


def plan_version_changes(departures: DataFrame, fleet: DataFrame) -> DataFrame:
    """Departures and peak fleet per service, direction and day type, next to the plan version before.

    ``departures`` is ``ingest_timetable`` output and ``fleet`` has ``plan_date``
    and the fleet of each slot. Services that are new or withdrawn have a row
    with 0 on the other side; the earliest version has none before it.
    """
    zero = F.lit(0).cast("long")
    counted = departures.where(is_commercial("service")).groupBy("plan_date", *K).agg(F.count(F.lit(1)).alias("departures"))
    peaks = fleet.groupBy("plan_date", *K).agg(F.max("fleet").cast("long").alias("peak_fleet"))
    own = counted.withColumn("peak_fleet", zero).unionByName(peaks.withColumn("departures", zero))
    in_order = Window.orderBy("plan_date")  # one row per plan version
    versions = departures.select("plan_date").where(F.col("plan_date").isNotNull()).distinct().select(
        "plan_date", F.lag("plan_date").over(in_order).alias("previous_date"))
    versions = broadcast_if_small(versions.where(F.col("previous_date").isNotNull()))
    now = own.join(versions, "plan_date").withColumns({"previous_departures": zero, "previous_peak_fleet": zero})
    before = own.select(F.col("plan_date").alias("previous_date"), *K, F.col("departures").alias("previous_departures"),
                        F.col("peak_fleet").alias("previous_peak_fleet")).join(versions, "previous_date").withColumns(
        {"departures": zero, "peak_fleet": zero})
    measures = ["departures", "previous_departures", "peak_fleet", "previous_peak_fleet"]
    return now.unionByName(before).groupBy("plan_date", *K, "previous_date").agg(*[F.sum(m).alias(m) for m in measures])
