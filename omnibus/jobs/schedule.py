"""Jobs over the timetable and the operating plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.plans import schedule as S
from omnibus.sources.ingest import ingest_plan_params, ingest_timetable
from omnibus.sources.tables import read_table

K = S.K


def _departures(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_timetable(read_table(
        spark, folder, "timetable_departures", "source_row", "source_file", "service",
        "direction", "day_type", "start_time", "bus_type"))


def _plan(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_plan_params(read_table(spark, folder, "plan_params"))


def _stored_inputs(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Typed departures and plan written once under ``out`` and read back, so the
    reports' many tables parse the source text once."""
    import os
    from omnibus.sources.store import write_table
    stored = []
    for name, df in (("departures", _departures(spark, folder)), ("plan", _plan(spark, folder))):
        path = os.path.join(out, "inputs", name)
        write_table(df, path)
        stored.append(spark.read.parquet(path))
    return stored[0], stored[1]


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return S.planned_trips(_departures(spark, folder), _plan(spark, folder))


def _fleet(spark: SparkSession, folder: str, overnight: str = "drop") -> DataFrame:
    return S.fleet_by_slot(_trips(spark, folder), overnight)


def _by_key(df: DataFrame, bucket: str, measure: str) -> DataFrame:
    """Drop the operator from plan-version keys, adding rows that share the rest."""
    return df.groupBy("plan_date", *K, bucket).agg(F.sum(measure).cast("long").alias(measure))


def planned_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every commercial departure with its plan row, duration and end time."""
    return _trips(spark, folder).drop("unit")


def fleet_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Planned trips under way per service, direction, day type and 10-minute slot."""
    return _by_key(_fleet(spark, folder), "slot_sod", "fleet")


def fleet_by_slot_overnight(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet per slot where trips crossing midnight also count in the early slots."""
    return _by_key(_fleet(spark, folder, "wrap"), "slot_sod", "fleet")


def fleet_by_half_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the three 10-minute fleet counts in each half hour."""
    return _by_key(S.fleet_by_half_hour(_fleet(spark, folder)), "half_hour_sod", "fleet")


def departures_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Planned departures per service, direction, day type and 10-minute slot."""
    return S.departures_by_slot(_departures(spark, folder))


def departures_by_half_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Planned departures per service, direction, day type and half hour."""
    return S.departures_by_half_hour(_departures(spark, folder))


def allocated_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Each half hour's capacity profile shared among its slots in proportion to fleet."""
    return S.allocated_capacity(_fleet(spark, folder), _plan(spark, folder))


def pivot_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet crosstab, one column per 10-minute slot."""
    return S.pivot_fleet(_fleet(spark, folder))


def pivot_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity crosstab, rounded half to even, one column per slot."""
    return S.pivot_capacity(S.capacity_shares(_fleet(spark, folder), _plan(spark, folder)))


def pivot_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures crosstab: mean over plan versions, one column per slot."""
    return S.pivot_departures(S.departures_by_slot(_departures(spark, folder)))


def coverage_violations(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    """Timetable keys with no plan parameters or no profile at all; with ``validate`` any such key fails the job."""
    violations = S.coverage_violations(_departures(spark, folder), _plan(spark, folder))
    if validate:
        S.check_coverage(violations, ("plan_params", "profile"))
    return violations


def assign_period_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each 10-minute fleet slot labelled with every named period containing it."""
    from omnibus.operators.intervals import assign_periods, period_table
    f = fleet_by_slot(spark, folder)
    p = period_table(read_table(spark, folder, "period_ranges"))
    return assign_periods(f, p, "slot_sod").select(
        "plan_date", *K, "slot_sod", "period", "fleet").distinct()


def plan_dashboard(spark: SparkSession, folder: str, check: bool = False, out: str | None = None) -> DataFrame:
    """Trips, fleet, half-hour fleet, capacity, departures and their crosstabs.

    Each table is written under ``out``, by default a fresh folder, and read back, so later tables
    start from stored results rather than recomputing the trips. With
    ``check`` the run fails first, listing keys without any plan row; the
    coverage report is written either way.
    """
    import os
    from omnibus.sources.store import new_output_dir, write_table
    out = out or new_output_dir(spark, "dashboard")
    departures, plan = _stored_inputs(spark, folder, out)
    violations_path = os.path.join(out, "coverage_violations")
    write_table(S.coverage_violations(departures, plan), violations_path)
    if check:
        S.check_coverage(spark.read.parquet(violations_path))

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out, name)
        write_table(df, path)
        return spark.read.parquet(path)

    trips = stored("planned_trips", S.planned_trips(departures, plan))
    fleet = stored("fleet", S.fleet_by_slot(trips))
    stored("fleet_half_hour", S.fleet_by_half_hour(fleet))
    shares = stored("capacity_shares", S.capacity_shares(fleet, plan))
    stored("capacity", shares.groupBy("plan_date", F.upper("service").alias("service"),
                                      "direction", "day_type", "slot_sod")
           .agg(F.sum("capacity").alias("capacity")))
    counts = stored("departures", S.departures_by_slot(departures))
    stored("fleet_pivot", S.pivot_fleet(fleet))
    stored("capacity_pivot", S.pivot_capacity(shares))
    stored("departures_pivot", S.pivot_departures(counts))
    return _by_key(fleet, "slot_sod", "fleet")


def fleet_departures_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fleet and departures labelled with operator and named period.

    Fails when a service is missing from the service dictionary. Writes the
    half-hour departures with operator and period, the 10-minute departures
    with operator only and the half-hour fleet under ``out``, by default a fresh
    folder; returns the labelled fleet.
    """
    import os
    from omnibus.operators.intervals import period_table
    from omnibus.sources.store import new_output_dir, write_table
    out = out or new_output_dir(spark, "fleet_report")
    codes = read_table(spark, folder, "service_codes")
    departures, plan = _stored_inputs(spark, folder, out)
    S.check_services(departures, codes)
    periods = period_table(read_table(spark, folder, "period_ranges"))
    fleet_path = os.path.join(out, "fleet")
    write_table(_by_key(S.fleet_by_slot(S.planned_trips(departures, plan)),
                        "slot_sod", "fleet"), fleet_path)
    fleet = spark.read.parquet(fleet_path)
    write_table(S.labelled_report(S.departures_by_half_hour(departures), codes, periods,
                                  "half_hour_sod"), os.path.join(out, "departures_half_hour"))
    write_table(S.labelled_report(S.departures_by_slot(departures), codes, None, "slot_sod"),
                os.path.join(out, "departures_slot"))
    hh = fleet.withColumn("half_hour_sod", F.col("slot_sod") - F.col("slot_sod") % 1800) \
        .groupBy("plan_date", *K, "half_hour_sod").agg(F.sum("fleet").cast("long").alias("fleet"))
    write_table(hh, os.path.join(out, "fleet_half_hour"))
    return S.labelled_report(fleet, codes, periods, "slot_sod").select(
        "plan_date", "service", "direction", "day_type", "slot", "unit", "period", "fleet")


def materialize(spark: SparkSession, folder: str, path: str | None = None,
                reuse: bool = False) -> DataFrame:
    """Planned trips stored as a named table; with ``reuse`` a stored table is read back."""
    import os
    from omnibus.sources.store import materialize as _materialize, named_output_dir
    target = path or os.path.join(named_output_dir(spark, "materialize", folder), "planned_trips")
    stored = _materialize(spark, lambda: _trips(spark, folder), target, reuse)
    return stored.select("plan_date", *K, "start_sod", "bus_type", "duration_min", "end_sod")


def write_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The trip log written as ';'-separated Latin-1 text with decimal commas, read back."""
    import os
    from omnibus.sources.delimited import read_delimited, write_delimited as _write
    from omnibus.sources.store import new_output_dir
    path = os.path.join(new_output_dir(spark, "delimited"), "observed_trips")
    _write(read_table(spark, folder, "observed_trips"), path)
    back = read_delimited(spark, path)
    return back.withColumn("trip_id", F.col("trip_id").cast("long"))


def plan_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each plan version changes in departures and peak fleet against the one before."""
    return S.plan_version_changes(_departures(spark, folder), fleet_by_slot(spark, folder))
