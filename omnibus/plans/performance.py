"""Planned and observed trips and speed per service, direction and period.

These tables are the inputs for analysing disruptions: the plan's departures
and mean speed per named period, and the observed trips, distance, hours and
speed per period and date. Planned rows come from ``ingest_plan_params``,
observed rows from ``ingest_observed_trips``, periods from ``period_table``.

Observed speed is first a ratio of sums within each half hour, then a plain
mean of those half-hour speeds across the period (not the period's km over
its hours). Both levels are ordinary partially aggregated ``groupBy``s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.functions.clock import date_serial
from omnibus.functions.codes import observed_key, plan_key
from omnibus.operators.intervals import assign_periods
from omnibus.operators.sizing import broadcast_if_small


def planned_period_stats(plan: DataFrame, periods: DataFrame) -> DataFrame:
    """Departures and unweighted mean speed per plan date, service, direction,
    day type and period, from plan rows with positive speed."""
    p = assign_periods(plan.where(F.col("speed_kmh") > 0), periods, "half_hour_sod")
    return p.groupBy("plan_date", "service", "direction", "day_type", "period").agg(
        F.sum("n_departures").cast("long").alias("departures"),
        F.avg("speed_kmh").alias("mean_speed"),
    )


def with_plan_key(planned: DataFrame) -> DataFrame:
    """Add ``plan_key`` = 'serial-service-I|R-period' (null when a part is null)."""
    return planned.withColumn(
        "plan_key", plan_key("plan_date", "service", "direction", "period"))


def observed_half_hour_stats(observed: DataFrame) -> DataFrame:
    """Trips, km, hours and km/hours per service, direction, date, day type and
    half hour, over trips with a duration and a known direction."""
    t = observed.where(F.col("duration_s").isNotNull() & F.col("direction").isNotNull())
    s = t.groupBy("service", "direction", "trip_date", "day_type", "half_hour_sod").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("distance_m") / 1000.0).alias("km"),
        (F.sum("duration_s") / 3600.0).alias("hours"),
    )
    return s.withColumn(
        "speed", F.when(F.col("hours") != 0, F.col("km") / F.col("hours")))


def services_of_codes(tracked: DataFrame, codes: DataFrame) -> DataFrame:
    """Trips logged by ``tracking_code`` with their ``service`` instead.

    A code of several services counts in full for each; unknown codes are left
    out. ``codes`` has ``tracking_code`` and ``service``. Translate before adding
    up, so that two codes of one service in a half hour share one speed.
    """
    known = codes.select("tracking_code", "service").distinct()
    return tracked.join(broadcast_if_small(known), "tracking_code").drop("tracking_code")


def observed_period_stats(half_hours: DataFrame, periods: DataFrame) -> DataFrame:
    """Half-hour statistics rolled up to named periods and dates.

    Half hours outside every period are dropped. ``mean_speed`` is the mean of
    the non-null half-hour speeds.
    """
    p = assign_periods(half_hours, periods, "half_hour_sod")
    s = p.groupBy("service", "direction", "period", "trip_date").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("km").alias("km"),
        F.sum("hours").alias("hours"), F.avg("speed").alias("mean_speed"),
    )
    return s.select(
        observed_key("service", "direction", "period", "trip_date").alias("obs_key"),
        "service", "direction", "period", "trip_date",
        date_serial("trip_date").alias("date_serial"),
        "trips", "km", "hours", "mean_speed",
    )


def planned_vs_observed(plan: DataFrame, observed: DataFrame, days: DataFrame, periods: DataFrame) -> DataFrame:
    """Planned next to observed departures and speed per date, service, direction and period.

    ``days`` (``classify_days``) gives each date its day type, for both sides,
    and its plan version. A group found on one side only has 0 departures and
    a null speed on the other.
    """
    days = broadcast_if_small(days)
    planned = planned_period_stats(plan, periods).join(days, ["plan_date", "day_type"])
    seen = observed_period_stats(observed_half_hour_stats(observed.drop("day_type").join(days.drop("plan_date"), "trip_date")), periods)
    key = ["trip_date", "service", "direction", "period"]
    none = F.lit(None)
    both = planned.select(*key, F.col("departures").alias("p"), F.col("mean_speed").alias("ps"), none.cast("long").alias("o"), none.cast("double").alias("os")).unionByName(
        seen.select(*key, none.cast("long").alias("p"), none.cast("double").alias("ps"), F.col("trips").alias("o"), F.col("mean_speed").alias("os")))
    sides = both.groupBy(*key).agg(  # at most one row of each side
        F.coalesce(F.max("p"), F.lit(0)).alias("planned_departures"), F.coalesce(F.max("o"), F.lit(0)).alias("observed_trips"),
        F.max("ps").alias("planned_speed"), F.max("os").alias("observed_speed"))
    return sides.join(days, "trip_date").select(*key, "day_type", "plan_date", "planned_departures", "observed_trips", "planned_speed", "observed_speed")
