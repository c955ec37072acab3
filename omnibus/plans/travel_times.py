"""Travel times over any range of dates from stored daily summaries.

A summary counts a day's trips by their duration in seconds. Such counts add up
exactly, so a range of dates gives the same quantiles as its trips, from at most
one row per different duration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["service", "direction", "period"]


def daily_travel_times(observed: DataFrame) -> DataFrame:
    """Trips per date, service, direction, period and duration; those without direction or duration are left out."""
    return observed.where("direction is not null and duration_s is not null").groupBy(
        "trip_date", *GROUP, F.col("duration_s").cast("long").alias("duration_s")).agg(F.count(F.lit(1)).alias("trips"))


def travel_time_quantiles(daily: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Trips, typical (median), worst (95 %) and longest travel time from ``first`` to ``last``, both included.

    ``daily`` is the result of ``daily_travel_times``. A quantile is the shortest
    duration that at least this share of the trips doesn't exceed.
    """
    if first is not None:
        daily = daily.where(F.col("trip_date") >= F.lit(first))
    if last is not None:
        daily = daily.where(F.col("trip_date") <= F.lit(last))
    counts = daily.groupBy(*GROUP, "duration_s").agg(F.sum("trips").alias("trips"))
    group = Window.partitionBy(*GROUP)
    ranked = counts.withColumns({
        "n": F.sum("trips").over(group),
        "up_to": F.sum("trips").over(group.orderBy("duration_s").rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    quantile = lambda q: F.min(F.when(F.col("up_to") >= F.col("n") * q, F.col("duration_s"))).cast("double")
    return ranked.groupBy(*GROUP).agg(F.sum("trips").alias("trips"), quantile(0.5).alias("typical_s"), quantile(0.95).alias("worst_s"),
                                      F.max("duration_s").alias("longest_s"))
