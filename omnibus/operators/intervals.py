"""Interval and range joins expressed as equi-joins.

Spark has no range-join strategy, and a bare inequality join becomes a
nested loop. These helpers turn each range predicate into an equi-join on a
bucket number, keeping the exact range as a residual condition:

* ``expand_grid`` replaces an interval-to-grid join by ``explode(sequence)``.
* ``join_half_hour`` matches a time to the half-hour row whose
  ``[start, start + 29 min]`` window contains it, on the 1800-second bucket.
* ``assign_periods`` labels a time of day with every named period of its
  day type whose ``[start, end)`` range contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.clock import clock_to_sod
from omnibus.operators.sizing import broadcast_if_small

HALF_HOUR = 1800


def grid_points(first: Column, last: Column, step: int) -> Column:
    """Array of grid points ``first, first + step, ..., last``; empty when first > last."""
    return F.when(
        first.isNotNull() & last.isNotNull() & (first <= last),
        F.sequence(first, last, F.lit(step)),
    ).otherwise(F.array().cast("array<int>"))


def expand_grid(df: DataFrame, first: Column, last: Column, step: int, out: str) -> DataFrame:
    """One row per grid point covered by ``[first, last]`` (both already on the grid)."""
    return df.withColumn(out, F.explode(grid_points(first.cast("int"), last.cast("int"), step)))


def half_hour_buckets(start: Column, width: int) -> Column:
    """The 1800-second buckets touched by ``[start, start + width]``."""
    return F.array_distinct(F.array(
        F.floor(start / HALF_HOUR).cast("int"),
        F.floor((start + width) / HALF_HOUR).cast("int"),
    ))


def join_half_hour(left: DataFrame, right: DataFrame, keys: list[str], time_col: str,
                   start_col: str = "half_hour_sod", width: int = 1740,
                   how: str = "inner") -> DataFrame:
    """Join each left row to the right rows whose window contains its time.

    A right row with start ``h`` covers ``h <= t <= h + width`` (29 minutes by
    default, at minute precision). Right rows are exploded to the one or two
    1800-second buckets their window touches, so the join is an equi-join on
    ``keys`` plus bucket, with the range as a residual; off-grid starts work.
    """
    r = right.withColumn("_hh_bucket", F.explode(half_hour_buckets(F.col(start_col), width)))
    l = left.withColumn("_hh_bucket", F.floor(F.col(time_col) / HALF_HOUR).cast("int"))
    cond = [l[k] == r[k] for k in keys + ["_hh_bucket"]]
    cond.append(l[time_col].between(r[start_col], r[start_col] + width))
    right_cols = [r[c] for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[l[c] for c in left.columns], *right_cols)


def period_table(period_ranges: DataFrame) -> DataFrame:
    """Typed named periods: day type, ``[start_sod, end_sod)`` and labels.

    ``24:00:00`` is accepted as the end of the day (86400).
    """
    return period_ranges.select(
        F.col("day_type").cast("int").alias("day_type"),
        clock_to_sod("start_time", end_of_day=True).alias("start_sod"),
        clock_to_sod("end_time", end_of_day=True).alias("end_sod"),
        "period", "period_name", "tracking_period",
    )


def assign_periods(df: DataFrame, periods: DataFrame, time_col: str, how: str = "inner",
                   period_cols: tuple[str, ...] = ("period",)) -> DataFrame:
    """Label rows with every period of their day type whose range contains ``time_col``.

    ``periods`` is a ``period_table``. Overlapping periods give one row each;
    with ``how="inner"`` rows in a gap are dropped, with ``"left"`` they keep
    null labels. The period table is a small dimension and is broadcast after
    a size check.
    """
    p = broadcast_if_small(periods.select(
        F.col("day_type").alias("_p_day_type"), F.col("start_sod").alias("_p_start"),
        F.col("end_sod").alias("_p_end"), *period_cols,
    ))
    cond = (
        (F.col("day_type") == F.col("_p_day_type"))
        & (F.col(time_col) >= F.col("_p_start")) & (F.col(time_col) < F.col("_p_end"))
    )
    return df.join(p, cond, how).drop("_p_day_type", "_p_start", "_p_end")
