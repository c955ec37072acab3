"""Runs of consecutive flagged rows (gaps and islands), split for skewed groups.

A *run* is a maximal sequence of rows with ``inside = true`` in the order of
a group (for zone visits: a zone, a plate and a feed file, ordered by time),
not interrupted by an ``inside = false`` row, and optionally broken where two
consecutive inside rows are more than ``max_gap`` seconds apart.

A single window over a whole group would send a hot group (one bus can carry
a large share of all pings) to one task. Instead the work is done in two levels:

1. Rows are hash-partitioned by group and time bucket (``bucket_seconds``),
   so a task sorts at most one bucket of one group. A window there cuts each
   bucket into *pieces*: stretches of equal flag, also cut at gaps. Pieces
   are aggregated to their first and last row without another shuffle.
2. Only the pieces (a few per bucket) are shuffled by group and ordered; a
   piece continues the previous run when both are inside and the gap allows.

The result equals one window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _numbered_pieces(rows: DataFrame, keys: list[str], ts: str, ties: tuple[str, ...], flag: str,
                     max_gap: int | None, bucket_seconds: int) -> DataFrame:
    """Inside pieces with ``_run``, which gaps don't end, and ``_part``, which they do."""
    order = [ts, *ties]
    part = [*keys, "_tb"]
    x = rows.withColumn("_tb", F.floor(F.col(ts) / bucket_seconds).cast("long")).repartition(*part)

    w = Window.partitionBy(*part).orderBy(*order)
    prev_flag = F.lag(flag).over(w)
    brk = F.when(prev_flag.isNull(), F.lit(0)).when(F.col(flag) != prev_flag, F.lit(1))
    if max_gap is not None:
        brk = brk.when(F.col(flag) & ((F.col(ts) - F.lag(ts).over(w)) > max_gap), F.lit(1))
    brk = brk.otherwise(F.lit(0))
    seg = F.sum(brk).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    row = F.struct(*[F.col(c) for c in order])
    pieces = (
        x.withColumn("_brk", brk).withColumn("_seg", seg)
        .groupBy(*part, "_seg")
        .agg(F.max(flag).alias("_in"), F.min(row).alias("first"), F.max(row).alias("last"))
    )

    w2 = Window.partitionBy(*keys).orderBy("_tb", "_seg")
    goes_on = F.coalesce(F.lag("_in").over(w2), F.lit(False))
    near = goes_on
    if max_gap is not None:
        near = goes_on & ((F.col("first")[ts] - F.lag(F.col("last")[ts]).over(w2)) <= max_gap)
    starts = pieces.withColumns({"_new_run": (F.col("_in") & ~goes_on).cast("int"), "_new_part": (F.col("_in") & ~near).cast("int")})
    so_far = w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumns({"_run": F.sum("_new_run").over(so_far), "_part": F.sum("_new_part").over(so_far)}).where(F.col("_in"))


def flagged_runs(rows: DataFrame, keys: list[str], ts: str = "ts_s",
                 ties: tuple[str, ...] = ("lat", "lon", "route"), flag: str = "inside",
                 max_gap: int | None = None,
                 bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per run of ``flag`` rows per group ``keys``.

    Rows are ordered by ``ts`` then ``ties``. Returns ``keys`` plus ``first``
    and ``last``: structs of (``ts``, *ties) of the run's first and last rows.
    """
    return (
        _numbered_pieces(rows, keys, ts, ties, flag, max_gap, bucket_seconds)
        .groupBy(*keys, "_part")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_part")
    )


def run_parts(rows: DataFrame, keys: list[str], max_gap: int, ts: str = "ts_s",
              ties: tuple[str, ...] = ("lat", "lon", "route"), flag: str = "inside",
              bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per part of a run, where a run is split at gaps of more than ``max_gap`` seconds.

    Returns ``keys``, ``run_start``, ``run_end``, ``part`` (from 1), ``part_start``,
    ``part_end`` and ``gap``, the seconds since the part before (null for the first).
    """
    parts = _numbered_pieces(rows, keys, ts, ties, flag, max_gap, bucket_seconds).groupBy(*keys, "_run", "_part").agg(
        F.min("first")[ts].alias("part_start"), F.max("last")[ts].alias("part_end"))
    run = Window.partitionBy(*keys, "_run")
    order = run.orderBy("_part")
    return parts.select(
        *keys, F.min("part_start").over(run).alias("run_start"), F.max("part_end").over(run).alias("run_end"),
        F.row_number().over(order).alias("part"), "part_start", "part_end",
        (F.col("part_start") - F.lag("part_end").over(order)).alias("gap"))
