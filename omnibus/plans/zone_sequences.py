"""Orders in which buses visit waiting zones: which routes between zones are habitual.

One bus's visits of one day form a sequence of zones. Spark's PrefixSpan finds
the orders that occur in many of them; other zones may lie between two zones of
an order.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_sequences(visits: DataFrame) -> DataFrame:
    """``plate``, ``date`` and ``zones``: the zones a bus entered that day, in order of entry, then zone.

    Successive visits of one zone count once, so that a visit that two feed
    files share is no return.
    """
    stops = F.transform(F.array_sort(F.collect_set(F.struct("entry_ts", "zone"))), lambda x: x["zone"])
    new = lambda x, i: (i == 0) | (x != F.get("stops", i - 1))
    return (visits.groupBy("plate", F.to_date("entry_ts").alias("date")).agg(stops.alias("stops"))
            .select("plate", "date", F.filter("stops", new).alias("zones")))


def frequent_orders(sequences: DataFrame, min_share: float = 0.01, longest: int = 4) -> DataFrame:
    """Orders of two to ``longest`` zones that occur on ``min_share`` of all bus days, and on two at least.

    Columns: ``zones``, ``bus_days`` (bus days with this order), ``share`` (of all
    bus days) and ``after_first`` (of those that visit the order's first zone).
    ``sequences`` is read twice and should be a stored table.
    """
    total = sequences.count()
    span = PrefixSpan(minSupport=min(1.0, max(min_share, 2 / max(total, 1))), maxPatternLength=longest, sequenceCol="steps")
    steps = sequences.select(F.transform("zones", lambda z: F.array(z)).alias("steps"))
    found = span.findFrequentSequentialPatterns(steps).select(F.flatten("sequence").alias("zones"), F.col("freq").alias("bus_days"))
    first = found.where(F.size("zones") == 1).select(F.col("zones")[0].alias("_first"), F.col("bus_days").alias("_days"))
    return (found.where((F.size("zones") > 1) & (F.col("bus_days") > 1)).join(first, F.col("zones")[0] == F.col("_first"))
            .select("zones", "bus_days", (F.col("bus_days") / total).alias("share"), (F.col("bus_days") / F.col("_days")).alias("after_first")))
