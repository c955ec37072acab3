"""Encoding and decoding of direction and day-type labels.

Source files write directions and day types as Spanish labels; analyses work
on small integers: direction 1 outbound, 2 inbound; day type 1 weekday,
2 Saturday, 3 Sunday.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact direction labels of the operating plan and timetable files.
PLAN_DIRECTIONS = {"Ida": 1, "Ret": 2}
# Inbound spellings accepted, case-insensitively, in trip logs.
INBOUND_WORDS = ("RET", "RETORNO", "REGRESO")
OUTBOUND_WORDS = ("IDA",)
# Day-type labels as written in the source files.
DAY_TYPES = {"Laboral": 1, "Sábado": 2, "Domingo": 3}

# Report styles for encoded directions: outbound, inbound.
DIRECTION_STYLES = {
    "report": ("Ida", "Retorno"),
    "short": ("I", "R"),
    "long": ("Ida", "Regreso"),
}
DAY_LABELS = {1: "Laboral", 2: "Sábado", 3: "Domingo"}


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_plan_direction(c) -> Column:
    """'Ida' -> 1, 'Ret' -> 2, exact match; anything else null."""
    return F.try_element_at(_map(PLAN_DIRECTIONS), _col(c)).cast("int")


def encode_trip_direction(c) -> Column:
    """Outbound/inbound from trip-log spellings, trimmed and case-insensitive."""
    t = F.upper(F.trim(_col(c)))
    return (
        F.when(t.isin(*OUTBOUND_WORDS), F.lit(1))
        .when(t.isin(*INBOUND_WORDS), F.lit(2))
        .cast("int")
    )


def encode_day_type(c) -> Column:
    """'Laboral' 1, 'Sábado' 2, 'Domingo' 3, exact match; else null."""
    return F.try_element_at(_map(DAY_TYPES), _col(c)).cast("int")


def decode_direction(c, style: str = "report", pass_through: bool = False) -> Column:
    """Encoded direction as text in one of ``DIRECTION_STYLES``.

    With ``pass_through`` an unknown code is shown as its own text instead of null.
    """
    out, inb = DIRECTION_STYLES[style]
    d = _col(c)
    label = F.when(d == 1, F.lit(out)).when(d == 2, F.lit(inb))
    return F.coalesce(label, d.cast("string")) if pass_through else label


def decode_day_type(c) -> Column:
    """Encoded day type as its label; unknown codes are null."""
    return F.try_element_at(_map(DAY_LABELS), _col(c).cast("int"))


def encode_labels(plan: DataFrame) -> DataFrame:
    """Encode the direction and day_type label columns of a table in place."""
    return plan.withColumn("direction", encode_plan_direction("direction")).withColumn(
        "day_type", encode_day_type("day_type")
    )


def decode_labels(df: DataFrame) -> DataFrame:
    """Add every report label for encoded ``direction`` and ``day_type``."""
    return df.select(
        "*",
        decode_direction("direction", "report", pass_through=True).alias("dir_report"),
        decode_direction("direction", "short").alias("dir_short"),
        decode_direction("direction", "long").alias("dir_long"),
        decode_day_type("day_type").alias("day_label"),
    )
