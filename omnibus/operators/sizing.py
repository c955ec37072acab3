"""Size-checked broadcasting of small dimension tables.

A dimension is broadcast only after a bounded read proves that it holds at most
``max_rows`` rows and ``max_bytes`` of values; beyond that the join is left to a
shuffle join (and to adaptive execution, which may still broadcast from measured
sizes).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS, MAX_BYTES = 200_000, 64 << 20
#: What a row and each of its columns take in memory besides the text of their values.
ROW_BYTES, COLUMN_BYTES = 32, 8


def is_small(df: DataFrame, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes``; reads at most max_rows + 1 rows."""
    value = lambda f: F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
    texts = [value(f) for f in df.schema if f.dataType.typeName() in ("string", "binary", "array", "map", "struct")]
    width = reduce(add, texts, F.lit(ROW_BYTES + COLUMN_BYTES * len(df.columns))).cast("long")
    rows, size = df.limit(max_rows + 1).select(width.alias("width")).agg(F.count("width"), F.sum("width")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
