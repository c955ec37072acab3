"""Which tables are small enough to copy to every executor."""

from __future__ import annotations

from pyspark.sql import functions as F

from omnibus.operators.sizing import is_small


def test_rows_and_bytes_decide(spark):
    rows = spark.range(100)
    assert is_small(rows, max_rows=100) and not is_small(rows, max_rows=99)
    wide = rows.withColumn("text", F.repeat(F.lit("x"), 1000))
    assert is_small(wide, max_bytes=120_000) and not is_small(wide, max_bytes=90_000)
    lists = rows.withColumn("list", F.sequence(F.lit(1), F.lit(500)))
    assert not is_small(lists, max_bytes=90_000)
    assert is_small(rows.limit(0), max_rows=0, max_bytes=0)
