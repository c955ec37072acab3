"""Ranking without a window that holds too many rows: over a whole table, and within large groups.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here the distinct values are range-partitioned, each partition numbers its
own rows, and the per-partition counts (one small row per partition) give
each partition its offset. The partitioned values are stored first, since a
second evaluation could draw other boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.sources.store import new_output_dir, write_table


def dense_rank_all(df: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Distinct non-null values of ``col`` numbered 1, 2, ... in ascending order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (df.select(col).where(F.col(col).isNotNull()).distinct()
              .repartitionByRange(n, col)
              .withColumn("_part", F.spark_partition_id()))
    path = new_output_dir(spark, "ranges")
    write_table(values, path)
    values = spark.read.schema(values.schema).parquet(path).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)))
    counts = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (values.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(col, (F.col("_offset") + F.col("_local")).cast("int").alias(out)))


def number_rows(df: DataFrame, keys: list[str], order: str, out: str, width: int = 100_000) -> DataFrame:
    """Rows numbered from 1 within ``keys``, in the order of the whole number ``order``; nulls come first.

    Rows are numbered within ranges of ``width`` values, each in a task of its
    own, and moved on by the number of rows in the ranges before. Only these
    counts, one row per range, are summed over a whole group.
    """
    ranged = df.withColumn("_range", F.coalesce(F.floor(F.col(order) / width), F.lit(-1 << 62)))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_start"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(order))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return (ranged.withColumn("_own", own).join(offsets, [*same, F.col("_range") == F.col("_start")])
            .select(*df.columns, (F.col("_own") + F.col("_before")).alias(out)))
