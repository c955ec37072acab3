"""Shards of nearly equal size that never split a group of rows.

The groups stand in the order of their key's hash. The smallest capacity with
which the wanted number of contiguous shards holds them all is found by binary
search, each trial filling the shards greedily; the cuts then stay under it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.sources.tables import read_table

#: Groups are taken together by the leading bits of their hash, so that the driver
#: sees this many sizes at any scale. A shard is off by one such block at most.
BLOCK_BITS = 16
#: Rows of a shard are numbered in this many parts.
CELLS = 1024


def greedy_end(prefix: np.ndarray, start: int, shards: int, capacity: int) -> int:
    """The block reached from ``start`` when ``shards`` shards are each filled up to ``capacity``."""
    for _ in range(shards):
        start = int(np.searchsorted(prefix, prefix[start] + capacity, side="right")) - 1
    return start


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all ``sizes``."""
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(np.max(sizes, initial=0), -(-prefix[-1] // shards))), int(prefix[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_end(prefix, 0, shards, middle) == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """The end of each shard as an index into ``sizes``.

    No shard exceeds the smallest feasible capacity. Below it, each shard takes
    an even part of what is left, so a group above the average does not leave
    the last shards empty.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    prefix = np.concatenate([[0], np.cumsum(sizes)])
    capacity, start, cuts = smallest_capacity(sizes, shards), 0, []
    for left in range(shards, 0, -1):
        goal = prefix[start] + (prefix[-1] - prefix[start]) / left
        full = greedy_end(prefix, start, 1, capacity)
        end = int(np.searchsorted(prefix, goal))
        if end > start + 1 and goal - prefix[end - 1] < prefix[min(end, len(sizes))] - goal:
            end -= 1
        end = min(max(end, min(start + 1, len(sizes))), full)
        if greedy_end(prefix, end, left - 1, capacity) < len(sizes):
            end = full
        cuts.append(end)
        start = end
    return cuts


def assign_shards(rows: DataFrame, group: str, size: str, row_key: str, shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard).

    Rows equal in ``group`` share a shard (null is a group of its own); the sums
    of ``size`` are as equal as that allows. ``row_key`` spreads the numbering
    over tasks. Repeated rows are kept, each with its own slot. Columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty table.
    """
    block = F.shiftrightunsigned(F.xxhash64(F.col(group)), 64 - BLOCK_BITS)
    sums = rows.groupBy(block.alias("block")).agg(F.sum(size).alias("size")).collect()  # 2 ** BLOCK_BITS rows at most
    sizes = np.zeros(1 << BLOCK_BITS, dtype=np.int64)
    for x in sums:
        sizes[x["block"]] = x["size"] or 0
    cuts = minimax_cuts(sizes, shards)
    shard = sum(((block >= end).cast("int") for end in cuts[:-1]), F.lit(0))
    placed = rows.withColumns({"shard": shard, "_cell": F.pmod(F.xxhash64(row_key), F.lit(CELLS)).cast("int")})
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    starts = (placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "_cell", F.coalesce(before, F.lit(0)).alias("_start")))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(row_key))
    return (placed.withColumn("_number", number)
            .join(F.broadcast(starts), ["shard", "_cell"])  # shards * CELLS rows at most
            .withColumn("slot", F.col("_start") + F.col("_number") - 1)
            .drop("_cell", "_start", "_number"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows as Parquet, one folder for each shard, in the order of their slots."""
    slots = 100_000
    (assigned.withColumn("_file", F.floor(F.col("slot") / slots))
     .repartition("shard", "_file").sortWithinPartitions("shard", "slot").drop("_file")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document: equal texts together, bytes balanced over 16 shards.

    A document counts its text's UTF-8 bytes plus one; a null text has no bytes
    and the checksum of no bytes.
    """
    text = F.col("text").cast("binary")
    docs = read_table(spark, folder, "documents", "doc_id", "text").withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        "text_crc32": F.coalesce(F.crc32(text), F.lit(0)).cast("long"),
    })
    return assign_shards(docs, "text", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
