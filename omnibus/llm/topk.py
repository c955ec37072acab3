"""Exact top-k search by inner product with a ball tree per shard.

A tree node bounds the score of every vector in it by the query's product with
its centre plus the query's norm times its radius. Nodes are visited in the
order of that bound and skipped once it falls below the k-th score so far. A
query first searches one shard; its k-th score there is where the search of all
other shards starts. A task reads a shard's vectors first, builds their tree once
and then answers the shard's queries as they come.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.llm.common import stored
from omnibus.sources.tables import read_table

#: Vectors in one shard, on average.
SHARD_VECTORS = 20_000
LEAF = 256
LEAST = np.iinfo(np.int64).min


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list]:
    """The rows' order and the nodes: (start, end, centre, radius, left, right); a leaf has no children."""
    order, nodes = np.arange(len(vectors)), []

    def grow(start: int, end: int) -> int:
        rows = vectors[order[start:end]]
        centre = rows.mean(axis=0)
        distance = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        node = len(nodes)
        nodes.append([start, end, centre, distance.max(), None, None])
        if end - start > LEAF:
            far = rows[distance.argmax()]
            other = rows[((rows - far) ** 2).sum(axis=1).argmax()]
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows @ (other - far), half)]
            nodes[node][4:] = grow(start, start + half), grow(start + half, end)
        return node

    if len(vectors):
        grow(0, len(vectors))
    return order, nodes


class Shard:
    """The vectors of one shard, whole numbers as float64, with their ball tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order, self.nodes = build_tree(self.vectors)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector id, score) of each query's ``k`` best vectors that reach its ``floor``.

        Equal scores go to the smaller id; a vector with the query's own id is left out.
        """
        ids, vectors, order, nodes = self.ids, self.vectors, self.order, self.nodes
        scale = 1 << max(1, len(ids).bit_length())  # score * scale - row: one number that orders by score, then by id
        best = np.full((len(queries), k), LEAST, dtype=np.int64)
        least = floor.astype(np.float64)
        norms = np.sqrt((queries ** 2).sum(axis=1))
        bound = lambda node: (queries @ nodes[node][2] + norms * nodes[node][3]) * (1 + 1e-12) + 1e-6
        heap = [(0.0, 0)] if nodes else []
        while heap:
            _, node = heapq.heappop(heap)
            start, end, _, _, left, right = nodes[node]
            active = np.flatnonzero(bound(node) >= least)
            if not len(active):
                continue
            if left is not None:
                for child in (left, right):
                    heapq.heappush(heap, (-float(bound(child)[active].max()), child))
                continue
            rows = order[start:end]
            found = (queries[active] @ vectors[rows].T).astype(np.int64) * scale - rows
            found[query_ids[active][:, None] == ids[rows][None, :]] = LEAST
            every = np.concatenate([best[active], found], axis=1)
            best[active] = np.partition(every, -k, axis=1)[:, -k:]
            worst = best[active].min(axis=1)
            least[active] = np.where(worst == LEAST, least[active], np.maximum(least[active], -(-worst // scale)))
        query, place = np.nonzero(best != LEAST)
        score = -(-best[query, place] // scale)
        keep = score >= floor[query]
        return query[keep], ids[(score * scale - best[query, place])[keep]], score[keep]


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros or cut to ``width``."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out[:, :width]


def _answers(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search shard after shard; each one's vectors (no floor) come before its queries."""
    now, held, shard = None, [], None
    for batch in batches:
        shards, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
        starts = np.flatnonzero(np.diff(2 * shards + asks, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(shards)], strict=True):
            rows = batch.slice(start, end - start)
            if shards[start] != now:
                now, held, shard = shards[start], [], None
            if not asks[start]:
                held.append(rows)
                continue
            if shard is None and held:
                table, held = pa.Table.from_batches(held).combine_chunks(), []
                lists = table["vector"].chunk(0)
                shard = Shard(table["id"].to_numpy(), _matrix(lists, lists.value_lengths().to_numpy().max()))
            if shard is not None:
                ids = rows.column("id").to_numpy()
                query, vec, score = shard.search(ids, _matrix(rows.column("vector"), shard.vectors.shape[1]), rows.column("floor").to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vec), pa.array(score)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best vectors other than itself.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose
    products stay below 2**40. A shorter vector is filled up with zeros. Equal
    scores go to the smaller id. A query without any other vector has no row.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    part = lambda seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(shards)).cast("int")
    own = [F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")]
    rows = vectors.select(part("shard").alias("shard"), F.lit(False).alias("asks"), *own, F.lit(0).cast("long").alias("floor"))
    asked = queries.select(part("home").alias("home"), F.lit(True).alias("asks"), *own)

    def searched(asking: DataFrame) -> DataFrame:
        both = rows.unionByName(asking.select(*rows.columns)).repartition("shard").sortWithinPartitions("shard", "asks")
        return both.mapInArrow(partial(_answers, k=k), "query_id long, vec_id long, score long")

    none = -(1 << 62)
    first = stored(searched(asked.withColumns({"shard": F.col("home"), "floor": F.lit(none).cast("long")})), "top-k-first")
    floors = (first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
              .select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("least")).alias("least")))
    others = (asked.join(floors, "id", "left").withColumn("floor", F.coalesce("least", F.lit(none).cast("long")))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(searched(others)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-scoring other vectors of every fiftieth embedding."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
