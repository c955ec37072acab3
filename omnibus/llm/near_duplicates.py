"""Near-duplicate documents by min-max hashing of word shingles.

A text's signature holds the smallest and the largest value of its shingles
under each permutation, so half as many permutations give as many values.
Texts with an equal band of values are candidates; every link is confirmed on
the full shingle sets. Equal sets are one node from the start. A bucket's nodes
are compared with a few pivots at a time and leave once they are all linked, so
a group of thousands of near copies costs thousands of comparisons, not their
square. From the second round on, pairs that the parity of their shingles proves
to be too different are left out before they are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.llm.common import per_text, stored
from omnibus.sources.tables import read_table

PERMUTATIONS = 160
#: Chance that two texts at the very threshold share no band.
MISSED = 1e-5
#: The first round has one pivot in each bucket. Later ones have as many as make this number of comparisons
#: in a bucket, or ``MORE_PIVOTS`` times those of the round before.
BUCKET_PAIRS, MORE_PIVOTS = 512, 32
#: 64-bit words of a parity sketch.
PARITY_WORDS = 8
MULTIPLIERS = np.random.default_rng(17).integers(0, 1 << 63, 2 * PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    Words are lower-cased (A-Z) and end at ASCII white space. A shorter text is
    one shingle; without a word there is none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(own))
    code = np.full(len(own) - width + 1, width, np.uint64)
    for i in range(width):
        code = (code ^ own[i:len(own) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return np.unique(code)


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bit per hash cell, set if the cell holds an odd number of shingles.

    Shared shingles cancel out, so two sketches never differ in more bits than
    their sets differ in shingles.
    """
    cells = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least and the greatest value of the set under each permutation."""
    low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    factors = (MULTIPLIERS[:PERMUTATIONS] >> np.uint64(20)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        values = short[start:start + 1024, None] * factors
        low, high = np.minimum(low, values.min(axis=0)), np.maximum(high, values.max(axis=0))
    return np.stack([low, high], axis=1).ravel()


def band_rows(similarity: float) -> int:
    """The most values in a band with which a pair at ``similarity`` is missed at most ``MISSED`` of the time."""
    values = 2 * PERMUTATIONS
    return max(r for r in range(1, 33) if r == 1 or (1 - similarity ** r) ** (values // r) <= MISSED)


def bands(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values; different bands never share a key by design."""
    count = len(values) // rows
    table = values[:count * rows].reshape(count, rows).astype(np.uint64)
    mixed = (table * MULTIPLIERS[:rows]).sum(axis=1, dtype=np.uint64) + MULTIPLIERS[:count]
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b): the smallest node that can be reached.

    Each round every vertex joins the neighbour that comes first in a random
    order, which leaves a fraction of the vertices, also on long chains. An
    order holds for two rounds, after which a star of any size is one vertex.
    """
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    left, turn = edges, 1
    while True:
        turn += 1
        both = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn // 2)).alias("h"), F.col(c).alias("v"))
        first = stored(both.groupBy("a").agg(F.min(order("b")).alias("m")).select(
            F.col("a").alias("label"), F.least(order("a").alias("s"), F.col("m"))["v"].alias("to")), "hooks")
        labels = stored(labels.join(first, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        a, b = first.select(F.col("label").alias("a"), F.col("to").alias("x")), first.select(F.col("label").alias("b"), F.col("to").alias("y"))
        left = stored(left.join(a, "a").join(b, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
        if left.isEmpty():
            least = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "components")
            return labels.join(least, "label").select("node", "component")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share ``percent`` of a hundred of their union."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
            at = np.searchsorted(x, y)
            both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out)

    one, other = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    return pairs.join(one, "a").join(other, "b").where(similar("set_a", "set_b")).select("a", "b")


def _may_link(percent: int) -> Column:
    """False only for pairs whose parity sketches differ in more bits than linked sets of their sizes can."""
    bits = [F.bit_count(F.col(f"parity.w{i}").bitwiseXOR(F.col(f"pivot_parity.w{i}"))) for i in range(PARITY_WORDS)]
    return reduce(add, bits) * (100 + percent) <= (F.col("shingle_count") + F.col("m")) * (100 - percent)


def _pairs(members: DataFrame, labels: DataFrame | None, turn: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare now, and the members that are left for later.

    Only buckets whose nodes are not all linked count. Pivots come from the
    smallest groups of linked nodes; a pivot is compared with every node of
    another group and then leaves the bucket.
    """
    if labels is None:  # each node is a group: a bucket's least node is found without bringing the bucket to one task
        least = members.groupBy("bucket").agg(F.min(F.struct("node", "shingle_count")).alias("p"))
        pivots = stored(least.select("bucket", F.col("p.node").alias("pivot"), F.col("p.node").alias("of"), F.col("p.shingle_count").alias("m")), "pivots")
    else:
        members, pivots = _group_pivots(members, labels, turn)
    sizes = F.least("shingle_count", "m") * 100 >= F.greatest("shingle_count", "m") * percent
    pairs = (members.join(pivots, "bucket").where("component <> of").where(_may_link(percent) if turn else sizes)
             .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    rest = members.join(pivots.select("bucket", F.col("pivot").alias("node")), ["bucket", "node"], "left_anti")
    return pairs, rest.select("bucket", "node", "component", "shingle_count", *["parity"] * bool(turn))


def _group_pivots(members: DataFrame, labels: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets whose nodes are not all linked, and these buckets' pivots."""
    members = members.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least"))
    of = Window.partitionBy("bucket")
    groups = stored(groups.withColumns({"all": F.sum("n").over(of), "groups": F.count(F.lit(1)).over(of),
                                        "before": F.sum("n").over(of.orderBy("n", "least").rowsBetween(Window.unboundedPreceding, -1))})
                    .where("groups > 1").select("bucket", "component", "n", "all", F.coalesce("before", F.lit(0)).alias("before")), "groups")
    members = members.join(groups, ["bucket", "component"])
    wanted = F.greatest(F.lit(MORE_PIVOTS ** turn), F.floor(F.lit(BUCKET_PAIRS) / F.col("all")))
    near = members.where(F.col("before") < wanted)  # groups that may hold pivots
    rank = F.row_number().over(Window.partitionBy("bucket", "component").orderBy("node"))
    pivots = stored(near.withColumn("rank", F.col("before") + rank).where(F.col("rank") <= wanted)
                    .select("bucket", F.col("node").alias("pivot"), F.col("component").alias("of"), F.col("shingle_count").alias("m"),
                            F.col("parity").alias("pivot_parity")), "pivots")
    return members, pivots


def link(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets share ``percent`` of a hundred of
    their union; a component is all that links reach, named by its smallest
    key, whose row is the one to keep. A null text or one without a word is
    linked with nothing, and a row without a key is always kept. Rows that
    repeat a key and text form one document.
    """
    rows = band_rows(percent / 100)

    def build():
        def sketch(data: bytes):
            own = shingle_set(data, words)
            if not len(own):
                return {"n": 0, "same": None, "bands": []}
            return {"n": len(own), "same": xxhash.xxh3_128_digest(own.tobytes()), "bands": bands(signature(own), rows).tolist()}
        return sketch

    own = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = stored(own.select("id", per_text(build, "struct<n:long,same:binary,bands:array<long>>")(F.col("text")).alias("s"))
                      .select("id", "s.*"), "sketches")
    nodes = sketches.where("n > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.first("n").alias("shingle_count"), F.first("bands").alias("bands"))
    nodes = stored(nodes, "nodes")
    spread = nodes.select("node", "shingle_count", F.explode("bands").alias("bucket"))
    shared = stored(spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "buckets")
    members = stored(spread.join(shared, "bucket").withColumn("component", F.col("node")), "members")

    def build_set():
        def full(data: bytes):
            found = shingle_set(data, words)
            return {"shingles": found.tobytes(), "parity": {f"w{i}": x for i, x in enumerate(parity(found).tolist())}}
        return full

    full = per_text(build_set, f"struct<shingles:binary,parity:struct<{','.join(f'w{i}:long' for i in range(PARITY_WORDS))}>>")
    sets = stored(own.join(members.select(F.col("node").alias("id")).distinct(), "id").groupBy("id").agg(F.first("text").alias("text"))
                  .select(F.col("id").alias("node"), full(F.col("text")).alias("s")).select("node", "s.*"), "shingle-sets")
    labels, turn = None, 0
    while True:
        pairs, members = _pairs(members, labels, turn, percent)
        found = stored(_confirm(stored(pairs, "pairs"), sets, percent), "links")
        if labels is None:
            labels = stored(components(found), "linked")
        elif not found.isEmpty():  # a component's earlier links are one from each node to the component's name
            known = labels.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
            labels = stored(components(known.unionByName(found)), "linked")
        members, turn = stored(members if turn else members.join(sets.select("node", "parity"), "node"), "members"), turn + 1
        if members.isEmpty():
            break
    least = labels.withColumnRenamed("node", "_node")
    classes = stored(nodes.join(least, F.col("node") == F.col("_node"), "left")
                     .select("same", F.coalesce("component", "node").alias("component_id")), "classes")
    component = F.coalesce("component_id", "id")
    return (sketches.select("id", "n", "same").join(classes, "same", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 of 100 shared."""
    return link(read_table(spark, folder, "documents", "doc_id", "text"), words=3, percent=85)
