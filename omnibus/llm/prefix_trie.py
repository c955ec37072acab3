"""Conversations as a trie of shared beginnings, with totals for every subtree.

A node is one distinct sequence of first turns. Totals go up the trie by
time-forward processing: nodes lie in reverse level order, and each node takes
the messages of its children from a priority queue and sends its own totals to
its parent. Nodes that few conversations share are handled in shards that each
hold whole subtrees; the few nodes above them follow in one last pass over what
the shards' roots sent. What only one conversation holds needs no pass at all.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.llm.common import stored
from omnibus.sources.tables import read_table

#: Conversations of a family start with the turns of the family's first one.
FAMILY = 5
#: A conversation takes over fewer turns than this.
MAX_SHARED = 9
#: Turns of one conversation, and ids of one list, that a task handles together.
SLICE = 4096
#: Least number of conversations below a node that is not part of a shard.
SHARD_SIZE = 1000
#: Bound on the nodes above the shards.
TOP_NODES = 100_000
#: Messages that a queue keeps in memory.
IN_MEMORY = 1_000_000
NODE = ["depth", "h1", "h2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def slices(position: Column) -> Column:
    """Number of the slice that holds ``position``; nulls come first."""
    return F.coalesce(F.floor(position / SLICE), F.lit(-1 << 62))


def running(rows: DataFrame, order: list[str], value: dict[str, Column], total) -> DataFrame:
    """``rows`` with running totals of ``value`` by conversation in ``order``.

    ``rows`` has a column ``slice`` that grows with ``order``. Slices are sorted
    apart, so that one long conversation is spread over many tasks.
    """
    part = ["conv_id", "slice"]
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*part).agg(*[total(v).alias(f"_{k}") for k, v in value.items()])
    starts = sums.select(*part, *[F.coalesce(total(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in value])
    return rows.withColumns({k: total(v).over(within) for k, v in value.items()}).join(starts, part)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position from 1, two hashes of role and text, and UTF-8 bytes of the text.

    Turns lie in the order of ``turn``, null first; equal ones by role, then text.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], slices(F.col("turn")).alias("slice"))
    return running(turns, ["turn", "role", "text"], {"n": F.lit(1)}, F.sum).select(
        "conv_id", (F.col("n") + F.col("_n")).alias("position"),
        F.xxhash64(F.lit(1), "role", "text").alias("t1"), F.xxhash64(F.lit(2), "role", "text").alias("t2"),
        F.octet_length("text").cast("long").alias("bytes"))


def family_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations with their length, their turns) once each has taken over its family's beginning.

    Conversation c starts with the first h turns of conversation c - c % 5, where
    h is the CRC-32 of c's decimal text modulo 9, and goes on with its own turns
    after its first h.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("n"))
    family = (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family")
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % MAX_SHARED).alias("taken")
    first = lengths.select(F.col("conv_id").alias("family"), F.col("n").alias("family_n"))
    convs = (lengths.select("conv_id", "n", family, taken).join(first, "family", "left")
             .withColumn("shared", F.least("taken", F.coalesce("family_n", F.lit(0))))
             .withColumn("length", F.col("shared") + F.greatest(F.col("n") - F.col("taken"), F.lit(0))))
    columns = ["conv_id", "position", "length", "t1", "t2", "bytes"]
    begin = (turns.where(F.col("position") < MAX_SHARED).withColumnRenamed("conv_id", "family")
             .join(convs, "family").where("position <= taken").select(columns))
    rest = (turns.join(convs, "conv_id").where("position > taken")
            .withColumn("position", F.col("position") - F.col("taken") + F.col("shared")).select(columns))
    return convs.select("conv_id", "length"), begin.unionByName(rest)


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the node it reaches, the node before it, and if it ends there.

    A node is known by its depth and 128 bits that combine the hashes of all its
    turns, each hashed together with its place.
    """
    placed = turns.select("conv_id", "position", "length", "bytes", slices(F.col("position")).alias("slice"),
                          *[F.xxhash64("position", t, F.lit(t)).alias(t) for t in ("t1", "t2")])
    rows = running(placed, ["position"], {"h1": F.col("t1"), "h2": F.col("t2")}, F.bit_xor)
    h1, h2 = F.col("h1").bitwiseXOR(F.col("_h1")), F.col("h2").bitwiseXOR(F.col("_h2"))
    return rows.select("conv_id", F.col("position").alias("depth"), h1.alias("h1"), h2.alias("h2"),
                       h1.bitwiseXOR(F.col("t1")).alias("p1"), h2.bitwiseXOR(F.col("t2")).alias("p2"),
                       "bytes", (F.col("position") == F.col("length")).alias("ends"))


class MessageQueue:
    """Priority queue of (key, totals) whose surplus lies in sorted runs on Spark's own scratch disks."""

    def __init__(self, room: int = IN_MEMORY):
        self.room, self.heap, self.order = room, [], count()

    def push(self, key: tuple, totals: tuple) -> None:
        heapq.heappush(self.heap, (key, next(self.order), totals, None))
        if len(self.heap) > self.room:
            self.spill()

    def spill(self) -> None:
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        run = tempfile.TemporaryFile(dir=scratch)
        for key, _, totals, source in sorted(x for x in self.heap if x[3] is None):
            pickle.dump((key, totals), run)
        run.seek(0)
        self.heap = [x for x in self.heap if x[3] is not None]
        heapq.heapify(self.heap)
        self.follow(run)

    def follow(self, run) -> None:
        """Put the next message of a run into the heap."""
        try:
            key, totals = pickle.load(run)
        except EOFError:
            run.close()
        else:
            heapq.heappush(self.heap, (key, next(self.order), totals, run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return the totals sent to ``key``, the least key in the queue."""
        while self.heap and self.heap[0][0] == key:
            _, _, totals, run = heapq.heappop(self.heap)
            if run is not None:
                self.follow(run)
            yield totals


def pass_up(room: int = IN_MEMORY):
    """A function for ``mapInArrow`` that adds each node's totals to those of its parent.

    Rows come by falling depth, then hashes. Rows marked ``top`` send nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = MessageQueue(room)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*NODE, "p1", "p2", "top", *TOTALS)]
            done = []
            for depth, h1, h2, p1, p2, top, children, leaves, saved in zip(*columns):
                for c, n, s in queue.take((-depth, h1, h2)):
                    children, leaves, saved = children + c, leaves + n, saved + s
                done.append((children, leaves, saved))
                if not top:
                    queue.push((1 - depth, p1, p2), (1, leaves, saved))
            for name, values in zip(TOTALS, zip(*done)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
            yield batch
    return run


def with_totals(nodes: DataFrame, sent: DataFrame) -> DataFrame:
    """``nodes`` with what ``sent`` (parent, totals) brings them added to their own totals."""
    sums = sent.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum("n_leaves").alias("_l"), F.sum("saved_tokens").alias("_s"))
    add = {t: F.col(t) + F.coalesce(c, F.lit(0)) for t, c in zip(TOTALS, ("_c", "_l", "_s"))}
    return nodes.join(sums, NODE, "left").withColumns(add).drop("_c", "_l", "_s")


def with_parent(nodes: DataFrame, parents: DataFrame, h1: str, h2: str) -> DataFrame:
    """``nodes`` with the other columns of ``parents``, whose hashes are in ``h1`` and ``h2``."""
    p = parents.withColumnsRenamed({c: f"_{c}" for c in NODE})
    same = (F.col("depth") - 1 == F.col("_depth")) & (F.col(h1) == F.col("_h1")) & (F.col(h2) == F.col("_h2"))
    return nodes.join(p, same, "left").drop("_depth", "_h1", "_h2")


def reverse_levels(nodes: DataFrame) -> DataFrame:
    """Each partition's nodes in the order in which totals are passed on."""
    return nodes.sortWithinPartitions(F.desc("depth"), "h1", "h2")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order and joined by commas, of the conversations that end at each node."""
    part = F.floor(F.col("conv_id") / SLICE).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    parts = ends.groupBy(*NODE, part).agg(ids).repartition(*NODE).sortWithinPartitions(*NODE, "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            yield from rows(done)
        if node:
            yield from rows([(*node, sha.hexdigest())])

    def rows(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                [*NODE, "ends_sha256"])

    return parts.mapInArrow(digest, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_nodes(conversations: DataFrame, shard_size: int = SHARD_SIZE, room: int = IN_MEMORY) -> DataFrame:
    """The trie of the conversations' shared beginnings, one row per node.

    ``conversations`` has conv_id, turn, role and text; rows without a conv_id
    are left out, other nulls are empty, and repeated rows are turns of their
    own. Returns ``conv_id``, the smallest one that starts with the node's turns;
    ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the
    childless nodes of its subtree; ``saved_tokens``, the bytes that storing each
    turn of the subtree once saves; ``ends_sha256``, for the conversations that
    end there. An empty table has no nodes.
    """
    convs, turns = family_turns(stored(numbered_turns(conversations), "trie-turns"))
    paths = stored(prefixes(turns), "trie-paths")
    convs = stored(convs, "trie-conversations")
    size = max(shard_size, paths.count() // TOP_NODES)

    zero = [F.lit(0).cast("long").alias(c) for c in ("h1", "h2", "p1", "p2", "bytes")]
    start = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), *zero, (F.col("length") == 0).alias("ends"))
    nodes = stored(paths.unionByName(start).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
        *[F.first(c).alias(c) for c in ("p1", "p2", "bytes")]), "trie-nodes")

    high = (F.col("n_convs") > size) | (F.col("depth") == 0)
    upper = F.broadcast(nodes.where(high).select(*NODE, F.col("conv_id").alias("above")))  # at most TOP_NODES and the root
    known = with_parent(nodes, upper, "p1", "p2")
    # A node whose parent is found looks for itself one level up, where it isn't, so that large families stay spread out.
    look = [F.when(F.col("above").isNull(), F.col(p)).otherwise(F.col(h)) for p, h in (("p1", "h1"), ("p2", "h2"))]
    known = with_parent(known.withColumns({"look1": look[0], "look2": look[1]}), nodes.where((F.col("n_convs") > 1) & ~high)
                        .select(*NODE, F.col("conv_id").alias("beside")), "look1", "look2")
    own_leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    known = stored(known.select(
        *NODE, "p1", "p2", "conv_id", "n_convs", "above", "beside", F.lit(0).cast("long").alias("n_children"),
        own_leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie-families")

    single = known.where((F.col("n_convs") == 1) & (F.col("depth") > 0))
    tails = single.where("above is not null or beside is not null").withColumn("n_leaves", F.lit(1))
    shared = with_totals(known.where((F.col("n_convs") > 1) | (F.col("depth") == 0)), tails)
    branch = (paths.join(upper, NODE, "left_anti").groupBy("conv_id")
              .agg(F.min_by(F.struct("h1", "h2"), "depth").alias("branch")))
    low = shared.where(~high).join(branch, "conv_id").withColumn("top", F.col("above").isNotNull())
    within = stored(reverse_levels(low.repartition("branch")).drop("branch").transform(_sweep, room), "trie-shards")
    top = with_totals(shared.where(high), within.where("top")).withColumn("top", F.col("depth") == 0)
    across = reverse_levels(top.repartition(1)).transform(_sweep, room)
    # A conversation's own tail is a chain: one child each and one leaf at its end.
    chain = single.withColumns({"n_children": 1 - F.col("n_leaves"), "n_leaves": F.lit(1).cast("long"), "top": F.lit(False)})

    found = within.unionByName(across).unionByName(chain).join(
        end_digests(paths.unionByName(start).where("ends").select("conv_id", *NODE)), NODE, "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above", "beside", "conv_id")).alias("parent_conv_id"),
        "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _sweep(nodes: DataFrame, room: int) -> DataFrame:
    return nodes.mapInArrow(pass_up(room), nodes.schema)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every shared beginning of the conversations, with totals of what follows it."""
    return prefix_nodes(read_table(spark, folder, "conversations", "conv_id", "turn", "role", "text"))
