"""Scoring texts with an interpolated bigram model of the whole corpus.

Maximum-likelihood estimates with one and no word of context and an equal share
for every word are mixed. The weights depend on how often the context occurs
and are learned by expectation maximisation on deleted counts: each training
token is predicted from the counts without itself.

No task holds all counts. Documents are taken in blocks. A block sends its
distinct n-grams, as sorted 64-bit hashes, to the tasks that each sum one range
of hashes, and gets the totals back in the same order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import fold, stored
from omnibus.sources.tables import read_table

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8_000_000
END, START = np.uint64(1), np.uint64(2)
PAIR = np.uint64(1 << 63)  # marks the hash of a word pair
CONTEXTS = 24
ROUNDS = 60
BLOCK = "block long, ids array<long>, trained array<boolean>, ends array<long>, texts binary"


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers: alike bytes stand together."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, kind: type, count: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, count * width, "zstd", asbytes=True), np.uint8) if count else np.zeros(0, np.uint8)
    return np.ascontiguousarray(raw.reshape(width, count).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    def block(rows):
        texts = b"".join(r[2] for r in rows)
        ends = np.cumsum([len(r[2]) for r in rows]).tolist()
        name = int.from_bytes(os.urandom(8)) >> 1  # written once, so it need not be repeatable
        return pa.RecordBatch.from_arrays([
            pa.array([name]), pa.array([[r[0] for r in rows]], pa.list_(pa.int64())), pa.array([[r[1] for r in rows]], pa.list_(pa.bool_())),
            pa.array([ends], pa.list_(pa.int64())), pa.array([pa.compress(texts, "zstd", asbytes=True)], pa.binary())],
            ["block", "ids", "trained", "ends", "texts"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            row = [x.as_py() for x in row]
            if rows and size + len(row[2]) > limit:
                yield block(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield block(rows)


class Grams:
    """The tokens of a block as places in its sorted distinct n-grams."""

    def __init__(self, ends: list[int], texts: bytes, trained: list[bool]):
        data, parts, start = pa.decompress(texts, ends[-1], "zstd", asbytes=True), [], 0
        for end in ends:
            words = data[start:end].lower().split()
            parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(1))
            parts.append(np.array([END]))
            start = end
        self.sizes = np.array([len(x) + 1 for x in parts[::2]])
        self.starts = np.cumsum(self.sizes) - self.sizes
        tokens = np.concatenate(parts)
        before = np.roll(tokens, 1)
        before[self.starts] = START
        pairs = (before * np.uint64(0x9E3779B97F4A7C15) ^ tokens) * np.uint64(0xBF58476D1CE4E5B9)
        self.keys, places = np.unique(np.concatenate([tokens, (pairs ^ pairs >> np.uint64(32)) | PAIR]), return_inverse=True)
        self.word, self.pair = np.split(places, 2)
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = np.searchsorted(self.keys, END)  # as many texts begin as end
        self.trained = np.repeat(np.array(trained, bool), self.sizes)

    def counts(self) -> np.ndarray:
        weight = self.trained.astype(float)
        return (np.bincount(self.word, weight, len(self.keys)) + np.bincount(self.pair, weight, len(self.keys))).astype(np.uint32)


def ranges_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys & ~PAIR) >> np.uint64(31)) * np.uint64(ranges) >> np.uint64(32)


def _requests(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            grams = Grams(row["ends"], row["texts"], row["trained"])
            counts, of = grams.counts(), ranges_of(grams.keys, ranges)
            order = np.argsort(of, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
                steps = np.diff(grams.keys[own], prepend=np.uint64(0))
                yield pa.RecordBatch.from_pydict({"range": pa.array([int(of[own[0]])], pa.int64()), "block": [row["block"]], "n": [len(own)],
                                                  "keys": [pack(steps)], "counts": [pack(counts[own])]})


def _totals(group: pd.DataFrame) -> pd.DataFrame:
    keys = np.concatenate([np.cumsum(unpack(k, np.uint64, n), dtype=np.uint64) for k, n in zip(group["keys"], group["n"], strict=True)])
    counts = np.concatenate([unpack(c, np.uint32, n) for c, n in zip(group["counts"], group["n"], strict=True)])
    distinct, places = np.unique(keys, return_inverse=True)
    sums = np.bincount(places, counts).astype(np.int64)
    words = sums[distinct < PAIR]
    back = np.split(sums[places], np.cumsum(group["n"])[:-1])
    first = np.arange(len(group)) == 0  # a range's own sums stand in its first row
    return pd.DataFrame({"block": group["block"], "range": group["range"], "n": group["n"], "totals": [pack(x) for x in back],
                         "tokens": first * words.sum(), "words": first * (words > 0).sum()})


def _estimates(row: dict, ranges: int, tokens: int, words: int, deleted: bool) -> tuple[Grams, np.ndarray, np.ndarray, np.ndarray]:
    """A block's tokens: their own counts, the context's class, and the three estimates."""
    grams = Grams(row["ends"], row["texts"], row["trained"])
    of, total = ranges_of(grams.keys, ranges), np.zeros(len(grams.keys), np.int64)
    order = np.argsort(of, kind="stable")
    total[order] = np.concatenate([unpack(x["totals"], np.int64, x["n"]) for x in sorted(row["answers"], key=lambda x: x["range"])])
    pair, before, own = (total[x] - deleted for x in (grams.pair, grams.before, grams.word))
    context = np.minimum(np.log2(np.maximum(before, 0) + 1).astype(int), CONTEXTS - 1)
    estimate = np.stack([np.where(before > 0, pair / np.maximum(before, 1), 0), own / max(tokens - deleted, 1), np.full(len(own), 1 / (words + 1))])
    return grams, own, context, estimate


def _held_out(batches: Iterator[pa.RecordBatch], ranges: int, tokens: int, words: int) -> Iterator[pa.RecordBatch]:
    """Deleted estimates of all training tokens, summed up in classes that differ by a factor of 1.4 at most."""
    for batch in batches:
        for row in batch.to_pylist():
            grams, _, context, estimate = _estimates(row, ranges, tokens, words, True)
            context, estimate = context[grams.trained], np.clip(estimate[:, grams.trained], 0, 1)
            level = np.where(estimate[:2] > 0, 1 - 2 * np.log2(np.maximum(estimate[:2], 1e-30)), 0).astype(int)
            cells, places, n = np.unique((context * 256 + level[0]) * 256 + level[1], return_inverse=True, return_counts=True)
            sums = [np.bincount(places, x, len(cells)) for x in estimate[:2]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cells, n, *sums)], ["cell", "n", "pair", "word"])


def _score(batches: Iterator[pa.RecordBatch], ranges: int, tokens: int, words: int, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            grams, own, context, estimate = _estimates(row, ranges, tokens, words, False)
            base = np.log10((own + 0.5) / (tokens + 0.5 * (words + 1)))
            model = np.log10((weights[context].T * estimate).sum(axis=0))
            per_text = lambda x: np.add.reduceat(x, grams.starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["trained"], pa.bool_()), pa.array(grams.sizes), pa.array(per_text((own > 0).astype(np.int64))),
                 pa.array(per_text(base)), pa.array(per_text(model))], ["id", "trained", "n_tokens", "n_known", "base_score", "score"])


def mixture_weights(cells: list[tuple[int, int, float, float]], words: int) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each class of contexts."""
    weights = np.full((CONTEXTS, 3), 1 / 3)
    table = np.array(cells, float).reshape(-1, 4)
    for context in range(CONTEXTS):
        _, n, pair, word = table[table[:, 0] // 65536 == context].T
        if not len(n):
            continue
        estimate = np.stack([pair / n, word / n, np.full(len(n), 1 / (words + 1))], axis=1)
        for _ in range(ROUNDS):
            part = weights[context] * estimate
            weights[context] = n @ (part / part.sum(axis=1, keepdims=True)) / n.sum()
    weights = np.maximum(weights, 1e-6)
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, key: str, text: str, trained: Column) -> DataFrame:
    """Log10 probabilities of every text under the model and under smoothed word frequencies.

    The rows where ``trained`` holds are the training corpus. Columns: ``key``,
    trained, n_tokens, n_known, base_score, score and train_tokens. Words are
    lower-cased (A-Z) and end at ASCII white space; one end token follows, also
    in a null or empty text. Repeated rows count and are scored each.
    """
    rows = docs.select(F.col(key).cast("long"), F.coalesce(trained, F.lit(False)), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    blocks = stored(rows.mapInArrow(partial(_blocks, limit=BLOCK_BYTES), BLOCK), "text-blocks")
    ranges = max(1, blocks.count())
    requests = blocks.mapInArrow(partial(_requests, ranges=ranges), "range long, block long, n long, keys binary, counts binary")
    answers = stored(requests.groupBy("range").applyInPandas(
        _totals, "block long, range long, n long, totals binary, tokens long, words long"), "gram-totals")
    tokens, words = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first())
    grouped = answers.groupBy("block").agg(F.collect_list(F.struct("range", "n", "totals")).alias("answers"))
    answered = stored(blocks.join(grouped, "block"), "answered-blocks")
    known = {"ranges": ranges, "tokens": tokens, "words": words}
    cells = (answered.mapInArrow(partial(_held_out, **known), "cell long, n long, pair double, word double")
             .groupBy("cell").agg(F.sum("n"), F.sum("pair"), F.sum("word")).collect())  # a few thousand classes
    weights = mixture_weights([tuple(c) for c in cells], words)
    return (answered.mapInArrow(partial(_score, weights=weights, **known), "id long, trained boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("id", key).withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of all documents, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return score_texts(docs, "doc_id", "text", fold(F.col("doc_id"), 5) != 1).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
