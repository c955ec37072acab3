"""Where the tokens of two tokenizers meet, and how often each pair does in the whole corpus.

Both tokenizers cover the same bytes. For each token start a backward
``merge_asof``, keyed by document, finds the covering token of the other side;
both directions together give every pair of overlapping tokens. Tokens that end
at the same byte close a group.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import byte_letters, stored
from omnibus.sources.tables import read_table

#: Characters that are aligned together. Longer texts are cut where both tokenizers start anew.
BLOCK = 1 << 19
#: A pair with more than this part of all links is sent to all tasks, so at most this many are; the others are joined.
FREQUENT_PAIRS = 1_000_000
#: A single space between two words: no token of either side crosses it.
SEAM = re.compile(r"(?<=\S) (?=\S)")
#: Longer runs of white space overflow the fast splitter's stack.
LONG_BLANK = re.compile(r"\s{2000}")
#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelSide:
    """Ids and bytes of a byte-level vocabulary in a ``tokenizers`` file."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["id"] for t in content["added_tokens"]}
        letters = byte_letters()
        entries = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("entries", pat_str=SPLIT, mergeable_ranks=entries, special_tokens={})
        self.bytes = [b""] * (max(content["model"]["vocab"].values()) + 1)
        for token, i in entries.items():
            self.bytes[i] = token

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceSide:
    """Ids and bytes of a ``sentencepiece`` model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text[1:])


@lru_cache(maxsize=1)
def sides(a: str, b: str) -> tuple:
    """Both tokenizers with their tokens' byte lengths, and every id as text before each separator."""
    left, right = ByteLevelSide(a), PieceSide(b)
    ids = range(max(len(left.bytes), len(right.bytes)))
    words = np.array([f"{i}{sign}" for sign in ",|;" for i in ids], dtype=object)
    return left, right, *[np.array([len(t) for t in side.bytes]) for side in (left, right)], words


def seams(text: str) -> Iterator[str]:
    """``text`` in parts of about ``BLOCK`` characters, cut before single spaces."""
    start = 0
    while start < len(text):
        seam = SEAM.search(text, start + BLOCK)
        end = seam.start() if seam else len(text)
        yield text[start:end]
        start = end


class Alignment:
    """What is known of one text: counts, its groups' digest, and the pair behind each link."""

    def __init__(self):
        self.counts, self.links, self.sha, self.whole = np.zeros(4, dtype=np.int64), [], None, True

    def add(self, counts: np.ndarray, links: np.ndarray, groups: str) -> None:
        self.counts += counts
        self.links.append(links)
        if self.sha:
            self.sha.update(b";")
        else:
            self.sha = hashlib.sha256()
        self.sha.update(groups[:-1].encode())

    def row(self) -> tuple:
        if not self.whole or self.sha is None:
            return 0, 0, 0, 0, "", np.zeros(0, dtype=np.int64)
        return *self.counts.tolist(), self.sha.hexdigest(), np.concatenate(self.links)


def align(parts: list[tuple[Alignment, list[int], list[int]]], lengths_a: np.ndarray, lengths_b: np.ndarray, words: np.ndarray) -> None:
    """Add the links and groups of each part, two covers of the same bytes, to its text's alignment."""
    frames, ends = [], []
    for side, lengths in ((1, lengths_a), (2, lengths_b)):
        ids = np.concatenate([np.array(p[side], dtype=np.int64) for p in parts])
        end = np.cumsum(lengths[ids])
        doc = np.repeat(np.arange(len(parts)), [len(p[side]) for p in parts])
        frames.append(pd.DataFrame({"at": end - lengths[ids], "doc": doc, "id": ids}).assign(start=lambda x: x["at"]))
        ends.append(end)
    a, b = frames
    over_a = pd.merge_asof(a, b, on="at", by="doc", suffixes=("_a", "_b"))
    over_b = pd.merge_asof(b, a, on="at", by="doc", suffixes=("_b", "_a"))
    over_b = over_b[over_b["start_a"] != over_b["start_b"]]  # equal starts are in both directions
    pair_a, pair_b = [(x["id_a"].to_numpy() << 32) + x["id_b"].to_numpy() for x in (over_a, over_b)]
    doc_b = over_b["doc"].to_numpy()

    common = np.intersect1d(*ends, assume_unique=True)
    group_a, group_b = [np.searchsorted(common, end) for end in ends]
    text = np.empty(len(a) + len(b), dtype=object)
    last = [common[g] == end for g, end in zip((group_a, group_b), ends)]
    n = len(words) // 3
    text[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = words[a["id"].to_numpy() + n * last[0]]
    text[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = words[b["id"].to_numpy() + 2 * n * last[1]]
    marks = np.arange(len(parts) + 1)
    cut_a, cut_b = [np.searchsorted(x["doc"].to_numpy(), marks) for x in frames]
    cut_links = np.searchsorted(doc_b, marks)
    groups = np.concatenate([[0], np.cumsum(last[0])])[cut_a]
    signs = text.tolist()
    for i, (alignment, _, _) in enumerate(parts):
        (a0, a1), (b0, b1), (l0, l1) = [c[i:i + 2] for c in (cut_a, cut_b, cut_links)]
        links = np.concatenate([pair_a[a0:a1], pair_b[l0:l1]])
        alignment.add(np.array([a1 - a0, b1 - b0, groups[i + 1] - groups[i], len(links)]), links, "".join(signs[a0 + b0:a1 + b1]))


def aligned_texts(docs: DataFrame, key: str, text: str, a: str, b: str) -> DataFrame:
    """One row per text: ``key``, n_a, n_b, n_groups, n_links, groups_sha256, and the pair (A id << 32) + B id of each link."""
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, lengths_a, lengths_b, words = sides(a, b)
        for batch in batches:
            first, done, parts, size, full = 0, [], [], 0, False

            def output() -> pa.RecordBatch:
                if parts:
                    align(parts, lengths_a, lengths_b, words)
                *columns, links = zip(*[d.row() for d in done])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, links)]), pa.int32()), pa.array(np.concatenate(links)))
                types = [pa.int64()] * 4 + [pa.string()]
                return pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(done)], *map(pa.array, columns, types), lists],
                                                  [key, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

            for data in batch.column(1):
                alignment = Alignment()
                done.append(alignment)
                whole = data.as_py() or b""
                for part in seams(" " + whole.decode("utf-8", "replace") if whole else ""):
                    ids = left.encode(part), right.encode(part)
                    same = part.encode()
                    if any(b"".join(map(side.bytes.__getitem__, x)) != same for side, x in zip((left, right), ids)):
                        alignment.whole = False
                        break
                    parts.append((alignment, *ids))
                    size += len(part)
                    if size > BLOCK:
                        align(parts, lengths_a, lengths_b, words)
                        parts, size, full = [], 0, True
                if full or len(done) == 1000:
                    yield output()
                    first, done, parts, size, full = first + len(done), [], [], 0, False
            if done:
                yield output()

    return docs.select(key, F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def align_tokens(docs: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """Token groups and links of two tokenizers over each document's text.

    ``a`` is a byte-level ``tokenizers`` file and ``b`` a ``sentencepiece`` model;
    they default to those in the folder ``TOKENIZER_DIR``. Both read the text
    after one space. Returns one row per row of ``docs``: doc_id, the numbers of
    tokens, groups and links, ``n_best`` links whose pair is the most frequent one
    of its B id in the corpus, ``count_sum`` of the links' pair counts, and the
    digest of the groups. A text that is null, empty or not kept whole by a
    tokenizer counts 0 and has an empty digest.
    """
    a = a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b = b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = stored(aligned_texts(docs, "doc_id", "text", a, b).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = texts.select("row", F.explode("links").alias("pair"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id")
    counts = stored(counts.select("pair", "n", b_id), "pair-counts")
    most = counts.groupBy("b_id").agg(F.max("n").alias("most"))  # one row per id of B
    counts = counts.join(F.broadcast(most), "b_id").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))

    total = texts.agg(F.sum("n_links")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("n") > total / FREQUENT_PAIRS))
    counted = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(counts, "pair"))
    sums = counted.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both tokenizers meet in every document."""
    return align_tokens(read_table(spark, folder, "documents", "doc_id", "text"))
