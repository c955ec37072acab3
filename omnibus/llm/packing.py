"""Packing token sequences by minimum bin slack.

Each bin takes the longest piece left and the combination of other lengths that
fills it best, found by subset-sum dynamic programming over bit sets. The search
needs only how many pieces have each length. A combination is taken as often as
its lengths last, so the plan stays small however many pieces there are, and
Spark then places every piece by its length and its number among equals.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.llm.common import byte_letters, per_text, stored
from omnibus.sources.tables import read_table

CAPACITY = 2048
#: Pieces of one length are numbered in this many parts.
CELLS = 256
#: Words whose ids a worker keeps; those of further words are worked out each time.
CACHED_WORDS = 1_000_000
#: Signs that never share a token with the letters before them. An apostrophe may.
SIGNS = string.punctuation.replace("'", "")


class WordIds(dict):
    """Word to little-endian ids of the ``tokenizers`` vocabulary; no token crosses white space.

    A word of letters goes straight to the BPE model, which gives the same ids
    as the whole tokenizer and saves most of its time.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = {b: letter for letter, b in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.islower() and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        elif (letters := word.rstrip(SIGNS)) != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters):]]
        else:
            tokens = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) < CACHED_WORDS:  # frequent words come early
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text. The vocabulary is lower-case, so letters are lowered at once."""
        if unicodedata.is_normalized("NFC", text):
            text = text.replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def worker_ids(vocabulary: str) -> WordIds:
    """One for each worker process, which runs many tasks."""
    return WordIds(vocabulary)


def cut_pieces(ids: bytes, capacity: int) -> list[tuple[int, int, int]]:
    """(start, length, CRC-32) of each piece of at most ``capacity`` 32-bit ids."""
    step = 4 * capacity
    return [(i // 4, len(part := ids[i:i + step]) // 4, zlib.crc32(part)) for i in range(0, len(ids), step)]


def token_pieces(docs: DataFrame, key: str, text: str, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``key``, piece, start, length, ids_crc32.

    A text's ids are followed by one id 0, so a null or empty text is one piece
    of length 1. ``vocabulary`` is the content of a ``tokenizers`` file.
    """
    def build():
        words, end = worker_ids(vocabulary), struct.pack("<I", 0)

        def pieces(data: bytes):
            ids = words.of_text(data.decode("utf-8", "replace")) + end
            return [{"start": a, "length": b, "ids_crc32": c} for a, b, c in cut_pieces(ids, capacity)]
        return pieces

    pieces = per_text(build, "array<struct<start:long,length:long,ids_crc32:long>>")
    # Explodes the function's own result: for a named column Spark adds a filter on its size, which cuts every text a second time.
    return docs.select(F.col(key), F.posexplode(pieces(F.col(text))).alias("piece", "p")).select(key, "piece", "p.*")


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, at most ``counts`` of each, the longest one among them, that fill ``capacity`` best.

    Longer lengths are preferred, since short ones still fit later.
    """
    first = max(counts)
    room, mask = capacity - first, (1 << (capacity - first + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = counts[length] - (length == first)
        part = 1
        while left > 0 and part * length <= room and not reached >> room & 1:
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= reached << part * length & mask
            left, part = left - part, part * 2
        if reached >> room & 1:
            break
    at, chosen = reached.bit_length() - 1, [first]
    for length, part, before in reversed(steps):
        if not before >> at & 1:
            chosen += [length] * part
            at -= length * part
    return chosen


def plan_bins(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """(lengths in a bin, number of such bins), until no length is left."""
    counts, plan = {k: n for k, n in histogram.items() if n}, []
    while counts:
        lengths = fullest(counts, capacity)
        used = Counter(lengths)
        times = min(counts[k] // n for k, n in used.items())
        plan.append((lengths, times))
        for k, n in used.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return plan


def pack(pieces: DataFrame, length: str, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``, the piece's place in its sequence.

    ``length`` must lie between 1 and ``capacity``; ``key`` spreads the
    numbering over tasks. ``pieces`` is read several times: store it first if
    it is costly. An empty table gives an empty table.
    """
    cell = F.pmod(F.xxhash64(*key), F.lit(CELLS)).cast("int")
    rows = pieces.withColumns({"_length": F.col(length).cast("long"), "_cell": cell})
    counts = rows.groupBy("_length", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {x["_length"]: x["n"] for x in counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}  # one row per length

    runs, taken, sequence = [], Counter(), 0  # pieces of a length, from a number on, that begin bins in a row
    for lengths, times in plan_bins(histogram, capacity):
        offset = 0
        for x in lengths:
            runs.append((x, taken[x], sequence, offset))
            taken[x] += times
            offset += x
        sequence += times
    of, start, first, offset = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    shift = 1 << 50  # above any number of pieces
    begins = of * shift + start

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy(zero_copy_only=False)
        run = np.searchsorted(begins, lengths.to_numpy(zero_copy_only=False) * shift + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(first[run] + number - start[run]), pa.array(offset[run])], ["sequence_id", "offset"])

    before = F.sum("_n").over(Window.partitionBy("_length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_length", "_cell", F.coalesce(before, F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_length", "_cell").orderBy(*key)) - 1
    placed = rows.withColumn("_number", number).join(starts, ["_length", "_cell"])
    return (placed.withColumn("_place", place("_length", F.col("_start") + F.col("_number")))
            .select(*pieces.columns, "_place.*"))


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's content; ``folder`` defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048: one row per piece."""
    pieces = stored(token_pieces(docs, "doc_id", "text", vocabulary or read_vocabulary()), "token-pieces")
    return pack(pieces, "length", ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into token sequences."""
    return pack_documents(read_table(spark, folder, "documents", "doc_id", "text"))
