"""Documents that hold benchmark items, copied or paraphrased.

Passages of all documents form a TF-IDF matrix over the items' rarest words. A
randomised singular value decomposition, summed up by Spark, gives the latent
space in which passages are compared with items by cosine. A candidate counts
if most of the item's words follow in the same order near the passage, and so
do those of its last part, where the answer stands. A paraphrase may lack the
very words that stand for an item, and a short item may be lost among words of
others, so all passages that hold enough of an item's words are candidates too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import per_text
from omnibus.llm.toxicity import words_of
from omnibus.sources.tables import read_table

#: Items searched in one go; further ones take another pass each.
ITEMS = 500
#: Words that stand for an item, from the rarest on.
ITEM_WORDS = 8
#: A passage has 2 * STEP words and begins every STEP words.
STEP = 32
COSINE, SHARED, ANSWER_SHARED = 0.4, 0.6, 0.5
#: Part of an item, its most common words, that isn't looked up to find passages with enough of its words.
COMMON = 0.4


def common_length(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for held in filter(None, map(places.get, b)):
        if hit := row & held:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def numbers(words: list[bytes], ids: dict[bytes, int]) -> np.ndarray:
    """Each word's number in ``ids``, or -1."""
    return np.fromiter(map(ids.get, words, repeat(-1)), np.int64, len(words))


def passages(listed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words numbered below ``size`` by passage: the words' ids, where each passage's ids start, and the passages.

    Every place lies in two passages but for the first ones. A passage of a
    longer text needs two different words, since one alone is no sign of an item.
    """
    places = np.flatnonzero((listed >= 0) & (listed < size))
    step, word = places // STEP, listed[places]
    code = np.sort(np.concatenate([step, step[step > 0] - 1]) * size + np.concatenate([word, word[step > 0]]))
    if len(code) and len(listed) > STEP:
        passage = code // size
        different = np.bincount(passage[np.flatnonzero(np.diff(code, prepend=-1))])
        code = code[different[passage] > 1]
    passage = code // max(size, 1)
    starts = np.flatnonzero(np.diff(passage, prepend=-1))
    return code - passage * size, starts, passage[starts]


def _word_documents(batches: Iterator[pa.RecordBatch], ids: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    count: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            count.update(ids.keys() & set(words_of(text.as_py())))
            count[b""] += 1
    yield pa.RecordBatch.from_arrays([pa.array(count, pa.binary()), pa.array(count.values(), pa.int64())], ["word", "n"])


def _sketch(batches: Iterator[pa.RecordBatch], ids: dict[bytes, int], idf: np.ndarray, probe: np.ndarray) -> Iterator[pa.RecordBatch]:
    """This task's share of A' A probe, for the TF-IDF matrix A of its passages: one row per word."""
    total, seen = np.zeros(probe.shape, np.float32), np.zeros(len(probe), bool)
    for batch in batches:
        for text in batch.column(0):
            at, starts, _ = passages(numbers(words_of(text.as_py()), ids), len(ids))
            if len(at):
                value = idf[at][:, None]
                rows = np.add.reduceat(value * probe[at], starts, axis=0)
                share = value * np.repeat(rows, np.diff(starts, append=len(at)), axis=0)
                order = np.argsort(at)
                first = np.flatnonzero(np.diff(at[order], prepend=-1))
                total[at[order][first]] += np.add.reduceat(share[order], first, axis=0)
                seen[at] = True
    yield _rows(np.flatnonzero(seen), total)


def _rows(words: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array([table[w].tobytes() for w in words], pa.binary())], ["word", "row"])


def _add(batches: Iterator[pa.RecordBatch], shape: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for word, row in zip(*batch.to_pydict().values(), strict=True):
            total[word] = total.get(word, 0) + np.frombuffer(row, np.float32)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())], ["word", "row"])


def latent_space(sketch: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Right singular vectors of A from ``sketch`` = A' A ``probe`` (single-pass Nyström form)."""
    inner = probe.T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    keep = values > 1e-6 * max(values.max(initial=0), 1e-30)
    basis, size, _ = np.linalg.svd(sketch @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return basis[:, size > 1e-5 * size.max(initial=0)]


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    ``items`` has ``item_id`` and ``text``. Columns: ``key``, item_id, cosine,
    shared (the part of the item's words found in order) and first_word (where
    the passage begins). Null or empty texts hold nothing and items without a
    word are never found; repeated documents are reported each.
    """
    kind = "array<struct<item_id:long,cosine:double,shared:double,first_word:long>>"
    blocks, found = max(1, -(-items.count() // ITEMS)), None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).where("text is not null and item_id is not null")
        listed = [(r.item_id, words_of(r.text.encode())) for r in mine.collect()]  # about ITEMS rows
        search = per_text(_searcher(docs, [x for x in listed if x[1]], text), kind)
        part = docs.select(F.col(key), F.inline(search(F.col(text))))
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(docs: DataFrame, items: list[tuple[int, list[bytes]]], text: str):
    """Fit the latent space of ``items`` on all passages; return what builds the search of one text."""
    raw = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    every = {w: i for i, w in enumerate(sorted({w for _, own in items for w in own}))}
    counted = (raw.mapInArrow(lambda b: _word_documents(b, every), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
               .collect() if items else [])  # words of the items
    n = {bytes(r.word): r.n for r in counted}
    ids, idf, probe = item_words(items, n)
    sketch = np.zeros(probe.shape)
    if items:
        parts = raw.mapInArrow(lambda b: _sketch(b, ids, idf, probe), "word long, row binary")
        for r in parts.repartition("word").mapInArrow(lambda b: _add(b, probe.shape), "word long, row binary").collect():  # one per word
            sketch[r.word] = np.frombuffer(r.row, np.float32)
    return text_search(items, ids, idf, probe, sketch, n.get(b"", 0))


def item_words(items: list[tuple[int, list[bytes]]], n: dict[bytes, int]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """The words that stand for ``items``, their weights and the random probe, from each word's number of texts (b"": all texts)."""
    rarity = lambda w: math.log((n.get(b"", 0) + 1) / (n.get(w, 0) + 0.5))
    chosen = sorted({w for _, own in items for w in sorted(set(own), key=lambda w: (-rarity(w), w))[:ITEM_WORDS]})
    idf = np.array([max(rarity(w), 0.01) for w in chosen], np.float32)
    rank = min(len(chosen), len(items) + 16)
    probe = np.random.default_rng(7).standard_normal((len(chosen), rank)).astype(np.float32)
    return {w: i for i, w in enumerate(chosen)}, idf, probe


def text_search(items: list[tuple[int, list[bytes]]], ids: dict[bytes, int], idf: np.ndarray, probe: np.ndarray, sketch: np.ndarray, texts: int):
    """What builds the search of one text, in the latent space that ``sketch`` = A' A ``probe`` of all ``texts`` gives."""
    # Items are passages too: without them an item that no document holds would have no direction. They count
    # against the mean text, so that frequent words of a large corpus can't fill the space.
    matrix = np.zeros((len(items), len(ids)), np.float32)
    for i, (_, own) in enumerate(items):
        for w in own:
            if w in ids:
                matrix[i, ids[w]] += idf[ids[w]]
    basis = latent_space(sketch / max(texts, 1) + matrix.T @ (matrix @ probe), probe).astype(np.float32) if items else None

    def build():
        latent, (every, by_words) = matrix @ basis if items else None, word_search(items, ids)
        if items:
            latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-9

        def compare(words: list[bytes], i: int, p: int, cosine: float, best: dict[int, dict]) -> None:
            item_id, item = items[i]
            around = words[max(0, p * STEP - len(item)):(p + 2) * STEP + len(item)]
            shared, answer = common_length(item, around) / len(item), item[-max(1, len(item) // 4):]
            if shared >= SHARED and common_length(answer, around) >= ANSWER_SHARED * len(answer) and shared > best.get(item_id, {"shared": 0})["shared"]:
                best[item_id] = {"item_id": item_id, "cosine": cosine, "shared": shared, "first_word": p * STEP}

        def search(data: bytes) -> list[dict]:
            words, best = words_of(data), {}
            listed = numbers(words, every)
            at, starts, found = passages(listed, len(ids))
            if len(at):
                own = np.add.reduceat(idf[at][:, None] * basis[at], starts, axis=0)
                # Against the passage's length in the space: other words around an item that it doesn't hold must not count.
                cosine = own @ latent.T / (np.linalg.norm(own, axis=1, keepdims=True) + 1e-9)
                for row, i in zip(*np.nonzero(cosine >= COSINE), strict=True):
                    compare(words, i, int(found[row]), float(cosine[row, i]), best)
            for i, near in by_words(listed):
                item = items[i][1]
                around = words[max(0, near[0] * STEP - len(item)):(near[-1] + 2) * STEP + len(item)]  # of all these passages
                if common_length(item, around) >= SHARED * len(item):
                    for p in near:
                        row = np.searchsorted(found, p)
                        compare(words, i, p, float(cosine[row, i]) if row < len(found) and found[row] == p else 0.0, best)
            return list(best.values())
        return search
    return build


def word_search(items: list[tuple[int, list[bytes]]], ids: dict[bytes, int]):
    """What lists the items and passages of a text where ``SHARED`` of an item's words may stand, whichever they are.

    No such passage is left out: one that lacks more of an item's looked-up words
    than a paraphrase may drop can't hold enough words. Items of one word, which
    alone is no sign of an item, are left to the latent space. The search takes a
    text's words as numbered by the first result, which continues ``ids``.
    """
    held = Counter(w for _, own in items for w in set(own))
    every, looked_up, need = dict(ids), [], np.full(len(items), np.inf)
    for i, (_, own) in enumerate(items):
        count, left = Counter(own), len(own)
        if len(count) > 1:
            for w in sorted(count, key=lambda w: (held[w], w)):
                if left <= COMMON * len(own):
                    break
                looked_up.append((every.setdefault(w, len(every)), i, count[w]))
                left -= count[w]
            need[i] = SHARED * len(own) - left - 1e-6
    counts = np.zeros((len(every), len(items)), np.int32)
    for w, i, n in looked_up:
        counts[w, i] = n
    looked_up_for = np.ascontiguousarray(counts.T > 0)

    def search(listed: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        places = np.flatnonzero(listed >= 0)
        at, seen = listed[places], np.zeros(len(every), bool)
        seen[at] = True
        for i in np.flatnonzero(np.add.reduce(counts[np.flatnonzero(seen)], axis=0, dtype=np.int32) >= need).tolist():
            own, size, first = places[looked_up_for[i][at]], len(items[i][1]), np.arange(0, len(listed), STEP)
            near = np.flatnonzero(np.searchsorted(own, first + 2 * STEP + size) - np.searchsorted(own, first - size) >= need[i])
            if len(near):
                yield i, near.tolist()
    return every, search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "item_id", "text"))
