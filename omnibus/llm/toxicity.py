"""Toxic passages as maximum-scoring segments of token log-odds.

Every word scores by how much likelier it is in toxic than in other texts: the
log-odds ratio of its document frequencies under a Dirichlet prior that follows
its overall frequency. A word's stems count too, since a rare form of a toxic
word may never have been seen. All other words cost a little, so a toxic passage
is a segment whose sum stands out. Extreme-value statistics say how often clean
text of the same length reaches such a sum; a logistic curve over that turns it
into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import fold, hash_sample, per_text
from omnibus.sources.tables import read_table

#: Labelled texts that a model is fitted on at most.
TRAINING_TEXTS = 30_000
#: The prior counts as this share of the observed documents.
PRIOR = 0.1
#: A word counts as toxic if its log-odds exceed MARGIN by LEAST_Z standard errors. The margin keeps out
#: common words, which longer texts hold more often.
MARGIN, LEAST_Z = 1.0, 2.5
#: What any other word costs.
COST = 0.25
STEMS = (4, 5, 6, 7)
#: Letters in lower case and every byte above ASCII; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def features(word: bytes) -> list[bytes]:
    """The word, and its stems marked by a trailing hyphen."""
    return [word, *[word[:n] + b"-" for n in STEMS if len(word) >= n]]


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) to (feature, toxic, documents); the empty feature counts documents, " " their words."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for toxic, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            words = words_of(text)
            counts[toxic].update({f for w in set(words) for f in features(w)})
            counts[toxic].update({b"": 1, b" ": len(words)})
        for toxic, count in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(count, pa.binary()), pa.array([toxic] * len(count), pa.int32()), pa.array(count.values(), pa.int64())],
                ["feature", "toxic", "n"])


def segments(scores: list[tuple[int, float]], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, sum) in one pass.

    ``scores`` lists the positive words by place; each word between two of them costs ``cost``.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, sum before it, sum at its end, segment below
    total, place = 0.0, 0
    for at, score in scores:
        total -= cost * (at - place)
        place = at + 1
        first, low, high = at, total, total + score
        total = high
        below = len(kept) - 1  # the last segment that starts lower
        while below >= 0:
            if kept[below][2] >= low:
                below = kept[below][4]
            elif kept[below][3] >= high:
                break
            else:  # both and all between become one
                first, low, next_below = kept[below][0], kept[below][2], kept[below][4]
                del kept[below:]
                below = next_below
        kept.append((first, at, low, high, below))
    return [(a, b, high - low) for a, b, low, high, _ in kept]


@dataclass
class Model:
    """``weights``: log-odds of toxic features; ``rate``: the decay per unit of a segment's sum in
    clean text; ``slope`` and ``offset``: the logistic curve over the surprise of a text."""

    weights: dict[bytes, float]
    rate: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        self.heads = {f.rstrip(b"-")[:STEMS[0]] for f in self.weights}

    def find(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """The surprise of a text, and its segments that clean text of its length rarely has."""
        words, heads, head = words_of(text), self.heads, STEMS[0]
        hits = [(at, max(self.weights.get(f, 0.0) for f in features(w))) for at, w in enumerate(words) if w[:head] in heads]
        room = math.log(len(words) + 1)  # one segment in e ** room starts exceeds it by chance
        found = [x for x in segments([x for x in hits if x[1] > 0]) if self.rate * x[2] > room]
        return sum(self.rate * x[2] - room for x in found), found

    def score(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * surprise + self.offset))))


def log_odds(counts: dict[bytes, list[int]], clean: int, toxic: int) -> dict[bytes, float]:
    """The features that stand out in toxic texts, with their log-odds ratio."""
    weights = {}
    for feature, (c, t) in counts.items():
        prior = PRIOR * (c + t) / (clean + toxic)
        a, b = t + prior * toxic, c + prior * clean
        ratio = math.log(a / (toxic * (1 + PRIOR) - a)) - math.log(b / (clean * (1 + PRIOR) - b))
        if ratio - MARGIN >= LEAST_Z * math.sqrt(1 / a + 1 / b):
            weights[feature] = ratio
    return weights


def decay(weights: dict[bytes, float], counts: dict[bytes, list[int]], words: int) -> float:
    """The rate at which long sums become rarer in clean text: where the mean of exp(rate * score) is 1."""
    share = np.array([(counts[f][0] + 0.5) / words for f in weights])
    scores, low, high = np.array(list(weights.values())), 0.0, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = share @ np.exp(rate * scores) + max(0.0, 1 - share.sum()) * math.exp(-rate * COST)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 1e-3)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (not below 0) and offset of a logistic regression with a slight pull to zero."""
    rows, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), rows.T @ (p - y) + 1e-2 * w)
    return max(0.0, float(w[0])), float(w[1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``TRAINING_TEXTS`` labelled documents are used, chosen by hash;
    repeated texts count once. Null texts and labels are left out. Without
    both kinds of text every score is the share of toxic ones, or 0 without any.
    """
    chosen = hash_sample(labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic"), "doc_id", TRAINING_TEXTS)
    texts = (docs.join(F.broadcast(chosen), "doc_id").where("text is not null")  # about TRAINING_TEXTS rows
             .groupBy(F.xxhash64("text").alias("same")).agg(F.max("toxic").cast("int").alias("toxic"), F.first("text").alias("text"))
             .select("toxic", F.col("text").cast("binary").alias("text")).persist())
    counts: dict[bytes, list[int]] = {}
    found = texts.mapInArrow(count_features, "feature binary, toxic int, n long").groupBy("feature").agg(
        *[F.sum(F.when(F.col("toxic") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in (0, 1)])
    for f, clean, toxic in found.where("n1 >= 3 or octet_length(feature) = 0 or feature = X'20'").collect():  # words of the chosen texts
        counts[bytes(f)] = [clean, toxic]
    (clean, toxic), (words, _) = counts.pop(b"", [0, 0]), counts.pop(b" ", [0, 0])
    model = Model(log_odds(counts, clean, toxic) if clean and toxic else {})
    if model.weights:
        model.rate = decay(model.weights, counts, max(words, 1))
        surprise = per_text(lambda: lambda text: model.find(text)[0], "double")
        x, y = np.array(texts.select(surprise(F.col("text")), F.col("toxic").cast("double")).collect()).T
        model.slope, model.offset = logistic(x, y)
    else:
        model.offset = math.log((toxic + 1e-9) / (clean + 1e-9)) if clean or toxic else -500.0
    texts.unpersist()
    return model


def score_texts(docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with ``out``: a struct of ``score`` (0 to 1) and ``passages``.

    A passage has the places of its first and last word and its sum of log-odds.
    Whole texts are read; a null or empty text has no passage.
    """
    def build():
        def one(data: bytes):
            surprise, found = model.find(data)
            return {"score": model.score(surprise), "passages": [{"first_word": a, "last_word": b, "log_odds": s} for a, b, s in found]}
        return one

    kind = "struct<score:double,passages:array<struct<first_word:int,last_word:int,log_odds:double>>>"
    return docs.withColumn(out, per_text(build, kind)(F.col(text)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, held_out = read_table(spark, folder, "documents", "doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    model = fit(docs, read_table(spark, folder, "labels", "doc_id", "toxic").where(~held_out))
    score = F.col("toxicity.score")
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"),
                                           (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.passages").alias("passages"))
