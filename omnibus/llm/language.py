"""Language identification with a string kernel.

Two texts are as similar as the number of byte n-grams (of one to three bytes)
that both contain, over the geometric mean of their own numbers. Landmark texts
turn that kernel into a short vector (Nyström), on which ridge regression
learns one language against the rest. The result is linear in the n-grams a
text contains, so whole batches are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import fold, hash_sample, per_text
from omnibus.llm.toxicity import WORD_BYTES
from omnibus.sources.tables import read_table

#: Texts that a model is fitted on, and landmarks among them, at most.
TRAINING_TEXTS, LANDMARKS = 4_000, 256
#: n-grams fall into this many classes by their hash.
GRAMS = 1 << 15
RIDGE = 1e-3
UNKNOWN = "und"
#: Least score of a text in a known language. Labelled texts that a model had not seen scored 0.44 and more, random
#: letters and languages it doesn't know mostly below 0.4. A language whose own texts score lower gets a lower limit,
#: which all but this share of them pass.
LEAST_SCORE, BELOW = 0.4, 0.01


def presence(text: str) -> np.ndarray:
    """Which n-gram classes the whole text contains; case and everything but letters are ignored."""
    letters = np.frombuffer(text.lower().encode().translate(WORD_BYTES), np.uint8).astype(np.uint32)
    found, code = np.zeros(GRAMS, bool), letters
    for n in range(1, 4):
        if n > 1:
            code = code[:-1] * np.uint32(257) + letters[n - 1:]
        found[(code + np.uint32(n << 26)) * np.uint32(2654435761) >> np.uint32(17)] = True
        if len(code) < 2:
            break
    return found


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # n-gram classes x languages
    bias: np.ndarray
    least: np.ndarray  # each language's least score of a text in it

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best language's index and its score from 0 to 1, for texts with a letter."""
        rows = np.stack([presence(t) for t in texts]).astype(np.float32)
        value = rows @ self.weights / np.sqrt(rows.sum(axis=1, keepdims=True)) + self.bias
        return value.argmax(axis=1), np.clip((value.max(axis=1) + 1) / 2, 0, 1)


def fit(docs: DataFrame) -> Model:
    """A model from ``docs`` (text, lang), without rows where either is null or the text has no letter.

    About ``TRAINING_TEXTS`` different texts are used, chosen by hash. Without
    any, the model knows no language.
    """
    texts = docs.where("text is not null and lang is not null").select("text", "lang")
    texts = texts.where(F.regexp_like("text", F.lit(r"\p{L}"))).withColumn("same", F.xxhash64("text"))
    keys = hash_sample(texts.groupBy("same").agg(F.min("lang").alias("lang")), "same", TRAINING_TEXTS)
    chosen = texts.select("same", "text").join(F.broadcast(keys), "same").groupBy("same").agg(  # about TRAINING_TEXTS keys
        F.first("text").alias("text"), F.first("lang").alias("lang")).persist()
    packed = per_text(lambda: lambda x: np.packbits(presence(x.decode("utf-8", "replace"))).tobytes(), "binary")
    bits = [r[0] for r in chosen.orderBy("same").limit(LANDMARKS).select(packed(F.col("text"))).collect()]
    if not bits:
        return Model([], np.zeros((GRAMS, 0), np.float32), np.zeros(0), np.zeros(0))
    marks = np.stack([np.unpackbits(np.frombuffer(b, np.uint8)) for b in bits]).astype(np.float32)
    marks /= np.sqrt(marks.sum(axis=1, keepdims=True))

    def build():
        def kernel(data: bytes):
            own = presence(data.decode("utf-8", "replace"))
            return (marks[:, own].sum(axis=1) / np.sqrt(own.sum())).tolist()
        return kernel

    rows = chosen.select("lang", per_text(build, "array<float>")(F.col("text")).alias("k")).collect()
    chosen.unpersist()
    languages = sorted({r.lang for r in rows})
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.hstack([np.array([r.k for r in rows]) @ root, np.ones((len(rows), 1))])
    target = np.where(np.array([r.lang for r in rows])[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    ridge = RIDGE * len(rows) * np.eye(features.shape[1])
    ridge[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ features + ridge, features.T @ target)
    score = (features @ solved + 1) / 2
    right = (score.argmax(axis=1)[:, None] == np.arange(len(languages))) & (target > 0)
    least = [min(LEAST_SCORE, np.quantile(score[own, i], BELOW)) if own.any() else 0.0 for i, own in enumerate(right.T)]
    return Model(languages, (marks.T @ (root @ solved[:-1])).astype(np.float32), solved[-1], np.array(least))


def identify(docs: DataFrame, model: Model, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with ``out``: a struct of ``code``, ``score`` (0 to 1) and ``known``, from whole texts.

    A null text, a text without a letter, and any text if the model knows no
    language get ``und`` and 0. ``code`` is the most similar language; ``known``
    is false if the text is too unlike that one, too, or has no letter. A model
    of less than two languages can't tell, so every text with a letter is known.
    """
    @F.arrow_udf("struct<code:string,score:double,known:boolean>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, scores, known = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), bool)
            for start in range(0, len(batch), 64):
                texts = [(i, t) for i, t in enumerate(batch[start:start + 64].to_pylist(), start) if t and any(map(str.isalpha, t))]
                known[np.array([i for i, _ in texts], int)] = True
                if texts and model.languages:
                    best, score = model.predict([t for _, t in texts])
                    for (i, _), code, value in zip(texts, best, score, strict=True):
                        codes[i], scores[i] = model.languages[code], value
                        known[i] = len(model.languages) < 2 or value >= model.least[code]
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(scores), pa.array(known)], ["code", "score", "known"])

    return docs.withColumn(out, scored(F.col(text)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs, held_out = read_table(spark, folder, "documents", "doc_id", "text", "lang"), fold(F.col("doc_id"), 3) == 1
    return identify(docs.select("doc_id", "text"), fit(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), F.col("language.code").alias("lang_pred"), F.col("language.score").alias("score"))
