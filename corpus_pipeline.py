"""From raw documents to packed token sequences for language-model training.

Toxic texts and texts without a language are left out, one document of each
group of near duplicates stays, documents that hold benchmark items go, and the
rest is packed. Each stage's result is stored and is what the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm import decontamination, language, near_duplicates, packing, toxicity
from omnibus.llm.common import stored
from omnibus.sources.tables import read_table


#: Bytes of texts that Spark hands to a Python worker at once; workers and executor hold several copies of them.
BATCH_BYTES = "1m"


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not in ``ids``.

    The ids are stored first: Spark then knows their size and moves no text if
    they are few.
    """
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    model = toxicity.fit(docs.select("doc_id", "text"), read_table(spark, folder, "labels", "doc_id", "toxic"))
    out = new_name(docs, "toxicity")
    return toxicity.score_texts(docs, model, out=out).where(F.col(out)["score"] < 0.5).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's labelled languages; without labels, all that have a letter."""
    out = new_name(docs, "language")
    return language.identify(docs, language.fit(docs), out=out).where(F.col(out)["known"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles.

    Of rows that repeat a doc_id and text one stays; rows without a doc_id all stay.
    """
    kept = without(docs, near_duplicates.link(docs).where("not kept"))
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, decontamination.find_items(docs, read_table(spark, folder, "benchmark", "item_id", "text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
