import random
import string

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_drops_what_it_rejects(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), name)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[2] > 0.8 * sizes[0] and sizes[4] > 0.5 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == sizes[4]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_texts_in_no_labelled_language_are_dropped(spark, medium):
    docs, rng = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang"), random.Random(2)
    noise = " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(80))
    foreign = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    added = spark.createDataFrame([(-1, noise, None), (-2, foreign, None)], docs.schema)  # made up for the test
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs.unionByName(added), medium).select("doc_id").collect()}
    lettered = {r.doc_id for r in docs.where(r"regexp_like(text, '\\p{L}')").select("doc_id").collect()}
    assert not kept & {-1, -2} and len(kept & lettered) >= 0.998 * len(lettered)


def test_without_labelled_languages_texts_with_a_letter_stay(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()] == [1]


def test_rows_that_repeat_a_document_stay_once(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "quite another text than that one"),
            (3, "one two three four five six"), (None, "no key"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [1, 2, None, None]


def test_columns_named_like_intermediate_ones_come_back(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang").selectExpr(
        "*", *[f"cast(doc_id as string) as {c}" for c in ("toxicity", "language", "_text", "count", "kept")])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        rows = kept.where("doc_id is not null").collect()
        assert rows and all(r[c] == str(r.doc_id) for r in rows for c in docs.columns[3:])


def test_documents_with_most_of_an_items_words_go(spark, scratch_dir):
    words = [f"w{c}" for c in string.ascii_lowercase[:24]]  # made up for the test
    spark.createDataFrame([(1, " ".join(words))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, " ".join(words[8:])), (2, " ".join(words[:7:-1]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_items(spark, docs, scratch_dir).collect()] == [2]
