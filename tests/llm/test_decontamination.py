import random

import numpy as np
import pyarrow as pa

from omnibus.llm import decontamination as dc


def test_common_subsequence():
    def slow(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        return row[-1]

    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(0, 12))] for _ in range(2))
        assert dc.common_length(a, b) == slow(a, b)


def test_verbatim_and_paraphrased_items(spark, medium):
    rng, items = random.Random(3), spark.read.parquet(f"{medium}/benchmark.parquet").collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()}
    clean = [i for i, t in docs.items() if len(t.split()) > 200][:80]
    planted = {}
    for item, i in zip(items, clean, strict=False):
        words = [w for w in item.text.split() if rng.random() > 0.12]  # a paraphrase made up for the test
        text = docs[i].split()
        at = rng.randrange(len(text))
        docs[i] = " ".join([*text[:at], *words, *text[at:]])
        planted[i] = item.item_id
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_items(table, spark.read.parquet(f"{medium}/benchmark.parquet")).collect()}
    plain = lambda t: b" ".join(dc.words_of(t.encode()))
    exact = {(i, x.item_id) for i, t in docs.items() for x in items if plain(x.text) in plain(t)}
    assert exact <= found
    assert len(found & set(planted.items())) >= 0.95 * len(planted)
    assert len(found - exact - set(planted.items())) <= 0.03 * len(docs)


def test_items_are_found_in_a_corpus_of_any_size(spark, medium):
    items = [(r.item_id, dc.words_of(r.text.encode())) for r in spark.read.parquet(f"{medium}/benchmark.parquet").collect()]
    texts = [(r.text or "").encode() for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").collect()]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    every = {w: i for i, w in enumerate(sorted({w for _, own in items for w in own}))}
    counted = next(dc._word_documents(iter([batch]), every)).to_pydict()
    rng, clean = random.Random(4), [t for t in texts if 100 < len(t.split()) < 3000]
    for times in (1, 1000):  # the same corpus, so many times as large
        ids, idf, probe = dc.item_words(items, {w: n * times for w, n in zip(counted["word"], counted["n"], strict=True)})
        sketch = np.zeros(probe.shape)
        for r in next(dc._sketch(iter([batch]), ids, idf, probe)).to_pylist():
            sketch[r["word"]] = np.frombuffer(r["row"], np.float32)
        search = dc.text_search(items, ids, idf, probe, sketch * times, len(texts) * times)()
        for item_id, own in items:
            text = rng.choice(clean).split()
            at = rng.randrange(len(text))
            assert item_id in {x["item_id"] for x in search(b" ".join([*text[:at], *own, *text[at:]]))}


def test_items_without_the_words_that_stand_for_them(spark):
    words = [f"w{chr(97 + i)}" for i in range(24)]  # made up for the test
    common = words[8:]
    docs = [(1, " ".join(common)), (2, " ".join(["other"] * 300 + common + ["other"] * 300)), (3, " ".join(common[::-1])), (4, " ".join(common[:12]))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = dc.find_items(table, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, round(r.shared, 3)) for r in found) == [(1, 7, 0.667), (2, 7, 0.667)]


def test_short_items_among_words_of_others(spark):
    names = [[f"{a}{b}" for b in "abcdefgh"] for a in "klmnopqrst"]  # items and texts made up for the test
    short, others = ["what", "is", "it", "called"], [w for own in names for w in own[::-1]]
    items = spark.createDataFrame([(0, " ".join(short)), *((i, " ".join(own)) for i, own in enumerate(names, 1))], "item_id long, text string")
    around = " ".join(others[:40] + short + others[40:])
    docs = [(1, around), (2, " ".join(others)), (3, " ".join(short[:3] + ["x"] * 200 + [around])), *((i, " ".join(short[::-1])) for i in (4, 5, 6))]
    found = dc.find_items(spark.createDataFrame(docs, "doc_id long, text string"), items).where("item_id = 0").collect()
    assert sorted((r.doc_id, r.shared) for r in found) == [(1, 1.0), (3, 1.0)]


def test_passages_with_enough_words_of_an_item():
    rng, words = random.Random(8), [b"%d" % i for i in range(40)]
    items = [(i, [words[int(40 * rng.random() ** 2)] for _ in range(rng.randint(9, 30))]) for i in range(20)]
    items += [(20 + i, words[3 * i:4 * i + 2]) for i in range(7)]
    for _ in range(60):
        text = [rng.choice(words + [b"x"] * 80) for _ in range(rng.randint(0, 300))]
        every, search = dc.word_search(items, {})
        listed = {(i, p) for i, near in search(dc.numbers(text, every)) for p in near}
        for i, (_, item) in enumerate(items):
            for p in range(-(-len(text) // dc.STEP)):
                around = text[max(0, p * dc.STEP - len(item)):(p + 2) * dc.STEP + len(item)]
                if len(set(item)) > 1 and dc.common_length(item, around) >= dc.SHARED * len(item):
                    assert (i, p) in listed


def test_odd_rows(spark, odd):
    assert dc.contaminated_documents(spark, odd).count() > 0
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "one two three four", 1)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "One, two three four!")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in dc.find_items(docs, items).collect()] == [(3, 3)]
    assert dc.find_items(docs.limit(0), items).count() == dc.find_items(docs, items.limit(0)).count() == 0
