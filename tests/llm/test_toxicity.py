import random
import time

from omnibus.llm import toxicity


def test_segments_match_the_definition():
    """The recursive definition: take the best segment, then search both sides of it."""
    def best(scores, start):
        found = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not found or max(found)[0] <= 0:
            return []
        total, _, a, b = max(found)
        return best(scores[:a], start) + [(start + a, start + b - 1, total)] + best(scores[b:], start + b)

    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, rng.randint(1, 4) + rng.random()]) for _ in range(12)]
        got = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], cost=1.0)
        want = best(scores, 0)
        assert [x[:2] for x in got] == [x[:2] for x in want]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(got, want, strict=True))


def test_time_grows_with_the_number_of_hits():
    """Spread-out hits stay apart, so each one has all earlier segments below it."""
    def seconds(hits):
        start = time.process_time()
        assert len(toxicity.segments([(100 * i, 1.0) for i in range(hits)])) == hits
        return time.process_time() - start

    assert seconds(400_000) < 20 * max(seconds(100_000), 0.01)


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.toxic_documents(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in rows if labels[r.doc_id] == 1]
    clean = [r.predicted for r in rows if labels[r.doc_id] == 0]
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_odd_rows(spark, odd):
    rows = toxicity.toxic_documents(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    docs = spark.createDataFrame([(1, None, 3), (2, "", 4)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    for table in (labels, labels.limit(0)):
        model = toxicity.fit(docs, table)
        assert [r.toxicity.score < 0.01 for r in toxicity.score_texts(docs, model).collect()] == [True, True]
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
