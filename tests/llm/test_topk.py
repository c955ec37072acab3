import numpy as np
import pyarrow as pa
import pytest

from omnibus.llm import topk


def brute(ids, vectors, queries, k):
    for q in queries:
        scores = [(-int(v @ vectors[q]), int(i)) for i, v in zip(ids, vectors, strict=True) if i != ids[q]]
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield int(ids[q]), rank, i, -score


@pytest.mark.parametrize("batch", [7, 10_000])
def test_same_as_brute_force_over_several_shards(spark, monkeypatch, batch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 300)
    monkeypatch.setattr(topk, "LEAF", 16)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (1000, 6))
    vectors[200:500] = vectors[200]  # many ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    want = set(brute(np.arange(1000), vectors, range(0, 1000, 20), 5))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert {tuple(r) for r in topk.top_k(rows, rows.where("vec_id % 20 = 0"), 5).collect()} == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_shard_builds_its_tree_once(monkeypatch):
    built = []
    monkeypatch.setattr(topk, "build_tree", lambda v, build=topk.build_tree: built.append(len(v)) or build(v))
    batch = lambda shard, asks, ids: pa.RecordBatch.from_pydict({
        "shard": pa.array([shard] * len(ids), pa.int32()), "asks": [asks] * len(ids), "id": ids, "vector": [[i, 1] for i in ids], "floor": [-99] * len(ids)})
    batches = [batch(0, False, [1, 2]), batch(0, False, [3]), batch(0, True, [1]), batch(0, True, [2]), batch(1, True, [5]), batch(2, False, [4])]
    assert [x.to_pydict()["vec_id"] for x in topk._answers(iter(batches), 1)] == [[3], [3]] and built == [3]


def test_odd_vectors(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    good = [r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    width = max(len(r.embedding) for r in good)
    vectors = np.array([[*np.floor(np.array(r.embedding, dtype=float) * 256), *[0] * (width - len(r.embedding))] for r in good], dtype=int)
    ids = np.array([r.vec_id for r in good])
    got = {tuple(r) for r in topk.nearest_embeddings(spark, odd).collect()}
    assert got == set(brute(ids, vectors, np.flatnonzero(ids % 50 == 0), 5))


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (50, []), (7, None), (8, [None])], "vec_id long, embedding array<float>")
    whole = topk.whole_vectors(rows)
    assert {tuple(r) for r in topk.top_k(whole, whole, 5).collect()} == {(0, 1, 50, 0), (50, 1, 0, 0)}
    assert topk.top_k(whole.limit(0), whole.limit(0), 5).count() == 0
