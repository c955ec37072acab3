import itertools
import random

import numpy as np
import pytest

from omnibus.llm import near_duplicates as nd


def brute(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        own = (text or "").encode().lower().split()
        width = min(words, len(own))
        sets[i] = {tuple(own[k:k + width]) for k in range(len(own) - width + 1)} if own else set()
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in itertools.combinations(sorted(texts), 2):
        x, y = sets[a], sets[b]
        if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
            group[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def linked(docs, **options):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.link(docs, **options).collect()}


def test_same_as_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.linked_documents(spark, odd).collect()} \
        == brute({r.doc_id: r.text for r in docs.collect()}, 3, 85)


@pytest.mark.parametrize("limit", [4, 512])
def test_chain_of_slow_changes(spark, monkeypatch, limit):
    """Neighbours are near copies, the ends are not; buckets hold linked and foreign texts."""
    monkeypatch.setattr(nd, "BUCKET_PAIRS", limit)
    rng, texts = random.Random(4), {}
    words = [str(rng.random()) for _ in range(60)]
    for i in range(60):
        texts[(i * 37) % 61] = " ".join(words)
        words = [*words[1:], str(rng.random())] if i % 7 else words[3:] + [str(rng.random()) for _ in range(3)]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert linked(docs) == brute(texts, 5, 80)


def test_signature_estimates_similarity_without_bias():
    rng, found = np.random.default_rng(1), []
    for _ in range(60):
        both = np.sort(rng.integers(0, 1 << 63, 500, dtype=np.uint64))
        found.append((nd.signature(both[:400]) == nd.signature(both[100:])).mean())
    assert abs(np.mean(found) - 0.6) < 0.02


def test_parity_never_differs_more_than_the_sets():
    rng = np.random.default_rng(3)
    for shared, own in [(0, 1), (10, 3), (500, 40), (5000, 900)]:
        both = rng.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64)
        x, y = nd.parity(both[:shared + own]), nd.parity(np.concatenate([both[:shared], both[shared + own:]]))
        assert sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) <= 2 * own


def test_large_group_with_foreign_texts(spark):
    """Many variants of one made-up text: some are linked, others too different from all."""
    rng, base = random.Random(8), [f"w{i}" for i in range(80)]
    texts = {}
    for i in range(150):
        own = list(base)
        for _ in range(rng.choice([0, 1, 2, 5])):
            own[rng.randrange(80)] = str(rng.random())
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert linked(docs, words=3, percent=85) == brute(texts, 3, 85)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "A b", 1), (4, "a  B", 1), (4, "a  B", 1), (None, "a b", 1)],
                                 "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in nd.link(docs).collect())
    assert got == [(0, 1, 3, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 3, False), (4, 1, 3, False)]
    assert nd.link(docs.limit(0)).count() == 0


def test_first_round_sorts_no_bucket(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(nd, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or df)
    members = spark.range(50).selectExpr("7L as bucket", "id as node", "id as component", "9L as shingle_count")
    pairs, rest = nd._pairs(members, None, 0, 80)
    assert plans and not any("Window" in p for p in plans)
    assert {(r.a, r.b) for r in pairs.collect()} == {(0, i) for i in range(1, 50)}
    assert {r.node for r in rest.collect()} == set(range(1, 50))
