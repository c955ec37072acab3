import math
import zlib
from collections import Counter

import pytest

from omnibus.llm import language_model as lm


@pytest.mark.parametrize("size", [30_000, 8_000_000])
def test_counts_and_scores(spark, odd, monkeypatch, size):
    monkeypatch.setattr(lm, "BLOCK_BYTES", size)
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None]
             for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rest = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    count = Counter(w for i, t in texts.items() if not rest[i] for w in t)
    total = sum(count.values())
    rows = lm.document_scores(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (rest[r.doc_id], len(words), sum(w in count for w in words), total)
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def plain_scores(texts, trained):
    """Each text's log10 probability, with every token's estimates in plain lists and weights learned token by token."""
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts.items()}
    word = Counter(w for i in trained for w in tokens[i])
    pair = Counter(p for i in trained for p in zip(["start", *tokens[i]], tokens[i]))
    before = lambda w: word[None] if w == "start" else word[w]  # as many texts begin as end
    total, equal = sum(word.values()), 1 / (len(word) + 1)

    def estimates(i, deleted):
        for a, w in zip(["start", *tokens[i]], tokens[i]):
            context = before(a) - deleted
            yield int(math.log2(context + 1)), ((pair[a, w] - deleted) / context if context > 0 else 0, (word[w] - deleted) / (total - deleted), equal)

    seen = [x for i in trained for x in estimates(i, 1)]
    weights = {c: [1 / 3] * 3 for c in range(30)}
    for _ in range(lm.ROUNDS):
        for c in {c for c, _ in seen}:
            parts = [[w * x for w, x in zip(weights[c], e)] for k, e in seen if k == c]
            weights[c] = [sum(p[j] / sum(p) for p in parts) / len(parts) for j in range(3)]
    return {i: sum(math.log10(sum(max(w, 1e-6) * x for w, x in zip(weights[c], e))) for c, e in estimates(i, 0)) for i in texts}


def test_scores_match_a_plain_model(spark):
    texts = {1: "a b", 2: "A b", 3: "a", 4: None, 5: "b a b a c", 6: "c c c", 7: "a b c", 8: "new a b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in lm.score_texts(docs, "doc_id", "text", lm.F.col("doc_id") < 7).collect()}
    want = plain_scores(texts, range(1, 7))
    for i in texts:  # the model learns from classes of alike estimates, so weights differ a little
        assert rows[i].score == pytest.approx(want[i], rel=0.01), i


def test_estimates_add_up(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "a"), (4, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in lm.score_texts(docs, "doc_id", "text", lm.F.col("doc_id") < 4).collect()}
    assert [rows[i].n_tokens for i in (1, 3, 4)] == [3, 2, 1] and rows[1].train_tokens == 8
    assert rows[1].score == rows[2].score > rows[1].base_score
    assert lm.score_texts(docs.limit(0), "doc_id", "text", lm.F.lit(True)).count() == 0
    assert lm.score_texts(docs, "doc_id", "text", lm.F.lit(False)).count() == 4
