import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from omnibus.llm import packing


def test_word_ids_equal_the_whole_tokenizer(spark, small):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    whole, words = Tokenizer.from_str(vocabulary), packing.WordIds(vocabulary)
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts += ["It's 12.5% ÀÉ éá İstanbul ΟΔΟΣ straße, ﬁn. ...,\tx\x1cy z　日本語", "", "  ", "." * 9]
    for text in texts:
        got = words.of_text(text)
        assert np.frombuffer(got, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_bins_are_filled_within_their_capacity():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 101, 3000), return_counts=True)
    plan = packing.plan_bins(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 100)
    assert all(sum(x) <= 100 for x, _ in plan)
    assert sum(len(x) * n for x, n in plan) == 3000
    assert sum(n for _, n in plan) <= 1.01 * int(lengths @ counts) / 100
    assert packing.fullest({6: 1, 5: 2, 4: 1, 3: 1}, 10) == [6, 4]
    assert packing.plan_bins({}) == []


@given(st.lists(st.integers(1, 12), min_size=1, max_size=9), st.integers(12, 40))
def test_no_combination_fills_a_bin_better(lengths, capacity):
    counts = Counter(lengths)
    chosen, longest = packing.fullest(counts, capacity), max(lengths)
    rest = sorted(lengths)[:-1]
    best = max(longest + sum(own) for n in range(len(rest) + 1) for own in combinations(rest, n) if longest + sum(own) <= capacity)
    assert sum(chosen) == best and longest in chosen and not Counter(chosen) - counts


def test_pieces_hold_the_whole_tokenizers_ids(spark, small):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(packing.read_vocabulary())
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    want = set()
    for r in docs.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(r.doc_id, i // 2048, i, len(ids[i:i + 2048]), zlib.crc32(ids[i:i + 2048].tobytes())) for i in range(0, len(ids), 2048)}
    got = packing.packed_documents(spark, small).select("doc_id", "piece", "start", "length", "ids_crc32").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_each_text_is_cut_once(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    pieces = packing.token_pieces(docs, "doc_id", "text", packing.read_vocabulary())
    assert pieces._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_pieces_cover_sequences_without_gaps(spark, odd):
    rows = packing.packed_documents(spark, odd).collect()
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert len(documents) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for own in documents.values():
        own.sort(key=lambda r: r.piece)
        assert [r.start for r in own] == [2048 * i for i in range(len(own))]
        assert all(r.length == 2048 for r in own[:-1])
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    assert [(r.length, r.ids_crc32) for r in rows] == [(1, zlib.crc32(bytes(4)))] * 3
    assert sorted(r.offset for r in rows) == [0, 1, 2]
    assert packing.pack_documents(docs.limit(0)).count() == 0
    assert os.environ["TOKENIZER_DIR"]
