import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from omnibus.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def brute(rows, tokenizers):
    """Each document's row, from the token that owns each byte."""
    a, b = tokenizers
    letter = alignment.byte_letters()
    texts = []
    for doc_id, text in rows:
        owners, ids = [], []
        if text:
            ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
            data = [[bytes(letter[c] for c in a.id_to_token(i)) for i in ids[0]],
                    [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]]]
            if all(b"".join(d) == (" " + text).encode() for d in data):
                owners = [[n for n, token in enumerate(d) for _ in token] for d in data]
        if not owners:
            texts.append((doc_id, [[], []], set(), []))
            continue
        groups, start, size = [], (0, 0), len(owners[0])
        for i in range(size):
            if i + 1 == size or all(o[i] != o[i + 1] for o in owners):
                end = owners[0][i] + 1, owners[1][i] + 1
                groups.append("|".join(",".join(map(str, x[s:e])) for x, s, e in zip(ids, start, end)))
                start = end
        texts.append((doc_id, ids, set(zip(*owners)), groups))
    count = Counter((ids[0][x], ids[1][y]) for _, ids, links, _ in texts for x, y in links)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    for doc_id, ids, links, groups in texts:
        pairs = [(ids[0][x], ids[1][y]) for x, y in links]
        yield (doc_id, len(ids[0]) if groups else 0, len(ids[1]) if groups else 0, len(groups), len(links), sum(count[p] == most[p[1]] for p in pairs),
               sum(count[p] for p in pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def same(spark, rows, tokenizers):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_tokens(table).collect()), key=str) == sorted(brute(rows, tokenizers), key=str)


def test_same_as_the_owner_of_each_byte(spark, small, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 200)  # so that many pairs are joined
    same(spark, [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()], tokenizers)


def test_odd_texts(spark, tokenizers):
    same(spark, [(1, None), (2, ""), (3, " "), (4, "▁ is no space"), (5, "<|endoftext|> </s> <0x41>"), (6, "a\x00b\r\n\tc  d"), (7, "naïve 😀 ½ 漢字"),
                 (7, "naïve 😀 ½ 漢字"), (None, "no id"), (8, " " * 5000 + "x")], tokenizers)


def test_long_texts_are_cut_without_a_trace(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 50)
    text = "It's a  long text,\n with 12 odd – signs  and  double spaces. " * 20
    folder = os.environ["TOKENIZER_DIR"]
    sides = alignment.sides(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    parts, whole = [], alignment.Alignment()
    for part in alignment.seams(" " + text):
        parts.append((whole, sides[0].encode(part), sides[1].encode(part)))
    assert len(parts) > 10
    alignment.align(parts, *sides[2:])
    (_, *counts, _, _, digest), = brute([(0, text)], tokenizers)
    assert whole.row()[:5] == (*counts, digest)


def test_no_documents(spark, tokenizers):
    same(spark, [], tokenizers)
