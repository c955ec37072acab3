import hashlib
import random
import zlib

from omnibus.llm import prefix_trie


def brute(rows):
    """The trie from nested Python lists."""
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(t)] for c, t in turns.items()}
    members = {}
    for c, mine in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole = own.get(c - c % 5, [])[:h] + mine[h:]
        for d in range(len(whole) + 1):
            members.setdefault(tuple(whole[:d]), []).append((c, d == len(whole)))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        kids = [below[k] for k in members if len(k) == len(node) + 1 and k[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (len(kids), sum(k[1] for k in kids) or 1, saved + sum(k[2] for k in kids))
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, end in convs if end))
        parent = min(members[node[:-1]])[0] if node else None
        yield (min(convs)[0], len(node), parent, len(convs), *below[node], hashlib.sha256(ends.encode()).hexdigest())


def same(spark, rows, **settings):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, prefix_trie.prefix_nodes(table, **settings).collect()), key=str)
    assert got == sorted(brute(rows), key=str)
    return got


def test_same_as_brute_force_with_small_shards_and_spilling(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SLICE", 7)
    monkeypatch.setattr(prefix_trie, "TOP_NODES", 1_000)
    pick = random.Random(4)
    rows = [(c, t, pick.choice("ua"), "é" * pick.randrange(3)) for c in range(-4, 150) if c % 7 for t in range(pick.randrange(1, 14))]
    rows += [(500, t, "u", str(t)) for t in range(60)]  # one long conversation
    same(spark, rows, shard_size=4, room=1)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 3, "u", "b"), (1, 3, "u", "a"), (1, 3, "u", "a"), (2, 0, "", ""), (None, 1, "u", "x"), (3, 1, "u", None)]
    same(spark, rows)


def test_odd_table(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, prefix_trie.conversation_prefixes(spark, odd).collect()), key=str) == sorted(brute(rows), key=str)


def test_no_conversations(spark):
    assert same(spark, []) == []
