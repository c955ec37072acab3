import itertools
import zlib

import numpy as np

from omnibus.llm import sharding


def test_capacity_is_the_smallest_over_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sizes = rng.integers(1, 20, 8)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cut, 8]))
                   for cut in itertools.combinations(range(1, 8), 2))
        assert sharding.smallest_capacity(sizes, 3) == best
        ends = sharding.minimax_cuts(sizes, 3)
        assert ends[-1] == 8 and max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *ends])) <= best


def test_one_large_group_leaves_no_shard_empty():
    ends = sharding.minimax_cuts([1] * 50 + [100] + [1] * 50, 8)
    sums = [b - a for a, b in itertools.pairwise([0, *ends])]
    assert min(sums) >= 1 and ends[-1] == 101


def test_documents(spark, odd):
    rows = sharding.document_shards(spark, odd).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    shards, of_text = {}, {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards.setdefault(r.shard, []).append(r)
        assert of_text.setdefault(texts[r.doc_id], r.shard) == r.shard
    assert all(sorted(x.slot for x in own) == list(range(len(own))) for own in shards.values())
    sums = [sum(x.size for x in own) for own in shards.values()]
    assert len(sums) == 16 and max(sums) < 1.35 * np.mean(sums)


def test_odd_rows_and_files(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None, 5), (1, None, 5), (None, "", 1), (4, "x", 2)], "id long, text string, shard int")
    out = sharding.assign_shards(rows, "text", "id", "id", 2)
    assert sorted(out.columns) == ["id", "shard", "slot", "text"] and out.count() == 4
    sharding.write_shards(out, f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 4
    assert sharding.assign_shards(rows.limit(0), "text", "id", "id").count() == 0
