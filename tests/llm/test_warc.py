import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from omnibus.llm import warc


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_every_page_survives_the_round_trip(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    rows = {r.page_id: r for r in warc.page_captures(spark, odd).collect()}
    assert len(rows) == len(pages)
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html or "", p.page_id)
    for p in pages:
        data, r = (p.html or "").encode(), rows[p.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), digest(data)) and r.has_request
        original = first[p.html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if original == p.page_id else ("revisit", original))


@pytest.mark.parametrize("payload", ["", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "é \x00" * 1000])
def test_payload_that_looks_like_an_archive(spark, scratch_dir, payload):
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", payload), (None, None, "n"), (2, "u", payload)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/w", least_bytes=5)
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch_dir}/w")).collect()
    assert len(captures) == 3
    kinds = {c.metadata.fields.get("page-id"): c.response for c in captures}
    assert bytes(kinds["1"].payload).decode() == payload
    assert kinds["2"].record_type == ("revisit" if len(payload) >= 5 else "response")


def test_concurrent_to_on_either_side(spark):
    row = lambda i, kind, to: (i, kind, to, None, None, {}, bytearray(b""))
    records = spark.createDataFrame([row("a", "response", ["q"]), row("q", "request", []), row("m", "metadata", ["a"]),
                                     row("b", "response", []), row("z", "request", ["gone"])], warc.RECORD)
    got = {c.response.record_id: (c.request and c.request.record_id, c.metadata and c.metadata.record_id)
           for c in warc.assemble_captures(records).collect()}
    assert got == {"a": ("q", "m"), "b": (None, None)}


def test_empty_table(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string, id string, digest string")
    warc.write_archives(none, f"{scratch_dir}/w")
    assert warc.read_records(spark, f"{scratch_dir}/w").count() == 0


def test_archives_are_cut_by_bytes_and_read_record_by_record(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 50_000)
    pages = spark.range(100).selectExpr("id page_id", "'u' url", "repeat(cast(id as string), 4000) html").coalesce(1)
    warc.write_archives(pages, f"{scratch_dir}/w")
    files = sorted(Path(scratch_dir, "w").glob("part-*.gz"))
    assert len(files) > 10 and max(len(gzip.decompress(f.read_bytes())) for f in files) < 100_000
    read = warc.read_records(spark, f"{scratch_dir}/w").where("record_type = 'response'")
    assert {bytes(r.payload).decode() for r in read.collect()} == {r.html for r in pages.collect()}


def test_plain_archive_of_several_members(spark, scratch_dir):
    """Other writers pack every record by itself, or none."""
    record = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{}>\r\nContent-Length: 7\r\n\r\nWARC/1\n\r\n\r\n"
    texts = [record.format(i).encode() for i in range(3)]
    Path(scratch_dir, "part-packed.warc.gz").write_bytes(b"".join(map(gzip.compress, texts)))
    Path(scratch_dir, "part-plain.warc").write_bytes(b"".join(texts))
    Path(scratch_dir, "part-empty.warc").write_bytes(b"")
    rows = warc.read_records(spark, scratch_dir).collect()
    assert sorted(r.record_id for r in rows) == ["<0>", "<0>", "<1>", "<1>", "<2>", "<2>"] and {bytes(r.payload) for r in rows} == {b"WARC/1\n"}
