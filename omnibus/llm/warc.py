"""Web archives (WARC 1.1): writing captures, reading records and assembling transactions.

A capture is stored as a request, a response and a metadata record. The request
and the metadata name the response in ``WARC-Concurrent-To``. A payload that an
earlier page already holds is stored once; later captures are revisits of it.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from omnibus.llm.common import stored
from omnibus.sources.store import new_output_dir
from omnibus.sources.tables import read_table

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive file holds so many pages at most, and about so many bytes before compression.
FILE_ROWS, FILE_BYTES = 20_000, 256 << 20
#: Bytes of a capture's headers, roughly.
HEAD_BYTES = 1_500
RECORD = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, "
          "payload_digest string, fields map<string,string>, payload binary")


def sha1_base32(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, 32 characters."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), digits, letters)


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text, without its last line feed, which the text writer adds.

    A header whose value is null is left out.
    """
    size = ("Content-Length", F.octet_length(block).cast("string"))
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in [*headers, size]]
    return F.concat(F.lit(f"{VERSION}\r\n"), *lines, F.lit("\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) to gzipped archives under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is the response and the others revisit it. A null html is
    an empty payload; line breaks in a url are left out. Repeated rows are
    captures of their own. An empty table writes no record.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), body.alias("body"),
                        sha1_base32(body.cast("binary")).alias("digest"))
    repeated = stored(
        rows.where(F.octet_length("body") >= least_bytes).groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("digest").alias("_digest"), "first"), "repeated-payloads")
    later = F.col("first.page_id") != F.col("page_id")
    whole = (rows.select("page_id", "digest").join(repeated, F.col("digest") == F.col("_digest"))
             .where(later).select(F.col("page_id").alias("_page"), "first").distinct())
    rows = rows.join(whole, F.col("page_id") == F.col("_page"), "left").withColumn("id", F.uuid())

    revisit, text = F.col("_page").isNotNull(), F.lit
    urn = lambda kind: F.concat(F.lit("<urn:uuid:"), F.col("id"), F.lit(f"{kind}>"))
    common = [("WARC-Date", text(date)), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(text("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), text("\r\n\r\n"))
    response = _record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", urn("")), *common,
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)), ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.url"))),
        ("WARC-Payload-Digest", F.concat(text("sha1:"), F.col("digest"))),
        ("Content-Type", text("application/http;msgtype=response"))], F.concat(http, F.when(revisit, "").otherwise(F.col("body"))))
    request = _record([
        ("WARC-Type", text("request")), ("WARC-Record-ID", urn("#request")), *common, ("WARC-Concurrent-To", urn("")),
        ("Content-Type", text("application/http;msgtype=request"))],
        F.concat(text("GET "), F.coalesce(F.col("url"), text("/")), text(" HTTP/1.1\r\n\r\n")))
    field = lambda name, value: F.coalesce(F.concat(text(f"{name}: "), value.cast("string"), text("\r\n")), text(""))
    metadata = _record([
        ("WARC-Type", text("metadata")), ("WARC-Record-ID", urn("#metadata")), *common, ("WARC-Concurrent-To", urn("")),
        ("Content-Type", text("application/warc-fields"))],
        F.concat(field("page-id", F.col("page_id")), field("payload-bytes", F.octet_length("body")),
                 field("refers-to-page", F.when(revisit, F.col("first.page_id")))))
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    (rows.select(F.concat_ws("\n", request, response, metadata).alias("value"))
     .write.option("lineSep", "\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, min(FILE_ROWS, int(FILE_BYTES / (mean + HEAD_BYTES))))).text(path))


def parse_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of an archive, one at a time; each block's length is taken from its header."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):  # the blank lines after a record
            continue
        lines = iter(lambda: archive.readline().rstrip(b"\r\n"), b"")
        head = [x.decode("utf-8", "replace").partition(":") for x in lines]
        headers = {name.lower(): value.strip() for name, _, value in head}
        block, kind, fields = archive.read(int(headers["content-length"])), headers.get("content-type", ""), {}
        if kind.startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        elif kind.startswith("application/warc-fields"):
            fields = dict(re.findall(r"(?m)^([^:\r\n]+): *([^\r\n]*)", block.decode("utf-8", "replace")))
        yield {
            "record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"),
            "concurrent_to": [v.strip() for n, _, v in head if n.lower() == "warc-concurrent-to"],
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "fields": list(fields.items()), "payload": block,
        }


def _parse_files(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column(0):
            data, rows, size = packed.as_buffer(), [], 0
            archive = pa.BufferReader(data)
            zipped = data[:2].to_pybytes() == b"\x1f\x8b"
            for record in parse_records(gzip.GzipFile(fileobj=archive) if zipped else io.BufferedReader(archive)):
                rows.append(record)
                size += len(record["payload"])
                if size > 4_000_000 or len(rows) >= 5_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, plain or gzipped."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD))
    return files.select("content").mapInArrow(partial(_parse_files, schema=schema), RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with the request and metadata records tied to it.

    ``concurrent_to`` may stand on either side. Columns: ``response``, ``request``
    and ``metadata``, each a record or null. A record that names no response in
    ``records`` belongs to no capture.
    """
    record = F.struct(*records.columns)
    main = F.col("record_type").isin("response", "revisit")
    responses = records.where(main).select(F.col("record_id").alias("_id"), record.alias("response"))
    captures = responses
    for kind in ("request", "metadata"):
        others = records.where(F.col("record_type") == kind)
        forward = others.select(F.explode("concurrent_to").alias("_to"), record.alias(kind))
        backward = (responses.select(F.explode("response.concurrent_to").alias("_other"), F.col("_id").alias("_to"))
                    .join(others.select("record_id", record.alias(kind)), F.col("_other") == F.col("record_id"))
                    .select("_to", kind))
        one = forward.unionByName(backward).groupBy("_to").agg(F.min_by(kind, f"{kind}.record_id").alias(kind))
        captures = captures.join(one, F.col("_id") == F.col("_to"), "left").drop("_to")
    return captures.drop("_id")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture's payload."""
    path = new_output_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages", "page_id", "url", "html"), path)
    records = read_records(spark, path).withColumns({
        "read_bytes": F.octet_length("payload").cast("long"), "read_digest": sha1_base32(F.col("payload"))}).drop("payload")
    captures = assemble_captures(stored(records, "warc-records"))
    revisit, fields = F.col("response.record_type") == "revisit", F.col("metadata.fields")
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"),
        F.when(revisit, fields["payload-bytes"].cast("long")).otherwise(F.col("response.read_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response.payload_digest")).otherwise(F.col("response.read_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), fields["refers-to-page"].cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"), F.col("request").isNotNull().alias("has_request"))
