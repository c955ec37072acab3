"""Delimited export round trip, stored tables and ingest rejects."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from omnibus.sources.delimited import read_delimited, write_delimited
from omnibus.sources.ingest import ingest_pings, ingest_timetable, ping_rejects, timetable_rejects
from omnibus.sources.store import materialize, table_exists


def test_delimited_round_trip_latin1_and_decimal_comma(spark, scratch_dir):
    df = spark.createDataFrame([(1, "Sábado", 12.5, None), (2, "Ida;Ret", -0.25, "x")],
                               "id long, label string, km double, note string")
    path = os.path.join(scratch_dir, "out")
    write_delimited(df, path)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path))
                   if f.endswith(".csv"))
    assert "Sábado".encode("latin-1") in raw
    back = sorted(tuple(r) for r in read_delimited(spark, path).collect())
    assert back == [("1", "Sábado", "12,5", None), ("2", "Ida;Ret", "-0,25", "x")]


def test_materialize_overwrites_and_reuses(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stored")
    first = materialize(spark, lambda: spark.range(3), path)
    assert first.count() == 3 and table_exists(spark, path)
    # With reuse the stored table is read back and the new input is ignored.
    assert materialize(spark, lambda: spark.range(10), path, reuse=True).count() == 3
    assert materialize(spark, lambda: spark.range(5), path).count() == 5


def test_ping_rejects_partition_the_input(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "gps_pings.parquet"))
    kept, rejected = ingest_pings(raw).count(), ping_rejects(raw).count()
    assert kept + rejected == raw.count() and rejected > 0
    reasons = {r.reason for r in ping_rejects(raw).select("reason").distinct().collect()}
    assert reasons <= {"unparsable gps_time", "unparsable lat", "unparsable lon"}


def test_ping_ids_equal_for_identical_rows(spark):
    # Made-up feed rows: two identical, one with a bad longitude.
    raw = spark.createDataFrame([
        ("ABCD12", "-33.1", "-70.6", "20240301080000", "T210 00I", "gps_20240301_f001.csv"),
        ("ABCD12", "-33.1", "-70.6", "20240301080000", "T210 00I", "gps_20240301_f001.csv"),
        ("ABCD12", "-33.1", "-70,6", "20240301080000", None, "gps_20240301_f001.csv"),
    ], "plate string, lat string, lon string, gps_time string, route string, source_file string")
    rows = ingest_pings(raw).collect()
    assert len(rows) == 2 and rows[0].ping_id == rows[1].ping_id


def test_timetable_rejects_partition_the_input(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "timetable_departures.parquet"))
    assert ingest_timetable(raw).count() + timetable_rejects(raw).count() == raw.count()
    assert timetable_rejects(raw).where(F.col("reason").isNull()).count() == 0


def test_files_with_other_headers_are_united_by_name(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from omnibus.sources.delimited import merge_folder, read_delimited
    schema = spark.createDataFrame([], "code string, n long, note string").schema
    os.makedirs(f"{scratch_dir}/feed/more")
    for name, text in [("a b+c.csv", 'code;n;note\n01;5;" x; ""y""\nz "\n02;;""\n'), ("b.csv", "note;code;other;n\nñ;03;q;7\n"), ("more/c.csv", "n\n9\n")]:
        with open(f"{scratch_dir}/feed/{name}", "w", encoding="latin-1") as f:
            f.write(text)
    want = {("01", 5, ' x; "y"\nz '), ("02", None, None), ("03", 7, "ñ"), (None, 9, None)}
    assert {tuple(r) for r in merge_folder(spark, f"{scratch_dir}/feed", schema, f"{scratch_dir}/out").collect()} == want
    assert read_delimited(spark, f"{scratch_dir}/out").columns == schema.names
    with pytest.raises(AnalysisException):
        merge_folder(spark, f"{scratch_dir}/none", schema, f"{scratch_dir}/out2")
