"""Timetable layouts: blocks, numbering and the wide round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from omnibus.jobs import timetable as J
from omnibus.operators.ranking import number_rows
from omnibus.plans import timetable as T
from omnibus.sources.ingest import ingest_timetable
from omnibus.sources.tables import read_table


def converted(spark, folder):
    return T.convert_timetable(ingest_timetable(read_table(spark, folder, "timetable_departures")),
                               read_table(spark, folder, "service_codes"))


def test_bands_overlap_at_dawn(spark):
    dep = spark.createDataFrame([
        ("U3", "210", 1, 1, 5 * 3600 + 45 * 60, "B1", 1), ("U3", "210", 1, 1, 6 * 3600, "B1", 2),
        ("U3", "210", 1, 1, 3600, "B2", 3), ("U3", "210", 1, 1, 5 * 3600 + 29 * 60, "B1", 4),
    ], "unit string, service string, day_type int, direction int, start_sod int, bus_type string, "
       "source_row long")
    codes = spark.createDataFrame([("210", "Ida", "U3", "210X", "T1")],
                                  "service string, direction string, unit string, public_code string, "
                                  "tracking_code string")
    got = sorted((r.block, r.n, r.start_time) for r in T.convert_timetable(dep, codes).collect())
    assert got == [("d1_day_I", 1, "05:45:00"), ("d1_day_I", 2, "06:00:00"),
                   ("d1_night_I", 1, "05:45:00"), ("d1_night_I", 2, "01:00:00"), ("d1_night_I", 3, "05:29:00")]
    assert {r.unit for r in T.convert_timetable(dep, codes).collect()} == {"3"}


def test_wide_round_trip(spark, small):
    c = converted(spark, small)
    wide = T.wide_timetable(c)
    back = T.unpivot_wide_timetable(wide)
    want = sorted((r.unit, r.service, r.n, r.block, r.start_time, r.bus_type) for r in c.collect())
    got = sorted((r.unit, r.service, r.n, r.block, r.start_time, r.bus_type)
                 for r in back.select("unit", "service", "n", "block",
                                      F.date_format(F.make_timestamp_ntz(
                                          F.lit(2000), F.lit(1), F.lit(1),
                                          (F.col("start_sod") / 3600).cast("int"),
                                          (F.col("start_sod") % 3600 / 60).cast("int"),
                                          (F.col("start_sod") % 60).cast("int")), "HH:mm:ss").alias("start_time"),
                                      "bus_type").collect())
    assert len(want) > 0 and got == want


def test_unified_timetable_drops_incomplete_rows(spark, odd):
    u = J.unified_timetable(spark, odd)
    assert u.where(" OR ".join(f"{c} IS NULL" for c in u.columns)).count() == 0
    assert u.count() <= ingest_timetable(read_table(spark, odd, "timetable_departures")).count()


def test_unified_timetable_unites_both_layouts(spark, small):
    flat = ingest_timetable(read_table(spark, small, "timetable_departures"))
    wide_rows = T.unpivot_wide_timetable(T.wide_timetable(converted(spark, small)))
    u = T.unified_timetable(flat, wide_rows)
    n_flat = T.unified_timetable(flat).count()
    assert u.count() == n_flat + wide_rows.where("bus_type IS NOT NULL").count()


def test_numbers_continue_over_ranges(spark):
    rows = [(k, n) for k in ("a", None) for n in [None, 0, 3, 9, 10, 11, 25, 47]]
    df = spark.createDataFrame(rows, "key string, row long")
    got = sorted((str(r.key), r.n, r.row) for r in number_rows(df, ["key"], "row", "n", width=10).collect())
    assert got == sorted((str(k), i % 8 + 1, n) for i, (k, n) in enumerate(rows))
