"""Stored results, complete failure listings and exports of the ready-to-run jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from omnibus.functions.clock import sod_to_hm, sod_to_hms
from omnibus.jobs import schedule, timetable, zones
from omnibus.operators.ranking import dense_rank_all
from omnibus.plans import schedule as S
from omnibus.sources.tables import read_table


def test_export_keeps_every_string(spark, small):
    columns = ["trip_id", "plate", "period", "duration"]
    want = sorted(tuple(r) for r in read_table(spark, small, "observed_trips", *columns).collect())
    got = sorted(tuple(r) for r in schedule.write_delimited(spark, small).select(*columns).collect())
    key = lambda rows: sorted(rows, key=repr)
    assert key(got) == key(want)


def test_converted_timetable_has_text_units(spark, small):
    assert dict(timetable.convert_timetable(spark, small).dtypes)["unit"] == "string"


def test_rank_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = dense_rank_all(spark.range(1_000_000).select((F.col("id") * 7).alias("v")), "v", "rank", 16)
        assert ranks.where("rank <> v / 7 + 1").count() == 0 and ranks.count() == 1_000_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_every_unknown_service_is_listed(spark):
    services = spark.createDataFrame([(f"S{i:03}",) for i in range(120)], "service string")
    with pytest.raises(S.UnknownServiceError) as error:
        S.check_services(services, services.limit(0))
    assert all(f"S{i:03}" in str(error.value) for i in range(120))


def test_null_times_stay_null(spark):
    row = spark.sql("select cast(null as int) t").select(sod_to_hm("t").alias("a"), sod_to_hms("t").alias("b")).first()
    assert row.a is None and row.b is None


def test_quarantine_counts_add_up(spark, small):
    rows = zones.ping_quarantine(spark, small).collect()
    feeds = {r.source_file: r["count"] for r in read_table(spark, small, "gps_pings").groupBy("source_file").count().collect()}
    assert rows and all(0 < r.rejected <= r.feed_rows == feeds[r.source_file] for r in rows)
    empty = read_table(spark, small, "gps_pings").where("lon is null or lon = ''").count()
    assert sum(r.rejected for r in rows if r.reason == "lon") >= empty


def test_wide_timetable_rows(spark, small):
    rows = timetable.unpivot_wide_timetable(spark, small)
    wide = read_table(spark, small, "wide_timetables").where("sheet not like 'Capacidad%'")
    assert rows.where("pair = 5").count() == wide.where("time_5 is not null and bus_5 is not null").count() > 0
    assert rows.where("start_sod not between 0 and 86399 or unit is null or plan_date is null").count() == 0
