"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from omnibus.functions import clock as C
from omnibus.functions import codes as K
from omnibus.functions import labels as L


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_to_sod(spark):
    vals = ["00:00:00", "7:05", "07:05:09", " 23:59:59 ", "24:00:00", "23:60:00", "12:00:60",
            "1:2:3", "", None, "ab:cd", "24:00"]
    assert one_col(spark, vals, C.clock_to_sod) == [
        0, 25500, 25509, 86399, None, None, None, None, None, None, None, None]
    assert one_col(spark, vals, lambda c: C.clock_to_sod(c, end_of_day=True))[4] == 86400
    assert one_col(spark, vals, lambda c: C.clock_to_sod(c, end_of_day=True))[11] == 86400


def test_duration_to_seconds(spark):
    vals = ["0:00:00", "1:02:03", "25:00:01", "123:59:59", "1:60:00", "1:2", None, "x"]
    assert one_col(spark, vals, C.duration_to_seconds) == [
        0, 3723, 90001, 446399, None, None, None, None]


def test_parse_day_month_year(spark):
    vals = ["1-3-2024", "01-03-2024", "31/12/2024", "31-02-2024", "2024-03-01", "1-3-24", None, ""]
    got = one_col(spark, vals, C.parse_day_month_year)
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 12, 31),
                   None, None, None, None, None]


def test_sod_formats_and_buckets(spark):
    vals = [0, 59, 3599, 86399, 45296]
    assert one_col(spark, vals, C.sod_to_hm, "int") == ["00:00", "00:00", "00:59", "23:59", "12:34"]
    assert one_col(spark, vals, C.sod_to_hms, "int") == [
        "00:00:00", "00:00:59", "00:59:59", "23:59:59", "12:34:56"]
    assert one_col(spark, vals, lambda c: C.floor_to(c, 600), "int") == [0, 0, 3000, 85800, 45000]


def test_serials_and_timestamps(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), 3600), (None, 10), (dt.date(1899, 12, 30), None)],
                               "d date, s int")
    rows = df.select(C.date_serial("d"), C.date_at("d", "s"), C.day_fraction("s")).collect()
    assert rows[0][0] == 45352 and rows[0][1] == dt.datetime(2024, 3, 1, 1) and rows[0][2] == 1 / 24
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][0] == 0 and rows[2][1] is None


def test_epoch_round_trip(spark):
    df = spark.createDataFrame([(1709251200 + 3723,), (0,), (86399,)], "e long")
    back = df.select(C.ntz_to_epoch(C.epoch_to_ntz("e"))).collect()
    assert [r[0] for r in back] == [1709251200 + 3723, 0, 86399]


def test_plates(spark):
    vals = ["abcd-12", " ABCD12 ", "AB-CD-12", "X", None]
    assert one_col(spark, vals, K.plain_plate) == ["ABCD12", "ABCD12", "ABCD12", "X", None]
    assert one_col(spark, vals, K.hyphenated_plate) == ["ABCD-12", "ABCD-12", "ABCD-12", "X", None]


def test_codes(spark):
    assert one_col(spark, ["U10", "U3_x", "UN4", "7", None], K.unit_code) == ["U10", "U3", "UN", "7", None]
    assert one_col(spark, ["01", "17", "ab", None, " 3 "], K.period_number) == [1, 17, None, None, 3]
    assert one_col(spark, ["003 - PUNTA", "1x"], lambda c: K.period_number(c, 3)) == [3, None]
    assert one_col(spark, ["210nc", "210NC", "nc", "210"], K.is_commercial) == [False, True, False, True]
    assert one_col(spark, ["U3_01032024.xlsx", "parametros_U11_01_03_2024.xlsx", "x.xlsx"],
                   K.unit_from_file) == ["U3", "U11", None]
    assert one_col(spark, ["U3_01032024.xlsx", "U3_31022024.xlsx"],
                   lambda c: K.date_from_file(c, "ddMMyyyy")) == [dt.date(2024, 3, 1), None]
    assert one_col(spark, ["parametros_U1_15_04_2024.xlsx"],
                   lambda c: K.date_from_file(c, "dd_MM_yyyy")) == [dt.date(2024, 4, 15)]


def test_labels(spark):
    assert one_col(spark, ["Ida", "Ret", "IDA", "Ret ", None], L.encode_plan_direction) == [1, 2, None, None, None]
    assert one_col(spark, ["Ida", " regreso", "RETORNO", "Ret", "Vuelta"], L.encode_trip_direction) == [
        1, 2, 2, 2, None]
    assert one_col(spark, ["Laboral", "Sábado", "Sabado", "Domingo"], L.encode_day_type) == [1, 2, None, 3]
    assert one_col(spark, [1, 2, 7], lambda c: L.decode_direction(c, "report", pass_through=True),
                   "int") == ["Ida", "Retorno", "7"]
    assert one_col(spark, [1, 2, 7], lambda c: L.decode_direction(c, "long"), "int") == [
        "Ida", "Regreso", None]
    assert one_col(spark, [1, 2, 3, 4], L.decode_day_type, "int") == ["Laboral", "Sábado", "Domingo", None]


def test_keys_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), "210", 1, "03"), (dt.date(2024, 3, 1), "210", 2, None)],
                               "d date, s string, dir int, p string")
    rows = df.select(K.plan_key("d", "s", "dir", "p"), K.observed_key("s", "dir", "p", "d")).collect()
    assert rows[0] == ("45352-210-I-03", "210-I-03-45352")
    assert rows[1] == (None, None)
