"""Eligibility, the nine-minute match and seat-km on hand-made trips."""

from __future__ import annotations

import datetime as dt

from omnibus.operators.intervals import period_table
from omnibus.plans import empty_trips as E

D = dt.date(2024, 3, 5)


def frames(spark):
    trips = spark.createDataFrame([
        # trip_date, unit, service, period, plate, direction, start, end
        (D, "U10", "210", "03", "ABCD12", "IDA", 8 * 3600, 9 * 3600),      # eligible
        (D, "U10", "210", "04", "ABCD12", "IDA", 10 * 3600, 11 * 3600),    # service exclusion
        (D, "U10", "210", "05", "ABCD12", "IDA", 12 * 3600, 13 * 3600),    # null reason: eligible
        (D, "U10", "210", "06", "ABCD12", "IDA", 14 * 3600, 15 * 3600),    # period exclusion
        (D, "U10", "210", "07", "ABCD12", "IDA", 16 * 3600, 17 * 3600),    # indicator remark
        (D, "U2", "301", "03", "ZZZZ99", "RET", 300, 900),                 # validity 'ok'
        (D, "U2", "302", "03", "ZZZZ99", "RET", 300, 900),                 # validity 'Vencido'
    ], "trip_date date, unit string, service string, period string, plate string, direction string, "
       "start_sod int, end_sod int")
    codes = spark.createDataFrame([
        ("210", "Ida", "U10", "P210", "T210", "OK"), ("301", "RET", "U2", "P301", "T301", "ok"),
        ("302", "Ret", "U2", "P302", "T302", "Vencido"),
    ], "service string, direction string, unit string, plan_code string, tracking_code string, validity string")
    periods = period_table(spark.createDataFrame(
        [(1, f"{h:02d}:00:00", f"{h + 1:02d}:00:00", f"{p:02d}", f"P{p}", f"{p:03d} - X")
         for p, h in [(3, 0), (4, 10), (5, 12), (6, 14), (7, 16)]],
        "day_type int, start_time string, end_time string, period string, period_name string, "
        "tracking_period string"))
    excl = spark.createDataFrame([
        ("service", "ida", "210", "04", "Falla"), ("service", "IDA", "210", "05", None),
        ("period", None, None, "06", "Evento"),
    ], "scope string, direction string, service string, period string, reason string")
    ind = spark.createDataFrame([
        ("003 - X", "IDA", "P210", D, None, 10.0), ("004 - X", "IDA", "P210", D, None, 11.0),
        ("005 - X", "IDA", "P210", D, None, 12.0), ("007 - X", "IDA", "P210", D, "struck", 13.0),
        ("003 - X", "RET", "P301", D, None, None),
    ], "tracking_period string, direction string, plan_code string, ind_date date, remark string, "
       "planned_km double")
    reg = spark.createDataFrame([
        ("abcd12 ", "U10", 80, D, "b.xlsx", 1), ("ABCD12", "U10", 90, D, "a.xlsx", 5),
        ("ZZZZ99", "U2", 40, D, "a.xlsx", 1),
    ], "plate string, unit string, seats int, reg_date date, source_file string, source_row long")
    return trips, codes, periods, excl, ind, reg


def eligible(spark):
    return E.eligible_empty_trips(E.enrich(*frames(spark)))


def test_eligibility_rules(spark):
    got = sorted((r.service, r.period, r.seats, r.planned_km) for r in eligible(spark).collect())
    assert got == [("210", "03", 90, 10.0), ("210", "05", 90, 12.0), ("301", "03", 40, None)]


def test_seat_km_counts_null_products_as_zero(spark):
    got = sorted((r.unit, r.month, r.half, r.seat_km) for r in E.seat_km_by_half_month(eligible(spark)).collect())
    assert got == [("U10", dt.date(2024, 3, 1), 1, 90 * 10.0 + 90 * 12.0), ("U2", dt.date(2024, 3, 1), 1, 0.0)]


def test_missing_distance_check(spark):
    el = eligible(spark)
    assert E.missing_planned_distance(el).count() == 1
    try:
        E.check_planned_distance(el)
        raise AssertionError("expected a failure")
    except E.MissingDistanceError as e:
        assert str(e).startswith("1 eligible trips") and "missing_planned_distance" in str(e)


def test_match_tolerance_and_midnight(spark):
    el = eligible(spark)
    obs = spark.createDataFrame([
        (1, D, "210", 1, "ABCD-12", 8 * 3600 - 540), (2, D, "210", 1, "abcd-12", 8 * 3600 + 541),
        (3, D, "210", 1, " ABCD-12", 12 * 3600 + 540), (4, D, "210", 2, "ABCD-12", 8 * 3600),
        (5, D, "301", 2, "ZZZZ-99", 240), (6, D + dt.timedelta(days=1), "210", 1, "ABCD-12", 8 * 3600),
    ], "trip_id long, trip_date date, service string, direction int, plate string, start_sod int")
    pairs = E.matched_pairs(E.match_trips(el, obs))
    assert sorted(r.trip_id for r in pairs.collect()) == [1, 3]
    near = E.matched_pairs(E.match_trips(el, obs, near_midnight="match"))
    assert sorted(r.trip_id for r in near.collect()) == [1, 3, 5]
    removal = E.trips_to_remove(E.match_trips(el, obs)).collect()
    assert sorted((r.unit, r.period_no, r.plate) for r in removal) == [("U10", 3, "ABCD12"), ("U10", 5, "ABCD12")]
    assert {r.start_frac for r in removal} == {8 / 24, 12 / 24}


def test_report_rows_match_within_nine_minutes_away_from_midnight(spark, medium):
    from omnibus.jobs.empty_trips import empty_trips_report
    rows = empty_trips_report(spark, medium).select("start_time", "observed_start").collect()
    seconds = lambda t: sum(int(x) * k for x, k in zip(t.split(":"), (3600, 60, 1)))
    assert rows
    for r in rows:
        assert abs(seconds(r.start_time) - seconds(r.observed_start)) <= 540
        assert 540 <= seconds(r.observed_start) < 86400 - 540
