"""Spatial join, run detection and occupancy against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from omnibus.jobs import zones
from omnibus.operators.runs import flagged_runs
from omnibus.operators.spatial import build_zones, point_in_ring, pings_in_zone, ring_edges
from omnibus.plans import waiting_places
from omnibus.plans import zones as Z
from omnibus.sources.ingest import ingest_pings

# A concave ring (an L shape) given out of order, plus a triangle; binary
# fractions keep the boundary tests exact.
VERTICES = [
    (1, 3, 0.5, 1.0), (1, 1, 0.0, 0.0), (1, 2, 0.0, 1.0), (1, 4, 0.5, 0.5),
    (1, 5, 1.0, 0.5), (1, 6, 1.0, 0.0),
    (2, 1, 2.0, 2.0), (2, 2, 2.5, 3.0), (2, 3, 3.0, 2.0),
]


def brute_inside(ring, lon, lat):
    """Crossing parity with boundary points outside, in plain Python."""
    n = len(ring)
    inside = False
    for i in range(n):
        (y1, x1), (y2, x2) = ring[i], ring[(i + 1) % n]
        cross = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
        if cross == 0 and min(x1, x2) <= lon <= max(x1, x2) and min(y1, y2) <= lat <= max(y1, y2):
            return False
        if (y1 > lat) != (y2 > lat) and lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def zones_df(spark):
    return build_zones(spark.createDataFrame(VERTICES, "zone long, vertex_seq int, lat double, lon double"))


def test_build_zones(spark):
    z = {r.zone: r for r in zones_df(spark).collect()}
    assert [(v.lat, v.lon) for v in z[1].ring] == [(0.0, 0.0), (0.0, 1.0), (0.5, 1.0), (0.5, 0.5),
                                                   (1.0, 0.5), (1.0, 0.0)]
    assert (z[2].min_lat, z[2].max_lat, z[2].min_lon, z[2].max_lon) == (2.0, 3.0, 2.0, 3.0)


def test_point_in_ring_matches_brute_force(spark):
    rng = random.Random(7)
    pts = [(rng.randint(-4, 16) / 8, rng.randint(-4, 16) / 8) for _ in range(400)]
    pts += [(0.0, 0.5), (0.5, 0.75), (0.25, 0.25), (0.75, 0.75), (1.0, 1.0), (0.5, 0.5)]
    z = zones_df(spark).where("zone = 1")
    ring = [(v.lat, v.lon) for v in z.first().ring]
    df = spark.createDataFrame(pts, "lat double, lon double").crossJoin(z.select(ring_edges(F.col("ring")).alias("e")))
    got = [r[0] for r in df.select(point_in_ring(F.col("lon"), F.col("lat"), F.col("e"))).collect()]
    assert got == [brute_inside(ring, lon, lat) for lat, lon in pts]


def test_halo_is_inclusive_and_boundary_outside(spark):
    pings = spark.createDataFrame(
        [("P", 2.0 - 0.005, 2.3), ("P", 2.0 - 0.0051, 2.3), ("P", 2.0, 2.3), ("P", 2.25, 2.3), ("P", 2.25, 2.5)],
        "plate string, lat double, lon double")
    got = sorted((r.lat, r.inside) for r in pings_in_zone(pings, zones_df(spark)).collect())
    # (2.25, 2.5) lies on an edge of the triangle, so it is outside.
    assert got == [(2.0 - 0.005, False), (2.0, False), (2.25, False), (2.25, True)]


def brute_runs(rows, max_gap=None):
    """Runs of inside rows per group by one pass over each sorted group."""
    out = []
    df = pd.DataFrame(rows, columns=["g", "ts_s", "lat", "inside"])
    for g, grp in df.sort_values(["g", "ts_s", "lat"]).groupby("g"):
        cur = None
        for r in grp.itertuples():
            if r.inside and cur is not None and (max_gap is None or r.ts_s - cur[1] <= max_gap):
                cur[1] = r.ts_s
            elif r.inside:
                if cur:
                    out.append((g, *cur))
                cur = [r.ts_s, r.ts_s]
            else:
                if cur:
                    out.append((g, *cur))
                cur = None
        if cur:
            out.append((g, *cur))
    return sorted(out)


def test_flagged_runs_split_buckets_equal_one_window(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(3000):
        # One hot group holds most rows; time gaps cross many buckets.
        g = "hot" if i % 10 else f"g{i % 7}"
        t += rng.choice([10, 30, 60, 900, 2000])
        rows.append((g, t, float(rng.randint(0, 3)), rng.random() < 0.8))
    df = spark.createDataFrame(rows, "g string, ts_s long, lat double, inside boolean")
    for max_gap in (None, 900):
        runs = flagged_runs(df, ["g"], ties=("lat",), max_gap=max_gap, bucket_seconds=600)
        got = sorted((r.g, r.first.ts_s, r.last.ts_s) for r in runs.collect())
        assert got == brute_runs(rows, max_gap)


def visits_report(spark, visits):
    schema = ("zone long, plate string, entry_ts timestamp_ntz, exit_ts timestamp_ntz, entry_unit string, "
              "exit_unit string, service string")
    df = spark.createDataFrame(visits, schema)
    return df.withColumn("entry_s", F.unix_timestamp(F.col("entry_ts").cast("timestamp"))) \
        .withColumn("exit_s", F.unix_timestamp(F.col("exit_ts").cast("timestamp")))


def test_occupancy_matches_brute_force(spark):
    d = dt.datetime
    visits = [
        (1, "A", d(2024, 3, 1, 8, 0), d(2024, 3, 1, 8, 30), "U1", "U1", "210"),
        (1, "B", d(2024, 3, 1, 8, 10), d(2024, 3, 1, 8, 15), "U1", "U1", "210"),
        (1, "C", d(2024, 3, 1, 23, 50), d(2024, 3, 2, 0, 20), "U2", "U2", "210"),
        (1, "D", d(2024, 3, 2, 7, 0), d(2024, 3, 2, 7, 20), "U2", "U2", None),
        (2, "E", d(2024, 3, 3, 23, 40), d(2024, 3, 4, 0, 30), "U1", "U3", "301"),
    ]
    occ = Z.zone_occupancy(visits_report(spark, visits))
    got = sorted((r.zone, r.unit, r.service, r.instant, r.buses) for r in occ.collect())
    lo, hi = d(2024, 3, 1), d(2024, 3, 3, 23, 45)
    want = {}
    t = lo
    while t <= hi:
        for z, _, a, b, u, _, s in visits:
            if s is not None and a <= t <= b:
                want[(z, u, s, t)] = want.get((z, u, s, t), 0) + 1
        t += dt.timedelta(minutes=15)
    assert got == sorted((*k, v) for k, v in want.items())
    by_unit = Z.zone_occupancy_by_unit(occ).agg(F.sum("buses")).first()[0]
    assert by_unit == sum(want.values())


def test_visits_by_file_and_dwell(spark):
    # Pings of one bus in the triangle zone, made up for the test.
    base = dt.datetime(2024, 3, 1, 8, 0)
    rows = []
    for i, (lat, f) in enumerate([(2.25, "f1"), (2.25, "f1"), (2.30, "f1"), (1.5, "f1"), (2.25, "f1"),
                                  (2.25, "f2"), (2.26, "f2")]):
        ts = base + dt.timedelta(minutes=6 * i)
        rows.append(("P1", lat, 2.3, ts, "R", f))
    pings = spark.createDataFrame(rows, "plate string, lat double, lon double, ts timestamp_ntz, route string, "
                                        "source_file string")
    pings = pings.withColumn("ts_s", F.unix_timestamp(F.col("ts").cast("timestamp")))
    v = Z.zone_visits(pings, zones_df(spark), min_dwell=600).collect()
    # f1: pings 0-2 inside (12 min); ping 3 lies beyond the halo, so it is
    # ignored and ping 4 continues the run. f2: one 6-minute visit, too short.
    assert [(r.source_file, r.dwell_s) for r in v] == [("f1", 1440)]
    assert Z.zone_visits(pings, zones_df(spark), min_dwell=300).count() == 2


def test_dense_rank_all_matches_sorted_order(spark):
    from omnibus.operators.ranking import dense_rank_all
    rng = random.Random(11)
    plates = [f"P{rng.randint(0, 400):04d}" for _ in range(2000)] + [None]
    df = spark.createDataFrame([(p,) for p in plates], "plate string")
    got = sorted((r.plate, r.vehicle_no) for r in dense_rank_all(df, "plate", "vehicle_no", 5).collect())
    want = [(p, i + 1) for i, p in enumerate(sorted({p for p in plates if p is not None}))]
    assert got == want


def raw_pings(spark):
    """Raw pings of two buses on five days, made up for the test."""
    rows = [(f"AB{bus}", str(-33.5 + k % 3 / 1000), "-70.6", f"2024030{day}0{k // 60}{k % 60:02d}00", None, f"gps_2024030{day}.csv")
            for bus in range(2) for day in range(1, 6) for k in range(120)]
    return spark.createDataFrame(rows, "plate string, lat string, lon string, gps_time string, route string, source_file string")


def test_typed_pings_of_a_date_lie_together(spark, scratch_dir):
    raw_pings(spark).repartition(6).write.parquet(f"{scratch_dir}/gps_pings.parquet")
    typed = zones.ingest_pings_job(spark, scratch_dir)
    dates = [f.rsplit("/", 2)[1] for f in typed.inputFiles()]
    assert len(dates) == len(set(dates)) == 5 and typed.count() == 1200


def test_standing_times_look_up_each_ping_once(spark, monkeypatch):
    seen, place = spark.sparkContext.accumulator(0), waiting_places.with_containing_zone
    count = F.udf(lambda x: seen.add(1) or x, "double").asNondeterministic()
    monkeypatch.setattr(waiting_places, "with_containing_zone", lambda p, z: place(p.withColumn("lat", count("lat")), z))
    corners = spark.createDataFrame([(1, i, *c) for i, c in enumerate([(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)])], "zone long, vertex_seq int, lat double, lon double")
    waiting_places.standing_times(ingest_pings(raw_pings(spark), with_epoch=True), build_zones(corners)).collect()
    assert seen.value == 1200
