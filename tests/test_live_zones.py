"""Buses now in a zone, and places outside all zones, against plain Python."""

import os
import random
from collections import defaultdict
from decimal import ROUND_FLOOR, Decimal

import pandas as pd
import pytest

from omnibus.jobs import zones as J
from omnibus.operators.components import connected_components
from omnibus.operators.spatial import build_zones
from omnibus.sources.ingest import ingest_pings
from omnibus.sources.tables import read_table, table_path
from omnibus.streaming.live_zones import live_zone_occupancy, run_live_zones
from tests.test_zones import brute_inside

FOLDERS = pytest.mark.parametrize("scale", ["small", "odd"])


def pings_and_rings(spark, folder):
    rings = {r.zone: [(v.lat, v.lon) for v in r.ring] for r in build_zones(read_table(spark, folder, "zone_vertices")).collect()}
    boxes = {z: [f(x) for x in zip(*ring) for f in (min, max)] for z, ring in rings.items()}
    buses = defaultdict(dict)
    for r in ingest_pings(read_table(spark, folder, "gps_pings")).collect():
        if (r.ts, r.lat, r.lon) not in buses[r.plate]:
            buses[r.plate][r.ts, r.lat, r.lon] = {z for z, (a, b, c, d) in boxes.items() if a <= r.lat <= b and c <= r.lon <= d and brute_inside(rings[z], r.lon, r.lat)}
    return buses


def present(buses):
    for plate, pings in buses.items():
        for zone in set().union(*pings.values()):
            left = max((p[0] for p, inside in pings.items() if zone not in inside), default=None)
            stay = [p[0] for p, inside in pings.items() if zone in inside and (left is None or p[0] > left)]
            if stay:
                yield zone, plate, min(stay), max(stay)


@FOLDERS
def test_present_buses(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = set(present(pings_and_rings(spark, folder)))
    assert set(map(tuple, live_zone_occupancy(spark, folder).collect())) == want
    assert set(map(tuple, live_zone_occupancy(spark, folder).collect())) == want  # a run without new files


def test_feeds_in_any_order_over_several_runs(spark, small, scratch_dir):
    """Rows come days late, some twice, and the stream is started again in between."""
    raw = pd.read_parquet(table_path(small, "gps_pings"))
    feeds = os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    zones = build_zones(read_table(spark, small, "zone_vertices"))
    shuffled = pd.concat([raw, raw.sample(frac=0.2, random_state=4)]).sample(frac=1, random_state=5)
    for part in range(4):
        shuffled.iloc[part::4].to_parquet(os.path.join(feeds, f"part-{part}.parquet"), index=False)
        if part != 2:
            got = run_live_zones(spark, feeds, zones, os.path.join(scratch_dir, "out"), files_per_batch=1)
    want = set(present(pings_and_rings(spark, small)))
    assert set(map(tuple, got.collect())) == want and want


def test_components_by_brute_force(spark):
    pick = random.Random(1)
    links = {(pick.randrange(300), pick.randrange(300)) for _ in range(170)} | {(i, i + 1) for i in range(300, 400)}
    parent = list(range(401))
    for _ in parent:
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    edges = spark.createDataFrame([x for a, b in links for x in ((a, b), (b, a))], "a long, b long")
    got = connected_components(spark.range(401).withColumnRenamed("id", "node"), edges).collect()
    assert {r.node: r.component for r in got} == dict(enumerate(parent))


@pytest.mark.parametrize(("scale", "least"), [("small", 60), ("odd", 600)])
def test_waiting_places(spark, request, scale, least):
    folder = request.getfixturevalue(scale)
    cell = lambda x: int((Decimal(repr(x)) * 1000).to_integral_value(ROUND_FLOOR))
    standing, buses = defaultdict(int), defaultdict(set)
    for plate, pings in pings_and_rings(spark, folder).items():
        line = sorted(pings)
        for a, b in zip(line, line[1:]):
            at, seconds = (cell(a[1]), cell(a[2])), int((b[0] - a[0]).total_seconds())
            if at == (cell(b[1]), cell(b[2])) and 0 < seconds <= 900 and not pings[a] and not pings[b]:
                standing[at] += seconds
                buses[at].add(plate)
    left, want = {c for c, s in standing.items() if s >= least}, set()
    while left:
        group, todo = set(), [min(left)]
        while todo:
            y, x = c = todo.pop()
            if c in left:
                left.remove(c)
                group.add(c)
                todo += [(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        y, x = min(group)
        want.add((Decimal(y) / 1000, Decimal(x) / 1000, len(group), sum(standing[c] for c in group), len(set().union(*[buses[c] for c in group]))))
    got = J.unmapped_waiting_places(spark, folder, least)
    assert set(map(tuple, got.collect())) == want and want
    assert dict(got.dtypes)["cell_lat"] == "decimal(9,3)"
