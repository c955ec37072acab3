"""Punctuality, fleet, operators, travel times and feeds, against plain Python."""

import datetime as dt
import math
import random
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pytest
from omnibus.operators import pairing
from omnibus.operators.pairing import pair_in_order
from omnibus.plans import registry, travel_times
from omnibus.sources.ingest import ingest_daily_registry, ingest_observed_trips, ingest_timetable
from omnibus.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("scale", ["small", "odd"])


def observed(spark, folder):
    return ingest_observed_trips(read_table(spark, folder, "observed_trips")).collect()


def best_pairs(starts, others, tolerance):
    """Try every pairing in order: most pairs, least difference, earliest partners."""
    @cache
    def search(i, j):
        if i == len(starts):
            return 0, 0, ()
        found = []
        for k in range(j, len(others)):
            if abs(others[k] - starts[i]) <= tolerance:
                pairs, cost, rest = search(i + 1, k + 1)
                found.append((pairs - 1, cost + abs(others[k] - starts[i]), (k, *rest)))
        pairs, cost, rest = search(i + 1, j)
        return min(found + [(pairs, cost, (math.inf, *rest))])
    return [-1 if k == math.inf else k for k in search(0, 0)[2]]


def test_pairs_by_brute_force():
    pick = random.Random(3)
    for _ in range(1500):
        starts, others = [sorted(pick.choices(range(0, 40), k=pick.randrange(8))) for _ in range(2)]
        tolerance = pick.choice((0, 3, 9, 50))
        assert pair_in_order(np.array(starts, int), np.array(others, int), tolerance).tolist() == best_pairs(starts, others, tolerance)


def test_pairing_in_blocks_gives_the_same_pairs(monkeypatch):
    rng = np.random.default_rng(6)
    for _ in range(200):
        starts, others = (np.sort(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        monkeypatch.setattr(pairing, "KEPT_PAIRS", 1 << 20)
        whole = pair_in_order(starts, others, 9).tolist()
        monkeypatch.setattr(pairing, "KEPT_PAIRS", int(rng.integers(1, 40)))
        assert pair_in_order(starts, others, 9).tolist() == whole


def test_pairing_many_times_takes_little_memory():
    rng = np.random.default_rng(7)
    starts, others = np.sort(rng.integers(0, 86400, 20_000)), np.sort(rng.integers(0, 86400, 20_000))
    tracemalloc.start()
    pair_in_order(starts, others, 1800)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_daily_summaries_leave_out_nothing_else(spark):
    day = dt.date(2024, 3, 4)
    trips = spark.createDataFrame([(day, "a", 1, None, 0), (day, "a", 1, None, 0), (day, "a", None, "01", 5), (day, "a", 1, "01", None)],
                                  "trip_date date, service string, direction int, period string, duration_s int")
    assert [tuple(r) for r in travel_times.travel_time_quantiles(travel_times.daily_travel_times(trips)).collect()] == [("a", 1, None, 2, 0.0, 0.0, 0)]


def test_plates_one_edit_away(spark):
    """Made-up plates: each edit, more than one candidate, none, and plates that are known."""
    def within_one(a, b):
        if len(a) > len(b):
            a, b = b, a
        cut = {b[:i] + b[i + 1:] for i in range(len(b))}
        return a != b and (a in cut if len(a) < len(b) else any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a))) and len(a) == len(b))

    pick = random.Random(6)
    known = {"".join(pick.choices("AB1", k=pick.randrange(5))) for _ in range(25)} | {"ABCD12"}
    logged = ["".join(pick.choices("AB1", k=pick.randrange(6))) for _ in range(150)] + ["ABDC12", " abcd-1", "ABCD-12", "XXXXXX"]
    plain = Counter(p.strip().upper().replace("-", "") for p in logged)
    want = {(p, k, n) for p, n in plain.items() if p not in known for k in [k for k in known if within_one(p, k)] or [None]}
    got = registry.plate_corrections(spark.createDataFrame([(p,) for p in logged], "plate string"), spark.createDataFrame([(k,) for k in known], "plate string"))
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)
