"""Habitual orders of zones against a count of all subsequences."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations, groupby

import pytest

from omnibus.jobs import zones as J
from omnibus.plans import zone_sequences as Z


def brute_orders(visits, min_share, longest):
    days = {}
    for v in visits:
        days.setdefault((v.plate, v.entry_ts.date()), set()).add((v.entry_ts, v.zone))
    lists = [[z for z, _ in groupby(z for _, z in sorted(d))] for d in days.values()]
    found = Counter(o for x in lists for o in {c for n in range(1, longest + 1) for c in combinations(x, n)})
    return {o: (n, n / len(lists), n / found[o[:1]]) for o, n in found.items() if len(o) > 1 and n >= max(2, min_share * len(lists))}


def test_orders_of_made_up_visits(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    # "A" returns to zone 1 on day 1; its second visit of zone 2 there stands in two feed files
    rows = [("A", 1, at(1, 6)), ("A", 2, at(1, 7)), ("A", 2, at(1, 7)), ("A", 2, at(1, 8)), ("A", 1, at(1, 9)), ("A", 1, at(2, 6)), ("A", 3, at(2, 7)),
            ("A", 2, at(2, 8)), ("B", 2, at(1, 5)), ("B", 1, at(1, 6)), ("C", 3, at(1, 6)), (None, 1, at(1, 6)), (None, 2, at(1, 9))]
    visits = spark.createDataFrame(rows, "plate string, zone long, entry_ts timestamp_ntz")
    got = {tuple(r.zones): (r.bus_days, r.share, r.after_first) for r in Z.frequent_orders(Z.daily_sequences(visits), 0.01).collect()}
    assert got == {(1, 2): (3, 3 / 5, 1 * 3 / 4), (2, 1): (2, 2 / 5, 2 / 4)} == brute_orders(visits.collect(), 0.01, 4)
    assert Z.frequent_orders(Z.daily_sequences(visits.limit(0))).count() == 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_orders_of_all_visits(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = brute_orders(J.zone_visits(spark, folder).collect(), 0.02, 4)
    got = J.zone_sequences(spark, folder, 0.02).collect()
    assert {tuple(r.zones): (r.bus_days, r.share, r.after_first) for r in got} == want and len(got) == len(want)
