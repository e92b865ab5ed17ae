"""Brands ordered together, vendors under several numbers, and reach, against plain counting."""

import collections
import datetime as dt
import itertools
import random

import pytest

from cellarlens.functions.groups import linked_groups
from cellarlens.operators import aliases, baskets, reach


def test_sets_of_brands_equal_counting_all(spark):
    pick = random.Random(8)
    orders = {po: set(pick.choices(range(1, 30), [1 / b for b in range(1, 30)], k=pick.randint(1, 9))) for po in range(300)}
    lines = [(po, b) for po, brands in orders.items() for b in brands]
    df = spark.createDataFrame(lines + lines[:50], "PONumber long, Brand long")
    count = collections.Counter(s for brands in orders.values() for k in (1, 2, 3) for s in itertools.combinations(sorted(brands), k))
    share = {s: n / 300 for s, n in count.items()}
    expected = {}
    for s, n in count.items():
        if len(s) > 1 and n * 100 / 300 >= 5:
            chance = 1.0
            for b in s:
                chance *= share[b,]
            expected[(*s, None)[:3]] = (n, pytest.approx(n / 3), pytest.approx(share[s] / chance))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in baskets.ordered_together(df, 5).collect()}
    assert got == expected and any(k[2] for k in got)
    assert baskets.ordered_together(df.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_comparing_all(spark):
    pick = random.Random(1)
    names = {"".join(pick.choices("AB ", k=n)) for n in range(1, 27) for _ in range(3)}
    for name in list(names):
        for _ in range(4):
            at, edit = pick.randrange(len(name)), pick.choice(["", "A", "C", "BC"])
            name = name[:at] + edit + name[at + pick.randint(0, 1) :] or "A"
            names.add(name)
    names = sorted(names)
    expected = {frozenset(p) for p in itertools.combinations(names, 2) if distance(*p) * 6 < max(map(len, p))}
    got = aliases.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(got) == len(expected) > 20 and {frozenset(r) for r in got} == expected


def test_vendor_numbers_chain_to_companies(spark):
    """Invented vendors: 5, 9 and 12 chain through 9's second name; 20 and 21 only share a common word."""
    first = [(5, "Northern Hill Wines"), (9, " NORTHERN HILLS WINE "), (9, "Green Valley Estates"), (20, "Red Wine Company"), (30, "???"), (31, None)]
    second = [(12, "Green Valley Estate"), (21, "Hillside Wine Company"), (7, "Ab"), (6, "AB."), (8, "Ac"), (12, "Green Valley Estate")]
    frames = [spark.createDataFrame(rows, "VendorNumber long, VendorName string") for rows in (first, second)]
    assert {tuple(r) for r in aliases.vendor_aliases(*frames).collect()} == {
        (5, "NORTHERN HILL WINES", 5),
        (9, "GREEN VALLEY ESTATES", 5),
        (12, "GREEN VALLEY ESTATE", 5),
        (6, "AB", 6),
        (7, "AB", 6),
    }


def test_long_chains_become_one_group(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_reach_is_near_exact_counts(spark):
    pick = random.Random(6)
    start = dt.datetime(2023, 12, 20, 23, 30)
    rows = [(v, pick.randint(1, 400), pick.randint(1, 9), pick.choice([-1, 0, 1, 2, 3]), start + dt.timedelta(days=pick.randint(0, 60))) for v in (1, 2) for _ in range(9000 // v**4)]
    rows.append((3, 1, 1, 1, dt.datetime(2024, 12, 31)))
    df = spark.createDataFrame(rows, "VendorNo long, Store long, Brand long, SalesQuantity long, SalesDate timestamp_ntz")
    stores, placements = collections.defaultdict(set), collections.defaultdict(set)
    for v, store, brand, n, at in rows:
        for k in range(28):
            day = at.date() + dt.timedelta(days=k)
            if n > 0 and day.year == 2024:
                stores[v, day].add(store)
                placements[v, day].add((store, brand))
    got = reach.brand_reach(reach.daily_reach(df)).collect()
    assert {(r.VendorNo, r.day) for r in got} == set(stores) and len(got) == len(stores)
    for r in got:
        assert r.stores == pytest.approx(len(stores[r.VendorNo, r.day]), rel=0.05, abs=1)
        assert r.placements == pytest.approx(len(placements[r.VendorNo, r.day]), rel=0.05, abs=1)
