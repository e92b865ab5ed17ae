"""Demand forecasts, level shifts and stock transfers against hand-worked or exhaustive results."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from cellarlens.operators import demand, stock

SALES = "Store long, Brand long, SalesQuantity long, SalesDate timestamp_ntz"


def day(n, year=2024):
    return dt.datetime(year, 1, 1, 23, 59) + dt.timedelta(days=n)


def test_croston_forecast_of_slow_sellers(spark):
    """Days with returns above sales, days of other years and row order make no difference."""
    rows = [(1, 7, 4, day(9)), (1, 7, 2, day(9)), (1, 7, 2, day(29)), (1, 7, 5, day(19)), (1, 7, -5, day(19)), (1, 7, 10, day(34))]
    rows += [(1, 8, 3, day(0)), (2, 7, -1, day(3)), (2, 7, 1, day(3)), (1, 7, 9, day(-1))]
    got = {(r.Store, r.Brand): tuple(r)[2:] for r in demand.intermittent_demand(spark.createDataFrame(rows, SALES)).collect()}
    # sizes 6, 2, 10 and gaps 10, 20, 5: both start at the first and move a tenth of the way
    size, gap = 5.6 + 0.1 * 4.4, 11 + 0.1 * -6
    assert got == {
        (1, 7): (3, dt.date(2024, 2, 4), pytest.approx(size), pytest.approx(gap), pytest.approx(size / gap)),
        (1, 8): (1, dt.date(2024, 1, 1), 3.0, 1.0, 3.0),
    }


def best_split(series, shortest):
    """The cheapest split by trying all of them."""
    n = len(series)
    v = np.mean(np.diff(series) ** 2) / 2
    found = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(cost + 4 * math.log(n) * v * k, 7), k, cuts))
    return list(min(found)[2])


def test_levels_equal_trying_all_splits():
    draw = np.random.default_rng(4)
    rows = [draw.poisson(np.repeat(draw.choice([2, 9, 30], 4), 4)) for _ in range(60)]
    rows += [np.zeros(16), np.full(16, 7), np.tile([0, 1], 8), np.repeat([5, 0, 5, 0], 4), np.repeat([0, 3], 8)]
    series = np.array(rows, float)
    starts = demand.level_starts(series, 3)
    for row, mask in zip(series, starts, strict=True):
        assert np.flatnonzero(mask).tolist() == best_split(row, 3)


def test_shift_of_a_brand_is_found_and_constant_demand_has_none(spark):
    rows = [(s, 1, 5 if w < 20 else 11, day(7 * w + s)) for w in range(52) for s in (1, 2)]
    rows += [(1, 2, 4, day(7 * w)) for w in range(52)] + [(1, 1, 99, day(364)), (1, 1, 99, day(-1)), (1, 3, 5, day(366))]
    got = demand.demand_shifts(spark.createDataFrame(rows, SALES)).collect()
    assert [tuple(r) for r in got] == [(1, day(140).date(), 10.0, 22.0)]


def test_transfers_match_spare_with_lacking_units(spark):
    """Each brand has its own stores; a plain loop hands out units one at a time."""
    pick = random.Random(2)
    stores = [(s, b) for b in (1, 2, 3) for s in range(1, 15)]
    end = [(s, b, pick.choice([0, 3, 3, 8, 40])) for s, b in stores]
    sales = [(s, b, pick.choice([0, 2, 9, 9, 20]), day(300)) for s, b in stores]
    buys = [(1, b, day(0), day(n)) for b, n in ((1, 20), (2, 100))] + [(1, 3, day(0), None)]
    frames = (
        spark.createDataFrame(end, "Store long, Brand long, onHand long"),
        spark.createDataFrame(sales, SALES),
        spark.createDataFrame(buys, "Store long, Brand long, PODate timestamp_ntz, ReceivingDate timestamp_ntz"),
    )
    expected = {}
    for brand, lead in ((1, 20), (2, 100)):
        held = {s: n for s, b, n in end if b == brand}
        sold = {s: n for s, b, n, _ in sales if b == brand}
        short = {s: math.ceil(max(0, round(sold[s] / 90 * lead - held[s], 6))) for s in held}
        spare = {s: held[s] - sold[s] for s in held if not short[s] and held[s] > sold[s]}
        give = [s for s in sorted(spare, key=lambda s: (-spare[s], s)) for _ in range(spare[s])]
        take = [s for s in sorted(short, key=lambda s: (-short[s], s)) for _ in range(short[s])]
        for a, b in zip(give, take):
            expected[brand, a, b] = expected.get((brand, a, b), 0) + 1
    got = stock.stock_transfers(*frames).collect()
    assert {tuple(r)[:3]: r.units for r in got} == expected and len(got) == len(expected) > 3
