"""What stores and brands are likely to sell: slow sellers' daily demand, and shifts in its level."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def intermittent_demand(sales: DataFrame, year: int = 2024, alpha: float = 0.1) -> DataFrame:
    """Expected daily units per store and brand by Croston's method.

    Days on which more was sold than returned are demand days. Their sizes and the gaps between
    them are smoothed apart from each other, so that days without a sale don't wear the forecast
    down; it is the ratio of both. A store and brand without a demand day has no row.
    """
    day = F.to_date("SalesDate")
    first = F.lit(dt.date(year, 1, 1))
    days = (
        sales.where(F.year("SalesDate") == year)
        .groupBy("Store", "Brand", day.alias("day"))
        .agg(F.sum("SalesQuantity").alias("size"))
        .where("size > 0")
    )
    # A year has at most 366 demand days, so each list is short.
    series = days.groupBy("Store", "Brand").agg(F.array_sort(F.collect_list(F.struct("day", "size"))).alias("days"))

    def smoothed(state, demand):
        gap = F.datediff(demand["day"], state["day"])
        return F.struct(
            demand["day"].alias("day"),
            (state["size"] + alpha * (demand["size"] - state["size"])).alias("size"),
            (state["gap"] + alpha * (gap - state["gap"])).alias("gap"),
        )

    start = F.struct(
        F.col("days")[0]["day"].alias("day"),
        F.col("days")[0]["size"].cast("double").alias("size"),
        (F.datediff(F.col("days")[0]["day"], first) + 1).cast("double").alias("gap"),
    )
    later = F.slice("days", F.lit(2), F.size("days"))
    return series.withColumn("last", F.aggregate(later, start, smoothed)).select(
        "Store",
        "Brand",
        F.size("days").cast("long").alias("demand_days"),
        F.col("last.day").alias("last_demand"),
        F.col("last.size").alias("demand_size"),
        F.col("last.gap").alias("demand_gap"),
        (F.col("last.size") / F.col("last.gap")).alias("daily_forecast"),
    )


#: Weeks that a level of demand lasts, at least.
SHORTEST_STRETCH = 4


def level_starts(series: np.ndarray, shortest: int = SHORTEST_STRETCH) -> np.ndarray:
    """Where each row's levels begin: a mask like ``series``, which has a row per brand and a column per week.

    Of all splits into stretches of ``shortest`` weeks or more, the one with the smallest sum of
    squared differences from the stretches' means is taken, where every stretch after the first
    costs four times the logarithm of the number of weeks, in units of the usual variance from week to week.
    Equal sums go to fewer stretches, then to earlier ones. Solved exactly, from the last week back.
    """
    rows, weeks = series.shape
    starts = np.zeros((rows, weeks), bool)
    if weeks < 2 * shortest:
        return starts
    values = series - series.mean(axis=1, keepdims=True)
    total = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(values**2, axis=1), ((0, 0), (1, 0)))
    price = 4 * math.log(weeks) * np.mean(np.diff(values, axis=1) ** 2, axis=1) / 2
    slack = 1e-9 * (squares[:, -1] + price) + 1e-12 * (series**2).sum(axis=1)  # for rounding errors

    def spread(first: int, end: int) -> np.ndarray:
        return squares[:, end] - squares[:, first] - (total[:, end] - total[:, first]) ** 2 / (end - first)

    # Per first week of what is left to split: smallest sum, number of stretches, end of the first one.
    best = np.full((weeks + 1, rows), np.inf)
    count = np.zeros((weeks + 1, rows), int)
    follows = np.full((weeks + 1, rows), weeks)
    for first in range(weeks - shortest, -1, -1):
        best[first], count[first] = spread(first, weeks), 1
        for end in range(first + shortest, weeks - shortest + 1):
            cost, stretches = spread(first, end) + price + best[end], count[end] + 1
            less = cost < best[first] - slack
            equal = np.abs(cost - best[first]) <= slack
            earlier = (stretches < count[first]) | ((stretches == count[first]) & (end < follows[first]))
            taken = less | (equal & earlier)
            best[first] = np.where(taken, cost, best[first])
            count[first] = np.where(taken, stretches, count[first])
            follows[first] = np.where(taken, end, follows[first])
    at, row = follows[0].copy(), np.arange(rows)
    while (going := at < weeks).any():
        starts[row[going], at[going]] = True
        at[going] = follows[at[going], row[going]]
    return starts


def demand_shifts(sales: DataFrame, first_day: dt.date = dt.date(2024, 1, 1), weeks: int = 52) -> DataFrame:
    """Weeks in which a brand's weekly units over all stores moved to another level and stayed there.

    Weeks without a sale count as none sold, returns subtract. Levels are found by
    :func:`level_starts`. One row per brand and new level: its first day, and the mean weekly units
    of the level before and of this one.
    """
    week = F.floor(F.datediff(F.to_date("SalesDate"), F.lit(first_day)) / 7)
    units = (
        sales.groupBy("Brand", week.alias("week"))
        .agg(F.sum("SalesQuantity").cast("double").alias("units"))
        .where(F.col("week").between(0, weeks - 1))
    )
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "units")))
    series = units.groupBy("Brand").agg(by_week.alias("units"))
    every_week = F.sequence(F.lit(0).cast("long"), F.lit(weeks - 1).cast("long"))
    series = series.select(
        "Brand", F.transform(every_week, lambda w: F.coalesce(F.try_element_at("units", w), F.lit(0.0))).alias("units")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("units").flatten().to_numpy().reshape(len(batch), weeks)
            rows, at, old, new = [], [], [], []
            for row, starts in enumerate(level_starts(units)):
                edges = [0, *np.flatnonzero(starts).tolist(), weeks]
                means = [units[row, a:b].mean() for a, b in zip(edges, edges[1:])]
                rows += [row] * (len(means) - 1)
                at += edges[1:-1]
                old += means[:-1]
                new += means[1:]
            brands = batch.column("Brand").take(pa.array(rows, pa.int64()))
            days = pa.array([first_day + dt.timedelta(days=7 * w) for w in at], pa.date32())
            columns = [brands, days, pa.array(old, pa.float64()), pa.array(new, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["Brand", "week_start", "old_level", "new_level"])

    return series.mapInArrow(find, "Brand long, week_start date, old_level double, new_level double")
