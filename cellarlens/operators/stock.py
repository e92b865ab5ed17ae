"""Stock per store and brand: what is missing, what it cost, and what will run out.

Every input is summed per store and brand before it meets another one. The price list has one
row per brand and does not grow with the number of stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ("Store", "Brand")
YEAR_END = dt.date(2024, 12, 31)


def between_dates(column: str, first: dt.date, last: dt.date) -> Column:
    """Whether a timestamp's calendar date lies in a range, as a filter that reaches the scan."""
    return (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(last + dt.timedelta(days=1)))


def _summed(parts: dict[str, DataFrame]) -> DataFrame:
    """Total of each part's ``units`` per store and brand, 0 where a part has none."""
    lines = None
    for name, df in parts.items():
        own = df.select(*PLACE, *[(F.col("units") if n == name else F.lit(None)).cast("long").alias(n) for n in parts])
        lines = own if lines is None else lines.unionByName(own)
    return lines.groupBy(*PLACE).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in parts])


def list_cost(prices: DataFrame) -> DataFrame:
    return prices.groupBy("Brand").agg(F.max("PurchasePrice").alias("list_cost"))


def stock_reconciliation(
    begin: DataFrame, end: DataFrame, purchases: DataFrame, sales: DataFrame, prices: DataFrame, year: int = 2024
) -> DataFrame:
    """Counted year-end stock against opening stock plus the year's receipts less its sales.

    A negative gap means that goods are missing. Its value is at the list unit cost, null for
    brands that the price list lacks.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    units = _summed(
        {
            "opening_units": begin.select(*PLACE, F.col("onHand").alias("units")),
            "received_units": purchases.where(between_dates("ReceivingDate", first, last)).select(
                *PLACE, F.col("Quantity").alias("units")
            ),
            "sold_units": sales.where(between_dates("SalesDate", first, last)).select(
                *PLACE, F.col("SalesQuantity").alias("units")
            ),
            "counted_units": end.select(*PLACE, F.col("onHand").alias("units")),
        }
    )
    expected = F.col("opening_units") + F.col("received_units") - F.col("sold_units")
    gaps = units.withColumn("expected_units", expected).withColumn(
        "gap_units", F.col("counted_units") - F.col("expected_units")
    )
    return gaps.join(list_cost(prices), "Brand", "left").select(
        *PLACE,
        "opening_units",
        "received_units",
        "sold_units",
        "expected_units",
        "counted_units",
        "gap_units",
        (F.col("gap_units") * F.col("list_cost")).alias("gap_value"),
    )


def stock_ageing(end: DataFrame, purchases: DataFrame, prices: DataFrame, year_end: dt.date = YEAR_END) -> DataFrame:
    """The receipts that year-end stock stems from, first in, first out, with cost and age.

    The newest receipts account for the stock first, the dearest first on one day. What they
    can't account for is older stock without a date, at the list unit cost. It joins the
    receipts as a last one that is large enough for everything.
    """
    receipts = (
        purchases.where(F.col("ReceivingDate") < F.lit(year_end + dt.timedelta(days=1)))
        .groupBy(*PLACE, F.to_date("ReceivingDate").alias("received_on"), F.col("PurchasePrice").alias("unit_cost"))
        .agg(F.sum("Quantity").cast("long").alias("received"))
        .where("received > 0")
        .withColumn("on_hand", F.lit(None).cast("long"))
    )
    stock = end.groupBy(*PLACE).agg(F.sum("onHand").cast("long").alias("on_hand")).where("on_hand > 0")
    older = stock.join(list_cost(prices), "Brand", "left").select(
        *PLACE,
        F.lit(None).cast("date").alias("received_on"),
        F.col("list_cost").alias("unit_cost"),
        F.col("on_hand").alias("received"),
        "on_hand",
    )
    place = Window.partitionBy(*PLACE)
    newest_first = place.orderBy(F.desc_nulls_last("received_on"), F.desc_nulls_last("unit_cost"))
    newer = F.sum("received").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    left = F.max("on_hand").over(place) - F.coalesce(newer, F.lit(0))
    return (
        receipts.unionByName(older)
        .withColumn("left", left)
        .where("left > 0")
        .withColumn("units", F.least("received", "left"))
        .select(
            *PLACE,
            "received_on",
            "unit_cost",
            "units",
            (F.col("units") * F.col("unit_cost")).alias("value"),
            F.datediff(F.lit(year_end), "received_on").cast("long").alias("days_held"),
        )
    )


def stockout_risk(
    end: DataFrame, sales: DataFrame, purchases: DataFrame, year_end: dt.date = YEAR_END, window: int = 90
) -> DataFrame:
    """How many units each store will lack before a new order of the brand can arrive.

    Demand is the mean of the last ``window`` days, returns subtracted. The lead time is the
    brand's mean over all stores, null if none of its orders has arrived yet.
    """
    recent = between_dates("SalesDate", year_end - dt.timedelta(days=window - 1), year_end)
    units = _summed(
        {
            "on_hand": end.select(*PLACE, F.col("onHand").alias("units")),
            "sold": sales.where(recent).select(*PLACE, F.col("SalesQuantity").alias("units")),
        }
    )
    lead = (
        purchases.where(F.col("ReceivingDate").isNotNull())
        .groupBy("Brand")
        .agg(F.avg(F.datediff(F.to_date("ReceivingDate"), F.to_date("PODate"))).alias("lead_days"))
    )
    short = F.round(F.col("daily_units") * F.col("lead_days") - F.col("on_hand"), 6)
    return (
        units.withColumn("daily_units", F.col("sold") / F.lit(window))
        .join(lead, "Brand", "left")
        .select(
            *PLACE,
            "on_hand",
            "daily_units",
            "lead_days",
            F.when(F.col("daily_units") > 0, F.col("on_hand") / F.col("daily_units")).alias("days_cover"),
            F.when(short > 0, short).when(short.isNotNull(), 0.0).alias("short_units"),
        )
    )


def stock_transfers(
    end: DataFrame, sales: DataFrame, purchases: DataFrame, year_end: dt.date = YEAR_END, window: int = 90
) -> DataFrame:
    """Which store can send how many units of a brand to which store that is about to run out of it."""
    return match_transfers(stockout_risk(end, sales, purchases, year_end, window), window)


def match_transfers(risk: DataFrame, window: int = 90) -> DataFrame:
    """The transfers between the stores of a :func:`stockout_risk` report over ``window`` days.

    A store lacks its short units, rounded up; one that lacks none can spare what it
    has beyond the units sold in the window. Of each brand, spare and lacking units are laid end to
    end, largest store first, and those at the same place belong together. So no pairs of stores
    are tried, and each brand takes one pass over its sorted ends.
    """
    lacking = F.ceil(F.coalesce("short_units", F.lit(0.0)))
    sold = F.greatest(F.rint(F.col("daily_units") * window).cast("long"), F.lit(0))
    units = risk.select(
        *PLACE, (lacking > 0).alias("short"), F.when(lacking > 0, lacking).otherwise(F.col("on_hand") - sold).alias("units")
    ).where("units > 0")

    largest = Window.partitionBy("Brand", "short").orderBy(F.desc("units"), "Store").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        units.withColumn("end", F.sum("units").over(largest))
        .groupBy("Brand", "end")
        .agg(
            F.max(F.when(~F.col("short"), F.col("Store"))).alias("from_store"),
            F.max(F.when(F.col("short"), F.col("Store"))).alias("to_store"),
        )
    )
    along = Window.partitionBy("Brand").orderBy("end")
    # A unit belongs to the first store on each side whose units end at or behind it.
    onward = Window.partitionBy("Brand").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        "Brand",
        F.last("from_store", ignorenulls=True).over(onward).alias("from_store"),
        F.last("to_store", ignorenulls=True).over(onward).alias("to_store"),
        (F.col("end") - F.lag("end", 1, 0).over(along)).alias("units"),
    ).where("from_store is not null and to_store is not null")
