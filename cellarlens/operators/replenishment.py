"""Purchase orders that stores need, from a report of what they are about to run out of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.operators.stock import PLACE, YEAR_END, match_transfers


def _offers(prices: DataFrame) -> DataFrame:
    """One vendor and unit cost per listed brand, the dearest row where a brand is listed twice."""
    dearest = F.max(F.struct(F.col("PurchasePrice").alias("unit_cost"), "VendorNumber")).alias("offer")
    return prices.where("Brand is not null").groupBy("Brand").agg(dearest).select("Brand", "offer.*")


def order_proposals(
    risk: DataFrame,
    purchases: DataFrame,
    prices: DataFrame,
    year_end: dt.date = YEAR_END,
    window: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """What each store should order of the brands it would otherwise run out of.

    ``risk`` is a :func:`~cellarlens.operators.stock.stockout_risk` report over ``window`` days. A
    store can count on its stock, on orders that are still under way and on what other stores send,
    less what it sends itself. If that won't last until a new order arrives, the order covers the
    time until then and ``cover_days`` more. Brands without a known delivery time or a price-list
    row are in :func:`unorderable` instead.
    """
    next_day = F.lit(year_end + dt.timedelta(days=1))
    under_way = (F.col("PODate") < next_day) & (F.col("ReceivingDate").isNull() | (F.col("ReceivingDate") >= next_day))
    moved = match_transfers(risk, window)
    changes = (
        purchases.where(under_way).select(*PLACE, F.col("Quantity").alias("change"))
        .unionByName(moved.select(F.col("to_store").alias("Store"), "Brand", F.col("units").alias("change")))
        .unionByName(moved.select(F.col("from_store").alias("Store"), "Brand", (-F.col("units")).alias("change")))
        .groupBy(*PLACE)
        .agg(F.sum("change").alias("change"))
    )
    needed = F.col("daily_units") * (F.col("lead_days") + F.lit(cover_days)) - F.col("available")
    return (
        risk.where("lead_days is not null")
        .join(changes, list(PLACE), "left")
        .withColumn("available", (F.col("on_hand") + F.coalesce("change", F.lit(0))).cast("long"))
        .where(F.round(F.col("daily_units") * F.col("lead_days"), 6) > F.col("available"))
        .join(_offers(prices), "Brand")
        .withColumn("order_units", F.ceil(F.round(needed, 6)).cast("long"))
        .select(
            *PLACE,
            "VendorNumber",
            "available",
            "order_units",
            "unit_cost",
            (F.col("order_units") * F.col("unit_cost")).alias("order_dollars"),
        )
    )


def unorderable(risk: DataFrame, prices: DataFrame) -> DataFrame:
    """Stores and brands with sales for which no order can be drafted, and what is missing."""
    return (
        risk.where("daily_units > 0")
        .join(_offers(prices).select("Brand", F.lit(True).alias("listed")), "Brand", "left")
        .select(
            *PLACE,
            "daily_units",
            F.col("lead_days").isNull().alias("no_delivery_time"),
            F.col("listed").isNull().alias("not_on_price_list"),
        )
        .where("no_delivery_time or not_on_price_list")
    )
