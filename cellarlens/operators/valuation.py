"""Profit per brand from valued stock: opening stock plus receipts less closing stock was sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.operators.stock import between_dates, list_cost, stock_ageing

_PARTS = ("opening_value", "received_value", "closing_value", "sales_dollars")


def brand_profit(
    begin: DataFrame, end: DataFrame, purchases: DataFrame, sales: DataFrame, prices: DataFrame, year: int = 2024
) -> DataFrame:
    """Each brand's sales of the year less the cost of the goods that left the stock.

    Opening stock is valued at the list unit cost, closing stock at what its receipts cost, newest
    first. Lost goods therefore count as cost. Stock whose cost is unknown leaves that value, the
    cost of sales, the profit and the margin null. Money is summed in whole cents.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    opening = begin.groupBy("Brand").agg(F.coalesce(F.sum("onHand"), F.lit(0)).alias("units"))
    opening_value = F.when(F.col("units") == 0, 0.0).otherwise(F.col("units") * F.col("list_cost"))
    billed = F.coalesce("Dollars", F.col("PurchasePrice") * F.col("Quantity"), F.lit(0.0))
    earned = F.coalesce("SalesDollars", F.col("SalesQuantity") * F.col("SalesPrice"), F.lit(0.0))

    def part(df: DataFrame, name: str, value: Column) -> DataFrame:
        return df.select("Brand", F.lit(name).alias("part"), F.rint(value * 100).cast("long").alias("cents"))

    lines = (
        part(opening.join(list_cost(prices), "Brand", "left"), "opening_value", opening_value)
        .unionByName(part(purchases.where(between_dates("ReceivingDate", first, last)), "received_value", billed))
        .unionByName(part(stock_ageing(end, purchases, prices, last), "closing_value", F.col("value")))
        .unionByName(part(end, "closing_value", F.lit(0.0)))
        .unionByName(part(sales.where(between_dates("SalesDate", first, last)), "sales_dollars", earned))
    )

    def total(name: str) -> Column:
        own = F.col("part") == name
        unknown = F.count_if(own & F.col("cents").isNull()) > 0
        return F.when(~unknown, F.coalesce(F.sum(F.when(own, F.col("cents"))), F.lit(0))).alias(name)

    cost = F.col("opening_value") + F.col("received_value") - F.col("closing_value")
    margin = F.when(F.col("sales_dollars") > 0, F.col("gross_profit") / F.col("sales_dollars") * 100)
    dollars = [(F.col(c) / 100).alias(c) for c in ("opening_value", "received_value", "closing_value", "cost_of_sales", "sales_dollars", "gross_profit")]
    return (
        lines.groupBy("Brand")
        .agg(*[total(name) for name in _PARTS])
        .withColumn("cost_of_sales", cost)
        .withColumn("gross_profit", F.col("sales_dollars") - F.col("cost_of_sales"))
        .select("Brand", *dollars, F.when(F.col("gross_profit").isNotNull(), F.coalesce(margin, F.lit(0.0))).alias("margin_pct"))
    )
