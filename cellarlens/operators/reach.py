"""How widely each vendor's goods sell, in any range of days, from daily sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Logarithm of a sketch's size; at 13, estimates are off by about 1 percent.
SKETCH_BITS = 13


def daily_reach(sales: DataFrame) -> DataFrame:
    """Per vendor and day, mergeable sketches of the stores that sold its goods, and of its brands in them.

    The union of any days' sketches estimates the number of different stores, or of different
    pairs of store and brand, over all of these days.
    """
    return (
        sales.where("SalesQuantity > 0")
        .groupBy("VendorNo", F.to_date("SalesDate").alias("day"))
        .agg(
            F.hll_sketch_agg("Store", F.lit(SKETCH_BITS)).alias("stores"),
            F.hll_sketch_agg(F.xxhash64("Store", "Brand"), F.lit(SKETCH_BITS)).alias("placements"),
        )
    )


def brand_reach(daily: DataFrame, year: int = 2024, days: int = 28) -> DataFrame:
    """Stores, and pairs of store and brand, that sold a vendor's goods in the ``days`` up to each day of a year.

    ``daily`` is what :func:`daily_reach` gives. Days without a sale in their range have no row.
    """
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    every_day = daily.select("VendorNo", reached.alias("day")).distinct()
    number = F.datediff("day", F.lit(dt.date(year, 1, 1)))
    # A vendor has one short row per day, however much it sells.
    recent = Window.partitionBy("VendorNo").orderBy(number).rangeBetween(1 - days, 0)

    def estimate(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column).over(recent)).alias(column)

    found = every_day.join(daily, ["VendorNo", "day"], "left")
    return found.select("VendorNo", "day", estimate("stores"), estimate("placements")).where(F.year("day") == year)
