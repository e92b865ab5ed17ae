"""The summaries in the order in which reports show them, with the place of every row."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.positions import numbered
from cellarlens.operators.rollups import PRODUCT_KEYS


class Order(NamedTuple):
    """What a listing is sorted by, and which of its columns break ties."""

    value: str
    descending: bool
    ties: tuple[str, ...]
    name: str


DISPLAY_ORDERS = {
    "vendors": Order("TotalSalesDollars", True, ("VendorNumber", "VendorName"), "VendorName"),
    "products": Order("TotalPurchaseDollars", True, PRODUCT_KEYS, "Description"),
    "scores": Order("Rank", False, ("VendorNumber", "VendorName"), "VendorName"),
    "target_brands": Order("TotalSalesDollars", False, ("Description",), "Description"),
}


def sorted_summary(summaries: dict[str, DataFrame]) -> DataFrame:
    """Every row of the given summaries with its position in that summary's display order.

    ``summaries`` is keyed as :data:`DISPLAY_ORDERS`. Dollars are rounded to cents before they are
    compared; missing values come last, and ties go by the listing's tie columns in ascending
    order. Columns that a listing doesn't sort by are null, so all are numbered in one job, which
    spreads even rows with equal values over tasks.
    """
    rows = []
    for listing, df in summaries.items():
        order = DISPLAY_ORDERS[listing]
        value = F.round(F.col(order.value).cast("double"), 2)
        ties = [
            F.col(c).alias(c) if c in order.ties else F.lit(None).cast(kind).alias(c)
            for c, kind in zip(PRODUCT_KEYS, _KEY_TYPES, strict=True)
        ]
        shown = F.col(order.name).alias("name")
        rank = (-value if order.descending else value).alias("_rank")
        rows.append(df.select(F.lit(listing).alias("listing"), value.alias("value"), rank, shown, *ties))
    every = rows[0]
    for more in rows[1:]:
        every = every.unionByName(more)
    by = [F.asc_nulls_last("_rank"), *[F.asc_nulls_last(c) for c in PRODUCT_KEYS]]
    return numbered(every, by, ["listing"]).select("listing", "position", "VendorNumber", "Brand", "name", "value")


_KEY_TYPES = ("long", "string", "long", "string", "double", "double", "string")
