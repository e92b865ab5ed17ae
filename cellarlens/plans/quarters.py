"""Vendor tiers as they stood at the end of each quarter.

Purchases and sales are summed per vendor and quarter in one pass each. A quarter's sums count at
its end and at every later one, which turns them into running totals without reading a fact again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.quantiles import quantile_bin_labels
from cellarlens.operators import scoring
from cellarlens.operators.rollups import cents, vendor_inventory, vendor_pricing
from cellarlens.plans.vendor import joined_rollups, vendor_summary_clean
from cellarlens.session import cut_lineage

QUARTER_ENDS = tuple(dt.date(2024, *day) for day in ((3, 31), (6, 30), (9, 30), (12, 31)))


def _running(facts: DataFrame, date: str, keys: Sequence[str], sums: dict[str, Column], ends: Sequence[dt.date]) -> DataFrame:
    """Totals of ``sums`` per key over all rows up to each of ``ends``; a row without a date is in all."""
    day, days = F.to_date(date), F.array(*[F.lit(e) for e in ends])
    later = F.filter(days, lambda end: F.coalesce(day <= end, F.lit(True)))
    parts = facts.groupBy(*keys, later.alias("_ends")).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return (
        parts.withColumn("quarter_end", F.explode("_ends"))
        .groupBy("quarter_end", *keys)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )


def quarterly_vendor_tiers(
    purchases: DataFrame,
    sales: DataFrame,
    begin_inventory: DataFrame,
    end_inventory: DataFrame,
    price_list: DataFrame,
    ends: Sequence[dt.date] = QUARTER_ENDS,
) -> DataFrame:
    """Score, rank and tier of every vendor as of each quarter end, and the change of tier since.

    Later purchases and sales don't count; stock and prices are used whole. Where tier edges of
    a quarter are equal, its tiers are null. ``tier_change`` counts tiers risen since the quarter before.
    """
    one = F.lit(1)
    bought = _running(
        purchases,
        "PODate",
        ["VendorNumber", "VendorName"],
        {"TotalPurchases": one, "_dollars": cents("Dollars"), "TotalPurchaseQty": F.col("Quantity")},
        ends,
    ).withColumn("TotalPurchaseDollars", F.col("_dollars") / 100)
    sold = _running(
        sales.withColumnRenamed("VendorNo", "VendorNumber"),
        "SalesDate",
        ["VendorNumber"],
        {
            "TotalSales": one,
            "_dollars": cents("SalesDollars"),
            "TotalSalesQty": F.col("SalesQuantity"),
            "_prices": cents("SalesPrice"),
            "_priced": F.when(F.col("SalesPrice").isNotNull(), 1),
        },
        ends,
    ).withColumns({"TotalSalesDollars": F.col("_dollars") / 100, "AvgSalesPrice": F.col("_prices") / 100 / F.col("_priced")})

    group = ["quarter_end"]
    summary = joined_rollups(
        bought.drop("_dollars"),
        sold.drop("_dollars"),
        vendor_inventory(begin_inventory, end_inventory),
        vendor_pricing(price_list),
        group,
    )
    clean = cut_lineage(vendor_summary_clean(summary, group))
    scored = cut_lineage(scoring.weighted_score(clean, group_cols=group))
    labels = scoring.tier_labels(4)
    tiers = quantile_bin_labels(scored, "OverallScore", labels, "Segment", group, fail_on_ties=False)

    known = F.array(*[F.lit(x) for x in labels])
    own_quarters = Window.partitionBy("VendorNumber").orderBy("quarter_end")
    before = F.lag("Segment").over(own_quarters)
    return tiers.select(
        "quarter_end", "VendorNumber", "OverallScore", "Rank", "Segment", before.alias("previous_segment")
    ).withColumn("tier_change", F.array_position(known, F.col("Segment")) - F.array_position(known, F.col("previous_segment")))
