"""The vendor summary: one row per vendor with purchases, sales, stock and price measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.expressions import clean_vendor_name, guarded_divide
from cellarlens.operators.cleaning import dedup_first, fill_missing
from cellarlens.operators.rollups import (
    vendor_inventory,
    vendor_pricing,
    vendor_purchases,
    vendor_sales,
)

VENDOR_SUMMARY_COLUMNS = (
    "VendorNumber",
    "VendorName",
    "TotalPurchases",
    "TotalPurchaseDollars",
    "TotalPurchaseQty",
    "TotalSales",
    "TotalSalesDollars",
    "TotalSalesQty",
    "AvgSalesPrice",
    "BeginInventory",
    "EndInventory",
    "AvgPurchasePrice",
    "MinPrice",
    "MaxPrice",
)

# Measures that come from left-joined rollups and read 0 where nothing matched.
JOINED_MEASURES = (
    "TotalSales",
    "TotalSalesDollars",
    "TotalSalesQty",
    "AvgSalesPrice",
    "BeginInventory",
    "EndInventory",
    "AvgPurchasePrice",
    "MinPrice",
    "MaxPrice",
)

VENDOR_MEASURES = ("GrossProfit", "ProfitMargin", "StockTurnover", "InventoryChange", "PriceSpread")

VENDOR_SUMMARY_TABLE = "vendor_summary"


def vendor_summary(
    purchases: DataFrame,
    sales: DataFrame,
    begin_inventory: DataFrame,
    end_inventory: DataFrame,
    price_list: DataFrame,
) -> DataFrame:
    """One row per vendor number and raw name in purchases, with its sales, stock and prices.

    Each source is rolled up per vendor first; the four rollups are then
    left-joined onto the purchase rollup on VendorNumber. A vendor number spelled
    two ways gets two rows carrying the same sales, stock and price values.
    """
    return joined_rollups(
        vendor_purchases(purchases),
        vendor_sales(sales),
        vendor_inventory(begin_inventory, end_inventory),
        vendor_pricing(price_list),
    )


def joined_rollups(
    bought: DataFrame, sold: DataFrame, stock: DataFrame, prices: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the four vendor rollups; ``group_cols`` of the first two set several summaries apart."""
    joined = (
        bought.join(sold, [*group_cols, "VendorNumber"], "left")
        .join(stock, "VendorNumber", "left")
        .join(prices, "VendorNumber", "left")
    )
    zeroed = {
        c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)) for c in JOINED_MEASURES
    }
    return joined.withColumns(zeroed).select(*group_cols, *VENDOR_SUMMARY_COLUMNS)


def add_vendor_measures(df: DataFrame) -> DataFrame:
    """GrossProfit, ProfitMargin, StockTurnover, InventoryChange and PriceSpread.

    Margin is 0 for a vendor without sales and turnover is 0 without stock, rather
    than a division by zero.
    """
    mean_stock = (F.col("BeginInventory") + F.col("EndInventory")) / 2
    return df.withColumn(
        "GrossProfit", F.col("TotalSalesDollars") - F.col("TotalPurchaseDollars")
    ).withColumns(
        {
            "ProfitMargin": F.when(
                F.col("TotalSalesDollars") > 0,
                F.col("GrossProfit") / F.col("TotalSalesDollars") * 100,
            ).otherwise(F.lit(0.0)),
            "StockTurnover": guarded_divide(F.col("TotalSalesQty"), mean_stock),
            "InventoryChange": (F.col("EndInventory") - F.col("BeginInventory")).cast("long"),
            "PriceSpread": (F.col("MaxPrice") - F.col("MinPrice")).cast("double"),
        }
    )


def vendor_summary_clean(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Clean names, fill gaps, keep one row per vendor number and add five measures.

    ``group_cols`` set several summaries in one table apart.

    Of several raw spellings of one vendor number, the row whose raw name sorts
    first (byte order, NULL last) is kept; the sales, stock and price measures are
    equal across spellings, so the first-by-sales rule reduces to that.
    """
    named = summary.withColumn("_raw_name", F.col("VendorName")).withColumn(
        "VendorName", clean_vendor_name(F.col("VendorName"))
    )
    filled = fill_missing(named)
    one_per_vendor = dedup_first(
        filled,
        [*group_cols, "VendorNumber"],
        [F.desc("TotalSalesDollars"), F.asc_nulls_last("_raw_name")],
    ).drop("_raw_name")
    return add_vendor_measures(one_per_vendor).select(*group_cols, *VENDOR_SUMMARY_COLUMNS, *VENDOR_MEASURES)
