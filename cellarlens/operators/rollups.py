"""Rollups of the raw exports to vendor and product grain.

Each rollup aggregates a fact table on its own before anything is joined, so the
joins that follow see one row per key instead of raw lines. Spark plans every
``groupBy`` here as a partial aggregation on the map side followed by a shuffle
of partial results, which absorbs the hot vendor (about a tenth of all lines)
before it can skew a reducer.

Money columns hold whole cents, so sums and means of money are computed exactly in
cents and returned as doubles: results do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cents(c: str) -> Column:
    """A dollars-and-cents value as whole cents (``rint`` avoids a BigDecimal per row)."""
    return F.rint(F.col(c) * 100).cast("long")


def money_sum(c: str) -> Column:
    """Exact sum of a dollars-and-cents column; NULL when every value is NULL."""
    return (F.sum(cents(c)) / 100).cast("double")


def money_mean(c: str) -> Column:
    """Exact mean of a dollars-and-cents column over its non-null values."""
    return (F.sum(cents(c)) / 100 / F.count(c)).cast("double")


def vendor_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase lines, dollars and units per vendor number and raw vendor name."""
    return purchases.groupBy("VendorNumber", "VendorName").agg(
        F.count(F.lit(1)).alias("TotalPurchases"),
        money_sum("Dollars").alias("TotalPurchaseDollars"),
        F.sum("Quantity").cast("long").alias("TotalPurchaseQty"),
    )


def vendor_sales(sales: DataFrame) -> DataFrame:
    """Sale lines, dollars, units and plain mean unit price per vendor number."""
    return sales.groupBy(F.col("VendorNo").alias("VendorNumber")).agg(
        F.count(F.lit(1)).alias("TotalSales"),
        money_sum("SalesDollars").alias("TotalSalesDollars"),
        F.sum("SalesQuantity").cast("long").alias("TotalSalesQty"),
        money_mean("SalesPrice").alias("AvgSalesPrice"),
    )


def _require_vendor_column(snapshot: DataFrame, label: str) -> None:
    if "VendorNumber" not in snapshot.columns:
        raise ValueError(
            f"{label} has no VendorNumber column; the vendor rollup needs it to "
            "attribute stock to vendors"
        )


def vendor_inventory(begin_inventory: DataFrame, end_inventory: DataFrame) -> DataFrame:
    """Units on hand per vendor at the start and at the end of the year.

    A vendor missing from one snapshot has 0 there; rows without a vendor number
    are left out. Fails when a snapshot has no VendorNumber column.
    """
    _require_vendor_column(begin_inventory, "begin_inventory")
    _require_vendor_column(end_inventory, "end_inventory")
    begin = (
        begin_inventory.where(F.col("VendorNumber").isNotNull())
        .groupBy("VendorNumber")
        .agg(F.sum("onHand").cast("long").alias("BeginInventory"))
    )
    end = (
        end_inventory.where(F.col("VendorNumber").isNotNull())
        .groupBy("VendorNumber")
        .agg(F.sum("onHand").cast("long").alias("EndInventory"))
    )
    return begin.join(end, "VendorNumber", "full").select(
        "VendorNumber",
        F.coalesce("BeginInventory", F.lit(0)).cast("long").alias("BeginInventory"),
        F.coalesce("EndInventory", F.lit(0)).cast("long").alias("EndInventory"),
    )


def vendor_pricing(price_list: DataFrame) -> DataFrame:
    """Mean, lowest and highest list retail Price per vendor.

    AvgPurchasePrice keeps its historical name but averages the retail Price.
    """
    return price_list.groupBy("VendorNumber").agg(
        money_mean("Price").alias("AvgPurchasePrice"),
        F.min("Price").cast("double").alias("MinPrice"),
        F.max("Price").cast("double").alias("MaxPrice"),
    )


def vendor_freight(invoices: DataFrame) -> DataFrame:
    """Freight charged per vendor over all of its invoice rows, repeats included."""
    return invoices.groupBy("VendorNumber").agg(money_sum("Freight").alias("FreightCost"))


def priced_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase lines with a positive unit cost (free goods and unpriced lines drop out)."""
    return purchases.where(F.col("PurchasePrice") > 0)


def join_price_list(purchases: DataFrame, price_list: DataFrame) -> DataFrame:
    """Attach list Price (as ActualPrice) and Volume to purchase lines by Brand.

    Inner join on Brand alone: lines of unlisted brands, or with no Brand, drop out.
    The price list has one row per Brand, so each matched line appears once. The
    list does not grow with the number of stores; Spark's adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    prices = price_list.select(
        "Brand", F.col("Price").alias("ActualPrice"), F.col("Volume")
    )
    return purchases.join(prices, "Brand", "inner").select(
        "VendorNumber",
        "VendorName",
        "Brand",
        "Description",
        "PurchasePrice",
        "Quantity",
        "Dollars",
        "ActualPrice",
        "Volume",
    )


PRODUCT_KEYS = (
    "VendorNumber",
    "VendorName",
    "Brand",
    "Description",
    "PurchasePrice",
    "ActualPrice",
    "Volume",
)


def product_purchases(purchases: DataFrame, price_list: DataFrame) -> DataFrame:
    """Units and dollars bought per vendor, brand, description, unit cost and list entry."""
    lines = join_price_list(priced_purchases(purchases), price_list)
    return lines.groupBy(*PRODUCT_KEYS).agg(
        F.sum("Quantity").cast("long").alias("TotalPurchaseQuantity"),
        money_sum("Dollars").alias("TotalPurchaseDollars"),
    )


def product_sales(sales: DataFrame) -> DataFrame:
    """Units, dollars, summed unit prices and excise tax sold per vendor and brand.

    TotalSalesPrice adds up unit prices over lines; it is not a mean.
    """
    return sales.groupBy("VendorNo", "Brand").agg(
        F.sum("SalesQuantity").cast("long").alias("TotalSalesQuantity"),
        money_sum("SalesDollars").alias("TotalSalesDollars"),
        money_sum("SalesPrice").alias("TotalSalesPrice"),
        money_sum("ExciseTax").alias("TotalExciseTax"),
    )
