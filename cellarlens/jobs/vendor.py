"""Jobs of the vendor path, each reading the raw exports from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.operators import cleaning, rollups
from cellarlens.plans import vendor
from cellarlens.sources.catalog import stored_result
from cellarlens.sources.tables import RawTables


def vendor_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines, dollars and units per vendor number and raw name."""
    return rollups.vendor_purchases(RawTables(spark, data_dir).purchases)


def vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines, dollars, units and mean unit price per vendor."""
    return rollups.vendor_sales(RawTables(spark, data_dir).sales)


def vendor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand per vendor at the start and end of the year."""
    t = RawTables(spark, data_dir)
    return rollups.vendor_inventory(t.begin_inventory, t.end_inventory)


def vendor_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest list price per vendor."""
    return rollups.vendor_pricing(RawTables(spark, data_dir).price_list)


def vendor_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight charged per vendor."""
    return rollups.vendor_freight(RawTables(spark, data_dir).invoices)


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column vendor rollup, one row per vendor number and raw name."""
    t = RawTables(spark, data_dir)
    return vendor.vendor_summary(
        t.purchases, t.sales, t.begin_inventory, t.end_inventory, t.price_list
    )


def vendor_summary_clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.vendor_summary_clean(vendor_summary(spark, data_dir))


def vendor_summary_clean(
    spark: SparkSession, data_dir: str, table: str = vendor.VENDOR_SUMMARY_TABLE
) -> DataFrame:
    """The cleaned 19-column vendor summary, stored as ``table`` (replaced on rerun)."""
    return stored_result(vendor_summary_clean_frame(spark, data_dir), table)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vendor-rollup row per vendor number: first by sales, number, then raw name."""
    rows = cleaning.dedup_first(
        vendor_summary(spark, data_dir),
        "VendorNumber",
        [F.desc("TotalSalesDollars"), F.asc("VendorNumber"), F.asc_nulls_last("VendorName")],
    )
    return rows.select(
        "VendorNumber", "VendorName", "TotalPurchases", "TotalPurchaseDollars", "TotalSalesDollars"
    )
