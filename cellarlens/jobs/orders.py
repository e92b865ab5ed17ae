"""Jobs over purchase orders and vendors, each reading the raw exports from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import aliases, baskets, orders, reach
from cellarlens.sources.catalog import stored_result
from cellarlens.sources.tables import RawTables


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's purchase lines against its invoice."""
    t = RawTables(spark, data_dir)
    return orders.invoice_reconciliation(t.purchases, t.invoices)


def landed_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit cost with freight and margin of every vendor and brand bought."""
    t = RawTables(spark, data_dir)
    return orders.landed_margin(t.purchases, t.invoices, t.sales)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders received but not paid at the end of 2024."""
    return orders.unpaid_orders(RawTables(spark, data_dir).purchases)


def ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and triples of brands on at least one percent of all purchase orders."""
    return baskets.ordered_together(RawTables(spark, data_dir).purchases)


def vendor_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor numbers that seem to belong to one company, by their names in all exports."""
    t = RawTables(spark, data_dir)
    sellers = t.sales.withColumnRenamed("VendorNo", "VendorNumber")
    return aliases.vendor_aliases(t.purchases, t.invoices, t.price_list, sellers)


def brand_reach(spark: SparkSession, data_dir: str, table: str = "daily_brand_reach") -> DataFrame:
    """Stores and brands reached by each vendor in the 28 days up to every day of 2024.

    The daily sketches are stored as ``table``, which answers any other range of days as well.
    """
    return reach.brand_reach(stored_result(reach.daily_reach(RawTables(spark, data_dir).sales), table))
