"""Jobs of the product path, each reading the raw exports from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import rollups
from cellarlens.plans import product
from cellarlens.sources.catalog import stored_result
from cellarlens.sources.tables import RawTables


def product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and dollars bought per vendor, brand, description and unit cost."""
    t = RawTables(spark, data_dir)
    return rollups.product_purchases(t.purchases, t.price_list)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, dollars, summed unit prices and excise tax sold per vendor and brand."""
    return rollups.product_sales(RawTables(spark, data_dir).sales)


def priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with a positive unit cost."""
    return rollups.priced_purchases(RawTables(spark, data_dir).purchases)


def join_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with their brand's list price and volume."""
    t = RawTables(spark, data_dir)
    return rollups.join_price_list(t.purchases, t.price_list)


def product_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return product.product_summary(t.purchases, t.sales, t.invoices, t.price_list)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column product rollup."""
    return product_summary_frame(spark, data_dir)


def product_summary_clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return product.product_summary_clean(product_summary_frame(spark, data_dir))


def product_summary_clean(
    spark: SparkSession, data_dir: str, table: str = product.PRODUCT_SUMMARY_TABLE
) -> DataFrame:
    """The cleaned 18-column product summary, stored as ``table`` (replaced on rerun)."""
    return stored_result(product_summary_clean_frame(spark, data_dir), table)


def profitable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with positive profit, margin and units sold."""
    return product.profitable_products(product_summary_clean_frame(spark, data_dir))
