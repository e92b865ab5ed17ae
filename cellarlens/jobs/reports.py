"""Jobs that bring several summaries together, each reading the raw exports from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import insights, listings, scoring
from cellarlens.plans import product, quarters, validation, vendor
from cellarlens.session import cut_lineage
from cellarlens.sources.catalog import stored_result
from cellarlens.sources.tables import BEGIN_INVENTORY, END_INVENTORY, PRICE_LIST, PURCHASES, SALES, RawTables


def sorted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors, products, vendor scores and promotion candidates in display order, with positions."""
    t = RawTables(spark, data_dir)
    vendors = cut_lineage(vendor.vendor_summary(t.purchases, t.sales, t.begin_inventory, t.end_inventory, t.price_list))
    products = cut_lineage(product.product_summary(t.purchases, t.sales, t.invoices, t.price_list))
    profitable = product.profitable_products(product.product_summary_clean(products))
    brands = cut_lineage(insights.brand_performance(profitable))
    return listings.sorted_summary(
        {
            "vendors": vendors,
            "products": products,
            "scores": scoring.weighted_score(cut_lineage(vendor.vendor_summary_clean(vendors))),
            "target_brands": insights.promotion_candidates(brands),
        }
    )


def quarterly_vendor_tiers(spark: SparkSession, data_dir: str, table: str = "quarterly_vendor_tiers") -> DataFrame:
    """Vendor tiers at the four quarter ends of 2024, stored as ``table`` (replaced on rerun)."""
    t = RawTables(spark, data_dir)
    names = (PURCHASES, SALES, BEGIN_INVENTORY, END_INVENTORY, PRICE_LIST)
    validation.assert_usable({name: t[name] for name in names})
    return stored_result(quarters.quarterly_vendor_tiers(*[t[name] for name in names]), table)
