"""Product analyses over the profitable product rows, each reading the raw exports.

The profitable subset is cut out of its lineage into the shared checkpoint
folder first, so analyses that pass over it several times (cut points, totals,
rankings) scan the fact tables once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from cellarlens.jobs.product import product_summary_clean_frame
from cellarlens.jobs.vendor import vendor_summary_clean_frame
from cellarlens.operators import insights, statistics
from cellarlens.plans.product import profitable_products
from cellarlens.session import cut_lineage
from cellarlens.sources.tables import RawTables


def profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(profitable_products(product_summary_clean_frame(spark, data_dir)))


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and mean margin per product description."""
    return insights.brand_performance(profitable(spark, data_dir))


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with low sales and high margin."""
    brands = cut_lineage(insights.brand_performance(profitable(spark, data_dir)))
    return insights.promotion_candidates(brands)


def vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase dollars, profit and sales per vendor name."""
    return insights.vendor_totals(profitable(spark, data_dir))


def _contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = cut_lineage(insights.vendor_totals(profitable(spark, data_dir)))
    return insights.purchase_contribution(totals)


def purchase_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's rounded share of purchase dollars."""
    return _contribution(spark, data_dir)


def pareto_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of the top ten vendors' shares."""
    return insights.pareto_cumulative(_contribution(spark, data_dir), 10)


def procurement_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten vendors' shares plus the rest."""
    return insights.procurement_concentration(_contribution(spark, data_dir), 10)


def top_groups_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten vendor names and descriptions by sales, with labels."""
    return insights.top_groups_by_sales(profitable(spark, data_dir), 10)


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent vendor names and descriptions among profitable rows."""
    return insights.top_value_counts(profitable(spark, data_dir), 10)


def low_turnover_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors with the slowest-moving stock."""
    return insights.low_turnover_vendors(profitable(spark, data_dir), 10)


def _bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.order_size_buckets(profitable(spark, data_dir))


def order_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small, Medium or Large order size of every profitable product row."""
    return _bucketed(spark, data_dir).select(
        "VendorNumber", "Brand", "PurchasePrice", "TotalPurchaseQuantity", "OrderSize"
    )


def bulk_purchase_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit purchase price per order size."""
    return insights.bulk_purchase_effect(_bucketed(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of unit purchase price per order size."""
    priced = insights.with_unit_purchase_price(cut_lineage(_bucketed(spark, data_dir)))
    return statistics.box_summary(priced, "UnitPurchasePrice", "OrderSize")


def unsold_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total capital in unsold stock and the ten vendors holding most."""
    return insights.unsold_capital(profitable(spark, data_dir), 10)


def amount_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact sales labels of every product row."""
    return insights.amount_labels(product_summary_clean_frame(spark, data_dir))


def _cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(insights.quantile_cohorts(profitable(spark, data_dir)))


def quantile_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-sales and low-sales cohorts of profitable product rows with their margins."""
    return _cohorts(spark, data_dir)


def mean_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean margin with a 95% interval per cohort."""
    return statistics.mean_confidence_interval(_cohorts(spark, data_dir), "ProfitMargin", "cohort", 0.95)


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of top-cohort minus low-cohort mean margin."""
    return statistics.welch_t_test(_cohorts(spark, data_dir), "ProfitMargin", "cohort", "top", "low")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin margin histogram per cohort."""
    return statistics.histogram(_cohorts(spark, data_dir), "ProfitMargin", "cohort")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of margin per cohort."""
    return statistics.density_curve(_cohorts(spark, data_dir), "ProfitMargin", "cohort")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric column of the unfiltered product summary."""
    return statistics.describe_columns(cut_lineage(product_summary_clean_frame(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric columns of the profitable rows."""
    return statistics.correlation_matrix(profitable(spark, data_dir))


def path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor-path totals next to the same totals summed over product rows."""
    return insights.path_reconciliation(
        vendor_summary_clean_frame(spark, data_dir), product_summary_clean_frame(spark, data_dir)
    )


def approx_describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-scale profile of the sale-line measures with approximate quartiles."""
    sales = RawTables(spark, data_dir).sales
    return statistics.approx_describe(
        sales, ["SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax"]
    )


def brand_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor and brand pairs whose unit cost changed during the year."""
    return insights.brand_price_changes(RawTables(spark, data_dir).purchases)
