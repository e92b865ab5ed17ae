"""Vendor analyses over the cleaned vendor summary, each reading the raw exports.

The cleaned summary is one row per vendor. Analyses that pass over it several
times (scores, ranks, tiers, correlations) first cut its lineage into the shared
checkpoint folder, so the fact tables are scanned once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.functions.expressions import clean_vendor_name as clean_name_expr
from cellarlens.jobs.vendor import vendor_summary_clean_frame
from cellarlens.operators import cleaning, insights, kpis, scoring, statistics
from cellarlens.session import cut_lineage
from cellarlens.sources.tables import RawTables


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(vendor_summary_clean_frame(spark, data_dir))


def scored_vendors(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    """The cleaned summary with the five component scores, OverallScore and Rank."""
    return scoring.weighted_score(_clean(spark, data_dir), weights)


def vendor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component scores, weighted overall score and average rank per vendor."""
    return scored_vendors(spark, data_dir).select(
        "VendorNumber",
        "VendorName",
        "TotalSalesDollars",
        "ProfitMargin",
        "StockTurnover",
        "TotalSalesQty",
        "PriceSpread",
        *scoring.SCORE_COLUMNS,
    )


def _segmented(spark: SparkSession, data_dir: str, n_segments: int = 4) -> DataFrame:
    scores = cut_lineage(scored_vendors(spark, data_dir))
    return scoring.segment_vendors(scores, n_segments)


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile tier (D lowest to A highest) of every vendor's overall score."""
    return _segmented(spark, data_dir).select("VendorNumber", "OverallScore", "Rank", "Segment")


def approx_vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile tiers from approximate edges, for very large vendor sets."""
    scores = cut_lineage(scored_vendors(spark, data_dir))
    return scoring.approx_segment_vendors(scores).select("VendorNumber", "OverallScore", "Segment")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors per tier, empty tiers included."""
    return scoring.segment_counts(_segmented(spark, data_dir), scoring.tier_labels(4))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit and vendor count per tier."""
    return scoring.segment_summary(_segmented(spark, data_dir), scoring.tier_labels(4))


def score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best vendors by rank."""
    return scoring.score_leaderboard(scored_vendors(spark, data_dir), 10)


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vendors with the largest sales."""
    return scoring.top_n(_clean(spark, data_dir), "TotalSalesDollars", 10)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven headline vendor KPIs."""
    return kpis.kpi_summary(vendor_summary_clean_frame(spark, data_dir))


def best_worst_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most and least profitable vendors."""
    return kpis.best_worst_vendor(vendor_summary_clean_frame(spark, data_dir))


def profit_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profitable counts and share, and profit statistics."""
    return kpis.profit_analysis(vendor_summary_clean_frame(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's headline figures in one row."""
    return kpis.executive_summary(vendor_summary_clean_frame(spark, data_dir))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors whose sales lie within three sample deviations of the mean."""
    return cleaning.remove_outliers(_clean(spark, data_dir), "TotalSalesDollars", 3.0).select(
        "VendorNumber", "VendorName", "TotalSalesDollars", "GrossProfit"
    )


def exclude_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors whose name is not among the names of the eight largest by sales."""
    return insights.exclude_top_vendors(_clean(spark, data_dir), 8).select(
        "VendorNumber", "VendorName", "TotalSalesDollars"
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales share of the eight largest vendors and of all others."""
    return insights.market_share(_clean(spark, data_dir), 8)


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor measure pairs with |r| of at least 0.7."""
    return statistics.strong_correlations(vendor_summary_clean_frame(spark, data_dir), 0.7)


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, median, skewness and kurtosis of vendor sales, margin and turnover."""
    return statistics.distribution_stats(_clean(spark, data_dir))


def moment_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normality of sales, margin and turnover from the skewness and kurtosis of all vendors."""
    columns = ["TotalSalesDollars", "ProfitMargin", "StockTurnover"]
    return statistics.moment_normality_test(_clean(spark, data_dir), columns)


def sales_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of vendor profit on sales with fitted values and weights."""
    return statistics.sales_profit_trend(_clean(spark, data_dir))


def clean_vendor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw vendor name in purchases with its cleaned form."""
    names = RawTables(spark, data_dir).purchases.select(F.col("VendorName").alias("raw_name")).distinct()
    return names.select("raw_name", clean_name_expr(F.col("raw_name")).alias("clean_name"))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the price list."""
    return cleaning.numeric_columns(RawTables(spark, data_dir).price_list)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with missing numbers set to 0."""
    cols = [
        "InventoryId",
        "SalesQuantity",
        "SalesDollars",
        "SalesPrice",
        "SalesDate",
        "ExciseTax",
        "VendorNo",
        "VendorName",
    ]
    return cleaning.fill_missing(RawTables(spark, data_dir).sales.select(*cols))


def aggregate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines grouped by bottle size with a different named function per measure."""
    return kpis.aggregate_by_category(
        RawTables(spark, data_dir).sales,
        "Size",
        {
            "SalesDollars": "sum",
            "SalesQuantity": "mean",
            "SalesPrice": "median",
            "Brand": "nunique",
            "InventoryId": "size",
        },
    )
