"""End-to-end runs: the vendor job, the product analysis and the dashboard tables.

Each run stores its summary as a table once and reads the stored table back for
every later step, so scores, ranks, tiers and charts never re-scan the fact
tables, and a lost executor recomputes from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.operators import insights, kpis, scoring, statistics
from cellarlens.plans import product, vendor
from cellarlens.plans.validation import assert_usable
from cellarlens.sources import files
from cellarlens.sources.catalog import store_table, stored_result
from cellarlens.sources.tables import RAW_TABLES

VENDOR_SCORES_TABLE = "vendor_scores"
VENDOR_SEGMENTS_TABLE = "vendor_segments"
RUN_MODES = ("full", "ingest_only", "skip_ingest")

_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def exports_root(spark: SparkSession) -> str:
    """Folder for exported files: ``cellarlens.exports.dir`` if set, else under the warehouse."""
    root = spark.conf.get("cellarlens.exports.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/exports"
    return root.rstrip("/")


def _stored_raw(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.table(name) for name in RAW_TABLES}


def vendor_run(
    spark: SparkSession,
    data_dir: str | None,
    mode: str = "full",
    export_path: str | None = None,
    weights=None,
    date_columns=None,
) -> DataFrame:
    """Ingest, roll up, clean and store vendors, score and tier them, export the scores.

    ``mode`` is 'full', 'ingest_only' (stop after loading the raw exports; returns
    the ingest report) or 'skip_ingest' (use the stored raw tables). The export is
    a headed CSV folder of the 26 scored columns, without the tier. Every output
    is replaced on a rerun, and a failure keeps what earlier stages wrote.
    """
    if mode not in RUN_MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {RUN_MODES}")
    if mode != "skip_ingest":
        report = files.ingest_manifest(spark, data_dir, RAW_TABLES, date_columns)
        if mode == "ingest_only":
            return report
        report.collect()
    raw = _stored_raw(spark)
    assert_usable({name: df for name, df in raw.items() if name != "vendor_invoice"})
    summary = vendor.vendor_summary(
        raw["purchases"], raw["store_sales"], raw["begin_inventory"], raw["end_inventory"], raw["purchase_prices"]
    )
    clean = stored_result(vendor.vendor_summary_clean(summary), vendor.VENDOR_SUMMARY_TABLE)
    scored = stored_result(scoring.weighted_score(clean, weights), VENDOR_SCORES_TABLE)
    tiers = scoring.segment_vendors(scored).select("VendorNumber", "OverallScore", "Rank", "Segment")
    store_table(tiers, VENDOR_SEGMENTS_TABLE, "replace")
    target = export_path or f"{exports_root(spark)}/{VENDOR_SCORES_TABLE}"
    files.csv_export(scored.orderBy("Rank", "VendorNumber"), target)
    return scored.select("VendorNumber", "VendorName", "TotalSalesDollars", "GrossProfit", "OverallScore", "Rank")


def product_run(spark: SparkSession, purchases, sales, invoices, price_list) -> DataFrame:
    """Roll up, clean and store the product summary after checking the raw exports."""
    assert_usable(
        {"purchases": purchases, "store_sales": sales, "vendor_invoice": invoices, "purchase_prices": price_list}
    )
    summary = product.product_summary(purchases, sales, invoices, price_list)
    return stored_result(product.product_summary_clean(summary), product.PRODUCT_SUMMARY_TABLE)


def _store_all(spark: SparkSession, results: dict[str, DataFrame], prefix: str) -> DataFrame:
    report = []
    for analysis, df in results.items():
        table = f"{prefix}_{analysis}"
        report.append((analysis, table, store_table(df, table, "replace")))
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def notebook_analysis(spark: SparkSession, purchases, sales, invoices, price_list) -> DataFrame:
    """The whole product analysis, each result stored as ``product_<analysis>``.

    Profiles the unfiltered summary, then on the profitable rows: promotion
    candidates, top sellers, purchase concentration, bulk buying, slow stock,
    unsold capital and the top-versus-low cohort test. Returns one row per stored
    result with its row count.
    """
    clean = product_run(spark, purchases, sales, invoices, price_list)
    profitable = stored_result(product.profitable_products(clean), "product_profitable")
    brands = insights.brand_performance(profitable)
    contribution = stored_result(
        insights.purchase_contribution(insights.vendor_totals(profitable)), "product_purchase_contribution"
    )
    bucketed = insights.order_size_buckets(profitable)
    cohorts = stored_result(insights.quantile_cohorts(profitable), "product_cohorts")
    results = {
        "describe_columns": statistics.describe_columns(clean),
        "correlation_matrix": statistics.correlation_matrix(profitable),
        "brand_performance": brands,
        "promotion_candidates": insights.promotion_candidates(brands),
        "top_groups_by_sales": insights.top_groups_by_sales(profitable),
        "top_value_counts": insights.top_value_counts(profitable),
        "pareto_cumulative": insights.pareto_cumulative(contribution),
        "procurement_concentration": insights.procurement_concentration(contribution),
        "bulk_purchase_effect": insights.bulk_purchase_effect(bucketed),
        "low_turnover_vendors": insights.low_turnover_vendors(profitable),
        "unsold_capital": insights.unsold_capital(profitable),
        "mean_confidence_interval": statistics.mean_confidence_interval(cohorts, "ProfitMargin", "cohort"),
        "welch_t_test": statistics.welch_t_test(cohorts, "ProfitMargin", "cohort", "top", "low"),
        "margin_histogram": statistics.histogram(cohorts, "ProfitMargin", "cohort"),
    }
    return _store_all(spark, results, "product")


def dashboard_tables(
    clean: DataFrame, top: int = 10, share_of: int = 8
) -> DataFrame:
    """Store the tables behind the vendor dashboard, each as ``dashboard_<name>``.

    Top vendors by sales, a 30-bin margin histogram over all vendors, the
    correlation matrix of all numeric columns (lower
    triangle with diagonal), the sales-profit trend and the market share of the
    top ``share_of`` vendors plus the rest.
    """
    spark = clean.sparkSession
    numeric = [f.name for f in clean.schema.fields if isinstance(f.dataType, T.NumericType)]
    order = F.array(*[F.lit(c) for c in numeric])
    lower = statistics.correlation_matrix(clean, numeric).where(
        F.array_position(order, F.col("col1")) >= F.array_position(order, F.col("col2"))
    )
    results = {
        "top_vendors": scoring.top_n(clean, "TotalSalesDollars", top),
        "margin_histogram": statistics.histogram(clean.withColumn("_all", F.lit("all")), "ProfitMargin", "_all"),
        "correlations": lower,
        "sales_profit_trend": statistics.sales_profit_trend(clean),
        "market_share": insights.market_share(clean, share_of),
        "kpis": kpis.executive_summary(clean),
    }
    return _store_all(spark, results, "dashboard")
