"""Jobs over stored tables and export files, each reading the raw exports of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.jobs import vendor, vendor_analysis
from cellarlens.plans import runs, validation
from cellarlens.sources import catalog, files
from cellarlens.sources.tables import INVOICES, PURCHASES, RAW_TABLES, SALES, RawTables, table_path
from cellarlens.streaming import orders as order_streams
from cellarlens.streaming import sales as streams

# Timestamp columns of each raw export, for formats that carry no types.
RAW_DATE_COLUMNS = {
    "store_sales": ("SalesDate",),
    "purchases": ("PODate", "ReceivingDate", "InvoiceDate", "PayDate"),
    "vendor_invoice": ("InvoiceDate", "PODate", "PayDate"),
    "begin_inventory": ("startDate",),
    "end_inventory": ("endDate",),
}


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the six raw exports of ``data_dir`` as tables and report rows per table."""
    return files.ingest_manifest(spark, data_dir, RAW_TABLES, RAW_DATE_COLUMNS)


def format_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale-line export read by its file format."""
    return files.format_scan(spark, table_path(data_dir, SALES))


def table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the invoice export as a table, replacing it, and report rows written."""
    invoices = spark.read.parquet(table_path(data_dir, INVOICES))
    return catalog.table_write(invoices, "vendor_invoice", "replace")


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tables after the raw exports have been ingested."""
    ingest_manifest(spark, data_dir).collect()
    return catalog.list_tables(spark)


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column layout of the purchases table as ingested."""
    files.ingest_manifest(spark, data_dir, [PURCHASES], RAW_DATE_COLUMNS).collect()
    return catalog.table_schema(spark, PURCHASES)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user SELECT over the ingested tables: purchase and sales lines and dollars per vendor."""
    ingest_manifest(spark, data_dir).collect()
    return catalog.sql_query(
        spark,
        """
        SELECT p.VendorNumber,
               p.lines AS purchase_lines, p.dollars AS purchase_dollars,
               s.lines AS sale_lines, s.dollars AS sales_dollars
        FROM (SELECT VendorNumber, count(*) AS lines, sum(Dollars) AS dollars
              FROM purchases GROUP BY VendorNumber) p
        LEFT JOIN (SELECT VendorNo, count(*) AS lines, sum(SalesDollars) AS dollars
                   FROM store_sales GROUP BY VendorNo) s
          ON p.VendorNumber = s.VendorNo
        """,
    )


def sql_execute(spark: SparkSession, data_dir: str) -> DataFrame:
    """User statements that rebuild a stored table: unpaid purchase orders per vendor."""
    ingest_manifest(spark, data_dir).collect()
    catalog.sql_execute(spark, "DROP TABLE IF EXISTS unpaid_orders")
    catalog.sql_execute(
        spark,
        """
        CREATE TABLE unpaid_orders USING parquet AS
        SELECT VendorNumber, count(DISTINCT PONumber) AS orders, sum(Dollars) AS dollars
        FROM purchases
        WHERE PayDate IS NULL
        GROUP BY VendorNumber
        """,
    )
    return spark.table("unpaid_orders")


def product_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor-and-brand sales totals maintained from the sale-line stream."""
    return streams.product_sales_stream(spark, table_path(data_dir, SALES))


def vendor_daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per vendor maintained from the sale-line stream."""
    return streams.vendor_daily_sales_stream(spark, table_path(data_dir, SALES))


def vendor_daily_margin_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross margin per vendor maintained from the sale-line stream."""
    t = RawTables(spark, data_dir)
    return streams.vendor_daily_margin_stream(spark, table_path(data_dir, SALES), t.purchases, t.price_list)


def late_invoices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders received by the end of 2024 that had no invoice 30 days later, from both streams."""
    return order_streams.late_invoices_stream(spark, table_path(data_dir, PURCHASES), table_path(data_dir, INVOICES))


def purchases_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-line files appended exactly once into a stored table."""
    return streams.purchases_stream_ingest(spark, table_path(data_dir, PURCHASES))


def raw_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and value checks of the six raw exports, with failing counts."""
    t = RawTables(spark, data_dir)
    return validation.raw_validation({name: t[name] for name in RAW_TABLES})


def vendor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end vendor job over the raw exports of ``data_dir``."""
    return runs.vendor_run(spark, data_dir, "full", date_columns=RAW_DATE_COLUMNS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor scores written as a headed CSV folder and read back."""
    scores = vendor_analysis.vendor_scores(spark, data_dir)
    return files.csv_export(scores, f"{runs.exports_root(spark)}/vendor_scores_export")


def notebook_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full product analysis, each result stored as a table."""
    t = RawTables(spark, data_dir)
    return runs.notebook_analysis(spark, t.purchases, t.sales, t.invoices, t.price_list)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor dashboard's tables, stored from the stored vendor summary."""
    return runs.dashboard_tables(vendor.vendor_summary_clean(spark, data_dir))
