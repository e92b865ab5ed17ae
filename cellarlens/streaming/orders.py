"""Watching purchase orders while their lines and invoices arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.operators.rollups import cents
from cellarlens.streaming.sales import batch_results


def late_invoices_stream(
    spark: SparkSession,
    purchases: str,
    invoices: str,
    max_days: int = 30,
    as_of: dt.date = dt.date(2024, 12, 31),
    table: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Orders received ``max_days`` or more before ``as_of`` for which no invoice came in that time.

    ``purchases`` and ``invoices`` are two streams of files with progress of their own. Of both,
    only one row per order and batch is kept: the first receipt and its dollars, or the first
    invoice date. An order is late by the first of all its dates, so it doesn't matter which
    stream is ahead, and a later invoice doesn't take it off the list.
    """

    def received(lines: DataFrame) -> DataFrame:
        return lines.groupBy("PONumber").agg(
            F.min("VendorNumber").alias("VendorNumber"),
            F.min(F.to_date("ReceivingDate")).alias("received_on"),
            F.sum(cents("Dollars")).alias("cents"),
        )

    def invoiced(rows: DataFrame) -> DataFrame:
        return rows.groupBy("PONumber").agg(F.min(F.to_date("InvoiceDate")).alias("invoiced_on"))

    job = table or "late_invoices_stream"
    orders = (
        batch_results(spark, f"{job}_orders", purchases, received, max_files_per_batch=max_files_per_batch)
        .groupBy("PONumber")
        .agg(
            F.min("VendorNumber").alias("VendorNumber"),
            F.min("received_on").alias("received_on"),
            (F.sum("cents") / 100).alias("dollars"),
        )
        .withColumn("due_on", F.date_add("received_on", max_days))
    )
    first = (
        batch_results(spark, f"{job}_invoices", invoices, invoiced, max_files_per_batch=max_files_per_batch)
        .groupBy("PONumber")
        .agg(F.min("invoiced_on").alias("invoiced_on"))
    )
    late = F.col("invoiced_on").isNull() | (F.col("invoiced_on") > F.col("due_on"))
    return (
        orders.join(first, "PONumber", "left")
        .where((F.col("due_on") <= F.lit(as_of)) & late)
        .select("PONumber", "VendorNumber", "received_on", "due_on", "dollars")
    )
