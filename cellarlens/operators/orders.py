"""Purchase orders: what was billed against what was bought, and what is still owed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.operators.rollups import money_sum


def invoice_reconciliation(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each order's line units and dollars beside those invoiced, and the gaps.

    Repeated purchase lines count each time, so a line exported twice shows as a gap; repeated
    invoices of one order are copies and count once. An order that one side lacks has nulls in
    that side's columns and in both gaps. A positive gap means more was billed than bought.
    """
    bought = purchases.groupBy("PONumber").agg(
        F.min("VendorNumber").alias("line_vendor"),
        F.sum("Quantity").cast("long").alias("purchase_units"),
        money_sum("Dollars").alias("purchase_dollars"),
        F.count_if(F.col("Dollars").isNull()).alias("lines_without_dollars"),
    )
    billed = invoices.groupBy("PONumber").agg(
        F.min(F.struct("VendorNumber", "Quantity", "Dollars")).alias("invoice")
    )
    return bought.join(billed, "PONumber", "full").select(
        "PONumber",
        F.coalesce("invoice.VendorNumber", "line_vendor").alias("VendorNumber"),
        "purchase_units",
        F.col("invoice.Quantity").alias("invoiced_units"),
        (F.col("invoice.Quantity") - F.col("purchase_units")).alias("unit_gap"),
        "purchase_dollars",
        F.col("invoice.Dollars").alias("invoiced_dollars"),
        F.round(F.col("invoice.Dollars") - F.col("purchase_dollars"), 2).alias("dollar_gap"),
        "lines_without_dollars",
    )


def landed_margin(purchases: DataFrame, invoices: DataFrame, sales: DataFrame) -> DataFrame:
    """Unit cost with freight, and the margin it leaves, per vendor and brand.

    An order's freight is spread over its lines in proportion to their cost, or evenly if they
    cost nothing. Repeated invoices of one order are copies and count once; an order without
    one has no freight.
    """
    cost = F.coalesce("Dollars", F.col("PurchasePrice") * F.col("Quantity"), F.lit(0.0))
    lines = purchases.groupBy("PONumber", "VendorNumber", "Brand").agg(
        F.sum(F.rint(cost * 100).cast("long")).alias("cents"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("long").alias("units"),
    )
    freight = invoices.groupBy("PONumber").agg(F.max("Freight").alias("freight")).where("freight != 0")
    whole = lines.groupBy("PONumber").agg(F.sum("cents").alias("all_cents"), F.sum("lines").alias("all_lines"))
    share = F.when(F.col("all_cents") != 0, F.col("cents") / F.col("all_cents")).otherwise(
        F.col("lines") / F.col("all_lines")
    )
    bought = (
        lines.join(whole.join(freight, "PONumber"), "PONumber", "left")
        .groupBy("VendorNumber", "Brand")
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).alias("units_bought"),
            (F.sum("cents") / 100).alias("purchase_dollars"),
            F.coalesce(F.sum(F.col("freight") * share), F.lit(0.0)).alias("freight_dollars"),
        )
    )
    sold = (
        sales.where(F.col("SalesDollars").isNotNull())
        .groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand")
        .agg(F.sum("SalesQuantity").cast("long").alias("units_sold"), money_sum("SalesDollars").alias("sales_dollars"))
    )
    unit_cost = (F.col("purchase_dollars") + F.col("freight_dollars")) / F.col("units_bought")
    profit = F.col("sales_dollars") - F.col("units_sold") * F.col("landed_unit_cost")
    return (
        bought.join(sold, ["VendorNumber", "Brand"], "left")
        .fillna({"units_sold": 0, "sales_dollars": 0.0})
        .withColumn("landed_unit_cost", F.when(F.col("units_bought") != 0, unit_cost))
        .select(
            "VendorNumber",
            "Brand",
            "units_bought",
            "purchase_dollars",
            "freight_dollars",
            "landed_unit_cost",
            "units_sold",
            "sales_dollars",
            F.when(F.col("sales_dollars") > 0, profit / F.col("sales_dollars") * 100).alias("landed_margin_pct"),
        )
    )


def unpaid_orders(purchases: DataFrame, year_end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Orders received by ``year_end`` and not paid by then, with what each vendor is owed.

    An order counts as received on its first receiving date and as paid on its last pay date.
    """
    end = F.lit(year_end)
    orders = purchases.groupBy("VendorNumber", "PONumber").agg(
        F.to_date(F.min("ReceivingDate")).alias("received_on"),
        F.to_date(F.max("PayDate")).alias("paid_on"),
        F.sum("Quantity").cast("long").alias("units"),
        money_sum("Dollars").alias("dollars"),
    )
    owed = orders.filter((F.col("received_on") <= end) & (F.col("paid_on").isNull() | (F.col("paid_on") > end)))
    per_vendor = owed.groupBy("VendorNumber").agg(money_sum("dollars").alias("vendor_dollars"))
    return owed.join(per_vendor, "VendorNumber").select(
        "VendorNumber",
        "PONumber",
        "received_on",
        "units",
        "dollars",
        F.datediff(end, "received_on").cast("long").alias("days_outstanding"),
        "vendor_dollars",
    )
