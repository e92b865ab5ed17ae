"""The product summary: one row per vendor, brand, description and purchase price.

Priced purchase lines are joined to the price list, rolled up, then joined to the
per vendor-and-brand sales rollup and to the per-vendor freight total. Every
fact table is aggregated before it meets another table, so the joins run on
rollups whose size follows the number of products, not the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.expressions import ieee_divide, strip_text
from cellarlens.operators.cleaning import fill_missing
from cellarlens.operators.rollups import (
    PRODUCT_KEYS,
    product_purchases,
    product_sales,
    vendor_freight,
)

PRODUCT_SUMMARY_COLUMNS = (
    *PRODUCT_KEYS,
    "TotalPurchaseQuantity",
    "TotalPurchaseDollars",
    "TotalSalesQuantity",
    "TotalSalesDollars",
    "TotalSalesPrice",
    "TotalExciseTax",
    "FreightCost",
)

PRODUCT_MEASURES = ("GrossProfit", "ProfitMargin", "StockTurnover", "SalestoPurchaseRatio")

PRODUCT_SUMMARY_TABLE = "vendor_sales_summary"


def product_summary(
    purchases: DataFrame, sales: DataFrame, invoices: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Roll purchases, sales and freight up to product rows.

    A brand bought at two prices gets two rows, each carrying the brand's full
    sales; FreightCost is the vendor's whole freight, repeated on each of its
    products (so it must never be summed over products). Products sold but never
    bought do not appear.
    """
    bought = product_purchases(purchases, price_list)
    sold = product_sales(sales).withColumnRenamed("VendorNo", "VendorNumber")
    freight = vendor_freight(invoices)
    return (
        bought.join(sold, ["VendorNumber", "Brand"], "left")
        .join(freight, "VendorNumber", "left")
        .select(*PRODUCT_SUMMARY_COLUMNS)
    )


#: Plain decimal numbers; casts alone would also take forms like 750d.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def volume_as_number(volume: Column) -> Column:
    """Volume text as a double; outer blanks are allowed, other text fails the job."""
    text = strip_text(volume)
    parsed = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(
        volume.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("Volume is not a number: '"), volume, F.lit("'"))),
    ).otherwise(parsed).cast("double")


def product_summary_clean(summary: DataFrame) -> DataFrame:
    """Type, fill and strip the product rollup and add the four product measures.

    Volume becomes a double, missing numbers become 0, names lose outer
    whitespace. Divisions by zero give signed infinity (NULL for 0/0), so a
    product never sold has ProfitMargin -infinity and StockTurnover 0.
    """
    typed = summary.withColumn("Volume", volume_as_number(F.col("Volume")))
    filled = fill_missing(typed)
    stripped = filled.withColumns(
        {
            "VendorName": strip_text(F.col("VendorName")),
            "Description": strip_text(F.col("Description")),
        }
    )
    profit = F.col("TotalSalesDollars") - F.col("TotalPurchaseDollars")
    return stripped.withColumn("GrossProfit", profit).withColumns(
        {
            "ProfitMargin": ieee_divide(F.col("GrossProfit"), F.col("TotalSalesDollars")) * 100,
            "StockTurnover": ieee_divide(F.col("TotalSalesQuantity"), F.col("TotalPurchaseQuantity")),
            "SalestoPurchaseRatio": ieee_divide(
                F.col("TotalSalesDollars"), F.col("TotalPurchaseDollars")
            ),
        }
    )


def profitable_products(clean: DataFrame) -> DataFrame:
    """Rows with positive profit, margin and units sold; the base of the product analyses.

    NULL or NaN in any of the three drops the row; +infinity margin passes.
    """
    def positive(c: str):
        col = F.col(c)
        return col.isNotNull() & ~F.isnan(col.cast("double")) & (col > 0)

    return clean.where(
        positive("GrossProfit") & positive("ProfitMargin") & positive("TotalSalesQuantity")
    )
