"""Checks on the raw exports before any rollup runs.

All checks of one table are counted in a single pass over it; for the brand check
it meets the price list's brands, which do not grow with the number of stores.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.expressions import strip_text
from cellarlens.plans.product import NUMBER

# Columns each raw export must carry for the two rollups.
REQUIRED_COLUMNS = {
    "purchases": ("VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "Quantity", "Dollars"),
    "store_sales": ("VendorNo", "Brand", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax"),
    "purchase_prices": ("Brand", "Price", "Volume", "VendorNumber"),
    "vendor_invoice": ("VendorNumber", "Freight"),
    "begin_inventory": ("VendorNumber", "onHand"),
    "end_inventory": ("VendorNumber", "onHand"),
}

VENDOR_COLUMN = {"store_sales": "VendorNo"}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("checked", T.LongType()),
        T.StructField("failing", T.LongType()),
    ]
)

# Checks whose failures make the rollups meaningless, so they stop the run.
BLOCKING_CHECKS = ("required_columns", "volume_not_numeric")


def _as_long(v) -> Column:
    return (v if isinstance(v, Column) else F.lit(v)).cast("long")


def _row(table: str, check: str, checked, failing) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        _as_long(checked).alias("checked"),
        _as_long(failing).alias("failing"),
    )


def raw_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, check) of the given tables: rows or columns examined and how many fail."""
    parts: list[DataFrame] = []
    prices = tables.get("purchase_prices")
    for name, df in tables.items():
        required = REQUIRED_COLUMNS[name]
        missing = [c for c in required if c not in df.columns]
        vendor = VENDOR_COLUMN.get(name, "VendorNumber")
        rows = F.count(F.lit(1))
        null_vendor = F.count_if(F.col(vendor).isNull()) if vendor in df.columns else rows
        checks = [
            _row(name, "required_columns", len(required), len(missing)),
            _row(name, "null_vendor", rows, null_vendor),
        ]
        if name == "purchase_prices" and "Volume" in df.columns:
            text = strip_text(F.col("Volume").cast("string"))
            bad = F.col("Volume").isNotNull() & ~text.rlike(NUMBER)
            checks.append(_row(name, "volume_not_numeric", rows, F.count_if(bad)))
        if name == "purchases" and {"Brand", "PurchasePrice"} <= set(df.columns) and (
            prices is not None and "Brand" in prices.columns
        ):
            listed = prices.select(F.col("Brand").alias("_listed")).distinct()
            df = df.join(listed, df["Brand"] == listed["_listed"], "left")
            priced = F.col("PurchasePrice") > 0
            unlisted = F.count_if(priced & F.col("_listed").isNull())
            checks.append(_row(name, "unlisted_brand", F.count_if(priced), unlisted))
        parts.append(df.agg(F.array(*checks).alias("c")).select(F.inline("c")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_usable(tables: Mapping[str, DataFrame]) -> None:
    """Stop a run whose exports lack columns or list volumes that are not numbers.

    Columns come from the schemas, so of all rows only the price list's are read.
    """
    lacking = {name: [c for c in REQUIRED_COLUMNS[name] if c not in df.columns] for name, df in tables.items()}
    lacking = {name: columns for name, columns in lacking.items() if columns}
    if lacking:
        raise ValueError(f"raw exports failed validation: required_columns missing: {lacking}")
    assert_valid(raw_validation({"purchase_prices": tables["purchase_prices"]}))


def assert_valid(report: DataFrame, checks=BLOCKING_CHECKS) -> None:
    """Raise if any blocking check has failing rows or columns."""
    bad = report.where(F.col("check_name").isin(*checks) & (F.col("failing") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.failing}" for r in bad)
        raise ValueError(f"raw exports failed validation: {detail}")
