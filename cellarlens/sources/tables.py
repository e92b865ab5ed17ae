"""Reading the retailer's raw exports.

The six exports are stored as one Parquet dataset each (a file or a folder of
part files) under a data folder. Readers select only the columns a job needs so
that Parquet scans prune the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

PURCHASES = "purchases"
SALES = "store_sales"
INVOICES = "vendor_invoice"
BEGIN_INVENTORY = "begin_inventory"
END_INVENTORY = "end_inventory"
PRICE_LIST = "purchase_prices"

RAW_TABLES = (PURCHASES, SALES, INVOICES, BEGIN_INVENTORY, END_INVENTORY, PRICE_LIST)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One raw export as a DataFrame, optionally narrowed to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


class RawTables:
    """The six raw exports of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def purchases(self) -> DataFrame:
        return self[PURCHASES]

    @property
    def sales(self) -> DataFrame:
        return self[SALES]

    @property
    def invoices(self) -> DataFrame:
        return self[INVOICES]

    @property
    def begin_inventory(self) -> DataFrame:
        return self[BEGIN_INVENTORY]

    @property
    def end_inventory(self) -> DataFrame:
        return self[END_INVENTORY]

    @property
    def price_list(self) -> DataFrame:
        return self[PRICE_LIST]
