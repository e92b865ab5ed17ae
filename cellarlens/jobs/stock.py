"""Jobs over stock per store and brand, each reading the raw exports from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import demand, replenishment, stock, valuation
from cellarlens.session import ship_package
from cellarlens.sources.catalog import store_table, stored_result
from cellarlens.sources.tables import RawTables


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost or unrecorded goods of 2024."""
    t = RawTables(spark, data_dir)
    return stock.stock_reconciliation(t.begin_inventory, t.end_inventory, t.purchases, t.sales, t.price_list)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and age of the stock at the end of 2024."""
    t = RawTables(spark, data_dir)
    return stock.stock_ageing(t.end_inventory, t.purchases, t.price_list)


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands that stores will run out of, from the last 90 days of 2024."""
    t = RawTables(spark, data_dir)
    return stock.stockout_risk(t.end_inventory, t.sales, t.purchases)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that stores can send each other at the end of 2024 so that fewer run out."""
    t = RawTables(spark, data_dir)
    return stock.stock_transfers(t.end_inventory, t.sales, t.purchases)


def order_proposals(spark: SparkSession, data_dir: str, table: str = "order_proposals") -> DataFrame:
    """Purchase orders that stores need at the end of 2024, for 30 days beyond their delivery.

    Stored as ``table``. Places that sell a brand which can't be ordered go to ``<table>_open``, and
    the stock report that both come from to ``<table>_stock``. A rerun replaces all three.
    """
    t = RawTables(spark, data_dir)
    risk = stored_result(stock.stockout_risk(t.end_inventory, t.sales, t.purchases), f"{table}_stock")
    store_table(replenishment.unorderable(risk, t.price_list), f"{table}_open")
    return stored_result(replenishment.order_proposals(risk, t.purchases, t.price_list), table)


def brand_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every brand earned in 2024 after the cost of the goods sold."""
    t = RawTables(spark, data_dir)
    return valuation.brand_profit(t.begin_inventory, t.end_inventory, t.purchases, t.sales, t.price_list)


def intermittent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily units of every store and brand, from the sales of 2024."""
    return demand.intermittent_demand(RawTables(spark, data_dir).sales)


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks of 2024 in which a brand's demand moved to a new level."""
    ship_package(spark)
    return demand.demand_shifts(RawTables(spark, data_dir).sales)
