"""Headline vendor figures: KPIs, best and worst vendor, profit analysis, grouped rollups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.quantiles import exact_quantiles
from cellarlens.operators.rollups import money_sum


def _best_order() -> Column:
    """Larger GrossProfit first; ties to larger sales, then smaller vendor number."""
    return F.when(
        F.col("GrossProfit").isNotNull(),
        F.struct(F.col("GrossProfit"), F.col("TotalSalesDollars"), -F.col("VendorNumber")),
    )


def _worst_order() -> Column:
    """Smaller GrossProfit first; ties to larger sales, then smaller vendor number."""
    return F.when(
        F.col("GrossProfit").isNotNull(),
        F.struct(F.col("GrossProfit"), -F.col("TotalSalesDollars"), F.col("VendorNumber")),
    )


def _kpi_columns(missing_name: str | None) -> list[Column]:
    name_default = F.lit(missing_name) if missing_name is not None else F.lit(None).cast("string")
    return [
        F.count(F.lit(1)).alias("total_vendors"),
        F.coalesce(money_sum("TotalSalesDollars"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(money_sum("GrossProfit"), F.lit(0.0)).alias("total_profit"),
        F.avg("ProfitMargin").alias("avg_profit_margin"),
        F.avg("StockTurnover").alias("avg_stock_turnover"),
        F.coalesce(F.max_by("VendorName", _best_order()), name_default).alias("top_performer"),
        F.coalesce(F.min_by("VendorName", _worst_order()), name_default).alias("bottom_performer"),
    ]


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Vendor count, revenue, profit, mean margin and turnover, best and worst vendor.

    One pass over the vendor summary. Empty input gives zero counts and sums, NULL
    means and 'N/A' names.
    """
    return clean.agg(*_kpi_columns("N/A"))


def best_worst_vendor(clean: DataFrame) -> DataFrame:
    """Rows 'best' and 'worst' by GrossProfit with a fixed tie rule; none for empty input."""
    row = F.struct("VendorNumber", "VendorName", "GrossProfit")
    picked = clean.agg(
        F.max_by(row, _best_order()).alias("best"), F.min_by(row, _worst_order()).alias("worst")
    )
    long = picked.select(
        F.explode(
            F.array(
                F.struct(F.lit("best").alias("role"), F.col("best").alias("v")),
                F.struct(F.lit("worst").alias("role"), F.col("worst").alias("v")),
            )
        ).alias("r")
    )
    return long.where(F.col("r.v").isNotNull()).select(
        F.col("r.role").alias("role"),
        F.col("r.v.VendorNumber").alias("VendorNumber"),
        F.col("r.v.VendorName").alias("VendorName"),
        F.col("r.v.GrossProfit").alias("GrossProfit"),
    )


def _profit_columns() -> list[Column]:
    gp = F.col("GrossProfit")
    return [
        F.count_if(gp > 0).alias("profitable_vendors"),
        F.count_if(gp <= 0).alias("unprofitable_vendors"),
        F.try_divide(F.count_if(gp > 0) * 100.0, F.count(F.lit(1))).alias("profitable_pct"),
    ]


def profit_analysis(clean: DataFrame) -> DataFrame:
    """Profitable and unprofitable counts, profitable percent, and profit statistics."""
    if "GrossProfit" not in clean.columns:
        raise ValueError("profit analysis needs a GrossProfit column")
    gp = F.col("GrossProfit")
    return clean.agg(
        *_profit_columns(),
        money_sum("GrossProfit").alias("total_profit"),
        F.avg(gp).alias("avg_profit"),
        F.max(gp).alias("max_profit"),
        F.min(gp).alias("min_profit"),
        F.stddev_samp(gp).alias("profit_std"),
    )


def executive_summary(clean: DataFrame) -> DataFrame:
    """The headline figures in one row: the seven KPIs plus profitable counts and share."""
    return clean.agg(*_kpi_columns(None), *_profit_columns())


_SIMPLE_AGGREGATES = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "prod": F.product,
    "nunique": F.count_distinct,
}

AGGREGATE_FUNCTIONS = ("sum", "size", "first", "last", "median", *_SIMPLE_AGGREGATES)


def _named_aggregate(func: str, column: str, dtype: T.DataType, order_col: str | None) -> Column:
    c = F.col(column)
    if func == "sum":
        zero = F.lit(0).cast("long" if isinstance(dtype, T.IntegralType) else "double")
        return F.coalesce(F.sum(c), zero)
    if func in _SIMPLE_AGGREGATES:
        return _SIMPLE_AGGREGATES[func](c)
    if func == "size":
        return F.count(F.lit(1))
    if func in ("first", "last"):
        if order_col is None:
            raise ValueError(f"'{func}' needs an order column")
        kept = F.when(c.isNotNull(), F.col(order_col))
        return F.min_by(c, kept) if func == "first" else F.max_by(c, kept)
    raise ValueError(
        f"unsupported aggregate function {func!r}; use one of {sorted(AGGREGATE_FUNCTIONS)}"
    )


def aggregate_by_category(
    df: DataFrame,
    group_col: str,
    agg_cols: Mapping[str, str],
    order_col: str | None = None,
) -> DataFrame:
    """Group by ``group_col`` and apply one named function per measure, keeping its name.

    Rows with a NULL key are dropped and NaN counts as missing. Functions: sum (0
    when there is nothing to add), mean, median (interpolated), min, max, count
    (non-null values), size (rows), nunique (distinct non-null values), std and
    var (sample), prod, and first and last (by ``order_col``, non-null values
    only). Any other name fails before a job runs.
    """
    prepared = df.where(F.col(group_col).isNotNull())
    for column in agg_cols:
        if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
            prepared = prepared.withColumn(
                column, F.when(~F.isnan(column), F.col(column))
            )
    unknown = set(agg_cols.values()) - set(AGGREGATE_FUNCTIONS)
    if unknown:
        raise ValueError(
            f"unsupported aggregate function {sorted(unknown)}; use one of {sorted(AGGREGATE_FUNCTIONS)}"
        )
    aggs = [
        _named_aggregate(f, c, df.schema[c].dataType, order_col).alias(c)
        for c, f in agg_cols.items()
        if f != "median"
    ]
    out = prepared.groupBy(group_col).agg(*aggs) if aggs else prepared.select(group_col).distinct()
    # Medians come from the distributed exact quantile job, one join per measure.
    for c, f in agg_cols.items():
        if f == "median":
            med = exact_quantiles(prepared, c, [0.5], [c], [group_col]).drop("n")
            out = out.join(med, group_col, "left")
    return out.select(group_col, *agg_cols)
