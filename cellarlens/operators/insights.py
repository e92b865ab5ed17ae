"""Product questions answered from the profitable product rows.

Every input here is a summary table (one row per product or per vendor), so the
aggregations are small; global scalars (totals, thresholds, cut points) are
computed once as one-row aggregates and used through scalar subqueries, which
Spark evaluates once and inlines into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.expressions import compact_amount, ieee_divide
from cellarlens.functions.quantiles import exact_quantiles, quantile_bin_labels, sorted_positions
from cellarlens.operators.rollups import money_sum
from cellarlens.operators.scoring import numbered_top

ORDER_SIZE_LABELS = ("Small", "Medium", "Large")


def round_half_even_2(c: Column) -> Column:
    """Round to 2 places as binary doubles do: rint(x * 100) / 100 (1.015 gives 1.01)."""
    return F.rint(c * 100) / 100


def brand_performance(profitable: DataFrame) -> DataFrame:
    """Total sales and plain mean margin per product description (NULL descriptions dropped)."""
    return (
        profitable.where(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(
            money_sum("TotalSalesDollars").alias("TotalSalesDollars"),
            F.avg("ProfitMargin").alias("ProfitMargin"),
        )
    )


def promotion_candidates(
    brands: DataFrame, sales_quantile: float = 0.15, margin_quantile: float = 0.85
) -> DataFrame:
    """Descriptions with sales at or under the low cut and margin at or over the high cut.

    Both cuts are exact quantiles over all brand rows, interpolated linearly.
    """
    low = exact_quantiles(brands, "TotalSalesDollars", [sales_quantile], ["low_sales"])
    high = exact_quantiles(brands, "ProfitMargin", [margin_quantile], ["high_margin"])
    low_sales = low.select("low_sales").scalar()
    high_margin = high.select("high_margin").scalar()
    return brands.where(
        (F.col("TotalSalesDollars") <= low_sales) & (F.col("ProfitMargin") >= high_margin)
    ).select(
        "Description",
        "TotalSalesDollars",
        "ProfitMargin",
        low_sales.alias("low_sales"),
        high_margin.alias("high_margin"),
    )


def vendor_totals(profitable: DataFrame) -> DataFrame:
    """Purchase dollars, gross profit and sales dollars per vendor name (numbers sharing a name merge)."""
    return (
        profitable.where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(
            money_sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
            money_sum("GrossProfit").alias("GrossProfit"),
            money_sum("TotalSalesDollars").alias("TotalSalesDollars"),
        )
    )


def purchase_contribution(totals: DataFrame) -> DataFrame:
    """Each vendor's share of all purchase dollars, with every figure rounded to 2 places.

    ``position`` orders vendors by unrounded share, descending, ties to name.
    """
    grand_total = totals.agg(money_sum("TotalPurchaseDollars")).scalar()
    share = F.col("TotalPurchaseDollars") / grand_total * 100
    with_share = totals.withColumn("_share", share)
    positioned = sorted_positions(with_share, "_share", ["VendorName"], descending=True)
    return positioned.select(
        "position",
        "VendorName",
        round_half_even_2(F.col("TotalPurchaseDollars")).alias("TotalPurchaseDollars"),
        round_half_even_2(F.col("GrossProfit")).alias("GrossProfit"),
        round_half_even_2(F.col("TotalSalesDollars")).alias("TotalSalesDollars"),
        round_half_even_2(F.col("_share")).alias("PurchaseContributionPct"),
    )


def pareto_cumulative(contribution: DataFrame, n: int = 10) -> DataFrame:
    """Running total of the rounded shares of the top ``n`` vendors, in share order."""
    top = contribution.where(F.col("position") <= n)
    running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.select(
        "position",
        "VendorName",
        "PurchaseContributionPct",
        F.sum("PurchaseContributionPct").over(running).alias("CumulativeContributionPct"),
    )


def procurement_concentration(contribution: DataFrame, n: int = 10) -> DataFrame:
    """The top ``n`` rounded shares plus 'Other Vendors' = 100 minus their total."""
    top = contribution.where(F.col("position") <= n).select(
        "position", "VendorName", "PurchaseContributionPct"
    )
    rest = top.agg(
        F.lit(n + 1).cast("long").alias("position"),
        F.lit("Other Vendors").alias("VendorName"),
        (F.lit(100.0) - F.coalesce(F.sum("PurchaseContributionPct"), F.lit(0.0))).alias(
            "PurchaseContributionPct"
        ),
    )
    return top.unionByName(rest)


def exclude_top_vendors(clean: DataFrame, n: int = 8, metric: str = "TotalSalesDollars") -> DataFrame:
    """Vendor rows whose name is not a name of the top ``n`` vendors by ``metric``.

    Names compare exactly, so a small vendor sharing a top vendor's name is
    excluded too. The top list has at most ``n`` rows, so it is broadcast.
    """
    top_names = (
        clean.orderBy(F.desc_nulls_last(metric), F.asc("VendorNumber"))
        .limit(n)
        .select(F.col("VendorName").alias("_top_name"))
    )
    return clean.join(
        F.broadcast(top_names), clean["VendorName"].eqNullSafe(top_names["_top_name"]), "left_anti"
    )


def market_share(clean: DataFrame, n: int = 8, metric: str = "TotalSalesDollars") -> DataFrame:
    """Top ``n`` vendors plus 'Others' (the rest, by name), each as a percent of the n + 1 values."""
    top = numbered_top(clean, [F.desc_nulls_last(metric), F.asc("VendorNumber")], n).select(
        "position", "VendorName", F.col(metric).cast("double").alias("value")
    )
    others = exclude_top_vendors(clean, n, metric).agg(
        F.lit(n + 1).cast("long").alias("position"),
        F.lit("Others").alias("VendorName"),
        F.coalesce(money_sum(metric), F.lit(0.0)).alias("value"),
    )
    rows = top.unionByName(others)
    total = rows.agg(F.sum("value")).scalar()
    return rows.withColumn("share_pct", F.col("value") / total * 100)


def top_groups_by_sales(profitable: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` vendor names and product descriptions by summed sales, with amount labels."""
    parts = []
    for dimension, key in (("vendor", "VendorName"), ("brand", "Description")):
        sums = (
            profitable.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("name"))
            .agg(money_sum("TotalSalesDollars").alias("sales"))
        )
        top = numbered_top(sums, [F.desc("sales"), F.asc("name")], n)
        parts.append(top.select(F.lit(dimension).alias("dimension"), "position", "name", "sales"))
    return parts[0].unionByName(parts[1]).withColumn("label", compact_amount(F.col("sales")))


def top_value_counts(profitable: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent VendorName and Description values, ties to the value."""
    parts = []
    for column in ("VendorName", "Description"):
        counts = (
            profitable.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        top = numbered_top(counts, [F.desc("rows"), F.asc("value")], n)
        parts.append(top.select(F.lit(column).alias("column_name"), "position", "value", "rows"))
    return parts[0].unionByName(parts[1])


def low_turnover_vendors(profitable: DataFrame, n: int = 10) -> DataFrame:
    """Vendor names with the lowest mean turnover over their rows with turnover below 1."""
    slow = (
        profitable.where((F.col("StockTurnover") < 1) & F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(F.avg("StockTurnover").alias("StockTurnover"))
    )
    return numbered_top(slow, [F.asc("StockTurnover"), F.asc("VendorName")], n).select(
        "position", "VendorName", "StockTurnover"
    )


def order_size_buckets(profitable: DataFrame) -> DataFrame:
    """Small, Medium or Large by exact tercile of units bought (edge values take the lower label)."""
    return quantile_bin_labels(profitable, "TotalPurchaseQuantity", ORDER_SIZE_LABELS, "OrderSize")


def with_unit_purchase_price(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "UnitPurchasePrice", ieee_divide(F.col("TotalPurchaseDollars"), F.col("TotalPurchaseQuantity"))
    )


def bulk_purchase_effect(bucketed: DataFrame) -> DataFrame:
    """Rows and plain mean unit purchase price per order-size tercile."""
    return (
        with_unit_purchase_price(bucketed)
        .groupBy("OrderSize")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("UnitPurchasePrice").alias("UnitPurchasePrice"),
        )
    )


def unsold_capital(profitable: DataFrame, n: int = 10) -> DataFrame:
    """Capital in unsold stock: the total (position 0) and the ``n`` vendors holding most.

    Per row (units bought - units sold) x unit cost; negatives offset positives.
    """
    valued = profitable.withColumn(
        "_unsold",
        (F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")) * F.col("PurchasePrice"),
    )
    total = valued.agg(
        F.lit(0).cast("long").alias("position"),
        F.lit("(total)").alias("VendorName"),
        money_sum("_unsold").alias("value"),
    )
    per_vendor = (
        valued.where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(money_sum("_unsold").alias("value"))
    )
    top = numbered_top(per_vendor, [F.desc("value"), F.asc("VendorName")], n).select(
        "position", "VendorName", "value"
    )
    return total.unionByName(top).withColumn("label", compact_amount(F.col("value")))


def amount_labels(clean: DataFrame) -> DataFrame:
    """Compact dollar label of every product row's sales."""
    return clean.select(
        "VendorNumber",
        "Brand",
        "PurchasePrice",
        F.col("TotalSalesDollars").alias("amount"),
        compact_amount(F.col("TotalSalesDollars")).alias("label"),
    )


def quantile_cohorts(profitable: DataFrame, column: str = "TotalSalesDollars") -> DataFrame:
    """Top cohort (sales at or above the 75th percentile) and low cohort (at or below the 25th).

    Members are product rows with their margin; a row sits in both cohorts when the
    two cut points coincide at its value.
    """
    cuts = exact_quantiles(profitable, column, [0.25, 0.75], ["q25", "q75"]).select(
        F.struct("q25", "q75")
    ).scalar()
    x = F.col(column)
    labels = F.array_compact(
        F.array(
            F.when(x >= cuts["q75"], F.lit("top")),
            F.when(x <= cuts["q25"], F.lit("low")),
        )
    )
    return (
        profitable.where(F.col("ProfitMargin").isNotNull())
        .select(F.explode(labels).alias("cohort"), "VendorNumber", "Brand", "PurchasePrice", "ProfitMargin")
    )


def path_reconciliation(vendor_clean: DataFrame, product_clean: DataFrame) -> DataFrame:
    """Vendor-path purchase and sales totals next to the same totals summed over products."""
    v = vendor_clean.select(
        "VendorNumber",
        F.col("TotalPurchaseDollars").alias("vendor_purchase_dollars"),
        F.col("TotalSalesDollars").alias("vendor_sales_dollars"),
    )
    p = product_clean.groupBy("VendorNumber").agg(
        money_sum("TotalPurchaseDollars").alias("product_purchase_dollars"),
        money_sum("TotalSalesDollars").alias("product_sales_dollars"),
    )
    joined = v.join(p, "VendorNumber", "full")
    return joined.select(
        "VendorNumber",
        "vendor_purchase_dollars",
        "product_purchase_dollars",
        (F.col("product_purchase_dollars") - F.col("vendor_purchase_dollars")).alias("purchase_gap"),
        "vendor_sales_dollars",
        "product_sales_dollars",
        (F.col("product_sales_dollars") - F.col("vendor_sales_dollars")).alias("sales_gap"),
    )


def brand_price_changes(purchases: DataFrame) -> DataFrame:
    """Vendor and brand pairs bought at more than one positive unit cost during the year.

    Per pair: how many distinct costs, the cost on the earliest and on the latest
    order date (ties on a date go to the lower cost first and the higher cost
    last), the change in percent, and units and dollars bought. One grouped pass
    over the purchase lines, partially aggregated before the shuffle.
    """
    priced = purchases.where(F.col("PurchasePrice") > 0)
    grouped = priced.groupBy("VendorNumber", "Brand").agg(
        F.count_distinct("PurchasePrice").alias("prices"),
        F.min_by("PurchasePrice", F.struct("PODate", "PurchasePrice")).alias("first_price"),
        F.max_by("PurchasePrice", F.struct("PODate", "PurchasePrice")).alias("last_price"),
        F.sum("Quantity").cast("long").alias("units"),
        money_sum("Dollars").alias("dollars"),
    )
    return grouped.where(F.col("prices") > 1).withColumn(
        "change_pct", (F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100
    )
