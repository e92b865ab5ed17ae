"""Product analyses over four product rows worked out by hand."""

import pytest

from cellarlens.operators import insights


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up product rows: two vendors with names, one without, one description sold twice."""
    return spark.createDataFrame(
        [
            (1, "Acorn", 10, "Red", 2.0, 10, 20.0, 8, 40.0, 20.0, 50.0, 0.8),
            (1, "Acorn", 20, "White", 5.0, 20, 100.0, 10, 125.0, 25.0, 20.0, 0.5),
            (2, "Birch", 30, "Rye", 1.0, 30, 30.0, 33, 60.0, 30.0, 50.0, 1.1),
            (3, None, 40, "Red", 10.0, 5, 50.0, 4, 200.0, 150.0, 75.0, 0.8),
        ],
        "VendorNumber long, VendorName string, Brand long, Description string, PurchasePrice double, "
        "TotalPurchaseQuantity long, TotalPurchaseDollars double, TotalSalesQuantity long, TotalSalesDollars double, "
        "GrossProfit double, ProfitMargin double, StockTurnover double",
    )


def test_brands_and_promotion_candidates(rows):
    brands = insights.brand_performance(rows)
    assert {tuple(r) for r in brands.collect()} == {("Red", 240.0, 62.5), ("White", 125.0, 20.0), ("Rye", 60.0, 50.0)}
    # medians: 125 dollars and a margin of 50
    assert [tuple(r) for r in insights.promotion_candidates(brands, 0.5, 0.5).collect()] == [("Rye", 60.0, 50.0, 125.0, 50.0)]
    assert insights.promotion_candidates(brands).count() == 0


def test_purchase_shares(rows):
    shares = insights.purchase_contribution(insights.vendor_totals(rows))
    assert [tuple(r) for r in shares.orderBy("position").collect()] == [
        (1, "Acorn", 120.0, 45.0, 165.0, 80.0),
        (2, "Birch", 30.0, 30.0, 60.0, 20.0),
    ]
    running = insights.pareto_cumulative(shares, 2).orderBy("position").collect()
    assert [r.CumulativeContributionPct for r in running] == [80.0, 100.0]
    top = insights.procurement_concentration(shares, 1).orderBy("position").collect()
    assert [tuple(r) for r in top] == [(1, "Acorn", 80.0), (2, "Other Vendors", 20.0)]


def test_top_groups_and_slow_vendors(rows):
    top = {r.dimension: (r.name, r.sales) for r in insights.top_groups_by_sales(rows, 1).collect()}
    assert top == {"vendor": ("Acorn", 165.0), "brand": ("Red", 240.0)}
    assert [r.VendorName for r in insights.low_turnover_vendors(rows).collect()] == ["Acorn"]


def test_order_sizes_and_unit_prices(rows):
    sized = insights.order_size_buckets(rows)
    assert {r.Brand: r.OrderSize for r in sized.collect()} == {40: "Small", 10: "Small", 20: "Medium", 30: "Large"}
    effect = {r.OrderSize: (r.rows, r.UnitPurchasePrice) for r in insights.bulk_purchase_effect(sized).collect()}
    assert effect == {"Small": (2, 6.0), "Medium": (1, 5.0), "Large": (1, 1.0)}


def test_unsold_capital_offsets_oversold_stock(rows):
    got = insights.unsold_capital(rows, 1).orderBy("position").collect()
    assert [(r.position, r.VendorName, r.value) for r in got] == [(0, "(total)", 61.0), (1, "Acorn", 54.0)]


def test_sales_cohorts(rows):
    # quartiles of sales: 55 and 143.75
    assert {(r.cohort, r.Brand) for r in insights.quantile_cohorts(rows).collect()} == {("top", 40), ("low", 10)}
