"""Vendor scoring, tiers, KPIs and statistics on a five-vendor frame with known results."""

import pytest
from pyspark.sql import functions as F

from cellarlens.operators import cleaning, insights, kpis, scoring
from cellarlens.plans.vendor import add_vendor_measures

COLUMNS = (
    "VendorNumber long, VendorName string, TotalPurchaseDollars double, TotalSalesDollars double, "
    "TotalSalesQty long, BeginInventory long, EndInventory long, MinPrice double, MaxPrice double"
)
# made-up vendor figures for the test: a loss, a vendor without sales, one without stock
ROWS = [
    (11, "Oak Hill", 800.0, 1000.0, 40, 10, 30, 5.0, 9.0),
    (12, "Pine Bay", 4500.0, 6000.0, 300, 80, 120, 2.0, 4.0),
    (13, "Elm Row", 700.0, 400.0, 16, 4, 12, 8.0, 8.0),
    (14, "Ash Lane", 50.0, 0.0, 0, 5, 5, 3.0, 13.0),
    (15, "Fir Point", 1500.0, 2000.0, 90, 0, 0, 6.0, 7.0),
]


@pytest.fixture(scope="module")
def clean(spark):
    return add_vendor_measures(spark.createDataFrame(ROWS, COLUMNS))


def by_vendor(df, column):
    return {r.VendorNumber: r[column] for r in df.select("VendorNumber", column).collect()}


def test_derived_measures(clean):
    assert by_vendor(clean, "GrossProfit") == {11: 200, 12: 1500, 13: -300, 14: -50, 15: 500}
    assert by_vendor(clean, "ProfitMargin") == {11: 20, 12: 25, 13: -75, 14: 0, 15: 25}
    assert by_vendor(clean, "StockTurnover") == {11: 2, 12: 3, 13: 2, 14: 0, 15: 0}
    assert by_vendor(clean, "InventoryChange") == {11: 20, 12: 40, 13: 8, 14: 0, 15: 0}
    assert by_vendor(clean, "PriceSpread") == {11: 4, 12: 2, 13: 0, 14: 10, 15: 1}


def test_scores_ranks_and_tiers(clean):
    scored = scoring.weighted_score(clean)
    assert by_vendor(scored, "RevenueScore")[15] == pytest.approx(100 / 3)
    assert by_vendor(scored, "ProfitMarginScore") == {11: 95, 12: 100, 13: 0, 14: 75, 15: 100}
    assert by_vendor(scored, "PriceStabilityScore") == {11: 60, 12: 80, 13: 100, 14: 0, 15: 90}
    overall = by_vendor(scored, "OverallScore")
    # 0.30 revenue + 0.25 margin + 0.20 turnover + 0.15 units + 0.10 price stability
    expected = {11: 50.083333, 12: 98.0, 13: 26.133333, 14: 18.75, 15: 48.5}
    assert overall == pytest.approx(expected, abs=1e-6)
    assert by_vendor(scored, "Rank") == {11: 2, 12: 1, 13: 4, 14: 5, 15: 3}
    tiers = scoring.segment_vendors(scored)
    # edges are the quartiles 26.13, 48.5 and 50.08; a score on an edge is in the lower tier
    assert by_vendor(tiers, "Segment") == {14: "D", 13: "D", 15: "C", 11: "B", 12: "A"}
    counts = {r.Segment: r.vendors for r in scoring.segment_counts(tiers, scoring.tier_labels(4)).collect()}
    assert counts == {"A": 1, "B": 1, "C": 1, "D": 2}


def test_custom_weights_need_every_component(clean):
    with pytest.raises(ValueError):
        scoring.weighted_score(clean, {"revenue": 1.0})


def test_kpis_and_profit_analysis(clean):
    k = kpis.kpi_summary(clean).first()
    assert (k.total_vendors, k.total_revenue, k.total_profit) == (5, 9400.0, 1850.0)
    assert k.avg_profit_margin == pytest.approx(-1.0) and k.avg_stock_turnover == pytest.approx(1.4)
    assert (k.top_performer, k.bottom_performer) == ("Pine Bay", "Elm Row")
    p = kpis.profit_analysis(clean).first()
    assert (p.profitable_vendors, p.unprofitable_vendors, p.profitable_pct) == (3, 2, 60.0)
    assert (p.avg_profit, p.max_profit, p.min_profit) == (370.0, 1500.0, -300.0)
    assert p.profit_std == pytest.approx(697.853853)
    roles = {r.role: r.VendorNumber for r in kpis.best_worst_vendor(clean).collect()}
    assert roles == {"best": 12, "worst": 13}


def test_empty_kpis(spark, clean):
    k = kpis.kpi_summary(clean.where("false")).first()
    assert (k.total_vendors, k.total_revenue, k.avg_profit_margin, k.top_performer) == (0, 0.0, None, "N/A")
    assert kpis.best_worst_vendor(clean.where("false")).count() == 0


def test_top_n_and_outliers(spark, clean):
    top = scoring.top_n(clean, "TotalSalesDollars", 3).orderBy("position").collect()
    assert [r.VendorNumber for r in top] == [12, 15, 11]
    values = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 12, 11, 100, 13])], "VendorNumber long, Value double")
    assert cleaning.remove_outliers(values, "Value", 2.0).count() == 5
    assert cleaning.remove_outliers(values, "Value", 1.5).count() == 4
    assert cleaning.remove_outliers(values, "Missing", 1.5).count() == 5


def test_market_share_counts_others_by_name(clean):
    rows = insights.market_share(clean, 3).orderBy("position").collect()
    assert [r.VendorName for r in rows] == ["Pine Bay", "Fir Point", "Oak Hill", "Others"]
    assert rows[-1].value == 400.0
    assert sum(r.share_pct for r in rows) == pytest.approx(100.0)


def test_dedup_keeps_first_raw_spelling(spark):
    df = spark.createDataFrame(
        [(1, "Beta  ", 5.0), (1, "Alpha", 5.0), (2, None, 1.0), (2, "Zed", 1.0)], "VendorNumber long, VendorName string, TotalSalesDollars double"
    )
    got = cleaning.dedup_first(df, "VendorNumber", [F.desc("TotalSalesDollars"), F.asc_nulls_last("VendorName")])
    assert {r.VendorNumber: r.VendorName for r in got.collect()} == {1: "Alpha", 2: "Zed"}


def test_aggregate_by_category_named_functions(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 10), ("a", float("nan"), 20), ("a", 3.0, None), (None, 5.0, 1), ("b", None, 2)],
        "k string, x double, y long",
    )
    out = {r.k: r for r in kpis.aggregate_by_category(df, "k", {"x": "sum", "y": "nunique"}).collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"].x, out["a"].y, out["b"].x) == (4.0, 2, 0.0)
    with pytest.raises(ValueError):
        kpis.aggregate_by_category(df, "k", {"x": "mode"})
