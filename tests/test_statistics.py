"""Profiles, correlations, cohort tests and report tables against plain NumPy or hand-worked values."""

import math

import numpy as np
import pytest

from cellarlens.operators import cleaning, insights, kpis, scoring
from cellarlens.plans import runs

INF = float("inf")


def student_t_upper(t, dof):
    """P(T > t) by summing the density over a fine grid."""
    x = np.linspace(t, t + 4000, 4_000_001)
    density = (1 + x**2 / dof) ** (-(dof + 1) / 2)
    total = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    return total * np.trapezoid(density, x)


@pytest.fixture(scope="module")
def cohorts(spark):
    """Made-up margins with ties, a null and an infinity."""
    rows = [("top", x) for x in (4.0, 9.0, 9.0, 14.0, 30.0, None)] + [("low", x) for x in (1.0, 2.0, 2.0, 3.0, 5.0, 8.0)]
    return spark.createDataFrame([*rows, ("flat", 3.0), ("flat", 3.0), ("one", 7.0)], "cohort string, x double")


@pytest.fixture(scope="module")
def vendors(spark):
    """Made-up scored vendors; two share a rank and two have no profit."""
    rows = [(1, "Ash", 90.0, 10.0, 11.1, 3.0, 70.0, 1, "A"), (2, "Bay", 50.0, -5.0, -10.0, 1.0, 40.0, 2, "B"), (3, "Cob", 60.0, 0.0, 0.0, 2.0, 40.0, 2, "B"), (4, "Dew", 0.0, 20.0, 0.0, 0.0, 5.0, 4, "D")]
    return spark.createDataFrame(
        rows,
        "VendorNumber long, VendorName string, TotalSalesDollars double, GrossProfit double, ProfitMargin double, "
        "StockTurnover double, OverallScore double, Rank long, Segment string",
    )


def test_headline_figures_and_tiers(vendors):
    r = kpis.executive_summary(vendors).first()
    assert (r.total_vendors, r.total_revenue, r.total_profit, r.top_performer, r.bottom_performer) == (4, 200.0, 25.0, "Dew", "Bay")
    assert (r.profitable_vendors, r.profitable_pct) == (2, 50.0)
    tiers = {r.Segment: tuple(r)[1:] for r in scoring.segment_summary(vendors, scoring.tier_labels(4)).collect()}
    assert tiers == {"A": (90.0, 10.0, 1), "B": (110.0, -5.0, 2), "C": (0.0, 0.0, 0), "D": (0.0, 20.0, 1)}
    board = scoring.score_leaderboard(vendors, 3).orderBy("position").collect()
    assert [(r.position, r.VendorNumber, r.Rank) for r in board] == [(1, 1, 1), (2, 3, 2), (3, 2, 2)]


def test_frequent_values_and_filled_gaps(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("a", "y"), ("b", None), (None, "z")], "VendorName string, Description string")
    top = {(r.column_name, r.position): (r.value, r.rows) for r in insights.top_value_counts(df, 2).collect()}
    assert top == {("VendorName", 1): ("a", 2), ("VendorName", 2): ("b", 2), ("Description", 1): ("x", 2), ("Description", 2): ("y", 1)}
    gaps = spark.createDataFrame([(None, float("nan"), None), (3, -INF, "t")], "n long, x double, t string")
    assert [tuple(r) for r in cleaning.fill_missing(gaps).collect()] == [(0, 0.0, None), (3, -INF, "t")]
    assert cleaning.drop_missing(gaps, "x").count() == cleaning.drop_missing(gaps, "t").count() == 1


def test_dashboard_tables_are_stored(spark, vendors):
    clean = vendors.withColumn("TotalSalesQty", vendors.VendorNumber)
    report = {r[0]: (r[1], r[2]) for r in runs.dashboard_tables(clean, top=2, share_of=2).collect()}
    for table, rows in report.values():
        assert spark.table(table).count() == rows > 0
    names = {table for table, _ in report.values()}
    top = next(n for n in names if "top" in n)
    assert [r.VendorNumber for r in spark.table(top).orderBy("position").collect()] == [1, 3]
