"""Stock reports and landed margins over a few rows worked out by hand."""

import datetime as dt

import pytest

from cellarlens.operators import orders, stock


def at(year, month, day):
    return dt.datetime(year, month, day, 13, 30)


@pytest.fixture(scope="module")
def exports(spark):
    """Made-up exports of three stores; one order arrives after the year, one not at all."""
    purchases = spark.createDataFrame(
        [
            (1, 10, at(2024, 3, 1), at(2024, 3, 11), 2.0, 4),
            (1, 10, at(2024, 12, 1), at(2024, 12, 21), 3.0, 2),
            (1, 10, at(2024, 12, 28), at(2025, 1, 9), 3.0, 9),
            (1, 20, at(2024, 12, 30), None, 1.0, 6),
        ],
        "Store long, Brand long, PODate timestamp_ntz, ReceivingDate timestamp_ntz, PurchasePrice double, Quantity long",
    )
    sales = spark.createDataFrame(
        [(1, 10, 3, at(2024, 12, 1)), (1, 10, -1, at(2024, 12, 2)), (2, 10, 1, at(2024, 1, 5)), (3, 10, 5, at(2024, 12, 10))],
        "Store long, Brand long, SalesQuantity long, SalesDate timestamp_ntz",
    )
    snapshot = "Store long, Brand long, onHand long"
    return {
        "purchases": purchases,
        "sales": sales,
        "begin": spark.createDataFrame([(1, 10, 5)], snapshot),
        "end": spark.createDataFrame([(1, 10, 7), (1, 20, 0)], snapshot),
        "prices": spark.createDataFrame([(10, 2.5)], "Brand long, PurchasePrice double"),
    }


def test_stock_reconciliation(exports):
    e = exports
    rows = stock.stock_reconciliation(e["begin"], e["end"], e["purchases"], e["sales"], e["prices"]).collect()
    assert {tuple(r) for r in rows} == {
        (1, 10, 5, 6, 2, 9, 7, -2, -5.0),
        (1, 20, 0, 0, 0, 0, 0, 0, None),
        (2, 10, 0, 0, 1, -1, 0, 1, 2.5),
        (3, 10, 0, 0, 5, -5, 0, 5, 12.5),
    }


def test_stock_ageing_uses_newest_receipts_first(exports):
    rows = stock.stock_ageing(exports["end"], exports["purchases"], exports["prices"]).collect()
    assert {tuple(r) for r in rows} == {
        (1, 10, dt.date(2024, 12, 21), 3.0, 2, 6.0, 10),
        (1, 10, dt.date(2024, 3, 11), 2.0, 4, 8.0, 295),
        (1, 10, None, 2.5, 1, 2.5, None),
    }


def test_stock_ageing_counts_the_last_receipt_in_part(exports, spark):
    end = spark.createDataFrame([(1, 10, 3), (9, 99, 2)], "Store long, Brand long, onHand long")
    rows = stock.stock_ageing(end, exports["purchases"], exports["prices"]).collect()
    assert {(r.Store, r.received_on, r.units, r.unit_cost) for r in rows} == {
        (1, dt.date(2024, 12, 21), 2, 3.0),
        (1, dt.date(2024, 3, 11), 1, 2.0),
        (9, None, 2, None),
    }


def test_stockout_risk(exports):
    rows = stock.stockout_risk(exports["end"], exports["sales"], exports["purchases"], dt.date(2024, 12, 10), 10)
    assert {tuple(r) for r in rows.collect()} == {
        (1, 10, 7, 0.2, 14.0, 35.0, 0.0),
        (1, 20, 0, 0.0, None, None, None),
        (3, 10, 0, 0.5, 14.0, 0.0, 7.0),
    }


def test_landed_margin(spark):
    purchases = spark.createDataFrame(
        [
            (1, 10, 501, 3.0, 10, 30.0),
            (1, 20, 501, 5.0, 2, None),
            (1, 10, 502, 0.0, 5, 0.0),
            (1, 30, 502, 0.0, 0, 0.0),
            (2, 10, 503, 7.0, 1, 7.0),
        ],
        "VendorNumber long, Brand long, PONumber long, PurchasePrice double, Quantity long, Dollars double",
    )
    invoices = spark.createDataFrame([(501, 4.0), (501, 4.0), (502, 2.0), (600, 9.0)], "PONumber long, Freight double")
    sales = spark.createDataFrame(
        [(1, 10, 10, 50.0), (1, 10, 3, None)], "VendorNo long, Brand long, SalesQuantity long, SalesDollars double"
    )
    got = {(r.VendorNumber, r.Brand): tuple(r)[2:] for r in orders.landed_margin(purchases, invoices, sales).collect()}
    assert got[1, 10] == pytest.approx((15, 30.0, 4.0, 34 / 15, 10, 50.0, (50 - 340 / 15) * 2))
    assert got[1, 20] == (2, 10.0, 1.0, 5.5, 0, 0.0, None)
    assert got[1, 30] == (0, 0.0, 1.0, None, 0, 0.0, None)
    assert got[2, 10] == (1, 7.0, 0.0, 7.0, 0, 0.0, None)
