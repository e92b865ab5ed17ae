"""Order proposals and brand profit over a few made-up rows worked out by hand."""

import datetime as dt

import pytest

from cellarlens.operators import replenishment, valuation


def at(year, month, day):
    return dt.datetime(year, month, day, 9)


RISK = "Store long, Brand long, on_hand long, daily_units double, lead_days double, short_units double"
LINES = "Store long, Brand long, PODate timestamp_ntz, ReceivingDate timestamp_ntz, PurchasePrice double, Quantity long, Dollars double"


def test_orders_count_on_transfers_and_goods_under_way(spark):
    risk = spark.createDataFrame(
        [
            (1, 10, 0, 1.5, 10.0, 15.0),  # gets 5 units of store 2 and 3 under way
            (2, 10, 5, 0.0, 10.0, 0.0),
            (3, 20, 4, 1.0, 5.0, 1.0),  # the order under way lasts exactly
            (4, 30, 0, 2.0, None, None),
            (5, 40, 0, 2.0, 3.0, 6.0),
        ],
        RISK,
    )
    purchases = spark.createDataFrame(
        [
            (1, 10, at(2024, 12, 30), None, 2.0, 3, 6.0),
            (1, 10, at(2025, 1, 1), None, 2.0, 50, 6.0),
            (1, 10, at(2024, 12, 1), at(2024, 12, 31), 2.0, 50, 6.0),
            (3, 20, at(2024, 12, 31), at(2025, 1, 1), 2.0, 1, 2.0),
        ],
        LINES,
    )
    prices = spark.createDataFrame([(10, 2.5, 7), (20, 1.0, 7), (30, 1.0, 7)], "Brand long, PurchasePrice double, VendorNumber long")
    orders = replenishment.order_proposals(risk, purchases, prices).collect()
    assert [tuple(r) for r in orders] == [(1, 10, 7, 8, 52, 2.5, 130.0)]
    missing = replenishment.unorderable(risk, prices).collect()
    assert {tuple(r) for r in missing} == {(4, 30, 2.0, True, False), (5, 40, 2.0, False, True)}
    assert replenishment.order_proposals(risk.limit(0), purchases, prices).count() == 0


def test_brand_profit(spark):
    stock = "Store long, Brand long, onHand long"
    begin = spark.createDataFrame([(1, 10, 4), (2, 10, 1), (1, 20, 3), (1, 30, 0)], stock)
    end = spark.createDataFrame([(1, 10, 6), (1, 40, 0)], stock)
    purchases = spark.createDataFrame(
        [
            (1, 10, at(2024, 2, 1), at(2024, 2, 9), 3.0, 5, None),
            (1, 10, at(2023, 12, 1), at(2023, 12, 9), 1.0, 9, 9.0),
            (1, 30, at(2024, 2, 1), None, 3.0, 5, 15.0),
        ],
        LINES,
    )
    sales = spark.createDataFrame(
        [(1, 10, 4, 40.0, 10.0, at(2024, 5, 1)), (1, 10, 1, None, 10.0, at(2024, 5, 1)), (1, 20, 1, 7.5, 7.5, at(2024, 12, 31)), (1, 50, 1, 7.5, 7.5, at(2025, 1, 1))],
        "Store long, Brand long, SalesQuantity long, SalesDollars double, SalesPrice double, SalesDate timestamp_ntz",
    )
    prices = spark.createDataFrame([(10, 2.0)], "Brand long, PurchasePrice double")
    got = {r.Brand: tuple(r)[1:] for r in valuation.brand_profit(begin, end, purchases, sales, prices).collect()}
    assert got == {
        # 5 units at 2.0, 5 received at 3.0; the 6 left are 5 at 3.0 and 1 at 1.0
        10: (10.0, 15.0, 16.0, 9.0, 50.0, 41.0, pytest.approx(82.0)),
        20: (None, 0.0, 0.0, None, 7.5, None, None),
        30: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        40: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }
