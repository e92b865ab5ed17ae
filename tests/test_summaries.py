"""The vendor and product summaries and order reports over a few rows worked out by hand."""

import datetime as dt

import pytest

from cellarlens.operators import orders
from cellarlens.plans import product, validation, vendor
from cellarlens.sources import files


@pytest.fixture(scope="module")
def exports(spark):
    """Made-up exports: vendor 1 under two spellings, brand 20 at two costs, brand 99 unlisted."""
    day = lambda m, d: dt.datetime(2024, m, d)
    purchases = spark.createDataFrame(
        [
            (1, "Acorn ", 10, "Red", "750mL", 2.0, 5, 10.0, 501, day(3, 1), day(4, 1)),
            (1, "Acorn", 20, "White", "750mL", 3.0, 2, 6.0, 501, day(3, 2), day(4, 1)),
            (1, "Acorn", 20, "White", "750mL", 4.0, 1, 4.0, 502, day(12, 30), dt.datetime(2025, 1, 9)),
            (2, "Birch", 99, "Gone", "1L", 1.0, 1, 1.0, 503, None, None),
            (2, "Birch", 30, "Rye", "1L", 0.0, 7, None, 504, day(12, 31), None),
        ],
        "VendorNumber long, VendorName string, Brand long, Description string, Size string, PurchasePrice double, "
        "Quantity long, Dollars double, PONumber long, ReceivingDate timestamp_ntz, PayDate timestamp_ntz",
    )
    sales = spark.createDataFrame(
        [(1, 10, 3, 15.0, 5.0, 0.5), (1, 20, 2, 9.0, 4.5, None), (1, 20, -1, None, 4.5, 0.2)],
        "VendorNo long, Brand long, SalesQuantity long, SalesDollars double, SalesPrice double, ExciseTax double",
    )
    invoices = spark.createDataFrame(
        [(1, 501, 7, 16.5, 1.25), (1, 501, 7, 16.5, 1.25), (3, 600, 1, 2.0, None)],
        "VendorNumber long, PONumber long, Quantity long, Dollars double, Freight double",
    )
    prices = spark.createDataFrame(
        [(10, "Red", 5.0, " 750", 1), (20, "White", 7.0, "750.0", 1), (30, "Rye", 9.0, None, 2)],
        "Brand long, Description string, Price double, Volume string, VendorNumber long",
    )
    stock = lambda n: spark.createDataFrame([(1, 10, n), (None, 10, 5)], "VendorNumber long, Brand long, onHand long")
    return {"purchases": purchases, "sales": sales, "invoices": invoices, "prices": prices, "begin": stock(4), "end": stock(6)}


def test_product_summary(exports):
    rows = product.product_summary(exports["purchases"], exports["sales"], exports["invoices"], exports["prices"])
    got = {(r.Brand, r.PurchasePrice): r for r in rows.collect()}
    assert set(got) == {(10, 2.0), (20, 3.0), (20, 4.0)}
    red = got[10, 2.0]
    assert (red.TotalPurchaseQuantity, red.TotalPurchaseDollars, red.TotalSalesQuantity) == (5, 10.0, 3)
    white = got[20, 4.0]
    assert (white.TotalSalesDollars, white.TotalSalesPrice, white.TotalExciseTax) == (9.0, 9.0, 0.2)
    assert {r.FreightCost for r in got.values()} == {2.5}


def test_product_measures_and_profitable_rows(exports):
    summary = product.product_summary(exports["purchases"], exports["sales"], exports["invoices"], exports["prices"])
    clean = product.product_summary_clean(summary)
    got = {(r.Brand, r.PurchasePrice): r for r in clean.collect()}
    red = got[10, 2.0]
    assert (red.GrossProfit, red.ProfitMargin) == pytest.approx((5.0, 100 / 3))
    assert (red.StockTurnover, red.SalestoPurchaseRatio, red.Volume) == pytest.approx((0.6, 1.5, 750.0))
    assert {r.VendorName for r in got.values()} == {"Acorn"}
    assert {(r.Brand, r.PurchasePrice) for r in product.profitable_products(clean).collect()} == set(got)


def test_vendor_summary(exports):
    e = exports
    rows = vendor.vendor_summary(e["purchases"], e["sales"], e["begin"], e["end"], e["prices"])
    got = {(r.VendorNumber, r.VendorName): r for r in rows.collect()}
    assert set(got) == {(1, "Acorn "), (1, "Acorn"), (2, "Birch")}
    acorn = got[1, "Acorn"]
    assert (acorn.TotalPurchaseDollars, acorn.TotalPurchaseQty, acorn.TotalSalesDollars) == (10.0, 3, 24.0)
    assert (acorn.BeginInventory, acorn.EndInventory, acorn.MinPrice, acorn.MaxPrice) == (4, 6, 5.0, 7.0)
    assert got[2, "Birch"].TotalSalesDollars == 0
    clean = vendor.vendor_summary_clean(rows)
    assert {r.VendorNumber: r.TotalPurchaseDollars for r in clean.collect()} == {1: 10.0, 2: 1.0}


@pytest.mark.parametrize("text,value", [(" 750 ", 750.0), ("1.5e3", 1500.0), (None, None)])
def test_volume_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(product.volume_as_number(df.v)).first()[0] == value


@pytest.mark.parametrize("text", ["750d", "750f", "NaN", "large"])
def test_other_volume_text_fails(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(Exception, match="not a number"):
        df.select(product.volume_as_number(df.v)).collect()


def test_validation_reports_a_price_list_without_brands(exports, spark):
    names = {"store_sales": "sales", "vendor_invoice": "invoices", "begin_inventory": "begin", "end_inventory": "end"}
    tables = {n: exports[k] for n, k in names.items()} | {"purchases": exports["purchases"]}
    tables["purchase_prices"] = exports["prices"].drop("Brand")
    report = {(r.table_name, r.check_name): r.failing for r in validation.raw_validation(tables).collect()}
    assert report["purchase_prices", "required_columns"] >= 1


def test_invoice_reconciliation(exports):
    got = {r.PONumber: r for r in orders.invoice_reconciliation(exports["purchases"], exports["invoices"]).collect()}
    both = got[501]
    assert (both.purchase_units, both.invoiced_units, both.unit_gap, both.dollar_gap) == (7, 7, 0, 0.5)
    assert (got[504].VendorNumber, got[504].purchase_dollars, got[504].lines_without_dollars) == (2, None, 1)
    assert (got[600].VendorNumber, got[600].invoiced_dollars) == (3, 2.0)
    assert (got[600].dollar_gap, got[600].lines_without_dollars, got[503].unit_gap) == (None, None, None)


def test_unpaid_orders(exports):
    got = {r.PONumber: r for r in orders.unpaid_orders(exports["purchases"]).collect()}
    assert set(got) == {502, 504}
    assert (got[502].dollars, got[502].days_outstanding, got[502].vendor_dollars) == (4.0, 1, 4.0)
    assert (got[504].units, got[504].dollars, got[504].days_outstanding) == (7, None, 0)


def test_short_csv_rows_fail_whatever_is_read(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        files.csv_scan(spark, str(tmp_path / "short.csv")).select("a").count()


def test_ingested_text_columns_stay_as_written(spark, tmp_path):
    (tmp_path / "purchase_prices.csv").write_text('Brand,Volume\n1," 750"\n2,750.0\n')
    files.ingest_directory(spark, str(tmp_path))
    assert {r.Volume for r in spark.table("purchase_prices").collect()} == {" 750", "750.0"}
