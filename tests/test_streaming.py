"""Streaming rollups equal their batch versions, including after a stop and restart."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellarlens.operators.rollups import product_sales
from cellarlens.streaming import orders as order_streams
from cellarlens.streaming import sales as streams


def _split_source(spark, sf0001):
    """Copy the sale lines into a folder of files that arrive month by month.

    Each month's file also carries the previous month's lines with an odd
    InventoryId, so every batch brings lines up to about 60 days late.
    """
    folder = tempfile.mkdtemp(prefix="cellarlens-stream-")
    src = spark.read.parquet(f"{sf0001}/store_sales.parquet")
    month = F.month("SalesDate")
    late = F.abs(F.hash("InventoryId", "SalesDate", "SalesQuantity")) % 2 == 1
    arrival = F.when(late & (month < 12), month + 1).otherwise(month)
    path = os.path.join(folder, "lines")
    staged = src.withColumn("_arrival", arrival)
    for m in range(1, 13):
        staged.where(F.col("_arrival") == m).drop("_arrival").coalesce(1).write.mode("append").parquet(path)
    return path, src


def test_product_sales_stream_resumes_without_double_counting(spark, sf0001):
    source, src = _split_source(spark, sf0001)
    first = streams.product_sales_stream(spark, source, "pss_test", max_files_per_batch=1)
    assert first.count() > 0
    again = streams.product_sales_stream(spark, source, "pss_test", max_files_per_batch=1)
    expected = product_sales(src)
    assert sorted(again.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_daily_stream_keeps_very_late_lines_in_any_time_zone(spark, zone):
    day = lambda d: dt.datetime(2024, 1, 1, 23, 30) + dt.timedelta(days=d)
    rows = [(v, q, p, day(d)) for v in (1, 2) for q, p, d in [(1, 0.1, 0), (2, 0.2, 0), (3, None, 100), (4, 1.0, 200)]]
    late = [(1, 5, 0.3, day(0)), (2, -1, 0.7, day(100))]
    schema = "VendorNo long, SalesQuantity long, SalesDollars double, SalesDate timestamp_ntz"
    source = os.path.join(tempfile.mkdtemp(prefix="cellarlens-daily-"), "lines")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(source)
        streams.vendor_daily_sales_stream(spark, source)
        spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(source)
        got = {(r.VendorNo, r.sale_day): r[2:] for r in streams.vendor_daily_sales_stream(spark, source).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    first, middle, last = (day(d).date() for d in (0, 100, 200))
    assert got == {
        (1, first): (3, 8, 0.6),
        (1, middle): (1, 3, None),
        (1, last): (1, 4, 1.0),
        (2, first): (2, 3, 0.3),
        (2, middle): (2, 2, 0.7),
        (2, last): (1, 4, 1.0),
    }


def test_a_file_exported_anew_is_read_from_the_start(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cellarlens-anew-")
    path = os.path.join(folder, "store_sales.parquet")
    sales = pq.read_table(f"{sf0001}/store_sales.parquet")
    pq.write_table(sales.slice(0, 50), path)
    streams.product_sales_stream(spark, path)
    pq.write_table(sales, path)
    got = streams.product_sales_stream(spark, path)
    assert sorted(got.collect()) == sorted(product_sales(spark.read.parquet(path)).collect())


def test_purchases_stream_ingest_is_exactly_once(spark, sf0001):
    source = tempfile.mkdtemp(prefix="cellarlens-ingest-")
    src = spark.read.parquet(f"{sf0001}/purchases.parquet")
    src.repartition(2).write.parquet(os.path.join(source, "p"))
    path = os.path.join(source, "p")
    streams.purchases_stream_ingest(spark, path, "psi_test", max_files_per_batch=1)
    stored = streams.purchases_stream_ingest(spark, path, "psi_test", max_files_per_batch=1)
    assert sorted(map(str, stored.collect())) == sorted(map(str, src.collect()))


def _arrivals(spark, rows, schema):
    """A folder to which files are added, one for each list of rows, and what adds the next one."""
    source = os.path.join(tempfile.mkdtemp(prefix="cellarlens-arrivals-"), "rows")
    parts = iter(rows)

    def arrive():
        spark.createDataFrame(next(parts), schema).coalesce(1).write.mode("append").parquet(source)

    arrive()
    return source, arrive


def test_daily_margin_uses_the_latest_cost_on_or_before_the_sale(spark):
    at = lambda month, day, hour=23: dt.datetime(2024, month, day, hour, 30)
    purchases = spark.createDataFrame(
        [(1, 10, 2.0, at(1, 5)), (1, 10, 2.5, at(3, 1, 1)), (1, 10, 2.25, at(3, 1)), (1, 10, 2.5, at(4, 1)), (1, 10, 0.0, at(5, 1)), (1, 10, 3.1, at(6, 1)), (2, 10, 9.0, at(1, 1))],
        "VendorNumber long, Brand long, PurchasePrice double, PODate timestamp_ntz",
    )
    prices = spark.createDataFrame([(10, 1.5), (20, 0.0)], "Brand long, PurchasePrice double")
    schema = "VendorNo long, Brand long, SalesQuantity long, SalesDollars double, SalesDate timestamp_ntz"
    first = [(1, 10, 2, 10.1, at(1, 5, 0)), (1, 10, 1, 5.0, at(1, 4)), (1, 10, 4, 20.0, at(3, 1, 0)), (1, 20, 3, 7.0, at(3, 1))]
    second = [(1, 10, -1, -5.05, at(1, 5)), (1, 10, 6, None, at(3, 1)), (1, 10, 1, 0.0, at(12, 1)), (1, 20, 3, 7.0, at(12, 2)), (1, 10, 1, 5.0, at(5, 9))]
    expected = {
        (1, 5): (5.05, 2.0, 3.05, 3.05 / 5.05 * 100, 0),
        (1, 4): (5.0, 1.5, 3.5, 70.0, 0),
        (3, 1): (20.0, 10.0, 10.0, 50.0, 2),
        (5, 9): (5.0, 2.5, 2.5, 50.0, 0),
        (12, 1): (0.0, 3.1, -3.1, 0.0, 0),
        (12, 2): (0.0, 0.0, 0.0, 0.0, 1),
    }
    for parts in ([first, second], [second, first]):
        source, arrive = _arrivals(spark, parts, schema)
        streams.vendor_daily_margin_stream(spark, source, purchases, prices)
        arrive()
        for _ in range(2):
            rows = streams.vendor_daily_margin_stream(spark, source, purchases, prices).collect()
            got = {(r.sale_day.month, r.sale_day.day): pytest.approx(tuple(r)[2:]) for r in rows}
            assert len(rows) == len(expected) and got == expected


def test_late_invoices_in_any_order_of_arrival(spark):
    """Orders: 1 invoiced in time, 2 too late, 3 never, 4 not due yet, 5 not received, 6 in time by its first invoice."""
    day = lambda month, day: dt.datetime(2024, month, day, 23, 0)
    lines = [(1, 7, day(3, 1), 10.0), (2, 8, day(3, 1), 5.5), (2, 7, day(2, 1), None), (2, 8, None, 5.5), (3, 9, day(12, 1), None), (4, 9, day(12, 2), 1.0), (5, 9, None, 1.0), (6, 9, day(1, 1), 1.0)]
    bills = [(1, day(3, 31)), (2, day(3, 3)), (6, day(4, 1)), (6, day(1, 31)), (99, day(1, 1))]
    expected = {(2, 7, dt.date(2024, 2, 1), dt.date(2024, 3, 2), 11.0), (3, 9, dt.date(2024, 12, 1), dt.date(2024, 12, 31), None)}
    for turn in (1, -1):
        orders, more_lines = _arrivals(spark, [lines[::turn][:4], lines[::turn][4:]], "PONumber long, VendorNumber long, ReceivingDate timestamp_ntz, Dollars double")
        invoices, more_bills = _arrivals(spark, [bills[::turn][:2], bills[::turn][2:]], "PONumber long, InvoiceDate timestamp_ntz")
        order_streams.late_invoices_stream(spark, orders, invoices)
        more_bills()
        order_streams.late_invoices_stream(spark, orders, invoices)
        more_lines()
        for _ in range(2):
            rows = order_streams.late_invoices_stream(spark, orders, invoices).collect()
            assert len(rows) == 2 and {tuple(r) for r in rows} == expected
