"""Display listings, quarterly tiers and inferred CSV types, with results worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellarlens.functions.positions import numbered
from cellarlens.jobs import reports, vendor_analysis
from cellarlens.operators import listings
from cellarlens.plans import quarters
from cellarlens.sources import files


def test_places_are_gapless_with_ties_nulls_and_hot_groups(spark):
    rows = [("a", v, n) for n, v in enumerate([3, 3, 3, None, None, 1] * 40)] + [(None, 5, 0), (None, 4, 1), ("b", None, 2)]
    df = spark.createDataFrame(rows, "kind string, value int, n int").repartition(5)
    got = numbered(df, [F.asc_nulls_last("value"), F.asc("n")], ["kind"]).collect()
    for kind in ("a", "b", None):
        own = sorted((r.position, r.value, r.n) for r in got if r.kind == kind)
        expected = sorted(((v, n) for k, v, n in rows if k == kind), key=lambda x: (x[0] is None, x[0] or 0, x[1]))
        assert own == [(i, *x) for i, x in enumerate(expected, 1)]
    same = numbered(df.select(F.lit(1).alias("x")), [F.asc("x")]).collect()
    assert sorted(r.position for r in same) == list(range(1, len(rows) + 1))
    assert numbered(df.limit(0), [F.asc("n")]).count() == 0


def test_listings_follow_their_display_orders(spark):
    vendors = spark.createDataFrame(
        [(1, "b", 5.001), (1, "B", 5.0), (2, None, None), (3, "c", 9.0), (0, "z", 5.004)],
        "VendorNumber long, VendorName string, TotalSalesDollars double",
    )
    brands = spark.createDataFrame([("y", 2.0), ("x", 2.0), ("w", 1.0)], "Description string, TotalSalesDollars double")
    got = listings.sorted_summary({"vendors": vendors, "target_brands": brands}).collect()
    assert sorted(tuple(r) for r in got if r.listing == "vendors") == [
        ("vendors", 1, 3, None, "c", 9.0),
        ("vendors", 2, 0, None, "z", 5.0),
        ("vendors", 3, 1, None, "B", 5.0),
        ("vendors", 4, 1, None, "b", 5.0),
        ("vendors", 5, 2, None, None, None),
    ]
    assert [r.name for r in sorted(got, key=lambda r: r.position) if r.listing == "target_brands"] == ["w", "x", "y"]


def test_all_summaries_are_listed_whole(spark, sf0001):
    got = reports.sorted_summary(spark, sf0001).collect()
    for listing, order in listings.DISPLAY_ORDERS.items():
        own = sorted((r.position, r.value) for r in got if r.listing == listing)
        assert [p for p, _ in own] == list(range(1, len(own) + 1)) and own
        values = [v for _, v in own if v is not None]
        assert values == sorted(values, reverse=order.descending)
    assert sum(r.listing == "scores" for r in got) == vendor_analysis.vendor_scores(spark, sf0001).count()


def test_last_quarter_equals_the_tiers_of_the_year(spark, sf0001):
    got = {(r.quarter_end, r.VendorNumber): r for r in reports.quarterly_vendor_tiers(spark, sf0001).collect()}
    december = dt.date(2024, 12, 31)
    year = vendor_analysis.vendor_segments(spark, sf0001).collect()
    assert {k[1] for k in got if k[0] == december} == {r.VendorNumber for r in year}
    for r in year:
        own = got[december, r.VendorNumber]
        assert own.OverallScore == pytest.approx(r.OverallScore) and (own.Rank, own.Segment) == (r.Rank, r.Segment)
    for (end, vendor), r in got.items():
        before = got.get((quarters.QUARTER_ENDS[quarters.QUARTER_ENDS.index(end) - 1], vendor)) if end.month > 3 else None
        assert r.previous_segment == (before and before.Segment)
        if r.Segment and r.previous_segment:
            assert r.tier_change == "DCBA".index(r.Segment) - "DCBA".index(r.previous_segment)


def test_quarters_count_what_was_known_and_allow_equal_edges(spark):
    """Four made-up vendors; in the first quarter only one has traded, so that tiers have no edges."""
    day = lambda m: dt.datetime(2024, m, 28, 23, 59)
    bought = [(v, f"V{v}", day(1 if v == 1 else 5), 10.0, 5) for v in range(1, 5)]
    sold = [(v, day(2 if v == 1 else 6), 10.0 * v, 1.0, v) for v in range(1, 5)] + [(1, day(9), 500.0, 1.0, 50)]
    stock = spark.createDataFrame([(v, 1) for v in range(1, 5)], "VendorNumber long, onHand long")
    tiers = quarters.quarterly_vendor_tiers(
        spark.createDataFrame(bought, "VendorNumber long, VendorName string, PODate timestamp_ntz, Dollars double, Quantity long"),
        spark.createDataFrame(sold, "VendorNo long, SalesDate timestamp_ntz, SalesDollars double, SalesPrice double, SalesQuantity long"),
        stock,
        stock,
        spark.createDataFrame([(v, 2.0) for v in range(1, 5)], "VendorNumber long, Price double"),
    )
    got = {(r.quarter_end.month, r.VendorNumber): (r.Rank, r.Segment, r.tier_change) for r in tiers.collect()}
    assert {k: v for k, v in got.items() if k[0] == 3} == {(3, 1): (1, None, None)}
    assert {v: got[6, v] for v in range(1, 5)} == {1: (4, "D", None), 2: (3, "C", None), 3: (2, "B", None), 4: (1, "A", None)}
    assert got[9, 1] == (1, "A", 3) and got[9, 4] == (2, "B", -1) and got[12, 1] == (1, "A", 0)


def test_codes_that_look_like_numbers_stay_text(spark):
    """Made-up codes: each would read back otherwise if it became a number."""
    path = os.path.join(tempfile.mkdtemp(prefix="cellarlens-codes-"), "codes.csv")
    with open(path, "w") as fh:
        fh.write("suffix,zeros,power,padded,whole,part,large\n10D,007,12E4, 5,-3,1.50,1.0E7\n5F,010,1E2, 6,0,2,-inf\n")
    df = files.csv_scan(spark, path)
    assert [kind for _, kind in df.dtypes] == ["string"] * 4 + ["bigint", "double", "double"]
    assert [tuple(r) for r in df.collect()] == [
        ("10D", "007", "12E4", " 5", -3, 1.5, 1e7),
        ("5F", "010", "1E2", " 6", 0, 2.0, float("-inf")),
    ]
