"""Column expressions and distributed rank and quantile helpers on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from cellarlens.functions.distributions import (
    student_t_quantile,
    student_t_two_sided_p,
)
from cellarlens.functions.expressions import (
    clean_vendor_name,
    compact_amount,
    ieee_divide,
    strip_text,
)
from cellarlens.functions.quantiles import average_rank, exact_quantiles, quantile_bin_labels


def test_clean_vendor_name_examples(spark):
    rows = [
        ("ABC Company", "Abc Company"),
        ("Company@#$%123", "Company123"),
        (None, "Unknown"),
        ("", "Unknown"),
        ("Johnson & Johnson", "Johnson & Johnson"),
        ("BROWN-FORMAN a&b 3rd", "Brown-Forman A&B 3Rd"),
        ("  padded\tname  ", "Padded Name"),
        ("Supplier#000000001", "Supplier000000001"),
        ("Café Ñoño", "Caf Oo"),
    ]
    df = spark.createDataFrame(rows, "raw string, expected string")
    got = df.select("expected", clean_vendor_name(F.col("raw")).alias("got")).collect()
    for r in got:
        assert r.got == r.expected


def test_clean_vendor_name_is_a_fixed_point(spark):
    df = spark.createDataFrame([("BROWN-FORMAN a&b 3rd",), ("  x--y  z ",)], "raw string")
    once = df.select(clean_vendor_name(F.col("raw")).alias("c"))
    twice = once.select(F.col("c"), clean_vendor_name(F.col("c")).alias("cc")).collect()
    assert all(r.c == r.cc for r in twice)


def test_strip_text_keeps_case_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Big  Vendor \t",), (None,)], "s string")
    assert [r.t for r in df.select(strip_text(F.col("s")).alias("t")).collect()] == ["Big  Vendor", None]


def test_ieee_divide(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (6.0, 3.0), (None, 1.0)], "n double, d double")
    got = [r.q for r in df.select(ieee_divide("n", "d").alias("q")).collect()]
    assert got == [math.inf, -math.inf, None, 2.0, None]


def test_compact_amount(spark):
    df = spark.createDataFrame(
        [(1125.0,), (2500000.0,), (999.5,), (-5000.0,), (0.0,), (-12345678.9,), (0.1 + 0.2,)], "x double"
    )
    got = [r.label for r in df.select(compact_amount(F.col("x")).alias("label")).collect()]
    assert got == ["1.12K", "2.50M", "999.5", "-5000.0", "0.0", "-12345678.9", "0.30000000000000004"]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 9, 20]], "x double")
    row = exact_quantiles(df, "x", [0.15, 0.5, 0.0, 1.0], ["q15", "q50", "q0", "q100"]).first()
    assert row.q15 == pytest.approx(1.6)
    assert (row.q50, row.q0, row.q100, row.n) == (4.0, 1.0, 20.0, 5)


def test_exact_quantiles_with_a_hot_value_and_groups(spark):
    # one value holds most rows, as a hot vendor would
    values = [("a", 7.0)] * 500 + [("a", float(i)) for i in range(10)] + [("b", 1.0), ("b", 3.0)]
    df = spark.createDataFrame(values, "g string, x double")
    rows = {r.g: r for r in exact_quantiles(df, "x", [0.25, 0.5], ["p25", "p50"], ["g"]).collect()}
    import numpy as np

    a = np.array([v for g, v in values if g == "a"])
    assert rows["a"].p25 == pytest.approx(np.quantile(a, 0.25))
    assert rows["a"].p50 == pytest.approx(np.quantile(a, 0.5))
    assert rows["b"].p50 == pytest.approx(2.0)


def test_average_rank_ties_share_the_truncated_mean_position(spark):
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate([9, 9, 9, 5, 5, 1])], "id int, s double")
    got = [r.Rank for r in average_rank(df, "s").orderBy("id").collect()]
    assert got == [2, 2, 2, 4, 4, 6]


def test_quantile_bins_close_on_the_right_and_reject_equal_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6]], "x double")
    got = [r.t for r in quantile_bin_labels(df, "x", ["S", "M", "L"], "t").orderBy("x").collect()]
    assert got == ["S", "S", "M", "M", "L", "L"]
    flat = spark.createDataFrame([(1.0,)] * 5, "x double")
    with pytest.raises(Exception):
        quantile_bin_labels(flat, "x", ["S", "M", "L"], "t").collect()


def test_student_t_p_values_and_quantiles(spark):
    df = spark.createDataFrame([(2.776445, 4.0), (1.0, 1.0), (None, 3.0)], "t double, v double")
    p = [r.p for r in df.select(student_t_two_sided_p(F.col("t"), F.col("v")).alias("p")).collect()]
    assert p[0] == pytest.approx(0.05, abs=1e-6)
    assert p[1] == pytest.approx(0.5, abs=1e-12)
    assert p[2] is None
    q = df.select(student_t_quantile(F.lit(0.975), F.lit(4.0)).alias("q")).first().q
    assert q == pytest.approx(2.776445, abs=1e-6)
