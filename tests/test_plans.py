"""Plan shape and validation: no Python over fact rows, pushdown, and failing checks stop runs."""

import pytest
from pyspark.sql import functions as F

from cellarlens.jobs import product as product_jobs
from cellarlens.jobs import vendor as vendor_jobs
from cellarlens.operators.rollups import vendor_inventory
from cellarlens.plans.product import product_summary_clean
from cellarlens.plans.validation import assert_valid, raw_validation
from cellarlens.sources.tables import RAW_TABLES, RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [product_jobs.product_summary_clean_frame, vendor_jobs.vendor_summary_clean_frame]
)
def test_summaries_run_without_python_and_push_filters(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if job is product_jobs.product_summary_clean_frame:
        assert "GreaterThan(PurchasePrice,0.0)" in plan


def test_validation_counts_and_stops_on_bad_volume(spark, sf0001):
    t = RawTables(spark, sf0001)
    tables = {n: t[n] for n in RAW_TABLES}
    report = {(r.table_name, r.check_name): (r.checked, r.failing) for r in raw_validation(tables).collect()}
    assert report[("purchases", "required_columns")] == (7, 0)
    assert report[("store_sales", "null_vendor")][1] == 0
    assert ("purchases", "unlisted_brand") in report
    # made-up price-list row with text that is not a volume
    bad = tables["purchase_prices"].limit(1).withColumn("Volume", F.lit("750ml"))
    broken = dict(tables, purchase_prices=tables["purchase_prices"].unionByName(bad))
    with pytest.raises(ValueError):
        assert_valid(raw_validation(broken))
    summary = product_jobs.product_summary_frame(spark, sf0001)
    with pytest.raises(Exception):
        product_summary_clean(summary.withColumn("Volume", F.lit("750ml"))).collect()


def test_inventory_rollup_needs_vendor_numbers(spark, sf0001):
    t = RawTables(spark, sf0001)
    with pytest.raises(ValueError):
        vendor_inventory(t.begin_inventory.drop("VendorNumber"), t.end_inventory)
