"""The end-to-end vendor run: its modes, what it stores, and what stops it."""

import os

import pytest
from pyspark.sql import functions as F

from cellarlens.plans import runs, validation
from cellarlens.sources.tables import RAW_TABLES, read_table


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_vendor_run_and_rerun_from_stored_tables(spark, data_dir, tmp_path):
    target = str(tmp_path / "scores")
    first = {tuple(r) for r in runs.vendor_run(spark, data_dir, export_path=target).collect()}
    again = {tuple(r) for r in runs.vendor_run(spark, None, "skip_ingest", target).collect()}
    assert first and first == again
    exported = spark.read.csv(target, header=True)
    assert (len(exported.columns), exported.count()) == (26, len(first))
    tiers = spark.table("vendor_segments").collect()
    assert len(tiers) == len(first) and {r.Segment for r in tiers} == set("ABCD")


def test_unusable_exports_stop_a_run(spark, data_dir):
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    validation.assert_usable(tables)
    with pytest.raises(ValueError, match="Freight"):
        validation.assert_usable(tables | {"vendor_invoice": tables["vendor_invoice"].drop("Freight")})
    with pytest.raises(ValueError, match="volume_not_numeric"):
        spoilt = tables["purchase_prices"].withColumn("Volume", F.lit("large"))
        validation.assert_usable(tables | {"purchase_prices": spoilt})


def test_unlisted_brands_are_counted_in_one_pass(spark, data_dir):
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    report = {(r.table_name, r.check_name): (r.checked, r.failing) for r in validation.raw_validation(tables).collect()}
    priced = tables["purchases"].where("PurchasePrice > 0")
    unlisted = priced.join(tables["purchase_prices"], "Brand", "left_anti")
    assert report["purchases", "unlisted_brand"] == (priced.count(), unlisted.count())
