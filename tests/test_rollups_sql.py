"""Every rollup with reference SQL equals DuckDB over the same tables, on clean and odd data."""

import pytest
from oracle import SQL_DIR, assert_same_rows, duckdb_frame, reference_sql

from cellarlens.jobs import product as product_jobs
from cellarlens.jobs import product_analysis as product_analysis_jobs
from cellarlens.jobs import vendor as vendor_jobs
from cellarlens.jobs import vendor_analysis as vendor_analysis_jobs

JOBS = {
    "vendor_purchases": vendor_jobs.vendor_purchases,
    "vendor_sales": vendor_jobs.vendor_sales,
    "vendor_inventory": vendor_jobs.vendor_inventory,
    "vendor_pricing": vendor_jobs.vendor_pricing,
    "vendor_freight": vendor_jobs.vendor_freight,
    "product_sales": product_jobs.product_sales,
    "priced_purchases": product_jobs.priced_purchases,
    "join_price_list": product_jobs.join_price_list,
    "numeric_columns": vendor_analysis_jobs.numeric_columns,
    "brand_price_changes": product_analysis_jobs.brand_price_changes,
    "aggregate_by_category": vendor_analysis_jobs.aggregate_by_category,
}


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(JOBS[name](spark, data_dir), duckdb_frame(reference_sql(name), data_dir))
