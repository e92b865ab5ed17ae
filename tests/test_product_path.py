from cellarlens.jobs import product as product_jobs


def test_product_summary_clean_is_stored_and_replaced(spark, sf0001):
    first = product_jobs.product_summary_clean(spark, sf0001).count()
    second = product_jobs.product_summary_clean(spark, sf0001).count()
    assert first == second == spark.table("vendor_sales_summary").count()
