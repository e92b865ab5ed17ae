"""Supplier and product analytics for a multi-store wine and spirits retailer, on Spark.

The package rolls raw purchase, sale, invoice, inventory and price-list exports up
to one row per vendor and one row per vendor, brand and purchase price, derives
profit, margin and turnover measures, scores and tiers vendors, and answers the
product questions (promotion candidates, concentration, bulk buying, unsold stock,
cohort tests) as DataFrame jobs.

Layout:

- ``sources``: reading raw exports (Parquet, CSV, JSON), ingesting them into
  stored tables, the table catalog and SQL access.
- ``functions``: column expressions (name cleaning, safe division, amount
  labels, Student-t helpers) and distributed exact ranks and quantiles.
- ``operators``: DataFrame-in, DataFrame-out building blocks (rollups, joins,
  cleaning, ranking, KPIs, insights, statistics).
- ``plans``: the two summaries and the composite analyses built from them.
- ``streaming``: incremental versions of the sales rollups and purchase ingest.
- ``jobs``: one function per named query, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
