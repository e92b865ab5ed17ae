"""Brands that are often on one purchase order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.session import cut_lineage


def ordered_together(purchases: DataFrame, min_pct: float = 1.0) -> DataFrame:
    """Pairs and triples of brands that at least ``min_pct`` percent of all orders hold.

    Sets are counted in passes: a pair only if both brands are frequent, a triple only if its three
    pairs are. Since orders have few lines, few brands can be frequent, however many orders there
    are; so what is counted doesn't grow with the orders. Repeated lines count once.

    ``lift`` compares a set's share with what independent brands would give; above 1 means
    together more often than by chance. ``brand_3`` is null for pairs.
    """
    lines = cut_lineage(purchases.select("PONumber", "Brand").distinct())
    total = lines.select("PONumber").distinct().count()

    def frequent(sets: DataFrame, *keys: str) -> DataFrame:
        counts = sets.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"))
        return counts.withColumn("share_pct", F.col("orders") * 100 / F.lit(total)).where(F.col("share_pct") >= min_pct)

    brands = cut_lineage(frequent(lines, "Brand"))
    orders = cut_lineage(
        lines.join(brands.select("Brand"), "Brand")
        .groupBy("PONumber")
        .agg(F.array_sort(F.collect_list("Brand")).alias("brands"))
    )

    def after(column: str) -> Column:
        """The order's brands behind the given one."""
        return F.filter("brands", lambda b: b > F.col(column))

    held = orders.select(F.explode("brands").alias("brand_1"), "brands")
    held = held.select("brand_1", after("brand_1").alias("brands"))
    held = held.select("brand_1", F.explode("brands").alias("brand_2"), "brands")
    pairs = cut_lineage(frequent(held, "brand_1", "brand_2"))

    first, second = pairs.select("brand_1", "brand_2"), pairs.select("brand_1", F.col("brand_2").alias("brand_3"))
    third = pairs.select(F.col("brand_1").alias("brand_2"), F.col("brand_2").alias("brand_3"))
    candidates = first.join(second, "brand_1").where("brand_2 < brand_3").join(third, ["brand_2", "brand_3"], "left_semi")
    grown = candidates.groupBy("brand_1", "brand_2").agg(F.collect_list("brand_3").alias("thirds"))
    whole = held.join(grown, ["brand_1", "brand_2"]).select(
        "brand_1", "brand_2", F.explode(F.array_intersect("thirds", "brands")).alias("brand_3")
    )
    triples = frequent(whole, "brand_1", "brand_2", "brand_3")

    sets = pairs.withColumn("brand_3", F.lit(None).cast("long")).unionByName(triples)
    shares = brands.select("Brand", (F.col("orders") / F.lit(total)).alias("share"))
    for n in (1, 2, 3):
        own = shares.select(F.col("Brand").alias(f"brand_{n}"), F.col("share").alias(f"share_{n}"))
        sets = sets.join(own, f"brand_{n}", "left")
    chance = F.col("share_1") * F.col("share_2") * F.coalesce("share_3", F.lit(1.0))
    return sets.select(
        "brand_1", "brand_2", "brand_3", "orders", "share_pct", (F.col("orders") / F.lit(total) / chance).alias("lift")
    )
