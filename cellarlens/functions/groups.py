"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that it is linked to, from links ``a``, ``b``.

    Every round, a node takes the smallest group among its neighbours' and its own, and then that
    group's group, which shortens long chains fast. Rounds end when no group changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    groups = both.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct()
    before = None
    while True:
        near = both.join(groups.select(F.col("node").alias("b"), "group"), "b").select(F.col("a").alias("node"), "group")
        least = groups.union(near).groupBy("node").agg(F.min("group").alias("group"))
        of_group = groups.select(F.col("node").alias("group"), F.col("group").alias("next"))
        groups = cut_lineage(least.join(of_group, "group").select("node", F.least("group", "next").alias("group")))
        total = groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return groups
        before = total
