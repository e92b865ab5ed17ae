"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them.

    ``upward`` moves the neighbours above the node, the other step those below it. The minima
    are stored before they are joined back, so that the rows of a node with very many
    neighbours can be split over tasks.
    """
    both = links.select("a", "b")
    if upward:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
    moved = both.filter("b > a") if upward else both.filter("b < a")
    joined = moved.join(least, "a")
    out = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each node's component, from links ``a``, ``b`` between integers.

    Returns ``node`` and ``component`` for every node that has a link to another one.
    Alternates the two steps above until nothing changes: rounds grow with the logarithm of the
    longest chain, and the links never become more than they were.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    links, seen = stored(ordered.distinct(), "components"), None
    while True:
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        links = stored(_to_smallest(_to_smallest(links, upward=True), upward=False), "components")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
