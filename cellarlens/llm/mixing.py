"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. The ratio of target to size says how often each of
its documents is taken for certain; the rest of the target is a sample without replacement.
For it, every document draws random odds and divides them by its inclusion odds; the
documents with the smallest quotients are taken until the source's words are used up.
Inclusion odds rise with the root of a document's length, so that the extra copies favour
documents with more context.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cellarlens.llm.storage import stored
from cellarlens.llm.text_arrays import find_words, text_slices


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words between white space; null has none."""
    counts = [find_words(piece).per_row for piece in text_slices(texts)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def _ranked(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with each document's words and its random odds over the odds of its length.

    The draw depends on seed, id and text alone, so reruns and repeated passes agree.
    """
    draw = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    return docs.withColumn("_size", count_words("text")).withColumn(
        "_rank", draw / (1 - draw) / F.sqrt(F.greatest(F.col("_size"), F.lit(1)).cast("double"))
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Share ``share`` times all words among sources by weight, none above ``most`` times its own.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, get
    the ``weights`` in turn. What sources at their limit leave over is shared again by weight:
    all others get one common level times their weight, found from running sums over the
    sources in the order in which a rising level makes them reach their limit.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    limited = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)).withColumn(
        "_limit", F.col("source_size") * F.lit(float(most))
    )
    rising = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("_limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    return (
        limited.withColumn("_level", level)
        .withColumn("_level", F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level")))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def _cuts(ranked: DataFrame, targets: DataFrame, rows: int) -> DataFrame:
    """Per source: certain copies, and the largest rank that the sample takes (null: none).

    Words are first summed over narrow ranges of rank; only the range where a source's sample
    ends is looked at document by document.
    """
    ranges = max(1024, rows // 1000)
    spot = F.floor(F.col("_rank") / (F.col("_rank") + F.lit(0.05)) * ranges)
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    goals = targets.withColumn("_whole", F.floor(ratio + 1e-9).cast("int")).withColumn(
        "_extra", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size"))
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    spotted = ranked.select("source", "_rank", "_size", spot.alias("_range"))
    sums = spotted.groupBy("source", "_range").agg(F.sum("_size").alias("_words"))
    upto = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.withColumn("_end", F.sum("_words").over(upto))
    g = goals.select("source", "_extra")
    last = (
        sums.join(g, same(sums, g))
        .filter((F.col("_extra") > 0) & (F.col("_end") - F.col("_words") < F.col("_extra")))
        .groupBy(sums["source"])
        .agg(F.max_by(F.struct("_range", (F.col("_end") - F.col("_words")).alias("_before"), "_extra"), "_range").alias("_last"))
        .select("source", "_last.*")
    )
    last = stored(last, "mixing")
    close = spotted.join(last, same(spotted, last) & (spotted["_range"] == last["_range"])).select(
        spotted["source"], "_rank", "_size", "_before", "_extra"
    )
    running = Window.partitionBy("source").orderBy("_rank", "_size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_before") + F.sum("_size").over(running) - F.col("_size") / 2
    inside = (
        close.withColumn("_taken", middle <= F.col("_extra"))
        .filter("_taken")
        .groupBy("source")
        .agg(F.max("_rank").alias("_inside"))
    )
    inside = inside.withColumnRenamed("source", "_s")
    # Where no document of the last range fits, the sample ends just before that range.
    edge = F.col("_range") / F.lit(float(ranges))
    cuts = last.join(inside, last["source"].eqNullSafe(inside["_s"]), "left").select(
        "source", F.coalesce("_inside", edge * 0.05 / (1 - edge) * (1 - 1e-12)).alias("_cut")
    )
    cuts = cuts.withColumnRenamed("source", "_s")
    return goals.join(cuts, goals["source"].eqNullSafe(cuts["_s"]), "left").drop("_s", "_extra")


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    carry: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per document:
    ``doc_id``, the columns in ``carry``, ``size`` (its words), ``source_size``, ``target``
    (both of its source, in words), ``copies`` and ``taken`` (words taken, repeats counted).

    A null text has no words, a null source is a source of its own, and identical rows are
    taken or left together. Sources without words have a target of 0.
    """
    slim = stored(_ranked(docs.select("doc_id", "text", "source"), seed).select("doc_id", "source", "_size", "_rank"), "mixing")
    sizes = slim.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_rows"))
    sizes = stored(sizes, "mixing")
    rows = sizes.agg(F.max("_rows")).first()[0] or 0
    targets = stored(source_targets(sizes, weights, share, most), "mixing")
    cuts = stored(_cuts(slim, targets, rows).withColumnRenamed("source", "_source"), "mixing")
    ranked = _ranked(docs, seed) if carry else slim
    return ranked.join(cuts, ranked["source"].eqNullSafe(cuts["_source"])).select(
        ranked["doc_id"],
        *[ranked[c] for c in carry],
        ranked["_size"].alias("size"),
        "source_size",
        "target",
        _copies().alias("copies"),
        (ranked["_size"] * _copies()).alias("taken"),
    )


def _copies() -> Column:
    return F.col("_whole") + F.when(F.col("_rank") <= F.col("_cut"), 1).otherwise(0)


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mixing_plan` takes it."""
    names = [f"_c{i}" for i in range(len(docs.columns))]
    renamed = docs.select(
        "doc_id", "text", "source", *[F.col(c).alias(n) for c, n in zip(docs.columns, names, strict=True)]
    )
    plan = mixing_plan(renamed, carry=names, **settings).filter("copies > 0")
    repeated = plan.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names, strict=True)])
