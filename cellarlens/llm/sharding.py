"""Balanced shards: contiguous runs of one global order, cut at equal numbers of bytes.

Documents are ordered by hash bucket, then id, so every shard holds a mixture of the corpus
and the order doesn't depend on how the input was split into files. Byte totals per bucket
give each bucket its place on the global byte axis; a running sum inside the bucket gives each
document its own. Cutting that axis at equal distances makes the shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.storage import shuffle_partitions, stored

#: What a shard file spends on each document besides its text: a length before and after it.
FRAME_BYTES = 8

COLUMNS = ["size", "text_crc32", "law", "shard", "slot", "grown_shard"]


def shard_by_bytes(docs: DataFrame, shards: int, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``. The result has the columns in ``keep`` (names of
    result columns excepted) and ``size``, ``text_crc32``, ``law`` (always ``bytes``),
    ``shard``, ``slot`` (place in the shard, from 0) and ``grown_shard`` (always null, since
    one more shard moves every cut). A null text has no bytes; a null id is an id like any
    other; repeated rows each get a slot. A document goes where its middle byte lies, so
    shards differ by less than one document at either end.
    """
    text = F.coalesce("text", F.lit(""))
    crc, size = F.crc32(text), F.octet_length(text).cast("long") + FRAME_BYTES
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    rows = docs.select(
        *[c for c in keep if c not in COLUMNS],
        F.col("doc_id").alias("_id"),
        size.alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", crc), F.lit(buckets)).alias("_bucket"),
    )

    totals = rows.groupBy("_bucket").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_all_bytes"),
    )

    inside = Window.partitionBy("_bucket").orderBy("_id", "text_crc32", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.withColumn("_end", F.sum("size").over(running))
        .withColumn("_row", F.row_number().over(inside))
        .join(F.broadcast(starts), "_bucket")  # one small row per bucket
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.expr("size div 2"))
        .withColumn("shard", F.expr(f"least({shards - 1}, _middle * {shards} div _all_bytes)").cast("int"))
        .withColumn("_place", F.col("_rows_before") + F.col("_row"))
        .drop("_id", "_bucket", "_end", "_row", "_bytes_before", "_rows_before", "_all_bytes", "_middle")
    )
    placed = stored(placed, "shards")
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *[c for c in keep if c not in COLUMNS],
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("_place") - F.col("_first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
