"""Places of rows in a full sort order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.session import cut_lineage

#: Bits that ``monotonically_increasing_id`` leaves for the row number inside a partition.
_ROW_BITS = 33


def numbered(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    position_col: str = "position",
    keep: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Add each row's place, from 1 without gaps, in the order of its group.

    Rows are dealt into ranges of the whole sort key, so neither a hot group nor a hot value
    ends up in one task; rows that are equal in all of it are dealt by their place in the input.
    Each range is sorted on its own, and a small table of rows per range and group gives the
    places at which its numbers begin. ``keep`` stores the sorted rows in shared storage, since
    their numbers must come from the same ranges as the counts. Null groups are groups.
    """
    groups = [F.col(c) for c in group_cols]
    keys = [*[g.asc_nulls_first() for g in groups], *order, F.col("_place").asc()]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        df.withColumn("_place", F.monotonically_increasing_id())
        .repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_place", _ROW_BITS).cast("int"))
    )
    rows = keep(rows)

    names = [f"_group{i}" for i in range(len(groups))]
    counts = rows.groupBy("_range", *[g.alias(n) for g, n in zip(groups, names, strict=True)]).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first")
    )
    earlier = Window.partitionBy(*(names or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_range").alias("_of"), *names, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    same = F.col("_range") == F.col("_of")
    for group, name in zip(group_cols, names, strict=True):
        same &= rows[group].eqNullSafe(starts[name])
    place = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return rows.join(starts, same).select(*df.columns, place.alias(position_col))
