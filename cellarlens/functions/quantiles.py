"""Exact ranks and quantiles computed as distributed Spark jobs.

A global rank or an exact quantile is usually written with an unpartitioned
window (every row in one task) or with the ``percentile`` aggregate (every
distinct value in one buffer). Both stop scaling once the input outgrows one
executor. Here the work is split instead:

1. Rows collapse to ``(value, rows)`` pairs with a partial aggregation, so a hot
   value that holds a third of the rows becomes one pair before any shuffle.
2. Distinct values are cut into ordered buckets at approximate quantile edges
   (a bounded sketch per group), so each bucket holds a similar share of them.
3. Bucket sizes, a table of at most ``groups x buckets`` rows, are prefix-summed;
   those offsets plus a running sum inside each bucket give every distinct value
   the exact interval of sort positions it occupies.

Ranks and order statistics then follow exactly from the intervals. Equal values
always fall in the same bucket, so ties are handled without any tie-breaking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 128
_SKETCH_ACCURACY = 10_000

_GROUP = "_grp"


def _group_cols(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols) if group_cols else [_GROUP]


def rank_intervals(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Sort positions of every distinct non-null value, per group.

    Returns one row per (group, distinct value) with ``rows`` (how many input rows
    hold it), ``rows_before`` (rows strictly ahead of it in the sort order) and
    ``group_rows`` (non-null rows in the group). ``descending`` sorts largest first.
    """
    groups = _group_cols(group_cols)
    src = df if group_cols else df.withColumn(_GROUP, F.lit(0))
    counts = (
        src.where(F.col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_key", -F.col(value_col) if descending else F.col(value_col))
    )
    fractions = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*groups).agg(
        F.percentile_approx("_key", fractions, _SKETCH_ACCURACY).alias("_edges"),
        F.sum("rows").alias("group_rows"),
    )
    bucketed = counts.join(edges, groups).withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e < F.col("_key")))
    )
    bucket_sizes = bucketed.groupBy(*groups, "_bucket").agg(F.sum("rows").alias("_bucket_rows"))
    offsets = bucket_sizes.withColumn(
        "_offset",
        F.sum("_bucket_rows").over(
            Window.partitionBy(*groups)
            .orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*groups, "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy("_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        bucketed.withColumn("_running", F.sum("rows").over(within))
        .join(offsets, [*groups, "_bucket"])
        .withColumn("rows_before", F.col("_offset") + F.col("_running") - F.col("rows"))
        .select(*groups, value_col, "rows", "rows_before", "group_rows")
    )
    return out if group_cols else out.drop(_GROUP)


def average_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str = "Rank",
    group_cols: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Add the average rank of ``value_col``, truncated to a whole number.

    Tied rows share the mean of the positions they span: 9, 9, 9, 5, 5, 1 rank as
    2, 2, 2, 4, 4, 6 in descending order. NULL values get a NULL rank.
    """
    intervals = rank_intervals(df, value_col, group_cols, descending=descending)
    ranks = intervals.select(
        *group_cols,
        value_col,
        F.floor(F.col("rows_before") + (F.col("rows") + 1) / 2).cast("long").alias(rank_col),
    )
    return df.join(ranks, [*group_cols, value_col], "left")


def sorted_positions(
    df: DataFrame,
    value_col: str,
    tiebreak_cols: Sequence[str],
    descending: bool = False,
    position_col: str = "position",
) -> DataFrame:
    """1-based position of every row sorted by ``value_col``, ties broken by ``tiebreak_cols``.

    Positions come from the rank intervals of the value; only rows that share one
    value are ordered against each other, inside that value's own partition.
    Rows with a NULL value get a NULL position.
    """
    starts = rank_intervals(df, value_col, descending=descending).select(value_col, "rows_before")
    within = Window.partitionBy(value_col).orderBy(*tiebreak_cols)
    return (
        df.join(starts, value_col, "left")
        .withColumn(position_col, (F.col("rows_before") + F.row_number().over(within)).cast("long"))
        .drop("rows_before")
    )


def _position(fraction: float) -> tuple[Column, Column, Column]:
    """0-based lower and upper order-statistic ranks and the interpolation weight."""
    h = (F.col("group_rows") - 1).cast("double") * F.lit(float(fraction))
    lo = F.floor(h)
    hi = F.ceil(h)
    return lo, hi, h - lo


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Sequence[float],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles, interpolated linearly between neighbouring order statistics.

    For ``n`` values the ``q`` quantile sits at position ``q * (n - 1)`` of the sorted
    values (the common 'linear' rule). Returns one row per group with one column per
    fraction, plus ``n``. Groups with no values are absent.
    """
    intervals = rank_intervals(df, value_col, group_cols)
    start = F.col("rows_before")
    end = F.col("rows_before") + F.col("rows")
    aggs = [F.max("group_rows").alias("n")]
    for i, q in enumerate(fractions):
        lo, hi, _ = _position(q)
        aggs.append(F.max(F.when((start <= lo) & (lo < end), F.col(value_col))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < end), F.col(value_col))).alias(f"_hi{i}"))
    grouped = (
        intervals.groupBy(*group_cols).agg(*aggs)
        if group_cols
        else intervals.agg(*aggs)
    )
    outs = []
    for i, (q, name) in enumerate(zip(fractions, names)):
        h = (F.col("n") - 1).cast("double") * F.lit(float(q))
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(
            F.when((frac == 0) | (lo_v == hi_v), lo_v)
            .otherwise(lo_v + (hi_v - lo_v) * frac)
            .alias(name)
        )
    return grouped.select(*group_cols, F.col("n").cast("long").alias("n"), *outs)


def quantile_bin_labels(
    df: DataFrame,
    value_col: str,
    labels: Sequence[str],
    label_col: str,
    group_cols: Sequence[str] = (),
    fail_on_ties: bool = True,
) -> DataFrame:
    """Label rows by equal-frequency bins of ``value_col`` (``len(labels)`` bins).

    Edges are the exact 0, 1/k, ..., 1 quantiles. Bins are closed on the right and
    the first also holds the minimum, so a value equal to an edge takes the lower
    label. Equal edges make the bins ambiguous and fail the job, or give the group's
    rows NULL labels without ``fail_on_ties``. Rows with a NULL value get a NULL label.
    """
    k = len(labels)
    fractions = [i / k for i in range(k + 1)]
    names = [f"_edge{i}" for i in range(k + 1)]
    edges = exact_quantiles(df, value_col, fractions, names, group_cols)
    distinct_edges = F.size(F.array_distinct(F.array(*[F.col(n) for n in names])))
    checked = edges.withColumn(
        "_edges_ok",
        F.when(
            distinct_edges < k + 1,
            F.raise_error(F.lit(f"bin edges of {value_col} are not unique; lower the number of bins"))
            if fail_on_ties
            else F.lit(False),
        ).otherwise(F.lit(True)),
    )
    inner = F.array(*[F.col(n) for n in names[1:-1]])
    label_array = F.array(*[F.lit(label) for label in labels])
    joined = (
        df.join(checked, list(group_cols), "left")
        if group_cols
        else df.crossJoin(F.broadcast(checked))
    )
    bin_index = F.size(F.filter(inner, lambda e: e < F.col(value_col)))
    return joined.withColumn(
        label_col,
        F.when(
            F.col(value_col).isNotNull() & F.col("_edges_ok"),
            F.element_at(label_array, bin_index + 1),
        ),
    ).drop(*names, "n", "_edges_ok")
