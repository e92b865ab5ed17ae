"""Vendor scores, ranks, tiers and top lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.quantiles import average_rank, quantile_bin_labels

# Default component weights of the overall vendor score.
DEFAULT_WEIGHTS = {
    "revenue": 0.30,
    "profit_margin": 0.25,
    "stock_turnover": 0.20,
    "sales_volume": 0.15,
    "price_stability": 0.10,
}

# (weight key, input column, score column, inverse), in the order the weighted sum adds them.
SCORE_COMPONENTS = (
    ("revenue", "TotalSalesDollars", "RevenueScore", False),
    ("profit_margin", "ProfitMargin", "ProfitMarginScore", False),
    ("stock_turnover", "StockTurnover", "TurnoverScore", False),
    ("sales_volume", "TotalSalesQty", "VolumeScore", False),
    ("price_stability", "PriceSpread", "PriceStabilityScore", True),
)

SCORE_COLUMNS = tuple(c[2] for c in SCORE_COMPONENTS) + ("OverallScore", "Rank")

NEUTRAL_SCORE = 50.0


def resolve_weights(weights: Mapping[str, float] | None) -> dict[str, float]:
    """Custom weights replace the defaults whole and must name all five components."""
    if not weights:
        return dict(DEFAULT_WEIGHTS)
    missing = set(DEFAULT_WEIGHTS) - set(weights)
    if missing:
        raise ValueError(f"weights must name every component; missing {sorted(missing)}")
    return {k: float(weights[k]) for k in DEFAULT_WEIGHTS}


def minmax_scores(
    df: DataFrame, specs: Sequence[tuple[str, str, bool]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add min-max scaled scores: ``(x - min) / (max - min) * 100`` over all rows of a group.

    ``specs`` holds ``(input column, score column, inverse)``. Missing values count
    as 0; an inverse score is 100 minus the scaled value; a constant or absent
    column scores 50 on every row. All minima and maxima come from one pass.
    """
    present = [(src, out, inv) for src, out, inv in specs if src in df.columns]
    if present:
        filled = {src: F.coalesce(F.col(src).cast("double"), F.lit(0.0)) for src, _, _ in present}
        found = F.struct(
            *[F.min(filled[s]).alias(f"min_{s}") for s, _, _ in present],
            *[F.max(filled[s]).alias(f"max_{s}") for s, _, _ in present],
        ).alias("_bounds")
        if group_cols:
            df = df.join(df.groupBy(*group_cols).agg(found), list(group_cols))
            bounds = F.col("_bounds")
        else:
            bounds = df.agg(found).scalar()
    cols = {}
    for src, out, inv in specs:
        if src not in df.columns:
            cols[out] = F.lit(NEUTRAL_SCORE)
            continue
        lo, hi = bounds[f"min_{src}"], bounds[f"max_{src}"]
        x = F.coalesce(F.col(src).cast("double"), F.lit(0.0))
        scaled = (x - lo) / (hi - lo) * 100
        cols[out] = F.when(hi == lo, F.lit(NEUTRAL_SCORE)).otherwise(
            100 - scaled if inv else scaled
        )
    return df.withColumns(cols).drop("_bounds")


def weighted_score(
    df: DataFrame, weights: Mapping[str, float] | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Five component scores, their weighted sum OverallScore, and the average Rank, per group."""
    w = resolve_weights(weights)
    scored = minmax_scores(df, [(src, out, inv) for _, src, out, inv in SCORE_COMPONENTS], group_cols)
    overall = None
    for key, _, out, _ in SCORE_COMPONENTS:
        term = F.col(out) * F.lit(w[key])
        overall = term if overall is None else overall + term
    return average_rank(scored.withColumn("OverallScore", overall), "OverallScore", "Rank", group_cols)


def tier_labels(n_segments: int) -> list[str]:
    """Tier labels from lowest to highest: D, C, B, A for four tiers, else Tier_n .. Tier_1."""
    if n_segments == 4:
        return ["D", "C", "B", "A"]
    return [f"Tier_{i}" for i in range(n_segments, 0, -1)]


def segment_vendors(scores: DataFrame, n_segments: int = 4) -> DataFrame:
    """Place each vendor in an equal-frequency tier of OverallScore (exact edges)."""
    return quantile_bin_labels(scores, "OverallScore", tier_labels(n_segments), "Segment")


def approx_segment_vendors(
    scores: DataFrame, n_segments: int = 4, accuracy: int = 1000
) -> DataFrame:
    """Tiers from approximate quantile edges, for vendor sets too large for exact ones.

    Each edge is an actual score whose rank is within ``n / accuracy`` of the exact
    quantile rank. Bins are closed on the right, so tiers never fall as score rises.
    """
    labels = tier_labels(n_segments)
    fractions = [i / n_segments for i in range(1, n_segments)]
    edges = scores.agg(
        F.percentile_approx("OverallScore", fractions, accuracy).alias("e")
    ).scalar()
    idx = sum(
        (F.col("OverallScore") > F.element_at(edges, i + 1)).cast("int")
        for i in range(len(fractions))
    )
    label_array = F.array(*[F.lit(x) for x in labels])
    return scores.withColumn(
        "Segment",
        F.when(F.col("OverallScore").isNotNull(), F.element_at(label_array, idx + 1)),
    )


def _labels_frame(spark, labels: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("Segment", T.StringType())])
    return spark.createDataFrame([(x,) for x in labels], schema)


def segment_counts(segments: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Vendors per tier, with every tier listed (0 for an empty one)."""
    counts = segments.groupBy("Segment").agg(F.count(F.lit(1)).alias("vendors"))
    return (
        _labels_frame(segments.sparkSession, labels)
        .join(counts, "Segment", "left")
        .select("Segment", F.coalesce("vendors", F.lit(0)).cast("long").alias("vendors"))
    )


def segment_summary(segmented: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Sales, profit and vendor count per tier; an empty tier has zeros."""
    from cellarlens.operators.rollups import money_sum

    sums = segmented.groupBy("Segment").agg(
        money_sum("TotalSalesDollars").alias("total_sales"),
        money_sum("GrossProfit").alias("total_profit"),
        F.count(F.lit(1)).alias("vendors"),
    )
    return (
        _labels_frame(segmented.sparkSession, labels)
        .join(sums, "Segment", "left")
        .select(
            "Segment",
            F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
            F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"),
            F.coalesce("vendors", F.lit(0)).cast("long").alias("vendors"),
        )
    )


def numbered_top(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps its own
    n best); numbering then runs over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n(df: DataFrame, metric: str = "TotalSalesDollars", n: int = 10) -> DataFrame:
    """The ``n`` vendors with the largest ``metric`` (ties to the lower VendorNumber).

    When the metric column is absent, the first ``n`` vendors by number come back
    with a NULL value.
    """
    if metric in df.columns:
        value = F.col(metric).cast("double")
        order = [F.desc_nulls_last(metric), F.asc("VendorNumber")]
    else:
        value = F.lit(None).cast("double")
        order = [F.asc("VendorNumber")]
    top = numbered_top(df.withColumn("value", value), order, n)
    return top.select("position", "VendorNumber", "VendorName", "value")


def score_leaderboard(scores: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` vendors by Rank, then sales, then vendor number."""
    order = [F.asc("Rank"), F.desc("TotalSalesDollars"), F.asc("VendorNumber")]
    return numbered_top(scores, order, n).select(
        "position", "VendorNumber", "VendorName", "OverallScore", "Rank"
    )
