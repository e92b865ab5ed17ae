"""Row and column cleaning: numeric projection, missing values, dedup, outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, floating-point or decimal; booleans, text and timestamps are not."""
    return isinstance(dt, T.NumericType)


def numeric_column_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep only numeric columns, in schema order; identifier columns count as numeric."""
    return df.select(*numeric_column_names(df))


def _filled(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, _FRACTIONAL):
        zero = F.lit(0.0).cast(field.dataType)
        return F.when(c.isNull() | F.isnan(c), zero).otherwise(c).alias(field.name)
    if is_numeric_type(field.dataType):
        return F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name)
    return c


def fill_missing(df: DataFrame) -> DataFrame:
    """Set NULL and NaN to 0 in every numeric column; text, timestamps and infinities stay."""
    return df.select(*[_filled(f) for f in df.schema.fields])


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds a value (NULL and NaN drop out)."""
    c = F.col(column)
    cond = c.isNotNull()
    if isinstance(df.schema[column].dataType, _FRACTIONAL):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def dedup_first(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order``; all of its columns unchanged.

    Rows with a NULL key form one group of their own. ``order`` must be a total
    order within a key for the choice to be repeatable.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def remove_outliers(df: DataFrame, column: str, n_std: float = 3.0) -> DataFrame:
    """Keep rows whose ``column`` lies within mean +/- ``n_std`` sample deviations.

    Bounds are inclusive and computed once over the non-null values; NULL values
    drop out, and with a single value the deviation is undefined so nothing is
    kept. An absent column returns the input unchanged.
    """
    if column not in df.columns:
        return df
    c = F.col(column)
    mean, std = F.avg(c), F.stddev_samp(c)
    bounds = df.agg(
        F.struct(
            (mean - F.lit(n_std) * std).alias("lo"), (mean + F.lit(n_std) * std).alias("hi")
        ).alias("b")
    ).scalar()
    return df.where(c.isNotNull() & c.between(bounds["lo"], bounds["hi"]))
