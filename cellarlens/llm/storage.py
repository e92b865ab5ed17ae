"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellarlens.session import checkpoint_root, ship_package

__all__ = ["new_folder", "ship_package", "shuffle_partitions", "stored", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh path below the checkpoint folder that driver and executors share."""
    return f"{checkpoint_root(spark)}/llm/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str = "table") -> DataFrame:
    """Write ``df`` once and read it back.

    The stored copy has a known size, so joins with it are broadcast only when Spark finds
    it small enough, and otherwise shuffle both sides, where hot keys can be split.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
