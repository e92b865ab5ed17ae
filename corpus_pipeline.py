"""From raw documents to training shards, stage by stage.

Each stage takes what the one before kept, is written as Parquet and read again:

- ``toxicity`` drops documents that a model of the labelled ones calls toxic;
- ``near_duplicates`` keeps one document, the one with the smallest id, of each group;
- ``decontamination`` cuts benchmark passages out of texts;
- ``mixing`` repeats and samples documents until sources have their target shares;
- ``sharding`` gives each document a shard and a place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm import decontamination, mixing, sharding, simhash, toxicity
from cellarlens.llm.storage import new_folder, ship_package, stored, table

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    ship_package(spark)
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group, the one with the smallest id; ids can be shared or missing.

    Rows are known by id and text together. Rows without an id come last in their group.
    """
    ship_package(spark)
    text = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    known = docs.withColumn("row_key", F.sha2(text, 256))
    groups = simhash.near_duplicates(known, carry=("row_key",))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = stored(groups.groupBy("component").agg(first.alias("row_key")).select("row_key"), "pipeline")
    return known.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    ship_package(spark)
    return decontamination.decontaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    ship_package(spark)
    return mixing.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.shard_by_bytes(docs, SHARDS, keep=docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
