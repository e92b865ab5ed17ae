"""Each operator applied to a whole table, as ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm import (
    chat,
    decontamination,
    lm_scores,
    mixing,
    packing,
    sharding,
    simhash,
    substrings,
    topk,
    toxicity,
    warc,
)
from cellarlens.llm.storage import new_folder, ship_package, table

SHARDS = 24
NEIGHBOURS = 20


def _fold(folds: int) -> Column:
    """A fixed fold from the id, the same wherever the document turns up."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    ship_package(spark)
    vectors = topk.quantised(table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors.filter("vec_id % 20 = 0"), vectors, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    ship_package(spark)
    plan = mixing.mixing_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and merge their capture indexes."""
    ship_package(spark)
    folder = new_folder(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    captures = warc.merged_index(warc.capture_runs(spark, folder))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stem from benchmark items, and a digest of those items."""
    ship_package(spark)
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    ship_package(spark)
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 words that earlier ones have are gone."""
    ship_package(spark)
    return substrings.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256"
    )


def _labelled(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(labels, "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    ship_package(spark)
    docs, held_out = table(spark, data_dir, "documents"), _fold(4) == 2
    model = toxicity.fit(_labelled(spark, data_dir, docs.filter(~held_out)))
    return toxicity.toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"),
        "passages",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a model of six sevenths of them."""
    ship_package(spark)
    docs = table(spark, data_dir, "documents").withColumn("held_out", _fold(7) == 2)
    return lm_scores.language_scores(docs, docs.filter("not held_out"), carry=("held_out",))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations that no longer one contains, as marked-up text."""
    return chat.chat_transcripts(table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(table(spark, data_dir, "documents"), SHARDS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of 2,048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    ship_package(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
