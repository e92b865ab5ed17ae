"""Incremental jobs over arriving export files, with exactly-once progress.

Each job reads a folder (or file pattern) of Parquet exports as a file stream,
keeps its progress and aggregation state in the shared checkpoint folder, and
runs with an ``availableNow`` trigger: everything that has arrived is processed
in micro-batches and the query stops. Running the job again resumes from the
checkpoint, so a stop at any point neither loses nor double-counts rows.

Checkpoints and sink folders are named after the job (or the given table) and
a digest of the source path, so two sources never share progress.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlens.operators.rollups import cents, money_sum
from cellarlens.session import checkpoint_root, cut_lineage
from cellarlens.sources.files import path_is_folder

# Names how a stream's state and results are laid out in the checkpoint folder; it
# is part of every state folder's name, so state written under another layout is
# never picked up.
STATE_LAYOUT = "results-and-daily-additions-in-checkpoint-root"


def stream_id(spark: SparkSession, job: str, source: str) -> str:
    """Name of a job's progress over ``source``.

    A folder keeps its progress while files are added. A single file that is exported anew is
    another source, told by its length and time, and is read from the start.
    """
    version = ""
    if not path_is_folder(spark, source):
        version = spark.read.format("binaryFile").load(source).select("length", "modificationTime").first()
    digest = hashlib.sha1(f"{source.rstrip('/')}|{version}|{STATE_LAYOUT}".encode()).hexdigest()[:10]
    return f"{job}_{digest}"


def _names(spark: SparkSession, job: str, source: str, table: str | None) -> tuple[str, str]:
    """(result table, state folder name) for a job over ``source``."""
    state = stream_id(spark, table or job, source)
    return (table or state), state


def _checkpoint(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}"


def _source(spark: SparkSession, source: str, max_files_per_batch: int | None) -> DataFrame:
    """File stream over ``source``: a folder of export files, or one file in a folder.

    A single file is streamed as its folder filtered to that file's name, so new
    files of the same name pattern are picked up the same way.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if path_is_folder(spark, source):
        return reader.parquet(source)
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _register(spark: SparkSession, name: str, path: str) -> None:
    """Let table ``name`` show the files at ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def product_sales_stream(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Running per vendor-and-brand sales totals over arriving sale-line files.

    Every row counts, late and repeated ones included. The aggregation state
    lives in the checkpoint; each micro-batch replaces the result files, kept
    beside that state, with the complete totals (one row per vendor and brand),
    so a replayed batch writes the same result again and a new session finds
    the result its checkpoint describes. The files are registered as ``table``.
    """
    name, state = _names(spark, "product_sales_stream", source, table)
    result_path = f"{checkpoint_root(spark)}/tables/{state}"
    totals = _source(spark, source, max_files_per_batch).groupBy("VendorNo", "Brand").agg(
        F.sum("SalesQuantity").cast("long").alias("TotalSalesQuantity"),
        money_sum("SalesDollars").alias("TotalSalesDollars"),
        money_sum("SalesPrice").alias("TotalSalesPrice"),
        money_sum("ExciseTax").alias("TotalExciseTax"),
    )

    def replace_table(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", _checkpoint(spark, state))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    _register(spark, name, result_path)
    return spark.read.parquet(result_path)


def batch_results(
    spark: SparkSession,
    job: str,
    source: str,
    summarise: Callable[[DataFrame], DataFrame],
    table: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """What ``summarise`` gives for every micro-batch of new files, of this run and all earlier ones.

    Each batch has a partition of its own, which is replaced if the batch is replayed. So if the
    rows of several batches can be combined in any order, the result is the same for any order of
    arrival, however late, and no state is kept between batches.
    """
    _, state = _names(spark, job, source, table)
    added_path = f"{checkpoint_root(spark)}/tables/{state}_added"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        (
            summarise(batch)
            .withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(added_path)
        )

    query = (
        _source(spark, source, max_files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", _checkpoint(spark, state))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(added_path)


def vendor_daily_sales_stream(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Daily lines, units and dollars per vendor, kept current as sale lines arrive.

    ``sale_day`` is the calendar date of the zone-less SalesDate. A line counts on its own day
    however late it comes.
    """

    def daily(lines: DataFrame) -> DataFrame:
        return lines.groupBy("VendorNo", F.to_date("SalesDate").alias("sale_day")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("SalesQuantity").cast("long").alias("units"),
            F.sum(cents("SalesDollars")).alias("cents"),
        )

    added = batch_results(spark, "vendor_daily_sales_stream", source, daily, table, max_files_per_batch)
    return added.groupBy("VendorNo", "sale_day").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        (F.sum("cents") / 100).alias("dollars"),
    )


def _unit_costs(purchases: DataFrame) -> DataFrame:
    """What each vendor's brands cost, and from which day to before which other one."""
    by_day = Window.partitionBy("VendorNo", "Brand").orderBy("since")
    priced = (
        purchases.where("PurchasePrice > 0")
        .groupBy(F.col("VendorNumber").alias("VendorNo"), "Brand", F.to_date("PODate").alias("since"))
        .agg(F.max("PurchasePrice").alias("unit_cost"))
    )
    changed = priced.withColumn("_before", F.lag("unit_cost").over(by_day)).where(
        "_before is null or _before != unit_cost"
    )
    return changed.withColumn("until", F.lead("since").over(by_day)).drop("_before")


def vendor_daily_margin_stream(
    spark: SparkSession,
    source: str,
    purchases: DataFrame,
    price_list: DataFrame,
    table: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Daily sales, cost and gross margin per vendor, kept current as sale lines arrive.

    A unit costs what the vendor's latest order of the brand on or before the day of sale paid, or
    else what the price list says. Lines without such a cost or without dollars only count in
    ``uncosted_lines``. Lines are summed per brand and day before they meet the costs, and only
    changes of a cost are kept, so a brand's rows have few costs to choose from.
    """
    costs = cut_lineage(_unit_costs(purchases))
    listed = cut_lineage(
        price_list.where("PurchasePrice > 0").groupBy("Brand").agg(F.max("PurchasePrice").alias("list_cost"))
    )

    def margins(lines: DataFrame) -> DataFrame:
        priced = F.col("SalesDollars").isNotNull()
        sold = lines.groupBy("VendorNo", "Brand", F.to_date("SalesDate").alias("sale_day")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~priced).alias("without_dollars"),
            F.sum(cents("SalesDollars")).alias("sales"),
            F.sum(F.when(priced, F.col("SalesQuantity"))).alias("units"),
        )
        at_sale = (F.col("since") <= F.col("sale_day")) & (F.col("until").isNull() | (F.col("sale_day") < F.col("until")))
        same = (sold["VendorNo"] == costs["VendorNo"]) & (sold["Brand"] == costs["Brand"])
        known = (
            sold.join(costs, same & at_sale, "left")
            .select(sold["*"], "unit_cost")
            .join(listed, "Brand", "left")
            .withColumn("cost", F.rint(F.coalesce("unit_cost", "list_cost") * 100).cast("long"))
        )
        costed = F.col("cost").isNotNull()
        return known.groupBy("VendorNo", "sale_day").agg(
            F.sum(F.when(costed, F.col("sales"))).alias("sales"),
            F.sum(F.col("units") * F.col("cost")).alias("cost"),
            F.sum(F.when(costed, F.col("without_dollars")).otherwise(F.col("lines"))).alias("uncosted_lines"),
        )

    added = batch_results(spark, "vendor_daily_margin_stream", source, margins, table, max_files_per_batch)
    totals = added.groupBy("VendorNo", "sale_day").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("cost"),
        F.sum("uncosted_lines").alias("uncosted_lines"),
    )
    profit = F.col("sales") - F.col("cost")
    return totals.select(
        "VendorNo",
        "sale_day",
        (F.col("sales") / 100).alias("sales_dollars"),
        (F.col("cost") / 100).alias("cost_dollars"),
        (profit / 100).alias("gross_profit"),
        F.when(F.col("sales") > 0, profit / F.col("sales") * 100).otherwise(F.lit(0.0)).alias("margin_pct"),
        "uncosted_lines",
    )


def purchases_stream_ingest(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Append arriving purchase-line files to a stored table exactly once.

    The file sink records every committed batch in its own log, and the source
    records which files each batch read, so a restart neither repeats nor skips
    a file; readers of the sink folder see committed batches only. The folder is
    also registered as table ``table``. Rows repeated inside the source stay
    repeated.
    """
    name, state = _names(spark, "purchases_stream_ingest", source, table)
    sink = f"{checkpoint_root(spark)}/tables/{state}"
    query = (
        _source(spark, source, max_files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(spark, state))
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(query)
    _register(spark, name, sink)
    return spark.read.parquet(sink)
