"""Stored tables: writing, listing, describing, and running SQL over them.

Tables live in the session catalog (the warehouse folder or metastore the
cluster is configured with), so every job and user session sees the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``name`` keeps its files: its catalog location, else under the warehouse."""
    if spark.catalog.tableExists(name):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if rows:
            return rows[0].data_type
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name.lower()


def store_table(df: DataFrame, name: str, mode: str = "replace") -> int:
    """Write ``df`` as table ``name`` and return the number of rows written.

    ``replace`` leaves exactly these rows, ``append`` adds them to the existing
    ones, ``fail`` refuses to touch an existing table. Files go to a fixed
    location per table, so a session whose catalog does not know the table yet
    (a new in-memory catalog over the same warehouse) still replaces or appends
    to it instead of failing. The count is observed during the write itself.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
    spark = df.sparkSession
    if mode == "fail" and spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    location = table_location(spark, name)
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(WRITE_MODES[mode]).option("path", location).saveAsTable(name)
    return int(observation.get["rows"])


def table_write(df: DataFrame, name: str, mode: str = "replace") -> DataFrame:
    """Store ``df`` as ``name`` and report ``(table, rows)`` for this write."""
    rows = store_table(df, name, mode)
    schema = T.StructType(
        [T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())]
    )
    return df.sparkSession.createDataFrame([(name, rows)], schema)


def stored_result(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the stored table."""
    store_table(df, name, "replace")
    return df.sparkSession.table(name)


def list_tables(spark: SparkSession) -> DataFrame:
    """Names of the stored tables in the current database; views are left out."""
    names = sorted(
        {t.name.lower() for t in spark.catalog.listTables() if not t.isTemporary and t.tableType != "VIEW"}
    )
    schema = T.StructType([T.StructField("name", T.StringType())])
    return spark.createDataFrame([(n,) for n in names], schema)


def table_schema(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a stored table: position, name, type, not-null flag.

    Stored tables have no column defaults or keys, so ``dflt_value`` is NULL and
    ``pk`` is 0. An unknown table fails.
    """
    if not spark.catalog.tableExists(name):
        raise ValueError(f"no stored table named {name!r}")
    fields = spark.table(name).schema.fields
    rows = [(i, f.name, f.dataType.simpleString(), not f.nullable, None, 0) for i, f in enumerate(fields)]
    schema = T.StructType(
        [
            T.StructField("cid", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("notnull", T.BooleanType()),
            T.StructField("dflt_value", T.StringType()),
            T.StructField("pk", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run a SELECT over the stored tables; a bare table name scans that table."""
    stripped = text.strip().rstrip(";").strip()
    if stripped and " " not in stripped and spark.catalog.tableExists(stripped):
        return spark.table(stripped)
    return spark.sql(stripped)


def sql_execute(spark: SparkSession, statement: str) -> DataFrame:
    """Run one statement that creates, fills, changes or drops a stored table.

    Spark SQL dialect. Tables stored as Parquet do not support in-place UPDATE or
    DELETE; change rows by writing a new table with CREATE TABLE ... AS SELECT.
    """
    return spark.sql(statement.strip().rstrip(";"))
