"""Raw export files: CSV, Parquet and JSON reading, CSV export and folder ingest.

Paths go through the Hadoop file system Spark is configured with, so the same
code reads local folders, HDFS or object stores. A "file" may also be a folder of
part files, as Spark itself writes them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.sources.catalog import store_table

# Cell texts that mean "no value" in exported CSV files (the pandas defaults).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_READ = {
    "header": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(name, full path) of the entries directly inside ``folder``; empty if it is absent."""
    fs, p = _hadoop_path(spark, folder)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return sorted((s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p))


def _checked_cast(c: str, dtype: str) -> Column:
    value = F.col(c)
    parsed = value.try_cast(dtype)
    return (
        F.when(
            value.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"value of {c} is not a {dtype}: '"), value, F.lit("'"))),
        )
        .otherwise(parsed)
        .alias(c)
    )


#: How exports write numbers. Codes like 007, 10D or 12E4 would read back otherwise and stay text.
_WHOLE = r"^-?(0|[1-9]\d*)$"
_NUMBER = r"^-?((0|[1-9]\d*)(\.\d+([eE][+-]?\d+)?|[eE][+-]\d+)?|inf|Infinity)$"


def _infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """bigint if every value is written as a whole number, double if as a number, else string."""
    if not columns:
        return {}
    checks = []
    for c in columns:
        v = F.col(c)
        checks.append(F.count_if(v.isNotNull() & ~(v.rlike(_WHOLE) & v.try_cast("long").isNotNull())).alias(f"{c}__long"))
        checks.append(F.count_if(~v.rlike(_NUMBER)).alias(f"{c}__double"))
        checks.append(F.count(v).alias(f"{c}__n"))
    row = df.agg(*checks).first()
    types = {}
    for c in columns:
        if row[f"{c}__n"] == 0:
            types[c] = "string"
        elif row[f"{c}__long"] == 0:
            types[c] = "bigint"
        elif row[f"{c}__double"] == 0:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def csv_scan(
    spark: SparkSession,
    path: str,
    date_columns: Sequence[str] = (),
    dtypes: Mapping[str, str] | None = None,
    infer: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read one headed CSV export with declared, date or inferred column types.

    Quoted fields may hold commas and doubled quotes. Empty cells and the usual
    missing-value tokens read as NULL; other text is kept as written. A missing
    file, a row with the wrong number of fields, or a value that does not fit its
    declared type fails the read. ``multi_line`` allows line breaks inside quoted
    fields, at the cost of reading each file in one task.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no such file: {path}")
    raw = spark.read.options(**_CSV_READ).option("multiLine", str(multi_line).lower()).option("columnPruning", "false").csv(path)
    blanked = raw.select(
        *[F.when(F.col(c).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )
    declared = dict(dtypes or {})
    for c in date_columns:
        declared.setdefault(c, "timestamp_ntz")
    rest = [c for c in raw.columns if c not in declared]
    types = {**(_infer_types(blanked, rest) if infer else {c: "string" for c in rest}), **declared}
    typed = blanked.select(
        *[F.col(c) if types[c] == "string" else _checked_cast(c, types[c]) for c in raw.columns]
    )
    # Later queries may read only some columns; this pass finds misfits in any of them.
    typed.agg(*[F.count(c) for c in typed.columns]).collect()
    return typed


def format_scan(spark: SparkSession, path: str, date_columns: Sequence[str] = ()) -> DataFrame:
    """Read a Parquet or JSON export chosen by extension (any letter case).

    Parquet keeps its stored types. JSON carries no timestamp type, so the named
    ``date_columns`` are parsed. Any other extension fails.
    """
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path else ""
    if ext == "parquet":
        return spark.read.parquet(path)
    if ext == "json":
        df = spark.read.json(path)
        return df.withColumns({c: _checked_cast(c, "timestamp_ntz") for c in date_columns})
    raise ValueError(f"unsupported export format '.{ext}': use .parquet or .json")


def read_export(spark: SparkSession, path: str, date_columns: Sequence[str] = ()) -> DataFrame:
    """Read an export by extension: .csv (typed as csv_scan does), .parquet or .json."""
    if path.rstrip("/").lower().endswith(".csv"):
        return csv_scan(spark, path, date_columns)
    return format_scan(spark, path, date_columns)


def csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headed CSV folder at ``path``, replacing it, and read it back.

    Text holding commas, quotes or line breaks is quoted (quotes doubled), outer
    spaces are kept, NULL is an empty field. The returned frame reads the written
    files with the original schema, so it equals ``df`` row for row.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


_INGEST_SCHEMA = T.StructType(
    [T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())]
)
_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

EXPORT_EXTENSIONS = (".csv", ".parquet", ".json")


def ingest_manifest(
    spark: SparkSession,
    folder: str,
    stems: Sequence[str],
    date_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Load each listed export present in ``folder`` into a table named by its stem.

    A stem matches ``<stem>.csv``, ``.parquet`` or ``.json`` in any letter case.
    Each table is replaced. Absent files are skipped; an absent folder loads
    nothing; a file that cannot be parsed stops the job. Returns rows per table.
    """
    entries = {name.lower(): path for name, path in list_folder(spark, folder)}
    loaded = []
    for stem in stems:
        match = next((entries[stem.lower() + ext] for ext in EXPORT_EXTENSIONS if stem.lower() + ext in entries), None)
        if match is None:
            continue
        df = read_export(spark, match, (date_columns or {}).get(stem, ()))
        loaded.append((stem.lower(), store_table(df, stem.lower(), "replace")))
    return spark.createDataFrame(loaded, _INGEST_SCHEMA)


#: Columns of known exports that hold text even where it looks like a number.
TEXT_COLUMNS = {"purchase_prices": ("Volume",)}


def ingest_directory(
    spark: SparkSession, folder: str, text_columns: Mapping[str, Sequence[str]] = TEXT_COLUMNS
) -> DataFrame:
    """Load every ``*.csv`` entry of ``folder`` (not recursive) into a table named by its stem.

    A file that cannot be read or stored is reported as 'failed' and the rest
    still load. ``text_columns`` names, by file stem, columns to keep as they are written.
    Returns (table, rows, status) per CSV entry.
    """
    results = []
    for name, path in list_folder(spark, folder):
        if not name.lower().endswith(".csv"):
            continue
        stem = name[: -len(".csv")]
        try:
            texts = dict.fromkeys(text_columns.get(stem.lower(), ()), "string")
            rows = store_table(csv_scan(spark, path, dtypes=texts), stem, "replace")
            results.append((stem, rows, "ok"))
        except Exception:
            results.append((stem, None, "failed"))
    return spark.createDataFrame(results, _DIRECTORY_SCHEMA)
