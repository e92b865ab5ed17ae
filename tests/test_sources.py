"""Sources and stored tables: CSV round trips, typed scans, write modes, ingest, SQL."""

import os
import tempfile

import pytest

from cellarlens.sources import catalog, files


def _scratch():
    return tempfile.mkdtemp(prefix="cellarlens-src-")


def test_csv_scan_reads_missing_tokens_quotes_and_padding(spark):
    folder = _scratch()
    path = os.path.join(folder, "purchases.csv")
    # made-up export lines for the test, with a quoted comma, doubled quotes and padding
    with open(path, "w") as fh:
        fh.write("VendorNumber,VendorName,PODate,Dollars,Note\n")
        fh.write('1,"  Acme, Inc  ",2024-01-05 00:00:00,12.50,"say ""hi"""\n')
        fh.write("2,NA,2024-02-01 10:30:00,N/A,\n")
        fh.write("2,Beta,,7,null\n")
    df = files.csv_scan(spark, path, date_columns=["PODate"])
    types = dict(df.dtypes)
    assert types == {
        "VendorNumber": "bigint",
        "VendorName": "string",
        "PODate": "timestamp_ntz",
        "Dollars": "double",
        "Note": "string",
    }
    rows = df.orderBy("VendorNumber", "VendorName").collect()
    assert rows[0].VendorName == "  Acme, Inc  " and rows[0].Note == 'say "hi"'
    assert rows[1].VendorName is None and rows[1].Dollars is None
    assert rows[2].PODate is None and rows[2].Note is None


def test_csv_scan_fails_on_missing_file_and_bad_rows(spark):
    with pytest.raises(FileNotFoundError):
        files.csv_scan(spark, os.path.join(_scratch(), "absent.csv"))
    path = os.path.join(_scratch(), "short.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        files.csv_scan(spark, path).collect()
    typed = os.path.join(_scratch(), "typed.csv")
    with open(typed, "w") as fh:
        fh.write("a\n1\nx\n")
    with pytest.raises(Exception):
        files.csv_scan(spark, typed, dtypes={"a": "bigint"}).collect()


def test_csv_export_round_trip_keeps_rows(spark):
    df = spark.createDataFrame(
        [(1, "  padded  ", 1.5), (2, 'quote " and, comma', None), (3, None, -0.25), (4, "line\nbreak", 2.0)],
        "VendorNumber long, VendorName string, OverallScore double",
    )
    out = os.path.join(_scratch(), "nested", "scores")
    back = files.csv_export(df, out)
    assert sorted(back.collect()) == sorted(df.collect())
    again = files.csv_export(df.limit(1), out)
    assert again.count() == 1


def test_format_scan_by_extension(spark, sf0001):
    assert files.format_scan(spark, f"{sf0001}/store_sales.parquet").count() > 0
    folder = _scratch()
    src = spark.read.parquet(f"{sf0001}/purchase_prices.parquet")
    src.write.json(os.path.join(folder, "prices.JSON"))
    assert files.format_scan(spark, os.path.join(folder, "prices.JSON")).count() == src.count()
    with pytest.raises(ValueError):
        files.format_scan(spark, os.path.join(folder, "prices.xlsx"))


def test_table_write_modes(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert catalog.table_write(df, "mode_check", "replace").first().rows == 2
    assert catalog.table_write(df, "mode_check", "append").first().rows == 2
    assert spark.table("mode_check").count() == 4
    with pytest.raises(FileExistsError):
        catalog.table_write(df, "mode_check", "fail")
    assert spark.table("mode_check").count() == 4
    catalog.table_write(df.limit(1), "mode_check", "replace")
    assert spark.table("mode_check").count() == 1
    with pytest.raises(ValueError):
        catalog.table_write(df, "mode_check", "upsert")


def test_ingest_manifest_lists_tables_and_schema(spark, sf0001):
    report = {r.table: r.rows for r in files.ingest_manifest(spark, sf0001, ["purchases", "missing_one"]).collect()}
    assert report == {"purchases": spark.read.parquet(f"{sf0001}/purchases.parquet").count()}
    assert files.ingest_manifest(spark, os.path.join(_scratch(), "nope"), ["purchases"]).count() == 0
    spark.createDataFrame([(1,)], "x long").createOrReplaceTempView("a_view")
    names = {r.name for r in catalog.list_tables(spark).collect()}
    assert "purchases" in names and "a_view" not in names
    schema = catalog.table_schema(spark, "purchases").orderBy("cid").collect()
    assert schema[0].cid == 0 and schema[0].name == "InventoryId" and schema[0].type == "string"
    assert all(r.notnull is False and r.dflt_value is None and r.pk == 0 for r in schema)
    with pytest.raises(ValueError):
        catalog.table_schema(spark, "no_such_table")


def test_ingest_directory_reports_bad_files_and_goes_on(spark):
    folder = _scratch()
    with open(os.path.join(folder, "good.CSV"), "w") as fh:
        fh.write("a,b\n1,x\n2,y\n")
    with open(os.path.join(folder, "bad.csv"), "w") as fh:
        fh.write("a,b\n1,x,extra\n")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored\n")
    report = {r.table: (r.rows, r.status) for r in files.ingest_directory(spark, folder).collect()}
    assert report == {"good": (2, "ok"), "bad": (None, "failed")}


def test_sql_query_and_execute(spark):
    catalog.table_write(spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 4.0)], "k long, v double"), "sql_src")
    assert catalog.sql_query(spark, "sql_src").count() == 3
    got = catalog.sql_query(spark, "SELECT k, sum(v) AS s FROM sql_src GROUP BY k").collect()
    assert sorted((r.k, r.s) for r in got) == [(1, 5.0), (2, 4.0)]
    catalog.sql_execute(spark, "DROP TABLE IF EXISTS sql_out")
    catalog.sql_execute(spark, "CREATE TABLE sql_out USING parquet AS SELECT k FROM sql_src WHERE v > 2")
    assert spark.table("sql_out").count() == 2
