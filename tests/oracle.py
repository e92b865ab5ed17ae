"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

from cellarlens.sources.tables import RAW_TABLES

SQL_DIR = Path(__file__).resolve().parents[1] / "cellarlens" / "jobs" / "sql"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows (order ignored), floats within ``rel``."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in expected.columns], (
        columns,
        list(expected.columns),
    )
    expected = expected.copy()
    expected.columns = columns
    g = sorted(_rows(got, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, rg, re_):
            assert _close(a, b, rel), f"row {i} column {c}: spark {a!r} vs reference {b!r}"
