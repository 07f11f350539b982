"""Compare a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from decimal import Decimal

TABLES = ("transfers", "accounts", "pattern_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(names: list[str], rows: list, columns: list[str]) -> list[tuple]:
    index = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in index) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9, max_report: int = 5) -> int:
    """Assert the Spark DataFrame equals the DuckDB result as a multiset.

    Columns are matched by name; floats compare with a relative tolerance.
    Returns the number of rows compared.
    """
    columns = list(spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    want_names, want = duckdb_result(sql, folder)
    assert sorted(columns) == sorted(want_names), (columns, want_names)
    a = sorted(rows_of(columns, got, columns), key=_key)
    b = sorted(rows_of(want_names, want, columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]} (columns {columns})"
    return len(a)
