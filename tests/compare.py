"""Order-free comparison of a Spark result with a DuckDB result over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("gdelt_events", "payloads", "series_catalogue", "region_catalogue", "country_watchlist")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(root, name)}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        v = v.item()
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return str(v)[:10]
        return str(v)[:19]
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if not math.isfinite(v):
            return repr(v)
        v = round(v, 6)
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def rows_of(spark_df) -> list:
    """Rows with their NaN and NULL values as they are, times in the session's zone."""
    return [list(row.values()) for row in spark_df.toArrow().to_pylist()]


def canonical(rows) -> list:
    return sorted(([_cell(v) for v in row] for row in rows), key=lambda r: [("" if c is None else c) for c in r])


def _kind(name: str) -> str:
    """The kind of a column type of either engine, whatever its width."""
    name = name.lower()
    kinds = {"int": "whole", "long": "whole", "short": "whole", "double": "real", "float": "real", "decimal": "real",
             "varchar": "text", "string": "text", "date": "date", "timestamp": "timestamp", "bool": "truth"}
    return next((kind for part, kind in kinds.items() if part in name), name)


def assert_same_rows(spark_df, expected: duckdb.DuckDBPyRelation):
    """Same rows in any order, NULL and NaN told apart, and the same kinds of columns."""
    columns = spark_df.columns
    missing = set(columns) - set(expected.columns)
    assert not missing, f"expected rows lack columns {missing}"
    kinds = dict(zip(expected.columns, expected.types))
    odd = {c: (t, str(kinds[c])) for c, t in spark_df.dtypes if _kind(t) != _kind(str(kinds[c])) and str(kinds[c]) != '"NULL"'}
    assert not odd, f"column types differ: {odd}"
    quoted = ", ".join(f'"{c}"' for c in columns)
    a, b = canonical(rows_of(spark_df)), canonical(expected.project(quoted).fetchall())
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"first differences: {diff[:3]}"
