"""Shared test helpers: DuckDB reference runs and order-free comparison of results."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, entry)}')")
    return con


def normalize(value):
    """A hashable, engine-neutral form of one result value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return ("map", tuple(sorted((normalize(k), normalize(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())


def assert_same_bag(spark_result, duck_result):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only from Spark, e.g. {list(only_s)[:2]}; "
        f"{sum(only_d.values())} rows only from DuckDB, e.g. {list(only_d)[:2]}"
    )
