"""Definitions with very long literals, made up for these tests."""

from datetime import datetime

from pyspark.sql import functions as F

from metavault.functions.ddl import retarget_catalog
from metavault.plans.compare import row_text
from metavault.plans.views import view_references


def test_long_comments_are_kept_and_do_not_overflow(spark):
    for comment in ("src.x " * 40_000, "\\'" * 50_000):
        ddl = f"CREATE TABLE src.a.b (x INT COMMENT '{comment}') -- src.c"
        df = spark.createDataFrame([("src", "a", "v", ddl + " FROM src.a.t")], "table_catalog string, table_schema string, table_name string, view_definition string")
        got = df.select(retarget_catalog(F.col("view_definition"), "src", "dst")).first()[0]
        assert got == f"CREATE TABLE dst.a.b (x INT COMMENT '{comment}') -- dst.c FROM dst.a.t"
        assert view_references(df).count() == 0


def test_row_text_ignores_column_order_and_keeps_microseconds(spark):
    rows = spark.createDataFrame([(1, datetime(2024, 1, 1, 0, 0, 0, 123456))], "b int, a timestamp_ntz")
    first, second = (df.select(row_text(df)).first()[0] for df in (rows, rows.select("a", "b")))
    assert first == second
    assert "123456" in first
