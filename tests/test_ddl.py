"""Definition rewrites on hand-written definitions, including odd quoting."""

from __future__ import annotations

from pyspark.sql import functions as F

from metavault.functions import ddl
from metavault.functions.sqltext import quote_ident, quote_literal


def apply(spark, column_fn, texts, *extra):
    df = spark.createDataFrame([(t,) for t in texts], "ddl string")
    return [r[0] for r in df.select(column_fn(F.col("ddl"), *extra)).collect()]


# A made-up captured definition with tricky quoting, for the test.
TABLE = (
    "CREATE TABLE src.sales.orders (\n"
    "  id INT COMMENT 'see src.sales and TBLPROPERTIES',\n"
    "  note STRING COMMENT 'it\\'s src.x \\\\ LOCATION \\'y\\'')\n"
    "USING delta\n"
    "PARTITIONED BY (id)\n"
    "LOCATION 's3://lake/src.sales/orders'\n"
    "TBLPROPERTIES (\n"
    "  'a' = '1')\n"
)


def test_retarget_only_qualifiers_outside_literals(spark):
    texts = [
        TABLE,
        "CREATE VIEW `src`.`s`.v AS SELECT * FROM src.s.t JOIN mysrc.s.u JOIN x.src.s",
        "CREATE TABLE src_other.s.t (a INT)",
        "src.a 'src.b' src.c",
        "unterminated 'src.a src.b",
        None,
    ]
    out = apply(spark, lambda c: ddl.retarget_catalog(c, F.lit("src"), "dst"), texts)
    assert out[0].startswith("CREATE TABLE dst.sales.orders (")
    assert "'see src.sales and TBLPROPERTIES'" in out[0]
    assert "LOCATION 's3://lake/src.sales/orders'" in out[0]
    assert "it\\'s src.x" in out[0]
    assert out[1] == "CREATE VIEW `dst`.`s`.v AS SELECT * FROM dst.s.t JOIN mysrc.s.u JOIN x.src.s"
    assert out[2] == "CREATE TABLE src_other.s.t (a INT)"
    assert out[3] == "dst.a 'src.b' dst.c"
    assert out[4] == "unterminated 'src.a src.b"
    assert out[5] is None
    again = apply(spark, lambda c: ddl.retarget_catalog(c, F.lit("src"), "dst"), out[:5])
    assert again == out[:5]
    same = apply(spark, lambda c: ddl.retarget_catalog(c, F.lit("src"), "src"), texts[:5])
    assert same == texts[:5]


def test_make_idempotent(spark):
    texts = ["CREATE TABLE a.b.c (x INT)", "CREATE TABLE IF NOT EXISTS a.b.c (x INT)", "CREATE VIEW v AS SELECT 1",
             " CREATE TABLE late", "create table lower"]
    out = apply(spark, ddl.make_idempotent, texts)
    assert out == ["CREATE TABLE IF NOT EXISTS a.b.c (x INT)", texts[1], texts[2], texts[3], texts[4]]
    assert apply(spark, ddl.make_idempotent, out) == out


def test_strip_properties(spark):
    texts = [TABLE, "CREATE TABLE t (a INT)\nTBLPROPERTIESX\nTBLPROPERTIES ('a'='1')", "TBLPROPERTIES", "no props"]
    out = apply(spark, ddl.strip_properties, texts)
    assert out[0].endswith("LOCATION 's3://lake/src.sales/orders'\n")
    assert "TBLPROPERTIES'" in out[0]
    assert out[1] == "CREATE TABLE t (a INT)\nTBLPROPERTIESX\n"
    assert out[2] == ""
    assert out[3] == "no props"
    assert apply(spark, ddl.strip_properties, out) == out


def test_strip_location(spark):
    texts = [TABLE, "LOCATION 'a'\nLOCATION 'b'", "x\nLOCATION 'last'", "x LOCATION 'mid'\nLOCATION x"]
    out = apply(spark, ddl.strip_location, texts)
    assert "s3://lake" not in out[0] and "LOCATION \\'y\\'" in out[0]
    assert out[0].count("\n") == TABLE.count("\n") - 1
    assert out[1] == "" and out[2] == "x\n" and out[3] == texts[3]
    assert apply(spark, ddl.strip_location, out) == out


def test_recovery_only_for_partitioned_non_delta(spark):
    texts = [TABLE, TABLE.replace("USING delta", "USING parquet"), "CREATE TABLE t (a INT)\nUSING parquet"]
    assert apply(spark, ddl.needs_partition_recovery, texts) == [False, True, False]


def test_quoting_round_trips(spark):
    df = spark.createDataFrame([("it's a \\ path", "we`ird")], "v string, n string")
    lit, ident = df.select(quote_literal(F.col("v")), quote_ident(F.col("n"))).first()
    assert lit == "'it\\'s a \\\\ path'"
    assert ident == "`we``ird`"
    assert spark.sql(f"SELECT {lit} AS v").first().v == "it's a \\ path"
    assert spark.sql(f"SELECT 1 AS {ident}").columns == ["we`ird"]
