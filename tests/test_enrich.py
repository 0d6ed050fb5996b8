"""Enrichment, merges and exclusions on hand-built metadata rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from metavault.functions.normalize import drop_volatile, normalize_nulls
from metavault.operators import enrich, filters

TABLES = (
    "table_catalog string, table_schema string, table_name string, table_type string, "
    "table_owner string, comment string, data_source_format string, storage_sub_directory string"
)
DESCRIBE = "table_catalog string, table_schema string, table_name string, pos int, col_name string, data_type string"
DDL = "table_catalog string, table_schema string, table_name string, ddl string"


def by_name(df):
    return {r.table_name: r for r in df.collect()}


def test_attach_table_ddl_marks_failures_and_keeps_others(spark):
    # Catalog rows and storage paths are made up for the test.
    tables = spark.createDataFrame(
        [
            ("c", "s", "ok", "EXTERNAL", "o", None, "DELTA", None),
            ("c", "s", "no_loc", "EXTERNAL", "o", None, "DELTA", None),
            ("c", "s", "no_ddl", "EXTERNAL", "o", None, "PARQUET", "old"),
            ("c", "s", "uc", "EXTERNAL", "o", None, "UNITY_CATALOG", "kept"),
            ("c", "s", "nofmt", "EXTERNAL", "o", None, None, None),
            ("c", "s", "m", "MANAGED", "o", None, "DELTA", "dir/m"),
            ("c", "s", "m", "MANAGED", "o", None, "DELTA", "dir/m"),
        ],
        TABLES,
    )
    describe = spark.createDataFrame(
        [
            ("c", "s", "ok", 1, "Location", "user column"),
            ("c", "s", "ok", 9, "Location", "s3://b/c.s/ok"),
            ("c", "s", "no_ddl", 9, "Location", "s3://b/c.s/no_ddl"),
        ],
        DESCRIBE,
    )
    ddl = spark.createDataFrame(
        [("c", "s", "ok", "CREATE TABLE c.s.ok"), ("c", "s", "ok", "CREATE TABLE c.s.ok"), ("c", "s", "no_loc", "x")], DDL
    )
    out = enrich.attach_table_ddl(tables, describe, ddl)
    assert out.columns == tables.columns + ["ddl"]
    assert out.count() == 7
    rows = by_name(out)
    assert (rows["ok"].storage_sub_directory, rows["ok"].ddl) == ("s3://b/c.s/ok", "CREATE TABLE c.s.ok")
    assert (rows["no_loc"].storage_sub_directory, rows["no_loc"].ddl) == ("ERROR", None)
    assert (rows["no_ddl"].storage_sub_directory, rows["no_ddl"].ddl) == ("ERROR", None)
    assert (rows["uc"].storage_sub_directory, rows["uc"].ddl) == ("kept", "None")
    assert (rows["nofmt"].storage_sub_directory, rows["nofmt"].ddl) == (None, "None")
    failures = filters.capture_failures(out)
    assert sorted(r.table_name for r in failures.collect()) == ["no_ddl", "no_loc"]


def test_no_candidates_gives_typed_empty_results(spark):
    tables = spark.createDataFrame([("c", "s", "v", "VIEW", "o", None, None, None)], TABLES)
    out = enrich.attach_table_ddl(tables, spark.createDataFrame([], DESCRIBE), spark.createDataFrame([], DDL))
    assert filters.capture_failures(out).count() == 0
    assert dict(out.dtypes)["ddl"] == "string"


def test_conflicting_captures_fail(spark):
    tables = spark.createDataFrame([("c", "s", "t", "EXTERNAL", "o", None, "DELTA", None)], TABLES)
    ddl = spark.createDataFrame([("c", "s", "t", "one"), ("c", "s", "t", "two")], DDL)
    with pytest.raises((PySparkException, Py4JJavaError), match="conflicting"):
        enrich.attach_table_ddl(tables, spark.createDataFrame([], DESCRIBE), ddl).count()


def test_extract_locations_takes_last_location_row(spark):
    describe = spark.createDataFrame(
        [("c", "s", "t", 2, "Location", "user"), ("c", "s", "t", 7, "Location", "b"), ("c", "s", "t", 7, "Location", "a"),
         ("c", "s", "u", 3, "id", "int")],
        DESCRIBE,
    )
    assert [tuple(r) for r in enrich.extract_locations(describe).collect()] == [("c", "s", "t", "a")]


MERGE = "k string, owner string, comment string, other int"


def test_merge_update_overwrites_with_null_and_keeps_rows(spark):
    target = spark.createDataFrame([("a", "o1", "c1", 1), ("b", "o2", "c2", 2), ("b", "o2", "c2", 2)], MERGE)
    updates = spark.createDataFrame([("a", None, "new", 9), ("z", "zz", "zz", 9)], MERGE)
    out = enrich.merge_update(target, updates, ["k"], ["owner", "comment"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", None, "new", 1), ("b", "o2", "c2", 2), ("b", "o2", "c2", 2)]
    assert enrich.merge_update(target, spark.createDataFrame([], MERGE), ["k"], ["owner", "comment"]).count() == 3


def test_merge_update_fails_on_two_matching_updates(spark):
    target = spark.createDataFrame([("a", "o1", "c1", 1)], MERGE)
    updates = spark.createDataFrame([("a", "x", "x", 1), ("a", "y", "y", 1)], MERGE)
    with pytest.raises((PySparkException, Py4JJavaError), match="several update rows"):
        enrich.merge_update(target, updates, ["k"], ["owner", "comment"]).select("k").count()


def test_exclusions_match_schema_and_name_and_keep_nulls(spark):
    columns = spark.createDataFrame(
        [("c1", "s", "v", "x"), ("c2", "s", "v", "x"), ("c1", "s", "t", "x"), ("c1", None, "v", "x")],
        "table_catalog string, table_schema string, table_name string, column_name string",
    )
    views = spark.createDataFrame([("other", "s", "v")], "table_catalog string, table_schema string, table_name string")
    kept = enrich.exclude_views(columns, views)
    assert kept.columns == columns.columns
    assert sorted((r.table_catalog, str(r.table_schema), r.table_name) for r in kept.collect()) == [
        ("c1", "None", "v"),
        ("c1", "s", "t"),
    ]


def test_normalize_nulls_and_drop_volatile(spark):
    df = spark.createDataFrame([(None, "None", None, 1)], "a string, b string, created timestamp, ordinal_position int")
    out = normalize_nulls(df).first()
    assert (out.a, out.b, out.created) == ("None", "None", None)
    assert drop_volatile(df, "columns").columns == ["a", "b"]
    assert drop_volatile(df, "table").columns == ["a", "b", "ordinal_position"]


def test_direct_grants_null_handling(spark):
    grants = spark.createDataFrame(
        [
            ("System user", "g", "SELECT", "NONE"),
            (None, "g", "SELECT", "NONE"),
            ("admin", "g", "CREATE_VIEW", "NONE"),
            ("admin", "g", None, "NONE"),
            ("admin", "g", "SELECT", None),
            ("admin", "g", "SELECT", "CATALOG"),
        ],
        "grantor string, grantee string, privilege_type string, inherited_from string",
    )
    assert filters.direct_grants(grants, "table").count() == 3
    assert filters.direct_grants(grants, "schema").count() == 2


def test_merge_update_null_keys_never_match_and_count_law(spark):
    target = spark.createDataFrame([(None, "o1", "c1", 1), ("a", "o2", "c2", 2)], MERGE)
    updates = spark.createDataFrame([(None, "x", "x", 9), ("a", "new", None, 9)], MERGE)
    out = sorted((str(r.k), r.owner, r.comment, r.other) for r in enrich.merge_update(target, updates, ["k"], ["owner", "comment"]).collect())
    assert out == [("None", "o1", "c1", 1), ("a", "new", None, 2)]
    assert enrich.merge_update(target, updates, ["k"], ["owner", "comment"]).count() == target.count()
