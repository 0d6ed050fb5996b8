"""Restore, teardown and comparison plans on a small hand-built catalog, and a backup round trip."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from metavault.operators import enrich
from metavault.plans import backup, compare, restore, teardown, views
from metavault.sources import snapshot
from metavault.sources.tables import RELATION_FILES

CATALOGS = "catalog_name string, catalog_owner string, comment string"
SCHEMATA = "catalog_name string, schema_name string, schema_owner string, comment string"
TABLES = (
    "table_catalog string, table_schema string, table_name string, table_type string, "
    "table_owner string, comment string, data_source_format string, storage_sub_directory string"
)
VIEWS = "table_catalog string, table_schema string, table_name string, view_definition string"
COLUMNS = "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int, data_type string, full_data_type string, comment string"
CAT_PRIVS = "grantor string, grantee string, catalog_name string, privilege_type string, inherited_from string"
SCH_PRIVS = "grantor string, grantee string, catalog_name string, schema_name string, privilege_type string, inherited_from string"
TAB_PRIVS = "grantor string, grantee string, table_catalog string, table_schema string, table_name string, privilege_type string, inherited_from string"
DESCRIBE = "table_catalog string, table_schema string, table_name string, pos int, col_name string, data_type string"
DDL = "table_catalog string, table_schema string, table_name string, ddl string"

TABLE_DDL = "CREATE TABLE src.sales.orders (\n  id INT COMMENT 'src.x')\nUSING delta\nLOCATION 's3://b/src.sales/orders'\nTBLPROPERTIES (\n  'a' = '1')\n"


def catalog(spark):
    """A made-up source catalog 'src' with one schema, one external table, one managed table and one view."""
    rel = {
        "catalogs": spark.createDataFrame([("src", "admins", "it's a \\ test")], CATALOGS),
        "schemata": spark.createDataFrame(
            [("src", "information_schema", "System user", None), ("src", "default", "o", None), ("src", "sales", "o`x", None)],
            SCHEMATA,
        ),
        "tables": spark.createDataFrame(
            [
                ("src", "information_schema", "tables", "VIEW", "System user", None, None, None),
                ("src", "sales", "orders", "EXTERNAL", "ann", "c", "DELTA", None),
                ("src", "sales", "lost", "EXTERNAL", "ann", "c", "DELTA", None),
                ("src", "sales", "dim", "MANAGED", "bob", None, "DELTA", "dir/dim"),
                ("src", "sales", "v", "VIEW", "bob", None, None, None),
            ],
            TABLES,
        ),
        "views": spark.createDataFrame([("src", "sales", "v", "SELECT * FROM src.sales.orders")], VIEWS),
        "columns": spark.createDataFrame(
            [
                ("src", "sales", "orders", "id", 0, "INT", "int", None),
                ("src", "sales", "lost", "id", 0, "INT", "int", None),
                ("src", "sales", "v", "id", 0, "INT", "int", None),
            ],
            COLUMNS,
        ),
        "catalog_privileges": spark.createDataFrame(
            [("admin", "data team", "src", "USE CATALOG", "NONE"), ("System user", "x", "src", "ALL PRIVILEGES", "NONE")], CAT_PRIVS
        ),
        "schema_privileges": spark.createDataFrame(
            [("admin", "g", "src", "sales", "CREATE_VIEW", "NONE"), ("admin", "g", "src", "sales", "USE SCHEMA", "NONE")], SCH_PRIVS
        ),
        "table_privileges": spark.createDataFrame(
            [(None, "g", "src", "sales", "orders", "SELECT", "NONE"), ("admin", "g", "src", "sales", "orders", "SELECT", "CATALOG")],
            TAB_PRIVS,
        ),
    }
    describe = spark.createDataFrame([("src", "sales", "orders", 5, "Location", "s3://b/src.sales/orders")], DESCRIBE)
    ddl = spark.createDataFrame([("src", "sales", "orders", TABLE_DDL), ("src", "sales", "v", "CREATE VIEW src.sales.v AS SELECT 1")], DDL)
    return rel, describe, ddl


def statements(df):
    return sorted((r.phase, r.statement) for r in df.collect())


def test_restore_plan_phases_and_quoting(spark):
    rel, describe, ddl = catalog(spark)
    enriched = enrich.attach_table_ddl(rel["tables"], describe, ddl)
    plan = restore.restore_plan(rel, enriched, "src", "dst", "s3://m/dst")
    got = statements(plan)
    assert (10, "CREATE CATALOG `dst` MANAGED LOCATION 's3://m/dst' COMMENT 'it\\'s a \\\\ test'") in got
    assert (11, "ALTER CATALOG `dst` SET OWNER TO `admins`") in got
    assert (20, "GRANT USE CATALOG ON CATALOG `dst` TO `data team`") in got
    assert (30, "CREATE SCHEMA `dst`.`sales`") in got
    assert (31, "ALTER SCHEMA `dst`.`sales` SET OWNER TO `o``x`") in got
    assert (40, "GRANT USE SCHEMA ON SCHEMA `dst`.`sales` TO `g`") in got
    assert (50, "CREATE TABLE IF NOT EXISTS dst.sales.orders (\n  id INT COMMENT 'src.x')\nUSING delta\n") in got
    assert (60, "GRANT SELECT ON TABLE `dst`.`sales`.`orders` TO `g`") in got
    assert (70, "ALTER TABLE `dst`.`sales`.`orders` SET OWNER TO `ann`") in got
    assert len(got) == 9
    phases = [r.phase for r in plan.collect()]
    assert phases == sorted(phases)


def test_production_plan_recovers_partitions_of_non_delta(spark):
    rel, describe, _ = catalog(spark)
    text = "CREATE TABLE src.sales.orders (\n  id INT)\nUSING parquet\nPARTITIONED BY (id)\nLOCATION 's3://b/o'\n"
    ddl = spark.createDataFrame([("src", "sales", "orders", text)], DDL)
    enriched = enrich.attach_table_ddl(rel["tables"], describe, ddl)
    got = statements(restore.plan_tables(enriched, "src", "dst", test_mode=False))
    assert got[0][1].endswith("LOCATION 's3://b/o'\n")
    assert got[1] == (51, "ALTER TABLE `dst`.`sales`.`orders` RECOVER PARTITIONS")
    assert statements(restore.plan_tables(enriched, "src", "dst", test_mode=True))[0][1].endswith("PARTITIONED BY (id)\n")


def test_teardown_flags_data_loss(spark):
    rel, _, _ = catalog(spark)
    plan = {(r.phase, r.object_name): r for r in teardown.plan_teardown(rel["tables"], rel["schemata"], "src").collect()}
    assert plan[1, "src.sales.dim"].deletes_data and not plan[1, "src.sales.orders"].deletes_data
    assert plan[1, "src.sales.dim"].statement == "DROP TABLE IF EXISTS `src`.`sales`.`dim`"
    assert (1, "src.sales.v") not in plan
    assert plan[2, "src.sales"].deletes_data and not plan[2, "src.default"].deletes_data
    assert (2, "src.information_schema") not in plan
    assert plan[3, "src"].statement == "DROP CATALOG `src`" and plan[3, "src"].deletes_data


def test_backup_then_compare_round_trip(spark, tmp_path):
    rel, describe, ddl = catalog(spark)
    root = str(tmp_path / "backup")
    failures = backup.backup_catalog(rel, describe, ddl, "src", root)
    assert [(r.table_name, r.storage_sub_directory) for r in failures.collect()] == [("lost", "ERROR")]
    saved = {name: snapshot.read_snapshot(spark, root, name) for name in RELATION_FILES}
    assert all(r.ok for r in backup.validate_snapshot(spark, root).collect())
    names = rel["tables"].where("table_schema = 'information_schema'").selectExpr("table_name AS relation_name")
    verdicts, drift = compare.compare_catalog(saved, rel, names, symmetric=True)
    assert all(r.content_match for r in verdicts.collect())
    changed = dict(rel)
    changed["tables"] = rel["tables"].selectExpr(
        "table_catalog", "table_schema", "table_name", "table_type",
        "CASE WHEN table_name = 'orders' THEN 'eve' ELSE table_owner END AS table_owner",
        "comment", "data_source_format", "storage_sub_directory",
    )
    verdicts, drift = compare.compare_catalog(saved, changed, names, symmetric=True)
    bad = {r.relation: (r.missing_rows, r.extra_rows) for r in verdicts.collect() if not r.content_match}
    assert bad == {"tables": (1, 1)}
    owners = Counter((r.relation, json.loads(r.row)["table_owner"], r.side, r.n) for r in drift.collect())
    assert owners == Counter({("tables", "ann", "backup_only", 1): 1, ("tables", "eve", "live_only", 1): 1})
    with pytest.raises(compare.GateFailure, match="columns"):
        compare.compare_catalog(saved, rel, names.union(spark.createDataFrame([("columns",)], "relation_name string")))


def test_view_levels_match_a_brute_force_topological_order(spark):
    defs = {
        "a": "SELECT * FROM c.s.base",
        "b": "SELECT * FROM c.s.a JOIN s.a2 ON 1 = 1",
        "a2": "SELECT * FROM `c`.`s`.`a`",
        "d": "SELECT * FROM b UNION ALL SELECT * FROM c.s.a",
        "x": "SELECT * FROM c.s.y",
        "y": "SELECT * FROM c.s.x",
        "z": "SELECT * FROM c.s.y",
        "q": "SELECT 'from c.s.x' AS t -- join c.s.y\n/* from c.s.z */ FROM c.s.base",
    }
    df = spark.createDataFrame([("c", "s", k, v) for k, v in defs.items()], VIEWS)
    out = {r.table_name: r for r in views.view_dependency_order(df).collect()}
    expected = {"a": 0, "a2": 1, "b": 2, "d": 3, "q": 0}
    assert {k: out[k].restore_level for k in expected} == expected
    assert all(out[k].in_cycle and out[k].restore_level is None for k in "xyz")
    assert out["b"].view_dependencies == 2


def test_null_equals_none_text_only_after_normalising(spark):
    from metavault.functions.normalize import normalize_nulls
    from metavault.operators import reconcile

    backup = spark.createDataFrame([("s", None)], "schema_name string, schema_owner string")
    live = spark.createDataFrame([("s", "None")], "schema_name string, schema_owner string")
    assert reconcile.drift(backup, live).count() == 2
    assert reconcile.drift(normalize_nulls(backup), normalize_nulls(live)).count() == 0
    b, l = compare.comparison_pair("schemata", backup, live)
    assert reconcile.drift(b, l).count() == 0


def test_relation_named_table_gets_the_default_rule(spark):
    rows = spark.createDataFrame(
        [("c", "information_schema", "x", "o", "keep")], "table_catalog string, table_schema string, table_name string, table_owner string, ddl string"
    )
    b, l = compare.comparison_pair("table", rows, rows)
    assert "ddl" in b.columns and l.count() == 1
    b, l = compare.comparison_pair("tables", rows, rows)
    assert "ddl" not in b.columns and l.count() == 0


def test_empty_inputs_give_typed_empty_failures_and_exports(spark, tmp_path):
    from metavault.sources.views_export import export_views

    attempts = spark.createDataFrame(
        [], "table_catalog string, table_schema string, table_name string, target_catalog string, attempt int, error string, attempted_at timestamp"
    )
    rel, describe, ddl = catalog(spark)
    enriched = enrich.attach_table_ddl(rel["tables"], describe, ddl)
    written = restore.write_failures(attempts, enriched, str(tmp_path))
    assert written.count() == 0
    assert written.columns == ["table_catalog", "table_schema", "table_name", "target_catalog", "error", "ddl"]
    none = export_views(rel["views"].where("false"), ddl, "src", location=str(tmp_path), save=True)
    assert none.count() == 0 and none.columns == ["view_schema", "view_name", "ddl"]


def test_null_owner_gives_no_statement_and_null_comment_no_clause(spark):
    rel, describe, ddl = catalog(spark)
    rel = dict(rel)
    rel["catalogs"] = spark.createDataFrame([("src", None, None)], CATALOGS)
    rel["schemata"] = spark.createDataFrame([("src", "sales", None, None)], SCHEMATA)
    enriched = enrich.attach_table_ddl(rel["tables"], describe, ddl)
    owners = restore.plan_owners(rel["catalogs"], rel["schemata"], enriched, "src", "dst")
    assert [r.phase for r in owners.collect()] == [70]
    spaces = statements(restore.plan_namespaces(rel["catalogs"], rel["schemata"], "src", "dst", "s3://m"))
    assert spaces == [(10, "CREATE CATALOG `dst` MANAGED LOCATION 's3://m'"), (30, "CREATE SCHEMA `dst`.`sales`")]


def test_backup_rerun_replaces_and_conflicts_fail(spark, tmp_path):
    import os

    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    rel, describe, ddl = catalog(spark)
    root = str(tmp_path / "backup")
    backup.backup_catalog(rel, describe, ddl, "src", root)
    assert sorted(os.listdir(root)) == sorted(RELATION_FILES)
    fewer = dict(rel)
    fewer["columns"] = rel["columns"].where("table_name = 'orders'")
    backup.backup_catalog(fewer, describe, ddl, "src", root)
    assert snapshot.read_snapshot(spark, root, "columns").count() == 1
    clash = ddl.unionByName(spark.createDataFrame([("src", "sales", "orders", "CREATE TABLE other")], DDL))
    with pytest.raises((PySparkException, Py4JJavaError), match="conflicting"):
        backup.backup_catalog(rel, describe, clash, "src", str(tmp_path / "other"))


def test_snapshot_relations_leaves_specially_handled_relations_unwritten(spark, tmp_path):
    import os

    rel, _, _ = catalog(spark)
    counts = {r.relation: r.rows for r in snapshot.snapshot_relations(rel, "src", str(tmp_path)).collect()}
    assert counts == {"catalog_privileges": 2, "columns": 3, "schema_privileges": 2, "table_privileges": 2}
    assert sorted(os.listdir(tmp_path)) == sorted(counts)


def test_write_failures_replaces_the_previous_relation(spark, tmp_path):
    import datetime as dt

    schema = "table_catalog string, table_schema string, table_name string, target_catalog string, attempt int, error string, attempted_at timestamp"
    rel, describe, ddl = catalog(spark)
    enriched = enrich.attach_table_ddl(rel["tables"], describe, ddl)
    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([("src", "sales", "orders", "dst", 1, "boom", t)], schema)
    rows = restore.write_failures(first, enriched, str(tmp_path)).collect()
    assert [(r.error, r.ddl.startswith("CREATE TABLE IF NOT EXISTS dst.sales.orders")) for r in rows] == [("boom", True)]
    second = first.unionByName(spark.createDataFrame([("src", "sales", "orders", "dst", 2, None, t)], schema))
    assert restore.write_failures(second, enriched, str(tmp_path)).count() == 0
