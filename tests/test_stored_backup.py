"""Jobs on stored backups and repairs, on small catalogs and copies made up for these tests."""

import os
import shutil

import pytest

from metavault.jobs import catalog as jobs
from metavault.plans.changes import backup_changes
from metavault.plans.compare import compare_catalog
from metavault.plans.repair import repair_partitions
from metavault.plans.replica_sync import plan_replica_sync
from metavault.plans.views import view_dependency_order, view_restore_statements
from metavault.sources.partitioned import write_partitioned
from metavault.sources.snapshot import write_snapshot
from tests.helpers import data_dir

TABLE = "table_catalog string, table_schema string, table_name string, table_type string, table_owner string, data_source_format string, storage_sub_directory string, ddl string"
GRANT = "grantor string, grantee string, privilege_type string, is_grantable string, inherited_from string"
SCHEMAS = {
    "catalogs": "catalog_name string, catalog_owner string, comment string",
    "schemata": "catalog_name string, schema_name string, schema_owner string, comment string",
    "tables": TABLE,
    "views": "table_catalog string, table_schema string, table_name string, view_definition string, ddl string",
    "columns": "table_catalog string, table_schema string, table_name string, column_name string, data_type string",
    "catalog_privileges": f"catalog_name string, {GRANT}",
    "schema_privileges": f"catalog_name string, schema_name string, {GRANT}",
    "table_privileges": f"table_catalog string, table_schema string, table_name string, {GRANT}",
}


def relations(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def table(c, name, owner, ddl=None):
    return (c, "s", name, "EXTERNAL", owner, "DELTA", "s3://x/" + name, ddl or f"CREATE TABLE {c}.s.{name} (\n  a INT)\nUSING delta\n")


def test_changes_name_objects_attributes_and_grants(spark):
    before = relations(spark, catalogs=[("c", "ana", None)], tables=[table("c", "a", "x"), table("c", "b", "x"), table("c", "b", "x")],
                       catalog_privileges=[("c", "g1", "bo", "SELECT", "NO", "NONE")])
    after = relations(spark, catalogs=[("c", "bo", "None")], tables=[table("c", "b", "y"), table("c", "d", "x")],
                      catalog_privileges=[("c", "g2", "bo", "SELECT", "NO", "NONE"), ("c", "g2", "cy", "SELECT", "NO", None)])
    got = {(r.relation, tuple(r.object), r.change, r.attribute, r.before, r.after) for r in backup_changes(before, after).collect()}
    assert got == {
        ("catalogs", (), "changed", "catalog_owner", "ana", "bo"), ("catalogs", (), "changed", "comment", None, "None"),
        ("tables", ("s", "a"), "removed", None, None, None), ("tables", ("s", "d"), "added", None, None, None),
        ("tables", ("s", "b"), "changed", "table_owner", "x", "y"),
        ("catalog_privileges", ("cy", "SELECT", "NO", None), "added", None, None, None),
    }


def test_replica_sync_plans_only_what_is_missing(spark):
    grants = [("c", "s", "a", "g", "bo", "SELECT", "NO", "NONE"), ("c", "s", "b", "g", "bo", "SELECT", "NO", "NONE"), ("c", "s", "v", "g", "bo", "SELECT", "NO", "NONE")]
    have = relations(
        spark, catalogs=[("c", "ana", None), ("t", "ana", None)], schemata=[("c", "s", "x", None), ("c", "new", "x", None), ("t", "s", "y", None)],
        tables=[table("c", "a", "x"), table("c", "b", "x"), table("t", "a", "x"), table("t", "own", "x")],
        table_privileges=grants + [("t", "s", "a", "h", "bo", "SELECT", "NO", "NONE")])
    got = {(r.phase, r.object_name) for r in plan_replica_sync(have, have["tables"], "c", "t").collect()}
    assert got == {(30, "t.new"), (31, "t.new"), (31, "t.s"), (50, "t.s.b"), (70, "t.s.b"), (60, "t.s.b")}


def test_views_follow_those_they_read(spark):
    texts = {
        "base": "SELECT 1 FROM c.s.plain",
        "listed": "SELECT * FROM c.s.plain a, C.`S`.Base b",
        "hidden": "SELECT 'FROM c.s.top' /* c.s.top */ FROM x.c.s.top -- c.s.top",
        "named": "WITH top AS (SELECT 1 FROM c.s.listed) SELECT * FROM top",
        "top": "SELECT * FROM c.s.named JOIN c.s.base ON true",
        "ring": "SELECT * FROM c.s.round", "round": "SELECT * FROM c.s.ring", "behind": "SELECT * FROM c.s.ring",
    }
    rows = [("c", "s", n, t, f"CREATE VIEW c.s.{n} AS {t}") for n, t in texts.items()]
    views = relations(spark, views=rows + [("c", "s", "bare", "", "None"), ("d", "s", "other", "", "x")])["views"]
    want = {"base": 0, "listed": 1, "hidden": 0, "named": 2, "top": 3, "ring": None, "round": None, "behind": None}
    got = view_restore_statements(views, "c", "t").collect()
    assert {r.table_name: r.level for r in got} == want
    assert next(r.statement for r in got if r.table_name == "base") == "CREATE VIEW t.s.base AS SELECT 1 FROM t.s.plain"
    order = view_dependency_order(spark.createDataFrame(rows, views.schema)).collect()
    assert {r.table_name: r.restore_level for r in order} == want


def test_comparison_takes_every_relation_and_columns_by_name(spark):
    saved, live = relations(spark, catalogs=[("c", "ana", None)]), relations(spark, catalogs=[("t", "ana", None)])
    live["catalogs"] = live["catalogs"].select("comment", "catalog_owner", "catalog_name")
    for side, entries in ((saved, {"a": 1, "b": 2}), (live, {"b": 2, "a": 1})):
        side["volumes"] = spark.createDataFrame([("v", entries)], "name string, tags map<string,int>")
    names = spark.createDataFrame([], "relation_name string")
    verdicts = {r.relation: r.content_match for r in compare_catalog(saved, live, names)[0].collect()}
    assert len(verdicts) == 9 and all(verdicts.values())
    with pytest.raises(ValueError, match="volumes.*more"):
        compare_catalog(saved, live | {"volumes": live["volumes"].selectExpr("*", "1 as more")}, names)


def test_repair_replaces_only_differing_partitions(spark, tmp_path):
    schema = "id int, tags map<string,int>, year int, month int"
    primary = spark.createDataFrame([(1, {"a": 1}, 1, 1), (1, {"a": 1}, 1, 1), (2, None, 1, 2), (3, None, 3, 1)], schema)
    replica = spark.createDataFrame([(1, {"a": 1}, 1, 1), (2, None, 1, 2), (9, None, 2, 1)], schema)
    where = str(tmp_path / "replica copy")
    write_partitioned(replica, where, ["year", "month"])
    same = set(os.listdir(where + "/year=1/month=2"))
    rows = lambda: sorted(tuple(r) for r in repair_partitions(primary, where, ["year", "month"]).collect())
    assert rows() == [(1, 1, True, 1, 2), (1, 2, False, 1, 1), (2, 1, True, 1, 0), (3, 1, True, 0, 1)]
    assert set(os.listdir(where + "/year=1/month=2")) == same
    assert rows() == [(1, 1, False, 2, 2), (1, 2, False, 1, 1), (3, 1, False, 1, 1)]


def test_snapshot_refuses_its_input_by_any_name(spark, tmp_path):
    root = tmp_path / "with space"
    write_snapshot(spark.range(3), str(root), "t")
    (tmp_path / "link").symlink_to(root)
    rows = spark.read.parquet(str(root / "t"))
    for name in (str(root), str(tmp_path / "link"), "file:" + str(root)):
        with pytest.raises(ValueError, match="refusing"):
            write_snapshot(rows, name, "t")
    assert rows.count() == 3
    rows.createOrReplaceTempView("own_rows")
    spark.range(9).createOrReplaceTempView("numbers")
    hidden = [
        "select * from numbers where id in (select id from own_rows)", "select (select max(id) from own_rows) as id",
        "select * from numbers where exists (select 1 from own_rows o where o.id = numbers.id and o.id > (select min(id) from own_rows))",
    ]
    for query in hidden:
        with pytest.raises(ValueError, match="refusing"):
            write_snapshot(spark.sql(query), str(root), "t")
    listed = spark.conf.get("spark.sql.sources.useV1SourceList")
    spark.conf.set("spark.sql.sources.useV1SourceList", "")
    try:
        with pytest.raises(ValueError, match="refusing"):
            write_snapshot(spark.read.parquet(str(root / "t")), str(root), "t")
    finally:
        spark.conf.set("spark.sql.sources.useV1SourceList", listed)
    assert rows.count() == 3


def test_comparison_needs_only_the_backup_and_the_replica(spark, tmp_path):
    dump = tmp_path / "dump"
    os.mkdir(dump)
    for file in os.listdir(data_dir("sf0.001")):
        os.symlink(os.path.join(data_dir("sf0.001"), file), dump / file)
    lost = jobs.source_catalog(spark, str(dump))
    for name in [f for f in os.listdir(dump) if f.startswith("info_")]:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), name))
        os.unlink(dump / name)
        df.where(df["catalog_name" if "catalog_name" in df.columns else "table_catalog"] != lost).write.parquet(str(dump / name))
    want = jobs.compare_with_backup(spark, data_dir("sf0.001")).collect()
    assert sorted(jobs.compare_with_backup(spark, str(dump)).collect()) == sorted(want)


def test_restore_needs_only_the_named_backup(spark, tmp_path):
    dump = tmp_path / "dump"
    shutil.copytree(data_dir("sf0.001"), dump)
    spark.conf.set(jobs.BACKUP_ROOT_SETTING, str(tmp_path / "backup"))
    try:
        jobs.backup_catalog(spark, str(dump))
        assert jobs.restore_plan(spark, str(tmp_path / "gone")).count() > 0
    finally:
        spark.conf.unset(jobs.BACKUP_ROOT_SETTING)
