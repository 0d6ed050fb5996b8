"""Targeted catalog checks on small made-up catalogs."""

from __future__ import annotations

import datetime as dt

from metavault.jobs import catalog as jobs
from metavault.jobs import ledger
from metavault.operators import catalog_audit, enrich
from metavault.operators.catalog_audit import relation_name_gate

TABLES = (
    "table_catalog string, table_schema string, table_name string, table_type string, "
    "table_owner string, data_source_format string, storage_sub_directory string"
)


def test_gate_over_every_replicated_catalog(spark, tmp_path):
    # Made-up information-schema listings for the test.
    rows = [
        ("a", "information_schema", "tables"),
        ("a", "information_schema", "views"),
        ("a_dr", "information_schema", "tables"),
        ("a_dr_dr", "information_schema", "tables"),
        ("b_dr", "information_schema", "columns"),
        ("c", "information_schema", "tables"),
        ("a", "information_schema", None),
    ]
    df = spark.createDataFrame(
        [(c, s, t, "VIEW", "System user", None, None) for c, s, t in rows], TABLES
    )
    df.write.parquet(str(tmp_path / "info_tables.parquet"))
    out = sorted(tuple(r) for r in jobs.gate_all_catalogs(spark, str(tmp_path)).collect())
    # a_dr and its replica a_dr_dr list the same names; c has no replica; b has only a replica.
    assert out == [("a", "views", "backup_only"), ("b", "columns", "live_only")]


def test_relation_name_gate_ignores_null_names(spark):
    names = spark.createDataFrame(
        [(0, "t", True), (0, None, True), (0, None, False), (0, "v", False), (0, "t", False)],
        "group int, relation_name string, is_backup boolean",
    )
    assert sorted(tuple(r) for r in relation_name_gate(names).collect()) == [(0, "v", "live_only")]


def test_coverage_counts_zero_not_null_and_orphan_reasons(spark):
    tables = spark.createDataFrame(
        [
            ("c", "s", "ext", "EXTERNAL", "o", "DELTA", None),
            ("c", "s", "view", "VIEW", "o", None, None),
            ("c", "s", "man", "MANAGED", "o", "DELTA", "dir/man"),
            ("c", "s", "uc", "EXTERNAL", "o", "UNITY_CATALOG", None),
        ],
        TABLES,
    )
    enriched = enrich.attach_table_ddl(
        tables,
        spark.createDataFrame([], "table_catalog string, table_schema string, table_name string, pos int, col_name string, data_type string"),
        spark.createDataFrame([], "table_catalog string, table_schema string, table_name string, ddl string"),
    )
    views = enriched.where("table_type = 'VIEW'").select("table_catalog", "table_schema", "table_name", "ddl").where("false")
    row = catalog_audit.backup_coverage(enriched, views).first()
    assert (row.objects, row.candidates, row.failed, row.restorable, row.skipped_non_external, row.views) == (4, 1, 1, 0, 1, 0)
    grants = spark.createDataFrame(
        [("s", "view", "g", "SELECT"), ("s", "man", "g", "SELECT"), ("s", "uc", "g", "SELECT"), ("s", "gone", "g", "SELECT")],
        "table_schema string, table_name string, grantee string, privilege_type string",
    )
    planned = spark.createDataFrame([], "table_schema string, table_name string")
    reasons = {r.table_name: r.reason for r in catalog_audit.orphan_grants(grants, planned, tables).collect()}
    assert reasons == {"view": "view", "man": "not_external", "uc": "not_captured", "gone": "not_captured"}


def test_source_catalog_setting_overrides_the_choice(spark):
    from metavault.jobs.params import SOURCE_CATALOG_SETTING, source_catalog
    from tests.helpers import data_dir

    folder = data_dir("sf0.001")
    default = source_catalog(spark, folder)
    spark.conf.set(SOURCE_CATALOG_SETTING, "sales_prod_0001")
    try:
        assert source_catalog(spark, folder) == "sales_prod_0001"
        assert jobs.drift_schemata(spark, folder).count() >= 0
    finally:
        spark.conf.unset(SOURCE_CATALOG_SETTING)
    assert source_catalog(spark, folder) == default


def test_changes_between_a_catalog_and_its_replica(spark, tmp_path):
    # A small catalog and its replica are made up for the test.
    tables = [("a", "s", "t", "EXTERNAL", "ana", None, None), ("a_dr", "s", "t", "EXTERNAL", "bo", None, None),
              ("a", "s", "same", "EXTERNAL", "ana", None, None), ("a_dr", "s", "same", "EXTERNAL", "ana", None, None),
              ("a", "s", "gone", "EXTERNAL", "cy", "DELTA", None), ("a", "s", "failed", "EXTERNAL", "cy", "DELTA", None)]
    spark.createDataFrame(tables, TABLES).write.parquet(str(tmp_path / "info_tables.parquet"))
    key = "table_catalog string, table_schema string, table_name string"
    columns = [("a", "s", "t", "x", "INT", "int"), ("a_dr", "s", "t", "x", "BIGINT", "bigint"), ("a", "s", "t", "y", "INT", "int"),
               ("a_dr", "s", "t", "y", "INT", "int"), ("a", "s", "t", "z", "INT", "int")]
    spark.createDataFrame(columns, key + ", column_name string, data_type string, full_data_type string").write.parquet(str(tmp_path / "info_columns.parquet"))
    spark.createDataFrame([("a", "s", "gone", 3, "Location", "s3://x/gone")], key + ", pos int, col_name string, data_type string").write.parquet(str(tmp_path / "describe_output.parquet"))
    spark.createDataFrame([("a", "s", "gone", "CREATE TABLE a.s.gone (x INT)")], key + ", ddl string").write.parquet(str(tmp_path / "ddl_captures.parquet"))
    rows = lambda job: [tuple(r) for r in job(spark, str(tmp_path)).collect()]
    assert rows(jobs.owner_drift) == [("s", "t", "ana", "bo")]
    assert rows(jobs.column_type_drift) == [("s", "t", "x", "INT", "BIGINT", "int", "bigint")]
    assert rows(jobs.replica_missing_tables) == [("s", "gone", "cy")]


def test_ledger_drift_by_partition_account_and_load_day(spark, tmp_path):
    # Ledger rows are made up for the test.
    late, early = dt.datetime(2026, 1, 2, 0, 0), dt.datetime(2026, 1, 1, 23, 59, 59, 999999)
    rows = [(1, late, 2026, 1, "primary"), (1, late, 2026, 1, "primary"), (1, late, 2026, 1, "replica"), (2, early, 2026, 2, "replica"), (2, early, 2026, 2, "other"),
            (3, early, 2026, 2, "primary"), (3, early, 2026, 2, "replica")]
    spark.createDataFrame(rows, "account_id int, loaded_at timestamp, year int, month int, site string").write.parquet(str(tmp_path / "ledger_rows.parquet"))
    got = lambda job: {tuple(r) for r in job(spark, str(tmp_path)).collect()}
    assert got(ledger.ledger_drift_by_partition) == {(2026, 1, 2, 1, 1, 0, False), (2026, 2, 1, 2, 0, 1, False)}
    assert got(ledger.ledger_drift_by_account) == {(1, 2, 1, 1, 0, False), (2, 0, 1, 0, 1, False), (3, 1, 1, 0, 0, True)}
    assert got(ledger.replica_load_lag) == {(late.date(), 2, 1, 1, 0, False), (early.date(), 1, 2, 0, 1, False)}
