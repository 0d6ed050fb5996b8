"""Jobs over a catalog metadata dump.

Catalog-scoped jobs work on the source catalog C picked by
:func:`metavault.jobs.params.source_catalog` and its restored replica
``C_dr``; restore plans target ``C_dr``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.functions import ddl as ddl_text
from metavault.functions.normalize import drop_volatile as drop_volatile_columns
from metavault.functions.normalize import normalize_nulls as normalize_null_strings
from metavault.jobs.params import managed_location, replica_of, replicated_catalogs, source_catalog, stored_catalog
from metavault.operators import catalog_audit, enrich, filters, restore_log
from metavault.plans import backup, changes, compare, managed, replica_sync, restore, teardown, views
from metavault.session import new_run_root
from metavault.sources import snapshot, stored_backup
from metavault.sources.tables import RELATION_FILES, load_relations, read_table
from metavault.sources.tables import scan_relation as scan_stored
from metavault.sources.views_export import export_views as export_view_definitions

INFO_SCHEMA = filters.INFORMATION_SCHEMA


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """info_tables of all catalogs with locations and definitions attached."""
    return enrich.attach_table_ddl(
        _t(spark, data_dir, "info_tables"), _t(spark, data_dir, "describe_output"), _t(spark, data_dir, "ddl_captures")
    )


def _pair(
    spark: SparkSession, data_dir: str, name: str, column: str, catalog: str | None = None
) -> tuple[str, DataFrame, DataFrame]:
    """Source catalog C, and the rows of ``name`` for C (backup) and for C_dr (live)."""
    c = catalog or source_catalog(spark, data_dir)
    df = _t(spark, data_dir, name)
    return c, df.where(F.col(column) == c), df.where(F.col(column) == replica_of(c))


# Scans and snapshot sinks


def scan_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables relation exactly as stored."""
    return scan_stored(spark, data_dir, "tables")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the columns relation under a new root twice (the second replaces the first) and read it back."""
    rows = _t(spark, data_dir, "info_columns")
    root = new_run_root(spark, "snapshot")
    snapshot.write_snapshot(rows, root, "columns")
    return snapshot.write_snapshot(rows, root, "columns")


def snapshot_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy C's rows of every relation without special handling to a new root; rows written per relation."""
    relations = load_relations(spark, data_dir)
    return snapshot.snapshot_relations(relations, source_catalog(spark, data_dir), new_run_root(spark, "snapshot"))


def export_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export C's view definitions and save them as relation HMS_views under a new root."""
    return export_view_definitions(
        _t(spark, data_dir, "info_views"),
        _t(spark, data_dir, "ddl_captures"),
        source_catalog(spark, data_dir),
        location=new_run_root(spark, "views-export"),
        save=True,
    )


# Filters


def scope_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """C's rows of the schemata relation."""
    return filters.scope_to_catalog(_t(spark, data_dir, "info_schemata"), source_catalog(spark, data_dir))


def add_ddl_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views relation with a ``ddl`` column holding 'None'."""
    return filters.add_ddl_placeholder(_t(spark, data_dir, "info_views"))


def capture_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """External tables whose location and definition the backup captures."""
    return filters.capture_candidates(_t(spark, data_dir, "info_tables"))


def capture_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture candidates whose location or definition is missing, after enrichment."""
    return filters.capture_failures(_enriched(spark, data_dir))


def restorable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """External user tables with a real storage value, after enrichment."""
    return filters.restorable_tables(_enriched(spark, data_dir))


def non_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-external user tables with stored data, which a restore skips."""
    return filters.non_external_tables(_enriched(spark, data_dir))


def user_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemas a restore recreates: not information_schema, not default."""
    return filters.user_schemas(_t(spark, data_dir, "info_schemata"))


def direct_catalog_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog grants made directly and not by the system user."""
    return filters.direct_grants(_t(spark, data_dir, "info_catalog_privileges"), "catalog")


def direct_schema_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema grants made directly, not by the system user, other than CREATE_VIEW."""
    return filters.direct_grants(_t(spark, data_dir, "info_schema_privileges"), "schema")


def direct_table_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table grants made directly and not by the system user."""
    return filters.direct_grants(_t(spark, data_dir, "info_table_privileges"), "table")


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables relation with NULL strings turned into 'None'."""
    return normalize_null_strings(_t(spark, data_dir, "info_tables"))


def drop_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns relation without the columns a restore is expected to change."""
    return drop_volatile_columns(_t(spark, data_dir, "info_columns"), "columns")


# Enrichment


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each described table's storage location."""
    return enrich.extract_locations(_t(spark, data_dir, "describe_output"))


def attach_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables relation with capture results: location or 'ERROR' and the definition."""
    return _enriched(spark, data_dir)


def attach_view_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views relation with each view's captured definition."""
    return enrich.attach_view_ddl(_t(spark, data_dir, "info_views"), _t(spark, data_dir, "ddl_captures"))


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """C's tables rows taking owner and comment from the matching replica rows."""
    _, target, updates = _pair(spark, data_dir, "info_tables", "table_catalog")
    return enrich.merge_update(target, updates, ["table_schema", "table_name"], ["table_owner", "comment"])


def exclude_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns rows not belonging to a view of any catalog."""
    return enrich.exclude_views(_t(spark, data_dir, "info_columns"), _t(spark, data_dir, "info_views"))


def exclude_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns rows not belonging to a table whose capture failed."""
    failures = filters.capture_failures(_enriched(spark, data_dir))
    return enrich.exclude_failed(_t(spark, data_dir, "info_columns"), failures)


# Definition rewrites


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "ddl_captures")


def _rewrite(df: DataFrame, column) -> DataFrame:
    return df.select("table_catalog", "table_schema", "table_name", column.alias("ddl"))


def retarget_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured definition renamed from its own catalog to the restore target."""
    target = replica_of(source_catalog(spark, data_dir))
    return _rewrite(_captures(spark, data_dir), ddl_text.retarget_catalog(F.col("ddl"), F.col("table_catalog"), target))


def make_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured definition with IF NOT EXISTS after a leading CREATE TABLE."""
    return _rewrite(_captures(spark, data_dir), ddl_text.make_idempotent(F.col("ddl")))


def strip_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured definition cut before its TBLPROPERTIES line."""
    return _rewrite(_captures(spark, data_dir), ddl_text.strip_properties(F.col("ddl")))


def strip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured definition without its LOCATION line."""
    return _rewrite(_captures(spark, data_dir), ddl_text.strip_location(F.col("ddl")))


def rewrite_ddl_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captured table definitions rewritten for a production restore into the target."""
    target = replica_of(source_catalog(spark, data_dir))
    tables = _captures(spark, data_dir).where(F.col("ddl").startswith("CREATE TABLE")).distinct()
    statement = ddl_text.restore_statement(F.col("ddl"), F.col("table_catalog"), target, test_mode=False)
    return _rewrite(tables, statement)


# Restore and teardown plans


def plan_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create statements for the target catalog and C's user schemas."""
    c = source_catalog(spark, data_dir)
    t = replica_of(c)
    catalogs, schemata = _t(spark, data_dir, "info_catalogs"), _t(spark, data_dir, "info_schemata")
    return restore.plan_namespaces(catalogs, schemata, c, t, managed_location(t))


def plan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial-restore create statements for C's restorable tables."""
    c = source_catalog(spark, data_dir)
    return restore.plan_tables(_enriched(spark, data_dir), c, replica_of(c), test_mode=True)


def plan_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """GRANT statements replaying C's direct grants on the target."""
    c = source_catalog(spark, data_dir)
    return restore.plan_grants(
        _t(spark, data_dir, "info_catalog_privileges"),
        _t(spark, data_dir, "info_schema_privileges"),
        _t(spark, data_dir, "info_table_privileges"),
        c,
        replica_of(c),
    )


def plan_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-owner statements for the target catalog, its user schemas and its restored tables."""
    c = source_catalog(spark, data_dir)
    catalogs, schemata = _t(spark, data_dir, "info_catalogs"), _t(spark, data_dir, "info_schemata")
    return restore.plan_owners(catalogs, schemata, _enriched(spark, data_dir), c, replica_of(c))


def plan_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered drop statements for C, flagging drops that delete data."""
    tables, schemata = _t(spark, data_dir, "info_tables"), _t(spark, data_dir, "info_schemata")
    return teardown.plan_teardown(tables, schemata, source_catalog(spark, data_dir))


# Session setting that names the root of the catalog's backup; each run takes a new root without it.
BACKUP_ROOT_SETTING = "metavault.backup_root"


class _Backup:
    """The catalog's backup: its catalog, root and written relations.

    A named root that already holds a backup is read as it is, so a restore
    needs nothing of the lost source; ``fresh`` replaces it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fresh: bool = False):
        named = spark.conf.get(BACKUP_ROOT_SETTING, None)
        self.root = named or new_run_root(spark, "catalog-backup")
        if named and not fresh and snapshot.has_relation(spark, named, "catalogs"):
            self.written = {name: snapshot.read_snapshot(spark, named, name) for name in RELATION_FILES}
            self.catalog = self.written["catalogs"].agg(F.min("catalog_name")).first()[0]
            return
        self.catalog = source_catalog(spark, data_dir)
        describe, captures = _t(spark, data_dir, "describe_output"), _t(spark, data_dir, "ddl_captures")
        # Each relation read back by path with its written schema.
        self.written = backup.write_backup(load_relations(spark, data_dir), describe, captures, self.catalog, self.root)


def backup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C, replacing an earlier backup at a named root; the capture failures read back from it."""
    return backup.backup_failures(_Backup(spark, data_dir, fresh=True).written["tables"])


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C into a new root and read its enriched tables relation back by path."""
    return snapshot.read_snapshot(spark, _Backup(spark, data_dir).root, "tables")


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C into a new root and check that every relation carries the columns restore and compare need."""
    return backup.validate_snapshot(spark, _Backup(spark, data_dir).root)


def _plan_from_backup(spark: SparkSession, data_dir: str, test_mode: bool) -> DataFrame:
    saved = _Backup(spark, data_dir)
    t = replica_of(saved.catalog)
    return restore.restore_plan(saved.written, saved.written["tables"], saved.catalog, t, managed_location(t), test_mode)


def restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C, then plan its whole restore into C_dr from the written snapshot."""
    return _plan_from_backup(spark, data_dir, test_mode=True)


def restore_plan_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C, then plan its production restore into C_dr: locations kept, partitions recovered where needed."""
    return _plan_from_backup(spark, data_dir, test_mode=False)


def _compare_with_backup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    saved = _Backup(spark, data_dir)
    live = {name: snapshot.scope_rows(df, replica_of(saved.catalog)) for name, df in load_relations(spark, data_dir).items()}
    names = live["tables"].where(F.col("table_schema") == INFO_SCHEMA).select(F.col("table_name").alias("relation_name"))
    return compare.compare_catalog(saved.written, live, names)


def compare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C, then compare its replica C_dr with the backup: one verdict row per relation."""
    return _compare_with_backup(spark, data_dir)[0]


def catalog_drift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up C, then list every drifted value of every relation between the backup and C_dr."""
    return _compare_with_backup(spark, data_dir)[1]


# Drift between C and its replica


def _drift(spark: SparkSession, data_dir: str, relation: str, column: str, catalog: str | None = None, **rules) -> DataFrame:
    _, b, l = _pair(spark, data_dir, RELATION_FILES[relation], column, catalog)
    return compare.relation_drift(relation, b, l, **rules)


def drift_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-row drift (owner) between C and its replica."""
    return _drift(spark, data_dir, "catalogs", "catalog_name")


def drift_schemata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift (missing schemas, owners) between C and its replica."""
    return _drift(spark, data_dir, "schemata", "catalog_name")


def drift_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables drift between C and its replica, views of C excluded from the backup side."""
    c = source_catalog(spark, data_dir)
    views_c = _t(spark, data_dir, "info_views").where(F.col("table_catalog") == c)
    return _drift(spark, data_dir, "tables", "table_catalog", c, backup_views=views_c)


def drift_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views drift between C and its replica; views are not restored, so they show as missing."""
    return _drift(spark, data_dir, "views", "table_catalog")


def drift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns drift between C and its replica, failed captures and views of C excluded."""
    c = source_catalog(spark, data_dir)
    views_c = _t(spark, data_dir, "info_views").where(F.col("table_catalog") == c)
    failures = filters.capture_failures(_enriched(spark, data_dir)).where(F.col("table_catalog") == c)
    return _drift(spark, data_dir, "columns", "table_catalog", c, backup_views=views_c, backup_failures=failures)


def drift_catalog_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-grant drift between C and its replica."""
    return _drift(spark, data_dir, "catalog_privileges", "catalog_name")


def drift_schema_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-grant drift between C and its replica."""
    return _drift(spark, data_dir, "schema_privileges", "catalog_name")


def drift_table_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-grant drift between C and its replica."""
    return _drift(spark, data_dir, "table_privileges", "table_catalog")


# Relation-name gates and targeted checks


def compare_relation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information-schema relation names listed for only one of C and C_dr."""
    _, b, l = _pair(spark, data_dir, "info_tables", "table_catalog")
    live_names = l.where(F.col("table_schema") == INFO_SCHEMA).select(F.col("table_name").alias("relation_name"))
    return catalog_audit.compare_relation_sets(live_names, b)


def gate_all_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relation-name gate of every catalog with a replica, in one grouped pass."""
    tables = _t(spark, data_dir, "info_tables")
    info = tables.where(F.col("table_schema") == INFO_SCHEMA)
    suffix = "_dr"
    backup = info.select(
        F.col("table_catalog").alias("group"), F.col("table_name").alias("relation_name"), F.lit(True).alias("is_backup")
    )
    live = info.where(F.col("table_catalog").endswith(suffix)).select(
        F.expr(f"substring(table_catalog, 1, length(table_catalog) - {len(suffix)})").alias("group"),
        F.col("table_name").alias("relation_name"),
        F.lit(False).alias("is_backup"),
    )
    with_replica = replicated_catalogs(tables).select(F.col("catalog").alias("group"))
    names = backup.unionByName(live).join(with_replica, "group", "left_semi")
    return catalog_audit.relation_name_gate(names).select(F.col("group").alias("catalog"), "relation_name", "side")


def owner_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of C and its replica whose owner differs."""
    _, b, l = _pair(spark, data_dir, "info_tables", "table_catalog")
    return catalog_audit.owner_drift(b, l)


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of C and its replica whose data type changed."""
    _, b, l = _pair(spark, data_dir, "info_columns", "table_catalog")
    return catalog_audit.column_type_drift(b, l)


def replica_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables the restore plan of C creates that the replica does not list."""
    c = source_catalog(spark, data_dir)
    planned = restore.planned_tables(_enriched(spark, data_dir), c)
    live = _t(spark, data_dir, "info_tables").where(F.col("table_catalog") == replica_of(c))
    return catalog_audit.missing_in_replica(planned, live)


def orphan_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct table grants of C on tables its restore does not recreate, with the reason."""
    c = source_catalog(spark, data_dir)
    grants = filters.direct_grants(_t(spark, data_dir, "info_table_privileges"), "table").where(F.col("table_catalog") == c)
    planned = restore.planned_tables(_enriched(spark, data_dir), c)
    tables_c = _t(spark, data_dir, "info_tables").where(F.col("table_catalog") == c)
    return catalog_audit.orphan_grants(grants, planned, tables_c)


def backup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog: objects, candidates, failures, restorable and skipped tables, views."""
    views_enriched = enrich.attach_view_ddl(_t(spark, data_dir, "info_views"), _t(spark, data_dir, "ddl_captures"))
    return catalog_audit.backup_coverage(_enriched(spark, data_dir), views_enriched)


def view_dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore levels of C's views: each view after the views it reads."""
    c = source_catalog(spark, data_dir)
    return views.view_dependency_order(_t(spark, data_dir, "info_views").where(F.col("table_catalog") == c))


# Jobs on a stored backup


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the production restore of a lost catalog from its stored backup; nothing else is read."""
    saved = stored_backup.stored_objects(spark, data_dir) | stored_backup.stored_grants(spark, data_dir)
    c = stored_catalog(spark, saved["catalogs"])
    t = replica_of(c)
    return restore.restore_plan(saved, saved["tables"], c, t, managed_location(t), test_mode=False)


def compare_with_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live catalog C_dr with the stored backup of C: one verdict row per relation."""
    stored = stored_backup.stored_relations(spark, data_dir)
    c = stored_catalog(spark, stored["catalogs"], _t(spark, data_dir, "info_tables"))
    saved = {name: snapshot.scope_rows(df, c) for name, df in stored.items()}
    live = {name: snapshot.scope_rows(df, replica_of(c)) for name, df in load_relations(spark, data_dir).items()}
    names = live["tables"].where(F.col("table_schema") == INFO_SCHEMA).select(F.col("table_name").alias("relation_name"))
    return compare.compare_catalog(saved, live, names)[0]


def backup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that changed in C between its backup from the dump and the stored later one."""
    c = source_catalog(spark, data_dir)
    earlier = backup.enriched_relations(
        load_relations(spark, data_dir), _t(spark, data_dir, "describe_output"), _t(spark, data_dir, "ddl_captures"), c)
    later = {name: snapshot.scope_rows(df, c) for name, df in stored_backup.stored_relations(spark, data_dir).items()}
    return changes.backup_changes(earlier, later)


def plan_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan only the statements that the existing replica C_dr needs to match C."""
    c = source_catalog(spark, data_dir)
    return replica_sync.plan_replica_sync(load_relations(spark, data_dir), _enriched(spark, data_dir), c, replica_of(c))


def plan_managed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the recovery of the managed tables of a stored backup by cloning their data."""
    tables = stored_backup.stored_objects(spark, data_dir)["tables"]
    c = stored_catalog(spark, tables)
    return managed.plan_managed_tables(tables, c, replica_of(c), managed_location(c) + "/")


def view_restore_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create statements of a stored backup's views for the target catalog, in dependency order."""
    stored = _t(spark, data_dir, "later_views")
    c = stored_catalog(spark, stored)
    return views.view_restore_statements(stored, c, replica_of(c))


# Restore attempt log


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "restore_attempts")


def restore_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's restore state from the attempt log."""
    return restore_log.restore_status(_attempts(spark, data_dir))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that still need a restore attempt."""
    return restore_log.retry_queue(_attempts(spark, data_dir))


def retry_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt number: tables tried, succeeded and failed."""
    return restore_log.retry_round_summary(_attempts(spark, data_dir))


def write_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables whose latest attempt failed as relation tables_error, beside the backup if its root is named."""
    root = spark.conf.get(BACKUP_ROOT_SETTING, None) or new_run_root(spark, "restore")
    return restore.write_failures(_attempts(spark, data_dir), _enriched(spark, data_dir), root)
