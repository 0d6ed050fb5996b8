"""The catalogue of ready-to-run jobs, by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metavault.jobs import catalog, ledger, recovery, streams

Job = Callable[[SparkSession, str], DataFrame]

_CATALOG = [
    "add_ddl_placeholder", "attach_table_ddl", "attach_view_ddl", "backup_catalog", "backup_coverage",
    "capture_candidates", "capture_failures", "catalog_drift_rows", "column_type_drift", "compare_catalog",
    "compare_relation_sets",
    "direct_catalog_grants", "direct_schema_grants", "direct_table_grants", "drift_catalog_privileges",
    "drift_catalogs", "drift_columns", "drift_schema_privileges", "drift_schemata", "drift_table_privileges",
    "drift_tables", "drift_views", "drop_volatile", "exclude_failed", "exclude_views", "export_views",
    "extract_locations", "gate_all_catalogs", "make_idempotent", "merge_update", "non_external_tables",
    "normalize_nulls", "orphan_grants", "owner_drift", "plan_grants", "plan_namespaces", "plan_owners",
    "plan_tables", "plan_teardown", "read_snapshot", "replica_missing_tables", "restorable_tables", "restore_plan",
    "restore_plan_production",
    "restore_status", "retarget_catalog", "retry_queue", "retry_round_summary", "rewrite_ddl_production",
    "scan_relation", "scope_to_catalog", "snapshot_relations", "strip_location", "strip_properties",
    "user_schemas", "validate_snapshot", "view_dependency_order", "write_failures", "write_snapshot",
    "backup_changes", "compare_with_backup", "plan_managed_tables", "plan_replica_sync", "restore_from_backup",
    "view_restore_statements",
]
_LEDGER = [
    "append_rows", "approx_partition_drift", "compare_counts", "compare_verdict", "extra_rows",
    "incremental_ledger_backup", "ledger_drift_by_account", "ledger_drift_by_partition", "missing_rows",
    "reconcile_drifting_partitions", "reconcile_ledger", "replica_load_lag", "repair_ledger_replica", "snapshot_ledger",
    "write_partitioned",
]
_RECOVERY = [
    "access_after_restore", "backup_history", "failback_ledger", "ledger_profile_drift", "ledger_tree_drift", "relocate_backup", "restore_incidents",
    "vanished_tables", "views_broken_by_restore",
]
_STREAMS = ["stream_ledger_ingest", "stream_partition_counts", "stream_restore_status"]

JOBS: dict[str, Job] = {
    **{name: getattr(catalog, name) for name in _CATALOG},
    **{name: getattr(ledger, name) for name in _LEDGER},
    **{name: getattr(recovery, name) for name in _RECOVERY},
    **{name: getattr(streams, name) for name in _STREAMS},
}
