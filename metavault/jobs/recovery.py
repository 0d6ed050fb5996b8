"""Jobs for what follows a disaster: what a restore breaks, what changed meanwhile, and the way back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.jobs.ledger import LEDGER, PARTITION_COLUMNS, primary_rows
from metavault.jobs.params import REPLICA_SUFFIX, replicated_catalogs, source_catalog
from metavault.operators import access, profile, reconcile, renames, restore_log
from metavault.plans import backup, failback, hash_tree, history, impact, relocate
from metavault.session import new_run_root
from metavault.sources import snapshot, stored_backup
from metavault.sources.tables import load_relations, read_table

# Dates of the two backups of a dump, and of the days that their history is asked for.
BACKUP_DATES = [date(2026, 10, 1), date(2026, 12, 31)]
ASKED_DATES = [date(2026, 11, 15), date(2026, 12, 31)]


def ledger_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small profile of the primary ledger with its backup, and estimate from it how far the replica has moved."""
    root = new_run_root(spark, "ledger-backup")
    saved = snapshot.write_snapshot(profile.partition_profile(primary_rows(spark, data_dir), PARTITION_COLUMNS, "amount"), root, "ledger_profile")
    live = read_table(spark, data_dir, LEDGER).where(F.col("site") == "replica").drop("site")
    return profile.profile_drift(saved, live, PARTITION_COLUMNS, "amount")


def ledger_tree_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both ledger copies with trees of fingerprints, and list the rows that differ by reading only differing buckets."""
    ledger = read_table(spark, data_dir, LEDGER)
    roots = {site: new_run_root(spark, f"ledger-{site}") for site in ("primary", "replica")}
    for site, root in roots.items():
        hash_tree.write_copy(ledger.where(F.col("site") == site).drop("site"), root, PARTITION_COLUMNS, "entry_id")
    return hash_tree.copies_drift(spark, *roots.values(), ledger.drop("site").schema, PARTITION_COLUMNS)


def backup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record two backups of C, the later one as changes only, and rebuild the catalog's backup as of two dates.

    Each rebuilt backup is written to a root of its own; returned are their
    tables relations with the date that was asked for.
    """
    c = source_catalog(spark, data_dir)
    earlier = backup.enriched_relations(
        load_relations(spark, data_dir), read_table(spark, data_dir, "describe_output"), read_table(spark, data_dir, "ddl_captures"), c)
    later = {name: snapshot.scope_rows(df, c) for name, df in stored_backup.stored_relations(spark, data_dir).items()}
    root = new_run_root(spark, "backup-history")
    for relations, as_of in zip((earlier, later), BACKUP_DATES):
        history.record_backup(relations, root, as_of)
    parts = []
    for as_of in ASKED_DATES:
        written = snapshot.write_snapshots(history.rebuild(spark, root, as_of), new_run_root(spark, "rebuilt-backup"))
        parts.append(written["tables"].select(F.lit(as_of).alias("as_of"), "*"))
    return parts[0].unionByName(parts[1])


def vanished_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that the stored later backup no longer has: renamed, and to what, or dropped."""
    return renames.vanished_tables(
        read_table(spark, data_dir, "info_tables"), read_table(spark, data_dir, "info_columns"),
        stored_backup.stored_objects(spark, data_dir)["tables"], read_table(spark, data_dir, "later_columns"))


def views_broken_by_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of a stored backup that won't work after its restore, with each object they need that it can't bring back."""
    return impact.views_broken_by_restore(stored_backup.stored_objects(spark, data_dir)["tables"], read_table(spark, data_dir, "later_views"))


def access_after_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who lost or gained which privilege on which table between each catalog and its replica."""
    tables, *privileges = (read_table(spark, data_dir, f"info_{name}") for name in ("tables", "catalog_privileges", "schema_privileges", "table_privileges"))
    pairs = replicated_catalogs(tables).select(F.col("catalog").alias("table_catalog"), F.explode(F.array(F.lit(False), F.lit(True))).alias("is_replica"))
    suffix = F.when(F.col("is_replica"), REPLICA_SUFFIX).otherwise("")
    return access.access_changes(tables, *privileges, pairs.withColumn("catalog", F.concat("table_catalog", suffix)))


def restore_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed restore attempts that lie close in time, grouped into incidents across tables."""
    return restore_log.restore_incidents(read_table(spark, data_dir, "restore_attempts"))


def relocate_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stored backup anew for a region that holds copies of its buckets, and read its tables relation back."""
    relations = stored_backup.stored_relations(spark, data_dir)
    relations["tables"] = relocate.relocate_tables(relations["tables"], relocate.bucket_copies(relations["tables"]))
    return snapshot.write_snapshots(relations, new_run_root(spark, "relocated-backup"))["tables"]


def failback_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both copies of the ledger into a new location, keeping what only one site received."""
    tagged = reconcile.tag_by_column(read_table(spark, data_dir, LEDGER), "site", "primary", "replica")
    root = new_run_root(spark, "failback")
    return failback.failback(tagged, "entry_id", "loaded_at", f"{root}/{LEDGER}", PARTITION_COLUMNS, root, "ledger_conflicts")
