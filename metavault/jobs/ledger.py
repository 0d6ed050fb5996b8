"""Jobs over the ledger data table, which holds a primary copy and its replica.

``ledger_rows`` carries both copies, told apart by ``site`` (``primary`` is
the backup side, ``replica`` the live side).  Every comparison job reads the
table once and tags each row with its side; rows of any other site belong to
neither copy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.operators import reconcile
from metavault.plans import ledger_backup, repair
from metavault.session import new_run_root
from metavault.sources import partitioned
from metavault.sources.snapshot import write_snapshot
from metavault.sources.tables import read_table

LEDGER = "ledger_rows"
PARTITION_COLUMNS = ["year", "month"]
# Rows loaded before this instant form the first batch of the two-batch jobs.
FIRST_BATCH_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.tag_by_column(read_table(spark, data_dir, LEDGER), "site", "primary", "replica")


def primary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary copy without the ``site`` column."""
    return read_table(spark, data_dir, LEDGER).where(F.col("site") == "primary").drop("site")


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row value whose count differs between the copies, with side and surplus."""
    return reconcile.drift_tagged(_tagged(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary rows absent from the replica, as a bag difference that keeps repeats."""
    return reconcile.missing_rows_tagged(_tagged(spark, data_dir))


def extra_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica rows absent from the primary, as a bag difference that keeps repeats."""
    return reconcile.extra_rows_tagged(_tagged(spark, data_dir))


def compare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both copies and whether they match, from one scan."""
    return reconcile.counts_tagged(_tagged(spark, data_dir))


def compare_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict row for the ledger: counts, missing and extra totals, and both match flags."""
    return reconcile.verdict_tagged(_tagged(spark, data_dir), LEDGER)


def ledger_drift_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month: both copies' counts and the exact missing and extra totals."""
    return reconcile.drift_by_group_tagged(_tagged(spark, data_dir), PARTITION_COLUMNS)


def ledger_drift_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: both copies' counts and the exact missing and extra totals, to see whose entries drifted."""
    return reconcile.drift_by_group_tagged(_tagged(spark, data_dir), ["account_id"])


def replica_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day (UTC): both copies' counts and the exact missing and extra totals, to see replication lag."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("loaded_at")) / 86_400_000_000).cast("int")).alias("load_date")
    return reconcile.drift_by_group_tagged(_tagged(spark, data_dir), [day])


def approx_partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions whose copies differ, found by comparing per-partition content fingerprints."""
    return reconcile.fingerprint_drift_tagged(_tagged(spark, data_dir), PARTITION_COLUMNS)


def reconcile_drifting_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger drift rows, compared exactly only in the year-month partitions whose fingerprints differ."""
    return reconcile.drift_in_flagged_groups(_tagged(spark, data_dir), PARTITION_COLUMNS)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the primary copy at a new location partitioned by year and month; read it back."""
    location = new_run_root(spark, "ledger-location")
    return partitioned.write_partitioned(primary_rows(spark, data_dir), location, PARTITION_COLUMNS)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the location from rows loaded before the cutoff, then append the rest by column name.

    The second batch arrives with its columns in reverse order; late rows go
    to the partitions of their own year and month, which may already exist.
    """
    rows = primary_rows(spark, data_dir)
    location = new_run_root(spark, "ledger-location")
    early = F.col("loaded_at") < F.lit(FIRST_BATCH_CUTOFF)
    partitioned.write_partitioned(rows.where(early), location, PARTITION_COLUMNS)
    later = rows.where(~early)
    return partitioned.append_rows(later.select(*reversed(later.columns)), location, PARTITION_COLUMNS, rows.schema)


def repair_ledger_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replica copy to a location of its own, then replace its partitions that differ from the primary."""
    replica = read_table(spark, data_dir, LEDGER).where(F.col("site") == "replica").drop("site")
    location = new_run_root(spark, "ledger-replica")
    partitioned.write_partitioned(replica, location, PARTITION_COLUMNS)
    return repair.repair_partitions(primary_rows(spark, data_dir), location, PARTITION_COLUMNS)


def snapshot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the primary copy as snapshot relation ``ledger_rows`` and verify the written copy."""
    source = primary_rows(spark, data_dir)
    written = write_snapshot(source, new_run_root(spark, "ledger-snapshot"), LEDGER)
    return reconcile.compare_verdict(source, written, LEDGER)


def incremental_ledger_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the primary copy in two incremental runs split at the cutoff, then read the snapshot.

    The second run is started twice: the rerun finds its range already
    committed and appends nothing.
    """
    source = primary_rows(spark, data_dir)
    root = new_run_root(spark, "ledger-incremental")
    ledger_backup.backup_increment(source, root, "loaded_at", upper=FIRST_BATCH_CUTOFF)
    ledger_backup.backup_increment(source, root, "loaded_at", upper=None)
    ledger_backup.backup_increment(source, root, "loaded_at", upper=None)
    return ledger_backup.read_increments(spark, root, source.schema)
