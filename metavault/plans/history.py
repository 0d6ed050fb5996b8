"""A history of a catalog's backups: the first in full, later ones as changes only.

A history root holds one folder per recorded date and a log of the dates.  The
first backup's relations are stored as they are.  For a later one, each relation
holds the rows that it has more or less often than the backup before, with
``change`` saying by how many.  A date counts once it stands in the log, which is
written last, so a run that stopped midway can simply be repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.operators import reconcile
from metavault.sources.snapshot import has_relation, read_snapshot, write_snapshots

LOG = "recorded"
CHANGE = "change"


def recorded_backups(spark: SparkSession, root: str) -> dict[date, list[str]]:
    """Dates of the recorded backups in order, with the relations of each."""
    if not has_relation(spark, root, LOG):
        return {}
    return {row.as_of: row.relations for row in read_snapshot(spark, root, LOG).orderBy("as_of").collect()}


def _folder(root: str, as_of: date) -> str:
    return f"{root.rstrip('/')}/{as_of.isoformat()}"


def record_backup(relations: dict[str, DataFrame], root: str, as_of: date) -> None:
    """Add a backup to the history at ``root``; only what changed since the last one is stored.

    Each backup must be later than those before it and have the same relations,
    with the same columns.  A backup equal to the last one stores no rows.
    """
    spark = next(iter(relations.values())).sparkSession
    known = recorded_backups(spark, root)
    if known:
        last = max(known)
        if as_of <= last:
            raise ValueError(f"the history already holds a backup of {last}; {as_of} is not later")
        if set(known[last]) != set(relations):
            raise ValueError(f"relations differ from the last backup: {sorted(set(known[last]) ^ set(relations))}")
        before = rebuild(spark, root, last)
        relations = {name: _changes(before[name], df) for name, df in relations.items()}
    write_snapshots(relations, _folder(root, as_of))
    entry = spark.createDataFrame([(as_of, sorted(relations))], "as_of date, relations array<string>")
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LOG}")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    drift = reconcile.drift(before, after)
    return drift.withColumn(CHANGE, F.when(F.col("side") == "live_only", F.col("n")).otherwise(-F.col("n"))).drop("side", "n")


def rebuild(spark: SparkSession, root: str, as_of: date) -> dict[str, DataFrame]:
    """Every relation as the newest backup of ``as_of`` or earlier had it, each row as often as it was backed up."""
    known = recorded_backups(spark, root)
    first, *later = [d for d in known if d <= as_of] or [None]
    if first is None:
        raise ValueError(f"no backup of {as_of} or earlier; the first is of {min(known, default=None)}")
    return {name: _as_of(spark, root, name, first, later) for name in known[first]}


def _as_of(spark: SparkSession, root: str, name: str, first: date, later: list[date]) -> DataFrame:
    rows = read_snapshot(spark, _folder(root, first), name)
    if not later:
        return rows
    all_changes = rows.withColumn(CHANGE, F.lit(1).cast("bigint"))
    for day in later:
        all_changes = all_changes.unionByName(read_snapshot(spark, _folder(root, day), name))
    return reconcile.replay(all_changes, CHANGE)
