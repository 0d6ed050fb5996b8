"""Merge two copies of a table that both took new rows while they were apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metavault.operators import reconcile
from metavault.operators.reconcile import BACKUP_COUNT, LIVE_COUNT
from metavault.session import new_run_root
from metavault.sources.partitioned import write_partitioned
from metavault.sources.snapshot import write_snapshot


def merge_copies(tagged: DataFrame, key: str, loaded: str) -> tuple[DataFrame, DataFrame]:
    """Return the merged rows and the rows that lost a conflict.

    ``tagged`` holds both copies as :func:`reconcile.tag_by_column` gives them,
    the primary as the backup side.  An entry, told apart by ``key``, keeps all
    its rows of the copy that loaded it last, or of the only one that has it;
    the primary's if both did at once.  It is a conflict if the copies' distinct
    rows differ.  Repeated rows stay as often as in the copy kept.
    """
    spark = tagged.sparkSession
    counts = reconcile.bag_counts(tagged, together=[key])
    primary, replica = F.col(BACKUP_COUNT) > 0, F.col(LIVE_COUNT) > 0
    entry = Window.partitionBy(F.col(key))
    entries = counts.select(
        "*", F.max(F.when(primary, F.col(loaded))).over(entry).alias("_primary"), F.max(F.when(replica, F.col(loaded))).over(entry).alias("_replica"),
        F.max(primary).over(entry).alias("_in_primary"), F.max(replica).over(entry).alias("_in_replica"), F.max(primary != replica).over(entry).alias("_differs"))
    later = ~F.col("_in_primary") | (F.col("_in_replica") & F.coalesce(F.col("_replica") > F.col("_primary"), F.col("_replica").isNotNull() & F.col("_primary").isNull()))
    conflict = F.col("_in_primary") & F.col("_in_replica") & F.col("_differs")
    kept, other = (F.when(later == side, F.col(LIVE_COUNT)).otherwise(F.col(BACKUP_COUNT)) for side in (True, False))
    values = reconcile.value_columns(tagged)
    path = new_run_root(spark, "compared-copies")
    decided = entries.select(*[F.col(f"`{c}`") for c in values], kept.alias("_kept"), F.when(conflict, other).otherwise(0).alias("_lost"))
    decided.where("_kept > 0 or _lost > 0").write.parquet(path)
    decided, types = spark.read.parquet(path), reconcile.map_types(tagged)

    def rows(n: str) -> DataFrame:
        found = reconcile.restore_maps(decided.where(F.col(n) > 0).select(*[F.col(f"`{c}`") for c in values], n), types)
        # Only rows with very many copies are spread over tasks; the others stay where they are read.
        many = F.col(n) > reconcile.REPLICATION_CHUNK
        few = found.where(~many).select(*[F.col(f"`{c}`") for c in values], F.explode(F.sequence(F.lit(1), F.col(n).cast("int"))).alias("_copy")).drop("_copy")
        return few if found.where(many).isEmpty() else few.unionByName(reconcile.replicate(found.where(many), n))

    return rows("_kept"), rows("_lost")


def failback(tagged: DataFrame, key: str, loaded: str, location: str, partition_by: list[str], conflict_root: str, conflicts: str) -> DataFrame:
    """Write the merged copy to a new partitioned location and what lost a conflict as a relation; read the merged copy back."""
    merged, lost = merge_copies(tagged, key, loaded)
    write_snapshot(lost, conflict_root, conflicts)
    return write_partitioned(merged, location, partition_by)
