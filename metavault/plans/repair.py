"""Repair of a partitioned replica location from its primary, partition by partition.

Partitions are compared exactly; those that differ are replaced with the
primary's rows and the files of equal ones are not touched.  Each run starts
from what the location holds, so a run after a stop completes the repair and
one after a completed repair changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.operators import reconcile
from metavault.session import new_run_root
from metavault.sources.partitioned import MAX_RECORDS_PER_FILE, by_partition, read_partitioned


def _partition_folder(location: str, values: dict) -> str:
    return "/".join([location.rstrip("/"), *[f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in values.items()]])


def repair_partitions(primary: DataFrame, location: str, partition_by: list[str]) -> DataFrame:
    """Make the Parquet location hold exactly the bag of rows of ``primary``.

    ``partition_by`` are whole-number columns.  Returns one row per partition
    found in either copy: its values, ``repaired``, ``rows_before`` and
    ``rows_after``.  A partition that the primary lacks keeps one empty file.
    """
    spark = primary.sparkSession
    replica = read_partitioned(spark, location, primary.schema)
    drift = reconcile.drift_by_group_tagged(reconcile.tag_sides(primary, replica), partition_by)
    report = new_run_root(spark, "repair")
    drift.select(*partition_by, "backup_rows", "live_rows", (~F.col("content_match")).alias("repaired")).write.parquet(report)
    found = spark.read.parquet(report)

    same = [primary[k].eqNullSafe(F.col(f"d.{k}")) for k in partition_by]
    condition = same[0]
    for part in same[1:]:
        condition = condition & part
    differing = found.where("repaired and backup_rows > 0").select(*partition_by)
    (
        by_partition(primary.join(differing.alias("d"), condition, "left_semi"), partition_by)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by).parquet(location)
    )
    # One row per partition that only the replica has.
    empty = primary.drop(*partition_by).limit(0)
    for row in found.where("backup_rows = 0 and live_rows > 0").select(*partition_by).collect():
        empty.write.mode("overwrite").parquet(_partition_folder(location, row.asDict()))

    spark.catalog.refreshByPath(location)
    after = read_partitioned(spark, location, primary.schema).groupBy(*partition_by).agg(F.count("*").alias("rows_after"))
    keys = [F.coalesce(F.col(k).cast("string"), F.lit("-")).alias(f"_{k}") for k in partition_by]
    names = [f"_{k}" for k in partition_by]
    return found.select("*", *keys).join(after.select(*keys, "rows_after"), names, "left").select(
        *partition_by, "repaired", F.col("live_rows").alias("rows_before"), F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"))
