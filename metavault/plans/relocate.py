"""Rewrite a backup for a restore where the tables' data lies under other storage paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.functions.ddl import replace_location
from metavault.operators.filters import ERROR_MARK

# Object-store buckets; other storage has no copy unless a pair of paths names it.
BUCKET = "^s3://[^/]+"
COPY_SUFFIX = "-dr"


def bucket_copies(tables: DataFrame) -> DataFrame:
    """Pairs of paths (``old``, ``new``) that lead from each bucket of a backup to its copy."""
    old = F.regexp_extract("storage_sub_directory", BUCKET, 0)
    return tables.where(F.col("storage_sub_directory").rlike(BUCKET)).select(old.alias("old")).distinct().withColumn("new", F.concat("old", F.lit(COPY_SUFFIX)))


def relocate_tables(tables: DataFrame, pairs: DataFrame) -> DataFrame:
    """Give external tables the new location, in ``storage_sub_directory`` and in their definition.

    ``pairs`` holds path prefixes without a final slash.  One covers a location
    that equals it or goes on with a slash; the longest counts.  A captured
    external table that no pair covers has no data there and is marked as a
    failed capture; all other rows stay as they are.
    """
    location = F.col("storage_sub_directory")
    captured = (F.col("table_type") == "EXTERNAL") & location.isNotNull() & (location != ERROR_MARK)
    # A location lies below each of its leading parts, so the pairs are found by equality.
    parts = F.split("location", "/")
    leading = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    moved = (
        tables.where(captured).select(location.alias("location")).distinct().withColumn("old", F.explode(leading)).join(pairs, "old")
        .groupBy("location").agg(F.max_by("new", F.length("old")).alias("_new"), F.max(F.length("old")).alias("_length")))
    joined = tables.withColumn("location", F.when(captured, location)).join(moved, "location", "left")
    target = F.concat("_new", F.substring("location", F.col("_length") + 1, F.length("location")))
    changed = {
        "storage_sub_directory": F.when(F.col("location").isNull(), location).otherwise(F.coalesce(target, F.lit(ERROR_MARK))),
        "ddl": F.when(F.col("location").isNull(), F.col("ddl")).when(F.col("_new").isNotNull(), replace_location(F.col("ddl"), target)),
    }
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in tables.columns])
