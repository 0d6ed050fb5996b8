"""Copies of a table that each keep a tree of fingerprints, to find differences by reading only what differs.

The rows are stored by partition and, inside it, in buckets of their key.  The
tree holds a fingerprint for every bucket, and for everything above it: a branch's
fingerprint is the sum of those below.  Two copies are compared from the top down,
and only the children of branches that differ are looked at.  Rows are read only
from buckets that differ, on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from metavault.operators import reconcile
from metavault.session import new_run_root
from metavault.sources.partitioned import read_partitioned, write_partitioned
from metavault.sources.snapshot import read_snapshot, relation_path, write_snapshot

BUCKET = "_bucket"
LEVEL = "_level"
# Buckets of each partition; more make smaller ones, so that less is read for a few differing rows.
BUCKETS = 16

DATA, TREE = "data", "tree"


def write_copy(rows: DataFrame, root: str, partition_by: list[str], key: str, buckets: int = BUCKETS) -> None:
    """Store ``rows`` with their tree below the new folder ``root``.

    Copies can be compared if they use the same partition columns, key and
    number of buckets.  Any change of a row stays in the bucket of its key.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    branches = [*partition_by, BUCKET]
    stored = write_partitioned(rows.withColumn(BUCKET, bucket), relation_path(root, DATA), branches)
    leaves = reconcile.fingerprint_sums(stored, branches, rows.columns)
    path = new_run_root(rows.sparkSession, "leaves")
    leaves.write.parquet(path)
    leaves = rows.sparkSession.read.parquet(path)
    sums = [c for c in leaves.columns if c not in branches]
    tree = None
    for level in range(1, len(branches) + 1):
        known = branches[:level]
        part = leaves.groupBy(*known).agg(*[F.sum(c).alias(c) for c in sums]).select(
            F.lit(level).alias(LEVEL), *[(F.col(b) if b in known else F.lit(None).cast(leaves.schema[b].dataType)).alias(b) for b in branches], *sums)
        tree = part if tree is None else tree.unionByName(part)
    write_snapshot(tree, root, TREE)


def _same(columns: list[str], one: str, other: str) -> Column:
    """NULL equals NULL."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}"))
    return same


def differing_buckets(backup_tree: DataFrame, live_tree: DataFrame, branches: list[str]) -> DataFrame:
    """The buckets whose fingerprints differ, found from the top of both trees down."""
    sums = [c for c in backup_tree.columns if c not in (LEVEL, *branches)]
    parents = None
    for level in range(1, len(branches) + 1):
        known = branches[:level]
        sides = []
        for tree in (backup_tree, live_tree):
            nodes = tree.where(F.col(LEVEL) == level).alias("n")
            sides.append(nodes if parents is None else nodes.join(parents.alias("p"), _same(known[:-1], "n", "p"), "left_semi"))
        both = sides[0].unionByName(sides[1]).groupBy(*known).agg(F.count("*").alias("copies"), *[F.count_distinct(c).alias(c) for c in sums])
        differs = F.col("copies") == 1
        for c in sums:
            differs = differs | (F.col(c) > 1)
        path = new_run_root(backup_tree.sparkSession, "differing-branches")
        both.where(differs).select(*known, "copies").write.parquet(path)
        parents = backup_tree.sparkSession.read.parquet(path)
    return parents


def copies_drift(spark: SparkSession, backup_root: str, live_root: str, schema: StructType, partition_by: list[str]) -> DataFrame:
    """Every row value whose count differs between two copies of :func:`write_copy`, with side and surplus.

    ``schema`` is that of the stored rows.  Buckets with equal fingerprints are
    not read; for different rows that takes two 64-bit hash-sum collisions at once.
    """
    branches = [*partition_by, BUCKET]
    differing = differing_buckets(read_snapshot(spark, backup_root, TREE), read_snapshot(spark, live_root, TREE), branches)
    whole = StructType([*schema.fields]).add(BUCKET, IntegerType())
    sides = []
    for root in (backup_root, live_root):
        rows = read_partitioned(spark, relation_path(root, DATA), whole)
        # Spark skips the folders of other buckets, since the differing ones are a small stored table with a filter.
        found = rows.join(differing.where("copies > 0").select(*branches), branches, "left_semi")
        missing = F.lit(False)
        for c in partition_by:
            missing = missing | F.col(c).isNull()
        if not differing.where(missing).isEmpty():
            found = found.unionByName(rows.where(missing))
        sides.append(found.select(*schema.fieldNames()))
    return reconcile.drift(*sides)
