"""Intermediate tables in the cluster's shared folder, and joins that know their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metavault.session import new_run_root

#: Rows of a few numbers each that a join may send to every executor (at most about 16 MB).
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The written table cuts the lineage: an executor lost later costs no
    recomputation of what lies before it.
    """
    spark = df.sparkSession
    path = new_run_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for a broadcast join if it has at most ``most_rows`` rows.

    A larger one is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in the stored table ``ids``; rows without a key stay."""
    return docs.join(sized(ids.select(F.col(key).alias(key))), key, "left_anti").select(*docs.columns)


def extended(schema: StructType, more: str) -> StructType:
    """A copy of ``schema`` with the columns of the DDL text ``more`` at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
