"""Parameters that jobs derive from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.sources.tables import read_table

REPLICA_SUFFIX = "_dr"


def replicated_catalogs(tables: DataFrame) -> DataFrame:
    """Catalog names C for which the tables relation holds rows of ``C_dr`` (column ``catalog``)."""
    names = tables.select(F.col("table_catalog").alias("catalog")).where(F.col("catalog").isNotNull()).distinct()
    replicas = names.where(F.col("catalog").endswith(REPLICA_SUFFIX)).select(
        F.expr(f"substring(catalog, 1, length(catalog) - {len(REPLICA_SUFFIX)})").alias("catalog")
    )
    return replicas


# Session setting that names the source catalog of the catalog jobs.
SOURCE_CATALOG_SETTING = "metavault.source_catalog"


def source_catalog(spark: SparkSession, data_dir: str) -> str:
    """The catalog the catalog jobs work on.

    The session setting ``metavault.source_catalog`` names it; when unset,
    the first catalog name, by code point, that has a restored replica
    ``<name>_dr`` is taken.  Only one aggregated name reaches the driver.
    """
    chosen = spark.conf.get(SOURCE_CATALOG_SETTING, None)
    if chosen:
        return chosen
    tables = read_table(spark, data_dir, "info_tables")
    present = tables.select(F.col("table_catalog").alias("catalog")).distinct()
    row = replicated_catalogs(tables).join(present, "catalog", "left_semi").agg(F.min("catalog")).first()
    if row is None or row[0] is None:
        raise ValueError("no catalog with a restored replica in the tables relation")
    return row[0]


def stored_catalog(spark: SparkSession, relation: DataFrame, live: DataFrame | None = None) -> str:
    """The catalog of a stored backup that the jobs on it work on: the named source catalog, else the first by name.

    With the tables relation ``live``, the first that has a replica there; the source itself may be gone.
    """
    chosen = spark.conf.get(SOURCE_CATALOG_SETTING, None)
    if chosen:
        return chosen
    names = relation.select(F.col("catalog_name" if "catalog_name" in relation.columns else "table_catalog").alias("catalog"))
    if live is not None:
        names = names.join(replicated_catalogs(live), "catalog", "left_semi")
    first = names.agg(F.min("catalog")).first()[0]
    if first is None:
        raise ValueError("the backup holds no catalog" + (" with a live replica" if live is not None else ""))
    return first


def replica_of(catalog: str) -> str:
    return catalog + REPLICA_SUFFIX


def managed_location(target: str) -> str:
    """Placeholder managed-storage root used when planning a restore into ``target``."""
    return f"s3://restore-managed/{target}"
