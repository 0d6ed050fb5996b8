"""Teardown plan: drop a catalog's tables, then its schemas, then the catalog.

Drops of managed tables delete data that a restore cannot bring back (only
external tables are restored), so every row says whether it deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.functions.sqltext import dotted, qualified
from metavault.operators.filters import INFORMATION_SCHEMA

TEARDOWN_COLUMNS = ["phase", "object_type", "object_name", "statement", "on_error", "deletes_data"]


def plan_teardown(tables: DataFrame, schemata: DataFrame, catalog: str) -> DataFrame:
    """Phase 1 drops every non-view table, phase 2 every schema with CASCADE, phase 3 the catalog.

    information_schema is spared.  Table drops are skipped on failure;
    schema and catalog drops stop the run.
    """
    c = F.lit(catalog)
    managed = F.col("table_type") == "MANAGED"
    of_catalog = tables.where(F.col("table_catalog") == catalog)
    drop_tables = (
        of_catalog.where((F.col("table_schema") != INFORMATION_SCHEMA) & ~F.col("table_type").eqNullSafe(F.lit("VIEW")))
        .groupBy("table_schema", "table_name")
        .agg(F.coalesce(F.bool_or(managed), F.lit(False)).alias("deletes_data"))
    )
    parts = [c, F.col("table_schema"), F.col("table_name")]
    phase1 = drop_tables.select(
        F.lit(1).alias("phase"),
        F.lit("TABLE").alias("object_type"),
        dotted(*parts).alias("object_name"),
        F.concat(F.lit("DROP TABLE IF EXISTS "), qualified(*parts)).alias("statement"),
        F.lit("skip").alias("on_error"),
        "deletes_data",
    )
    managed_schemas = of_catalog.where(managed).select("table_schema", F.lit(True).alias("_managed")).distinct()
    schemas = (
        schemata.where((F.col("catalog_name") == catalog) & (F.col("schema_name") != INFORMATION_SCHEMA))
        .select("schema_name")
        .distinct()
        .join(managed_schemas, F.col("schema_name") == F.col("table_schema"), "left")
    )
    phase2 = schemas.select(
        F.lit(2).alias("phase"),
        F.lit("SCHEMA").alias("object_type"),
        dotted(c, F.col("schema_name")).alias("object_name"),
        F.concat(F.lit("DROP SCHEMA IF EXISTS "), qualified(c, F.col("schema_name")), F.lit(" CASCADE")).alias("statement"),
        F.lit("stop").alias("on_error"),
        F.coalesce(F.col("_managed"), F.lit(False)).alias("deletes_data"),
    )
    phase3 = of_catalog.agg(F.coalesce(F.bool_or(managed), F.lit(False)).alias("deletes_data")).select(
        F.lit(3).alias("phase"),
        F.lit("CATALOG").alias("object_type"),
        c.alias("object_name"),
        F.concat(F.lit("DROP CATALOG "), qualified(c)).alias("statement"),
        F.lit("stop").alias("on_error"),
        "deletes_data",
    )
    return phase1.unionByName(phase2).unionByName(phase3).select(
        F.col("phase").cast("int").alias("phase"), *TEARDOWN_COLUMNS[1:]
    )
