"""Relations of a stored backup that keeps several of them in one file each.

``later_objects`` holds catalogs, schemata and tables, ``later_grants`` the
three privilege relations, told apart by their column ``relation``;
``later_views`` and ``later_columns`` hold one relation each.  Tables already
carry their location and definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.sources.tables import read_table

# Stored name -> relation's own name, for the columns that differ.
CATALOG_NAMES = {"table_catalog": "catalog_name", "table_owner": "catalog_owner"}
SCHEMA_NAMES = {"table_catalog": "catalog_name", "table_schema": "schema_name", "table_owner": "schema_owner"}

CHANGE_STAMPS = ["created", "created_by", "last_altered", "last_altered_by"]
GRANT = ["grantor", "grantee", "privilege_type", "is_grantable", "inherited_from"]


def _part(df: DataFrame, relation: str, columns: list[str], names: dict[str, str]) -> DataFrame:
    return df.where(F.col("relation") == relation).select(*[F.col(c).alias(names.get(c, c)) for c in columns])


def stored_objects(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Relations catalogs, schemata and tables of a stored backup."""
    df = read_table(spark, folder, "later_objects")
    return {
        "catalogs": _part(df, "catalogs", ["table_catalog", "table_owner", "comment", *CHANGE_STAMPS], CATALOG_NAMES),
        "schemata": _part(df, "schemata", ["table_catalog", "table_schema", "table_owner", "comment", *CHANGE_STAMPS], SCHEMA_NAMES),
        "tables": _part(df, "tables", [c for c in df.columns if c != "relation"], {}),
    }


def stored_grants(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three privilege relations of a stored backup."""
    df = read_table(spark, folder, "later_grants")
    return {
        "catalog_privileges": _part(df, "catalog_privileges", ["table_catalog", *GRANT], CATALOG_NAMES),
        "schema_privileges": _part(df, "schema_privileges", ["table_catalog", "table_schema", *GRANT], SCHEMA_NAMES),
        "table_privileges": _part(df, "table_privileges", ["table_catalog", "table_schema", "table_name", *GRANT], {}),
    }


def stored_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight relations of a stored backup, by relation name."""
    return {
        **stored_objects(spark, folder),
        "views": read_table(spark, folder, "later_views"),
        "columns": read_table(spark, folder, "later_columns"),
        **stored_grants(spark, folder),
    }
