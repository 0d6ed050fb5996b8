"""Access to a metadata dump held as Parquet files, one file or folder per relation.

A dump folder holds ``info_<relation>.parquet`` for the eight
information-schema relations, plus ``describe_output``, ``ddl_captures``,
``restore_attempts`` and data tables such as ``ledger_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Information-schema relation names and the files that hold them in a dump.
RELATION_FILES = {
    "catalogs": "info_catalogs",
    "schemata": "info_schemata",
    "tables": "info_tables",
    "views": "info_views",
    "columns": "info_columns",
    "catalog_privileges": "info_catalog_privileges",
    "schema_privileges": "info_schema_privileges",
    "table_privileges": "info_table_privileges",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_relation(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """Read every row and column of one metadata relation exactly as stored.

    ``relation`` is an information-schema name (``tables``) or a file name
    (``info_tables``, ``describe_output``).
    """
    return read_table(spark, folder, RELATION_FILES.get(relation, relation))


def load_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the eight information-schema relations of a dump, keyed by relation name."""
    return {relation: read_table(spark, folder, file) for relation, file in RELATION_FILES.items()}
