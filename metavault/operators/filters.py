"""Row filters over metadata relations.

Equality tests that the restore expresses in SQL drop NULLs (``!=`` on NULL
is not true); tests that keep a NULL grantor or type use null-safe
comparison instead.  Both are plain ``where`` clauses that Catalyst pushes
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["table_catalog", "table_schema", "table_name"]
INFORMATION_SCHEMA = "information_schema"
DEFAULT_SCHEMA = "default"
SYSTEM_GRANTOR = "System user"
ERROR_MARK = "ERROR"
NO_DEFINITION = "None"


def scope_to_catalog(df: DataFrame, catalog: str) -> DataFrame:
    """Rows of ``catalogs`` or ``schemata`` whose ``catalog_name`` equals ``catalog`` exactly."""
    return df.where(F.col("catalog_name") == F.lit(catalog))


def add_ddl_placeholder(df: DataFrame) -> DataFrame:
    """Add a last column ``ddl`` holding the text 'None' (not NULL) before definitions are captured."""
    return df.withColumn("ddl", F.lit(NO_DEFINITION))


def is_capture_candidate():
    fmt = F.col("data_source_format")
    return (F.col("table_type") == "EXTERNAL") & fmt.isNotNull() & (fmt != "UNITY_CATALOG")


def capture_candidates(tables: DataFrame) -> DataFrame:
    """External tables whose location and definition a backup captures (format known and not UNITY_CATALOG)."""
    return tables.where(is_capture_candidate())


def capture_failures(enriched: DataFrame) -> DataFrame:
    """External tables marked 'ERROR' by enrichment: location or definition could not be captured."""
    return enriched.where(
        (F.col("table_type") == "EXTERNAL") & (F.col("storage_sub_directory") == ERROR_MARK)
    ).select(*KEY, "data_source_format", "storage_sub_directory", "ddl")


def _has_storage():
    storage = F.col("storage_sub_directory")
    return storage.isNotNull() & (storage != ERROR_MARK)


def restorable_tables(enriched: DataFrame) -> DataFrame:
    """External user tables with a real storage value: the tables a restore tries to recreate."""
    return enriched.where(
        (F.col("table_schema") != INFORMATION_SCHEMA) & (F.col("table_type") == "EXTERNAL") & _has_storage()
    ).select(*KEY, "table_owner", "data_source_format", "storage_sub_directory", "ddl")


def non_external_tables(enriched: DataFrame) -> DataFrame:
    """User tables a restore skips because they are not external yet hold stored data."""
    return enriched.where(
        (F.col("table_schema") != INFORMATION_SCHEMA) & (F.col("table_type") != "EXTERNAL") & _has_storage()
    ).select(*KEY, "table_type", "table_owner", "storage_sub_directory")


def user_schemas(schemata: DataFrame, keep_default: bool = False) -> DataFrame:
    """Schemas other than information_schema and, unless ``keep_default``, other than default."""
    name = F.col("schema_name")
    keep = name != INFORMATION_SCHEMA
    if not keep_default:
        keep = keep & (name != DEFAULT_SCHEMA)
    return schemata.where(keep).select("catalog_name", "schema_name", "schema_owner", "comment")


def direct_grants(privileges: DataFrame, level: str) -> DataFrame:
    """Grants a restore replays: made directly on the object and not by the system user.

    ``level`` is ``catalog``, ``schema`` or ``table``; at schema level
    CREATE_VIEW grants are left out too.  A NULL grantor (or privilege) is
    kept; a NULL ``inherited_from`` is not.
    """
    keep = (F.col("inherited_from") == "NONE") & ~F.col("grantor").eqNullSafe(F.lit(SYSTEM_GRANTOR))
    if level == "schema":
        keep = keep & ~F.col("privilege_type").eqNullSafe(F.lit("CREATE_VIEW"))
    elif level not in ("catalog", "table"):
        raise ValueError(f"unknown grant level {level!r}")
    return privileges.where(keep)
