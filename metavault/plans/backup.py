"""Backup of one catalog's metadata into a snapshot root, and validation of a written snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from metavault.operators.enrich import attach_table_ddl, attach_view_ddl
from metavault.operators.filters import KEY
from metavault.sources.snapshot import DEFAULT_FORMAT, read_snapshot, scope_rows, write_snapshots


def enriched_relations(
    relations: dict[str, DataFrame], describe_rows: DataFrame, ddl_texts: DataFrame, catalog: str
) -> dict[str, DataFrame]:
    """One catalog's rows of every relation, with locations and definitions attached to tables and views."""
    scoped = {name: scope_rows(df, catalog) for name, df in relations.items()}
    scoped["tables"] = attach_table_ddl(scoped["tables"], describe_rows, ddl_texts)
    scoped["views"] = attach_view_ddl(scoped["views"], ddl_texts)
    return scoped


def write_backup(
    relations: dict[str, DataFrame], describe_rows: DataFrame, ddl_texts: DataFrame, catalog: str, root: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, DataFrame]:
    """Write one catalog's enriched snapshot under ``root``; return every relation read back by path.

    Every relation keeps the catalog's rows.  ``catalogs``, ``schemata``,
    ``columns`` and the grants are copied; ``tables`` gains each capture
    candidate's location and definition (or the 'ERROR' mark) and ``views``
    their definitions, before anything is written, so nothing is read back
    and rewritten in place.  A rerun into the same root replaces every
    relation.
    """
    return write_snapshots(enriched_relations(relations, describe_rows, ddl_texts, catalog), root, fmt)


def backup_failures(written_tables: DataFrame) -> DataFrame:
    """The capture candidates of a written tables relation that are marked 'ERROR'."""
    return (
        written_tables.where((F.col("table_type") == "EXTERNAL") & (F.col("storage_sub_directory") == "ERROR"))
        .select(*KEY, "table_type", "storage_sub_directory")
        .distinct()
    )


def backup_catalog(
    relations: dict[str, DataFrame], describe_rows: DataFrame, ddl_texts: DataFrame, catalog: str, root: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Write one catalog's enriched snapshot under ``root`` and return the tables whose capture failed."""
    return backup_failures(write_backup(relations, describe_rows, ddl_texts, catalog, root, fmt)["tables"])


# Columns that restore and compare read from each snapshot relation.
REQUIRED_COLUMNS = {
    "catalogs": ["catalog_name", "catalog_owner", "comment"],
    "schemata": ["catalog_name", "schema_name", "schema_owner", "comment"],
    "tables": [
        "table_catalog",
        "table_schema",
        "table_name",
        "table_type",
        "table_owner",
        "data_source_format",
        "storage_sub_directory",
        "ddl",
    ],
    "views": ["table_catalog", "table_schema", "table_name", "ddl"],
    "columns": ["table_schema", "table_name"],
    "catalog_privileges": ["grantor", "grantee", "privilege_type", "inherited_from"],
    "schema_privileges": ["grantor", "grantee", "privilege_type", "inherited_from", "schema_name"],
    "table_privileges": ["grantor", "grantee", "privilege_type", "inherited_from", "table_schema", "table_name"],
}

VALIDATION_SCHEMA = StructType(
    [
        StructField("relation", StringType()),
        StructField("present", BooleanType()),
        StructField("missing_columns", ArrayType(StringType())),
        StructField("ok", BooleanType()),
    ]
)


def validate_snapshot(spark: SparkSession, root: str, required: dict[str, list[str]] = REQUIRED_COLUMNS, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """One row per expected relation: whether it exists under ``root`` and which required columns it lacks.

    Only each relation's schema is read (file footers), not its rows.
    """
    results = []
    for relation in sorted(required):
        try:
            columns = set(read_snapshot(spark, root, relation, fmt).columns)
            present = True
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
                raise
            columns, present = set(), False
        missing = sorted(c for c in required[relation] if c not in columns)
        results.append((relation, present, missing, present and not missing))
    return spark.createDataFrame(results, VALIDATION_SCHEMA)
