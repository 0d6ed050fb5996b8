"""Targeted checks between a catalog and its restored replica, and per-catalog coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.operators import filters
from metavault.operators.enrich import PAIR

INFORMATION_SCHEMA = filters.INFORMATION_SCHEMA


def relation_name_gate(names: DataFrame) -> DataFrame:
    """Names present on one side only.

    ``names`` has columns ``group`` (what is being gated, e.g. a catalog),
    ``relation_name`` and ``is_backup`` (True for the backup side).  One
    grouped pass: names are combined per group and name, and those seen on
    exactly one side are kept.
    """
    seen = (
        names.where(F.col("relation_name").isNotNull())
        .groupBy("group", "relation_name")
        .agg(F.bool_or(F.col("is_backup")).alias("in_backup"), F.bool_or(~F.col("is_backup")).alias("in_live"))
    )
    return seen.where(F.col("in_backup") != F.col("in_live")).select(
        "group",
        "relation_name",
        F.when(F.col("in_backup"), F.lit("backup_only")).otherwise(F.lit("live_only")).alias("side"),
    )


def compare_relation_sets(live_names: DataFrame, backup_tables: DataFrame) -> DataFrame:
    """Relation names listed on one side only: live information-schema names against the backed-up tables rows.

    ``live_names`` has a column ``relation_name``; ``backup_tables`` is the
    backed-up tables relation, whose information_schema rows name the
    relations the backup saw.
    """
    backup = backup_tables.where(F.col("table_schema") == INFORMATION_SCHEMA).select(
        F.lit(0).alias("group"), F.col("table_name").alias("relation_name"), F.lit(True).alias("is_backup")
    )
    live = live_names.select(F.lit(0).alias("group"), "relation_name", F.lit(False).alias("is_backup"))
    return relation_name_gate(backup.unionByName(live)).select("relation_name", "side")


def owner_drift(backup_tables: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Tables in both versions, outside information_schema, whose owner differs (NULL equals NULL).

    Each side is first reduced to its distinct owners per table, so repeated
    copies of a row cannot multiply into pairs in the join.
    """
    user = F.col("table_schema") != INFORMATION_SCHEMA
    b = backup_tables.where(user).select(*PAIR, F.col("table_owner").alias("backup_owner")).distinct()
    l = live_tables.where(user).select(*PAIR, F.col("table_owner").alias("live_owner")).distinct()
    return (
        b.join(l, PAIR, "inner")
        .where(~F.col("backup_owner").eqNullSafe(F.col("live_owner")))
        .select(*PAIR, "backup_owner", "live_owner")
    )


def column_type_drift(backup_columns: DataFrame, live_columns: DataFrame) -> DataFrame:
    """Columns in both versions whose data type differs null-safely, with their full types."""
    keys = [*PAIR, "column_name"]

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.groupBy(*keys, F.col("data_type").alias(f"{prefix}_type"))
            .agg(F.min("full_data_type").alias(f"{prefix}_full_type"))
        )

    b, l = side(backup_columns, "backup"), side(live_columns, "live")
    return (
        b.join(l, keys, "inner")
        .where(~F.col("backup_type").eqNullSafe(F.col("live_type")))
        .select(*keys, "backup_type", "live_type", "backup_full_type", "live_full_type")
    )


def missing_in_replica(planned: DataFrame, live_tables: DataFrame) -> DataFrame:
    """Planned tables (schema, name, owner) that the replica's tables relation does not list."""
    return (
        planned.groupBy(*PAIR)
        .agg(F.min("table_owner").alias("table_owner"))
        .join(live_tables.select(*PAIR), PAIR, "left_anti")
    )


def orphan_grants(direct_table_grants: DataFrame, planned: DataFrame, tables: DataFrame) -> DataFrame:
    """Direct table grants on tables the restore does not recreate, with the reason.

    ``reason`` is 'view' for a view, 'not_external' for another non-external
    type, else 'not_captured'.
    """
    kinds = tables.groupBy(*PAIR).agg(
        F.bool_or(F.col("table_type") == "VIEW").alias("_view"),
        F.bool_or((F.col("table_type") != "VIEW") & (F.col("table_type") != "EXTERNAL")).alias("_other"),
    )
    grants = direct_table_grants.select(*PAIR, "grantee", "privilege_type").distinct()
    return (
        grants.join(planned.select(*PAIR), PAIR, "left_anti")
        .join(kinds, PAIR, "left")
        .select(
            *PAIR,
            "grantee",
            "privilege_type",
            F.when(F.col("_view"), F.lit("view"))
            .when(F.col("_other"), F.lit("not_external"))
            .otherwise(F.lit("not_captured"))
            .alias("reason"),
        )
    )


def backup_coverage(enriched: DataFrame, enriched_views: DataFrame) -> DataFrame:
    """Per catalog: objects, capture candidates and failures, restorable tables, skipped tables and views."""
    storage = F.col("storage_sub_directory")
    has_storage = storage.isNotNull() & (storage != filters.ERROR_MARK)
    user = F.col("table_schema") != INFORMATION_SCHEMA
    external = F.col("table_type") == "EXTERNAL"
    restorable = user & external & has_storage
    real_ddl = F.col("ddl").isNotNull() & (F.col("ddl") != filters.NO_DEFINITION)
    tables = (
        enriched.where(F.col("table_catalog").isNotNull())
        .groupBy("table_catalog")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_if(filters.is_capture_candidate()).alias("candidates"),
            F.count_if(external & (storage == filters.ERROR_MARK)).alias("failed"),
            F.count_if(restorable).alias("restorable"),
            F.count_if(restorable & real_ddl).alias("with_definition"),
            F.count_if(user & (F.col("table_type") != "EXTERNAL") & has_storage).alias("skipped_non_external"),
        )
    )
    views = enriched_views.groupBy("table_catalog").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("ddl") == filters.NO_DEFINITION).alias("views_without_ddl")
    )
    counts = [
        "objects",
        "candidates",
        "failed",
        "restorable",
        "with_definition",
        "skipped_non_external",
        "views",
        "views_without_ddl",
    ]
    return tables.join(views, "table_catalog", "left").select(
        "table_catalog", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
