"""Recovery of managed tables, which a restore leaves out, by cloning their stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.functions.sqltext import qualified, quote_ident
from metavault.operators.filters import INFORMATION_SCHEMA


def plan_managed_tables(tables: DataFrame, catalog: str, target: str, storage_root: str) -> DataFrame:
    """Clone and set-owner statements for each managed user table of ``catalog`` that has stored data.

    ``storage_root`` is the root of the source's managed storage and ends in
    '/'; the stored sub-directory follows it directly.
    """
    rows = tables.where(
        (F.col("table_catalog") == catalog) & (F.col("table_type") == "MANAGED")
        & (F.col("table_schema") != INFORMATION_SCHEMA) & F.col("storage_sub_directory").isNotNull())
    name = qualified(F.lit(target), F.col("table_schema"), F.col("table_name"))
    data = quote_ident(F.concat(F.lit(storage_root), F.col("storage_sub_directory")))
    return rows.select(
        "table_schema", "table_name",
        F.concat(F.lit("CREATE OR REPLACE TABLE "), name, F.lit(" CLONE delta."), data).alias("create_statement"),
        F.concat(F.lit("ALTER TABLE "), name, F.lit(" SET OWNER TO "), quote_ident(F.col("table_owner"))).alias("owner_statement"),
    ).distinct()
