"""Who can use which table through grants on the table, its schema or its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.operators.filters import INFORMATION_SCHEMA

LEVELS = {1: "CATALOG", 2: "SCHEMA", 3: "TABLE"}

_HELD = ["grantee", "privilege_type"]


def _grants(privileges: DataFrame, catalogs: DataFrame, level: int, names: dict[str, str]) -> DataFrame:
    """Direct grants of one level, once each: the level if the source has it, and if the replica has it."""
    direct = privileges.where(F.col("inherited_from") == "NONE").withColumnsRenamed(names).join(catalogs, "catalog")
    return direct.groupBy("table_catalog", *[n for n in names.values() if n != "catalog"], *_HELD).agg(
        F.max(F.when(~F.col("is_replica"), level)).alias("source"), F.max(F.when(F.col("is_replica"), level)).alias("replica"))


def access_changes(
    tables: DataFrame, catalog_privileges: DataFrame, schema_privileges: DataFrame, table_privileges: DataFrame, catalogs: DataFrame
) -> DataFrame:
    """Privileges on tables and views that only one of a catalog and its replica gives, with the widest level that does.

    ``catalogs`` names each source catalog (``table_catalog``) beside itself and
    beside its replica (``catalog``, ``is_replica``).  Objects that both have by
    schema and name count, except the information schema.  A privilege that both
    give on the whole catalog can't have changed on any table, so it is taken
    out before the other grants are spread over the tables.
    """
    objects = (
        tables.where(F.col("table_schema") != INFORMATION_SCHEMA).select(F.col("table_catalog").alias("catalog"), "table_schema", "table_name")
        .join(catalogs, "catalog").groupBy("table_catalog", "table_schema", "table_name")
        .agg(F.count_distinct("is_replica").alias("n")).where("n = 2").drop("n"))
    wide = _grants(catalog_privileges, catalogs, 1, {"catalog_name": "catalog"})
    everywhere = wide.where("source = replica").select("table_catalog", *_HELD)
    schema = _grants(schema_privileges, catalogs, 2, {"catalog_name": "catalog", "schema_name": "table_schema"})
    table = _grants(table_privileges, catalogs, 3, {"table_catalog": "catalog", "table_schema": "table_schema", "table_name": "table_name"})
    spread = None
    for grants, on in ((wide, ["table_catalog"]), (schema, ["table_catalog", "table_schema"]), (table, objects.columns)):
        part = objects.join(grants.join(everywhere, ["table_catalog", *_HELD], "left_anti"), on).select(*objects.columns, *_HELD, "source", "replica")
        spread = part if spread is None else spread.unionByName(part)
    held = spread.groupBy(*objects.columns, *_HELD).agg(F.min("source").alias("source"), F.min("replica").alias("replica"))
    level = F.coalesce("source", "replica")
    return held.where("source is null or replica is null").select(
        *objects.columns, *_HELD, F.when(F.col("replica").isNull(), "lost").otherwise("gained").alias("change"),
        F.element_at(F.array(*map(F.lit, LEVELS.values())), level).alias("granted_on"))
