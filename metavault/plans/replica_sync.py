"""The statements that bring an existing replica catalog up to date with its source.

The source's relations are first narrowed to what the replica lacks; the
restore planners then write the statements for the rest.  Nothing is dropped
or revoked, and what exists only in the replica stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metavault.operators import filters
from metavault.operators.enrich import PAIR
from metavault.plans import restore
from metavault.sources.snapshot import scope_rows


def _owner_differs(source: DataFrame, replica: DataFrame, keys: list[str], owner: str) -> DataFrame:
    """Rows of ``source`` that the replica lacks or holds with another owner."""
    same = replica.select(*keys, owner).distinct()
    return source.join(same, [*keys, owner], "left_anti").select(*source.columns)


def plan_replica_sync(relations: dict[str, DataFrame], enriched: DataFrame, catalog: str, target: str) -> DataFrame:
    """Plan rows (phase, object_type, object_name, statement, on_error) that ``target`` still needs.

    ``relations`` holds the live relations of both catalogs and ``enriched``
    the tables relation with locations and definitions.  Missing schemas and
    tables are created, owners set where they differ, and grants made where
    the object exists or is created here and the replica has no direct grant
    of that privilege to that grantee.  Once all statements have succeeded,
    another run gives no rows.
    """
    c = {name: scope_rows(df, catalog) for name, df in relations.items()}
    t = {name: scope_rows(df, target) for name, df in relations.items()}
    tables = scope_rows(enriched, catalog)

    new_schemas = c["schemata"].join(t["schemata"].select("schema_name"), "schema_name", "left_anti").select(*c["schemata"].columns)
    new_tables = tables.join(t["tables"].select(*PAIR), PAIR, "left_anti").select(*tables.columns)
    creates = restore.plan_namespaces(c["catalogs"], new_schemas, catalog, target, "").where("phase = 30")
    creates = creates.unionByName(restore.plan_tables(new_tables, catalog, target, test_mode=False))

    has_catalog = t["catalogs"].select(F.lit(catalog).alias("catalog_name"), "catalog_owner")
    catalogs = c["catalogs"].join(has_catalog.select("catalog_name"), "catalog_name", "left_semi")
    owners = restore.plan_owners(
        _owner_differs(catalogs, has_catalog, ["catalog_name"], "catalog_owner"),
        _owner_differs(c["schemata"], t["schemata"], ["schema_name"], "schema_owner"),
        _owner_differs(tables, t["tables"], PAIR, "table_owner"), catalog, target)

    schemas = t["schemata"].select("schema_name").union(filters.user_schemas(new_schemas).select("schema_name"))
    present = {
        "catalog_privileges": (has_catalog.select("catalog_name"), ["catalog_name"]),
        "schema_privileges": (schemas, ["schema_name"]),
        "table_privileges": (t["tables"].select(*PAIR).union(restore.planned_tables(new_tables, catalog).select(*PAIR)), PAIR),
    }
    missing = []
    for name, (objects, keys) in present.items():
        own = [k for k in keys if k != "catalog_name"] + ["grantee", "privilege_type"]
        granted = t[name].where(F.col("inherited_from") == "NONE").select(*own)
        missing.append(c[name].join(objects, keys, "left_semi").join(granted, own, "left_anti").select(*c[name].columns))
    return creates.unionByName(owners).unionByName(restore.plan_grants(*missing, catalog, target))
