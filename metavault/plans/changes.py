"""What changed in a catalog between two backups, as one table.

Both backups are brought into one shape, (relation, object, names, values),
and grouped once by relation and object, so a whole catalog is compared with
a single shuffle and repeated rows collapse before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBJECT_KEYS = {
    "catalogs": [],
    "schemata": ["schema_name"],
    "tables": ["table_schema", "table_name"],
    "views": ["table_schema", "table_name"],
    "columns": ["table_schema", "table_name", "column_name"],
}
# A grant has no attributes: it is there or it is not.
GRANT_DETAILS = ["grantee", "privilege_type", "is_grantable", "inherited_from"]
GRANT_KEYS = {
    "catalog_privileges": GRANT_DETAILS,
    "schema_privileges": ["schema_name", *GRANT_DETAILS],
    "table_privileges": ["table_schema", "table_name", *GRANT_DETAILS],
}
NOT_COMPARED = {"catalog_name", "table_catalog", "created", "created_by", "last_altered", "last_altered_by"}


def _texts(columns: list[str]) -> Column:
    return F.array(*[F.col(f"`{c}`").cast("string") for c in columns]).cast("array<string>")


def _side(relations: dict[str, DataFrame], attributes: dict[str, list[str]], side: str) -> DataFrame:
    out = None
    for relation, keys in {**OBJECT_KEYS, **GRANT_KEYS}.items():
        part = relations[relation].select(
            F.lit(relation).alias("relation"), _texts(keys).alias("object"),
            F.array(*map(F.lit, attributes[relation])).cast("array<string>").alias("names"),
            _texts(attributes[relation]).alias("values"), F.lit(side).alias("side"))
        out = part if out is None else out.unionByName(part)
    return out


def backup_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """List added and removed objects and grants, and each changed attribute of objects in both backups.

    Both sides hold one catalog's relations by name.  Attributes are the
    earlier relation's columns but the catalog name and the change stamps; a
    later relation that lacks one of them is an error.  NULL equals only NULL
    and text compares exactly.  Grants are compared without their grantor.
    """
    attributes = {r: [c for c in earlier[r].columns if c not in NOT_COMPARED and c not in keys] for r, keys in OBJECT_KEYS.items()}
    attributes |= {r: [] for r in GRANT_KEYS}
    both = _side(earlier, attributes, "earlier").unionByName(_side(later, attributes, "later"))
    seen = both.groupBy("relation", "object").agg(
        F.max("names").alias("names"),
        *[F.max(F.when(F.col("side") == side, F.col("values"))).alias(side) for side in ("earlier", "later")])
    one_sided = "array(struct('{}' as change, string(null) as attribute, string(null) as before, string(null) as after))"
    changes = F.expr(f"""
        CASE WHEN earlier IS NULL THEN {one_sided.format('added')}
             WHEN later IS NULL THEN {one_sided.format('removed')}
             ELSE filter(transform(names, (n, i) -> struct('changed' as change, n as attribute, earlier[i] as before, later[i] as after)),
                         x -> NOT (x.before <=> x.after)) END""")
    return seen.select("relation", "object", F.explode(changes).alias("c")).select("relation", "object", "c.*")
